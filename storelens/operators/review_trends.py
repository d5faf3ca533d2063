"""How reviews move: from one game to the next, and from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A surge is at least this many negative reviews in a week and more than so many times the usual number.
SURGE_LEAST = 5
SURGE_TIMES = 3
USUAL_WEEKS = 26


def next_game_moves(reviews: DataFrame) -> DataFrame:
    """Which game reviewers review next after each game, with the share of such moves and the median days between.

    A reviewer's games stand in the order of the first review of each. Anonymous reviews and those
    without a time are left out.
    """
    dated = reviews.select(F.col("author.steamid").alias("steamid"), "appid", F.col("timestamp_created").alias("at")) \
        .where("steamid <> 0 and at is not null")
    first = dated.groupBy("steamid", "appid").agg(F.min("at").alias("at"))
    # A window holds the games of one reviewer.
    order = Window.partitionBy("steamid").orderBy("at", "appid")
    moves = first.select(F.col("appid").alias("from_appid"), F.lead("appid").over(order).alias("to_appid"),
                         F.timestamp_diff("SECOND", F.col("at"), F.lead("at").over(order)).alias("seconds")).where("to_appid is not null")
    counted = moves.groupBy("from_appid", "to_appid").agg(F.count(F.lit(1)).alias("moves"), F.median("seconds").alias("seconds"))
    total = F.sum("moves").over(Window.partitionBy("from_appid"))
    return counted.select("from_appid", "to_appid", "moves", (F.col("moves") / total).alias("share"),
                          (F.col("seconds") / 86400).alias("median_days"))


def review_surge_weeks(reviews: DataFrame) -> DataFrame:
    """Each game's reviews per week, and whether its negative ones are far above the 26 weeks before.

    ``usual`` is NULL until a game has been reviewed for that long. Weeks begin on Monday.
    """
    week = F.date_trunc("week", "timestamp_created").cast("date")
    weekly = reviews.where("timestamp_created is not null").groupBy("appid", week.alias("week")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(~F.col("voted_up")).alias("negative"))
    number = F.date_diff("week", F.lit("1970-01-05").cast("date")) / 7
    # A window holds the weeks of one game.
    game = Window.partitionBy("appid").orderBy(number.cast("int"))
    before = F.coalesce(F.sum("negative").over(game.rangeBetween(-USUAL_WEEKS, -1)), F.lit(0))
    since = F.date_diff("week", F.min("week").over(Window.partitionBy("appid"))) / 7
    usual = F.when(since >= USUAL_WEEKS, before / USUAL_WEEKS)
    surge = (F.col("negative") >= SURGE_LEAST) & (F.col("negative") > SURGE_TIMES * F.col("usual"))
    return weekly.withColumn("usual", usual).select(
        "appid", "week", "reviews", "negative", "usual", F.coalesce(surge, F.lit(False)).alias("surge"))
