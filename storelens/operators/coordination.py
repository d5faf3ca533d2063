"""Reviewers who review the same games at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.operators.similarity import block_count, pairs_in_cells
from storelens.session import save_round

WITHIN_SECONDS = 86_400

# Meetings that are counted in one task, on average, while there are few. Nearly every meeting is of another two reviewers.
MEETINGS_PER_CELL = 500_000


def _first_reviews(reviews: DataFrame) -> DataFrame:
    """Each reviewer's first review of each game: time in seconds and vote. Anonymous and undated reviews are left out."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("timestamp_created"))
    dated = reviews.select(F.col("author.steamid").alias("steamid"), "appid", seconds.alias("at"), "recommendationid", "voted_up") \
        .where("steamid <> 0 and at is not null")
    # Partitioned on the reviewer, which also serves the count of the reviewer's games.
    return dated.repartition("steamid").groupBy("steamid", "appid").agg(F.min(F.struct("at", "recommendationid", "voted_up")).alias("first")) \
        .select("steamid", "appid", "first.at", "first.voted_up")


def coordinated_reviewers(reviews: DataFrame, within: int = WITHIN_SECONDS, meetings_per_cell: int = MEETINGS_PER_CELL) -> DataFrame:
    """Pairs of reviewers whose first reviews of two or more games lie at most ``within`` seconds apart, game by game.

    Most meetings happen by chance, and there are far more of them than reviews. So they are never shuffled: the
    reviewers of a game and time travel in lists, as the apps of a reviewer do for the pair table, and all meetings
    of the same two reviewers are made and counted in one task.
    """
    # Who reviewed a single game meets nobody twice.
    first = _first_reviews(reviews).withColumn("games", F.count(F.lit(1)).over(Window.partitionBy("steamid"))).where("games > 1")
    # Moments at most one slot's length apart lie in the same slot or in adjacent ones, so each review also visits the next slot.
    slot = F.floor(F.col("at") / within)
    visits = save_round(first.drop("games")).select("appid", "steamid", "at", "voted_up", F.posexplode(F.array(slot, slot + 1)).alias("visit", "slot"))
    sizes = visits.groupBy("appid", "slot").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0

    members = visits.select("appid", "slot", F.struct("steamid", "at", "voted_up", (F.col("visit") == 0).alias("own")).alias("node"))
    met = pairs_in_cells(members, ["appid", "slot"], block_count(pairs, meetings_per_cell), "node.steamid") \
        .where((F.col("a.own") | F.col("b.own")) & (F.abs(F.col("a.at") - F.col("b.at")) <= within))
    agree = F.coalesce(F.col("a.voted_up") == F.col("b.voted_up"), F.lit(False))
    return met.groupBy("cell", F.least("a.steamid", "b.steamid").alias("steamid1"), F.greatest("a.steamid", "b.steamid").alias("steamid2")) \
        .agg(F.count(F.lit(1)).alias("apps"), F.count_if(agree).alias("agreeing")).where("apps > 1").drop("cell")
