"""Words that set a game's reviews apart from those of other games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEAST_REVIEWS = 3


def distinctive_words(reviews: DataFrame, k: int = 10, least_reviews: int = LEAST_REVIEWS) -> DataFrame:
    """Up to ``k`` words per game that many of its reviews use and few other games' reviews do.

    A word is a run of letters and marks, in lower case, and counts once per review. Its score is the share of the
    game's reviews that use it, times the logarithm of all reviewed games over the games where it occurs.
    Words in fewer than ``least_reviews`` reviews of the game or in every game give no row.
    """
    sizes = reviews.groupBy("appid").agg(F.count(F.lit(1)).alias("n"))
    games = sizes.count()
    words = F.array_distinct(F.regexp_extract_all(F.lower("review"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    # Counted within each task first, so a popular game's common words travel once per task.
    used = reviews.select("appid", F.explode(words).alias("word")).groupBy("word", "appid").agg(F.count(F.lit(1)).alias("reviews"))
    spread = used.groupBy("word").agg(F.count(F.lit(1)).alias("in_games")).where(F.col("in_games") < games)
    score = F.round(F.col("reviews") / F.col("n") * F.ln(F.lit(games) / F.col("in_games")), 9)
    scored = used.where(F.col("reviews") >= least_reviews).join(spread, "word").join(sizes, "appid") \
        .select("appid", "word", "reviews", score.alias("score")).where("score > 0")
    best = Window.partitionBy("appid").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("appid", "rank", "word", "reviews", "score")
