"""Per-app and per-reviewer statistics over the loaded reviews.

All of these are grouped aggregates with partial aggregation before the
shuffle, so a hot app (one app holds a large share of all reviews) or the
anonymous reviewer 0 never has its rows gathered in one task. The exact
median is computed from a (app, playtime) frequency table rather than by
collecting an app's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Reviews longer than this many code points count as long.
LONG_REVIEW_CHARS = 8000
# Value of votes_funny known to be bogus (2^32 - 1).
BOGUS_FUNNY_VOTES = 4294967295
# Blank text: NULL, empty or only Unicode white space.
_BLANK = r"(?U)^\s*$"


def exact_median(df: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``key`` over non-NULL values.

    Mean of the two middle values when their number is even. Values are first
    counted per (key, value), so each key's window holds distinct values only.
    """
    freq = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(key)
    ranked = freq.select(
        key, value,
        (F.sum("_n").over(running) - F.col("_n")).alias("_first"),
        F.sum("_n").over(running).alias("_end"),
        F.sum("_n").over(whole).alias("_total"))
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)

    def covers(r):
        return (F.col("_first") <= r) & (r < F.col("_end"))

    picked = ranked.groupBy(key).agg(
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("_hi"))
    return picked.select(key, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias(out))


def app_review_summary(reviews: DataFrame) -> DataFrame:
    """Per app: reviews, distinct reviewers, positive votes and share, median playtime, dates."""
    base = reviews.select("appid", F.col("author.steamid").alias("steamid"),
                          F.col("author.playtime_at_review").alias("playtime"),
                          "voted_up", "timestamp_created")
    totals = base.groupBy("appid").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("steamid").alias("reviewers"),
        F.count(F.when(F.col("voted_up"), True)).alias("positive"),
        F.min("timestamp_created").alias("first_review"),
        F.max("timestamp_created").alias("last_review"))
    median = exact_median(base, "appid", "playtime", "median_playtime")
    return totals.join(median, "appid", "left").select(
        "appid", "reviews", "reviewers", "positive",
        (F.col("positive") / F.col("reviews")).cast("double").alias("positive_share"),
        "median_playtime", "first_review", "last_review")


def review_monthly_volume(reviews: DataFrame) -> DataFrame:
    """Reviews, positive and edited reviews per app and UTC creation month."""
    month = F.trunc(F.to_date("timestamp_created"), "month")
    edited = F.col("timestamp_updated") > F.col("timestamp_created")
    return reviews.groupBy("appid", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("voted_up"), True)).alias("positive"),
        F.count(F.when(edited, True)).alias("edited"))


def store_vs_loaded_positivity(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """The store's percent positive next to the positive share of the loaded reviews."""
    loaded = reviews.groupBy("appid").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("voted_up"), True)).alias("_up"))
    store = apps.select("appid", F.col("reviews.percent_positive").alias("store_percent"))
    joined = store.join(loaded, "appid")
    loaded_percent = (F.lit(100.0) * F.col("_up") / F.col("_rows")).cast("double")
    return joined.select("appid", "store_percent", loaded_percent.alias("loaded_percent"),
                         (loaded_percent - F.col("store_percent")).alias("gap"))


def helpful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Per app the ``k`` reviews with the highest vote score; ties to the smaller id.

    Reviews without a score are not ranked. The ``row_number() <= k`` filter is
    planned as a group limit before the shuffle.
    """
    w = Window.partitionBy("appid").orderBy(F.col("weighted_vote_score").desc(), F.col("recommendationid"))
    return (reviews.where(F.col("weighted_vote_score").isNotNull())
            .select("appid", "recommendationid", "weighted_vote_score")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("appid", F.col("rank").cast("int"), "recommendationid", "weighted_vote_score"))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer (0 gathers anonymous reviews): reviews, apps, positive votes, first and last."""
    return reviews.groupBy(F.col("author.steamid").alias("steamid")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("appid").alias("apps"),
        F.count(F.when(F.col("voted_up"), True)).alias("positive"),
        F.min("timestamp_created").alias("first_review"),
        F.max("timestamp_created").alias("last_review"))


def review_quality_flags(reviews: DataFrame) -> DataFrame:
    """Per app counts of anonymous, free, early-access, deck, blank and bogus-vote reviews.

    ``reviews`` must carry the ``anonymous`` flag of the load.
    """
    def count_if(cond):
        return F.count(F.when(cond, True))

    blank = F.col("review").isNull() | F.col("review").rlike(_BLANK)
    return reviews.groupBy("appid").agg(
        F.count(F.lit(1)).alias("reviews"),
        count_if(F.col("anonymous")).alias("anonymous"),
        count_if(F.col("received_for_free")).alias("free"),
        count_if(F.col("written_during_early_access")).alias("early_access"),
        count_if(F.col("primarily_steam_deck")).alias("deck"),
        count_if(F.col("primarily_steam_deck").isNull()).alias("deck_unknown"),
        count_if(blank).alias("blank"),
        count_if(F.col("votes_funny") == BOGUS_FUNNY_VOTES).alias("bogus_funny"))


def review_text_stats(reviews: DataFrame) -> DataFrame:
    """Per app: texts, mean and largest length in code points, and long reviews."""
    length = F.length("review")
    return reviews.groupBy("appid").agg(
        F.count("review").alias("texts"),
        F.avg(length).cast("double").alias("avg_chars"),
        F.max(length).cast("int").alias("max_chars"),
        F.count(F.when(length > LONG_REVIEW_CHARS, True)).alias("long_reviews"))


def review_language_mix(reviews: DataFrame, languages: DataFrame) -> DataFrame:
    """Loaded reviews per app and language, and their share of the app's; unknown languages count as NULL."""
    named = reviews.select("appid", "recommendationid").join(
        languages.select("recommendationid", "language"), "recommendationid", "left")
    counts = named.groupBy("appid", "language").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.groupBy("appid").agg(F.sum("reviews").alias("total"))
    return counts.join(totals, "appid").select("appid", "language", "reviews", (F.col("reviews") / F.col("total")).alias("share"))
