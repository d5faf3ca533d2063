"""Release calendar: daily releases, per-year normalisation, merged year, calendar grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The leap year every release day is folded onto when years are merged.
MERGE_YEAR = 2000


def released_apps(apps: DataFrame, as_of: dt.date | None = None, years=None) -> DataFrame:
    """Apps whose UTC release day is on or before ``as_of`` (the whole day counts).

    ``as_of`` defaults to today; ``years``, when given, keeps only those years.
    Apps without a release date are absent.
    """
    cutoff = F.lit(as_of) if as_of is not None else F.current_date()
    day = F.to_date("release_date")
    rows = apps.where(F.col("release_date").isNotNull()).select("appid", day.alias("release_day"))
    rows = rows.where(F.col("release_day") <= cutoff)
    if years is not None:
        rows = rows.where(F.year("release_day").isin(list(years)))
    return rows


def daily_releases(apps: DataFrame, as_of: dt.date | None = None, years=None) -> DataFrame:
    """Releases per calendar day, in date order; days without releases are absent."""
    return (released_apps(apps, as_of, years)
            .groupBy(F.col("release_day").alias("day"))
            .agg(F.count(F.lit(1)).alias("releases"))
            .orderBy("day"))


def normalized_releases(daily: DataFrame) -> DataFrame:
    """Each day's releases over the largest daily count of its year.

    The window is partitioned by year, so each task holds at most one year's days.
    """
    w = Window.partitionBy(F.year("day"))
    return daily.select("day", "releases",
                        (F.col("releases") / F.max("releases").over(w)).cast("double").alias("normalized"))


def merged_year_releases(daily: DataFrame) -> DataFrame:
    """All years folded onto the leap year 2000 by month and day, counts summed."""
    folded = F.make_date(F.lit(MERGE_YEAR), F.month("day"), F.dayofmonth("day"))
    return daily.groupBy(folded.alias("day")).agg(F.sum("releases").cast("bigint").alias("releases"))


def release_calendar(values: DataFrame, first_year: int, last_year: int,
                     value_col: str = "normalized") -> DataFrame:
    """Every day of ``first_year``..``last_year`` with its calendar position and value.

    weekday runs from Monday 0 to Sunday 6; week is
    ``(dayofyear - 1 + weekday of 1 January) div 7``; days without a value get NULL.
    """
    spark = values.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))).alias("day"))
    jan1 = F.make_date(F.year("day"), F.lit(1), F.lit(1))
    grid = days.select(
        "day", F.year("day").alias("year"), F.dayofyear("day").alias("dayofyear"),
        F.weekday("day").alias("weekday"),
        F.floor((F.dayofyear("day") - 1 + F.weekday(jan1)) / 7).cast("int").alias("week"))
    return grid.join(values.select("day", F.col(value_col).alias("value")), "day", "left")


def release_year_summary(apps: DataFrame) -> DataFrame:
    """Per UTC release year (NULL for unknown): apps, paid apps, mean paid price, store reviews."""
    paid = F.col("price") > 0
    return apps.groupBy(F.year("release_date").alias("year")).agg(
        F.count(F.lit(1)).alias("apps"),
        F.count(F.when(paid, True)).alias("paid_apps"),
        F.avg(F.when(paid, F.col("price").cast("double"))).alias("avg_paid_price"),
        F.sum("reviews.total_reviews").cast("bigint").alias("store_reviews"))


def tag_release_trends(apps: DataFrame, tags: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per known tag and release year: apps, their store reviews, and their share of all the year's apps."""
    released = released_apps(apps, as_of).join(
        apps.select("appid", F.array_distinct("tagids.tagid").alias("ids"), F.col("reviews.total_reviews").alias("total")), "appid") \
        .select(F.year("release_day").alias("year"), "ids", "total")
    per_year = released.groupBy("year").agg(F.count(F.lit(1)).alias("year_apps"))
    per_tag = released.select("year", "total", F.explode("ids").alias("tagid")).groupBy("tagid", "year").agg(
        F.count(F.lit(1)).alias("apps"), F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("store_reviews"))
    return per_tag.join(tags, "tagid").join(per_year, "year").select(
        "tagid", "tagname", "year", "apps", "store_reviews", (F.col("apps") / F.col("year_apps")).alias("release_share"))


def publisher_release_runs(apps: DataFrame, as_of: dt.date | None = None, gap_days: int = 30) -> DataFrame:
    """Series of a publisher's releases, each at most ``gap_days`` after the one before.

    Runs are session windows over release days; the half day keeps a release just at the gap inside.
    """
    names = apps.select("appid", F.explode(F.array_distinct(F.array_compact("publishers"))).alias("publisher"))
    rows = names.join(released_apps(apps, as_of), "appid")
    run = F.session_window(F.col("release_day").cast("timestamp_ntz"), f"{gap_days * 24 + 12} hours")
    return rows.groupBy("publisher", run).agg(
        F.min("release_day").alias("first_day"), F.max("release_day").alias("last_day"), F.count(F.lit(1)).alias("releases")) \
        .select("publisher", "first_day", "last_day", "releases")
