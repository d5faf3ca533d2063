"""Revenue distributions kept as sketches, which add up without reading the games again.

A KLL sketch of a group of revenues answers any quantile. With 1,000 items it is off by less than
half a percent of the group's ranks, at most a few thousand numbers large, and exact for groups that
fit in it and for the smallest and largest revenue. Sketches of years merge into one of all years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ITEMS = 1000


def tag_year_summaries(apps: DataFrame, paid: DataFrame) -> DataFrame:
    """One sketch for each tag id and release year of the paid games; ``year`` is NULL without a date."""
    tagged = apps.select("appid", F.year("release_date").alias("year"), F.explode(F.array_distinct("tagids.tagid")).alias("tagid"))
    revenue = paid.where("revenue_estimate is not null").select("appid", F.col("revenue_estimate").cast("double").alias("revenue"))
    return tagged.where("tagid is not null").join(revenue, "appid").groupBy("tagid", "year").agg(
        F.count(F.lit(1)).alias("apps"), F.kll_sketch_agg_double("revenue", F.lit(SKETCH_ITEMS)).alias("revenues"))


def all_years(summaries: DataFrame) -> DataFrame:
    """Summaries over all years of a tag, from the stored ones; ``year`` is NULL."""
    return summaries.groupBy("tagid").agg(F.sum("apps").alias("apps"), F.kll_merge_agg_double("revenues", F.lit(SKETCH_ITEMS)).alias("revenues")) \
        .select("tagid", F.lit(None).cast("int").alias("year"), "apps", "revenues")


def revenue_percentiles(summaries: DataFrame, percents=tuple(range(0, 101, 10))) -> DataFrame:
    """Revenue at the given percentiles of each summary."""
    revenues = F.kll_sketch_get_quantile_double("revenues", F.array(*(F.lit(p / 100) for p in percents)))
    named = F.arrays_zip(F.array(*map(F.lit, percents)).alias("percent"), revenues.alias("revenue"))
    return summaries.select("tagid", "year", "apps", F.inline(named).alias("percent", "revenue")).select(
        "tagid", "year", "percent", "apps", "revenue")
