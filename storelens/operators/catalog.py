"""Catalogue views: revenue estimate, tag names, tag filter and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import rescale, revenue_estimate, tag_ids, tags_filter


def with_revenue(apps: DataFrame) -> DataFrame:
    """Flat app columns plus the exact revenue estimate (DECIMAL(27,3))."""
    return apps.select(
        "appid", "name",
        F.col("reviews.total_reviews").alias("total_reviews"),
        F.col("reviews.percent_positive").alias("percent_positive"),
        "release_date", "price", "tagids", "publishers",
        revenue_estimate("price", F.col("reviews.total_reviews")).alias("revenue_estimate"),
    )


def resolve_tag_names(apps: DataFrame, tags: DataFrame) -> DataFrame:
    """Per app, its (tagname, weight) list in tag order; unknown ids drop out.

    An app without any known tag gets NULL, not an empty list. The tag catalogue
    is small, so adaptive execution broadcasts it after checking its size.
    """
    exploded = apps.select("appid", F.posexplode("tagids").alias("pos", "tag")) \
        .select("appid", "pos", F.col("tag.tagid").alias("tagid"), F.col("tag.weight").alias("weight"))
    named = exploded.join(tags.select("tagid", "tagname"), "tagid")
    grouped = named.groupBy("appid").agg(
        F.sort_array(F.collect_list(F.struct("pos", "tagname", "weight"))).alias("_tags"))
    tagnames = grouped.select(
        "appid",
        F.transform("_tags", lambda t: F.struct(t["tagname"].alias("tagname"), t["weight"].alias("weight")))
        .alias("tagnames"))
    return apps.join(tagnames, "appid", "left")


def catalog_view(apps: DataFrame, tags: DataFrame) -> DataFrame:
    """All apps with revenue estimate and resolved tag names."""
    view = resolve_tag_names(with_revenue(apps), tags)
    return view.select("appid", "name", "total_reviews", "price", "revenue_estimate", "tagnames")


def tag_filtered(apps: DataFrame, whitelist, blacklist) -> DataFrame:
    """Whether each app passes the tag whitelist/blacklist test."""
    return apps.select("appid", tags_filter("tagids", whitelist, blacklist).alias("passes"))


def paid_app_revenue(apps: DataFrame, whitelist=None, blacklist=None) -> DataFrame:
    """Paid apps (price not NULL and above 0) passing the tag test, with revenue.

    Paid apps without reviews stay, with revenue 0.
    """
    rows = with_revenue(apps).where(F.col("price").isNotNull() & (F.col("price") > 0))
    if whitelist or blacklist:
        rows = rows.where(tags_filter("tagids", whitelist, blacklist))
    return rows.select("appid", "price", "total_reviews", "revenue_estimate")


def app_review_stats(apps: DataFrame) -> DataFrame:
    """Flat projection of the store's review summary and release date."""
    return apps.select("appid", "name",
                       F.col("reviews.total_reviews").alias("total_reviews"),
                       F.col("reviews.percent_positive").alias("percent_positive"),
                       "release_date")


def total_store_reviews(apps: DataFrame, app_list: DataFrame) -> DataFrame:
    """One row: summed store reviews over all apps and over the listed apps.

    The listed ids are made distinct first, so an app listed twice counts once.
    """
    listed = app_list.select(F.col("appid").cast("int").alias("appid")).distinct() \
        .withColumn("listed", F.lit(True))
    flagged = apps.select("appid", F.col("reviews.total_reviews").alias("total_reviews")) \
        .join(listed, "appid", "left")
    return flagged.agg(
        F.sum("total_reviews").cast("bigint").alias("all_apps"),
        F.sum(F.when(F.col("listed"), F.col("total_reviews"))).cast("bigint").alias("listed_apps"))


def total_reviews(apps: DataFrame, appids: list[int] | DataFrame | None = None) -> DataFrame:
    """Summed store reviews over all apps, or over the given ids (a list or a one-column table).

    NULL when no app matches. A table of ids is joined as a semi join, so its size does not matter.
    """
    rows = apps.select("appid", F.col("reviews.total_reviews").alias("total_reviews"))
    if isinstance(appids, DataFrame):
        rows = rows.join(appids.select(F.col(appids.columns[0]).cast("int").alias("appid")), "appid", "left_semi")
    elif appids is not None:
        rows = rows.where(F.col("appid").isin(list(appids)))
    return rows.agg(F.sum("total_reviews").cast("bigint").alias("total_reviews"))


def rescaled_percent_positive(apps: DataFrame) -> DataFrame:
    """Percent positive mapped from 0..100 onto -1..1, without clamping."""
    return apps.select("appid", rescale(F.col("reviews.percent_positive"), (0, 100), (-1, 1)).alias("score"))


def publisher_revenue(apps: DataFrame) -> DataFrame:
    """Apps, paid apps, store reviews and revenue per publisher name (compared exactly).

    A name repeated in one app's list counts once for that app; a shared app
    counts fully for each publisher. Aggregation is partial before the shuffle,
    so a publisher with a large share of apps is no hot spot.
    """
    rows = with_revenue(apps).select(
        F.explode(F.array_distinct("publishers")).alias("publisher"),
        "price", "total_reviews", "revenue_estimate")
    return rows.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count(F.when(F.col("price") > 0, True)).alias("paid_apps"),
        F.sum("total_reviews").cast("bigint").alias("store_reviews"),
        F.coalesce(F.sum("revenue_estimate"), F.lit(0)).cast("decimal(38,3)").alias("revenue_estimate"))


def tag_revenue_summary(apps: DataFrame, tags: DataFrame) -> DataFrame:
    """Per known tag carried by an app: apps, paid apps, revenue and mean percent positive."""
    rows = with_revenue(apps).select(
        F.explode(F.array_distinct(tag_ids("tagids"))).alias("tagid"),
        "price", "percent_positive", "revenue_estimate")
    known = rows.join(tags.select("tagid", "tagname"), "tagid")
    return known.groupBy("tagid", "tagname").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count(F.when(F.col("price") > 0, True)).alias("paid_apps"),
        F.coalesce(F.sum("revenue_estimate"), F.lit(0)).cast("decimal(38,3)").alias("revenue_estimate"),
        F.avg(F.col("percent_positive").cast("double")).alias("avg_percent_positive"))


def tag_cooccurrence(apps: DataFrame) -> DataFrame:
    """Apps carrying both ids of every unordered tag-id pair (known or not).

    Pairs are made inside each app's own short tag list with array functions,
    so only the pair counts are shuffled, after a partial aggregate.
    """
    ids = apps.select(F.sort_array(F.array_distinct(tag_ids("tagids"))).alias("ids"))
    later = lambda x, i: F.transform(  # the ids after position i, paired with x
        F.slice("ids", i + 2, F.greatest(F.size("ids") - i - 1, F.lit(0))),
        lambda y: F.struct(x.alias("tagid1"), y.alias("tagid2")))
    pairs = ids.select(F.explode(F.flatten(F.transform("ids", later))).alias("p"))
    return pairs.groupBy(F.col("p.tagid1").alias("tagid1"), F.col("p.tagid2").alias("tagid2")) \
        .agg(F.count(F.lit(1)).alias("apps"))
