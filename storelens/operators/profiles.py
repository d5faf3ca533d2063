"""One wide row per game from all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators import catalog, review_stats, similarity
from storelens.session import save_round


def top_tags(apps: DataFrame, tags: DataFrame) -> DataFrame:
    """Name of each game's heaviest known tag; equal weights go to the smaller id, unknown weights come last."""
    weighted = apps.select("appid", F.explode("tagids").alias("tag")).select("appid", "tag.tagid", "tag.weight")
    best = F.max(F.struct("weight", -F.col("tagid"), "tagname"))
    return weighted.join(tags, "tagid").groupBy("appid").agg(best.alias("best")).select("appid", F.col("best.tagname").alias("top_tag"))


def main_languages(mix: DataFrame) -> DataFrame:
    """The language with the most reviews per game, unknown ones left aside; ties go to the first name."""
    return mix.where("language is not null").groupBy("appid") \
        .agg(F.min(F.struct(-F.col("reviews"), "language")).alias("most")).select("appid", F.col("most.language").alias("main_language"))


def game_profiles(apps: DataFrame, tags: DataFrame, reviews: DataFrame, languages: DataFrame) -> DataFrame:
    """Price, revenue, main tag, reviews, main language and most similar game of every game with a store record."""
    # The reviews are loaded once, without their texts, for all figures below.
    reviews = save_round(reviews.select("recommendationid", "appid", F.struct("author.steamid").alias("author"), "voted_up"))
    counts = reviews.groupBy("appid").agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("author.steamid").alias("reviewers"),
        (F.count_if("voted_up") / F.count(F.lit(1))).alias("positive_share"))
    nearest = similarity.nearest_apps(reviews, 1)
    profiles = catalog.with_revenue(apps).select("appid", "name", "price", "revenue_estimate")
    for part in (top_tags(apps, tags), counts, main_languages(review_stats.review_language_mix(reviews, languages)),
                 nearest.select("appid", "similar_appid", "jaccard")):
        profiles = profiles.join(part, "appid", "left")
    none = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return profiles.select("appid", "name", "price", "revenue_estimate", "top_tag", none("reviews"), none("reviewers"),
                           "positive_share", "main_language", "similar_appid", "jaccard")
