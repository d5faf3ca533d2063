"""Games to recommend to reviewers, from the games similar to those they liked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.similarity import nearest_apps


def recommend_apps(reviews: DataFrame, neighbours: int = 10, most: int = 10) -> DataFrame:
    """Up to ``most`` games per reviewer: (steamid, rank, appid, score).

    A game's score is the sum of its Jaccard similarities to the reviewer's voted-up games that have
    it among their ``neighbours`` most similar ones, rounded to nine decimals. Games the reviewer
    has reviewed are left out; ties go to the smaller id. Anonymous reviews (steamid 0) count for
    the similarities and get no recommendations.
    """
    similar = nearest_apps(reviews, neighbours)
    known = (reviews.select(F.col("author.steamid").alias("steamid"), "appid", "voted_up").where(F.col("steamid") != 0)
             .groupBy("steamid", "appid").agg(F.bool_or("voted_up").alias("liked")))
    scored = (known.where("liked").join(similar.select("appid", "similar_appid", "jaccard"), "appid")
              .groupBy("steamid", F.col("similar_appid").alias("appid"))
              .agg(F.round(F.sum("jaccard"), 9).alias("score"))
              .join(known.select("steamid", "appid"), ["steamid", "appid"], "left_anti"))
    best = Window.partitionBy("steamid").orderBy(F.desc("score"), "appid")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("steamid", "rank", "appid", "score"))
