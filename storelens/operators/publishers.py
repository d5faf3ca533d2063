"""Overlap of publishers' audiences, rolled up from the apps that share reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.similarity import PAIRS_PER_CELL, _blocks, pairs_in_cells, reviewer_apps
from storelens.session import save_round


def publisher_pair_overlap(apps: DataFrame, reviews: DataFrame, pairs_per_cell: int = PAIRS_PER_CELL) -> DataFrame:
    """Publisher pairs linked by two different apps with a common reviewer.

    ``app_pairs`` counts the linking app pairs, ``pair_reviewers`` sums their common reviewers, and
    ``shared_reviewers`` counts each reviewer once. Every reviewer's apps are listed by publisher, and the
    publishers are paired as the apps are for the pair table: all app pairs that link the same two publishers
    are made and counted in one task, and never shuffled.
    """
    names = apps.select("appid", F.explode(F.array_distinct(F.array_compact("publishers"))).alias("name"))
    # Numbers travel instead of names. They are written once, so that every reader sees the same ones.
    numbers = save_round(names.select("name").distinct().select("name", F.monotonically_increasing_id().alias("publisher")))
    published = names.join(F.broadcast(numbers), "name").select("appid", "publisher")
    memberships = save_round(reviewer_apps(reviews).join(published, "appid"))
    known = memberships.groupBy("steamid", "publisher").agg(F.collect_list("appid").alias("apps"))
    blocks = _blocks(memberships, pairs_per_cell)
    both = pairs_in_cells(known.select("steamid", F.struct("publisher", "apps").alias("node")), ["steamid"], blocks, "node.publisher")

    # The publisher with the smaller number comes first, so that both orders count as one pair.
    swap = F.col("a.publisher") > F.col("b.publisher")
    ordered = both.select("cell", F.when(swap, F.col("b")).otherwise(F.col("a")).alias("p"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("q"))
    linked = ordered.select("cell", "p", "q", F.posexplode("p.apps").alias("i", "x")).select("*", F.posexplode("q.apps").alias("j", "y")).where("x <> y")
    # One row of each reviewer stands for the reviewer: the first two apps, or the next ones if those are the same app.
    once = "i = 0 and j = 0 or p.apps[0] = q.apps[0] and (i = 0 and j = 1 or size(q.apps) = 1 and i = 1)"
    # Two apps that both publishers share come in both orders, with the same reviewers each time.
    pairs = linked.groupBy("cell", F.col("p.publisher").alias("p"), F.col("q.publisher").alias("q"), F.least("x", "y"), F.greatest("x", "y")) \
        .agg(F.greatest(F.count_if(F.expr("x < y")), F.count_if(F.expr("x > y"))).alias("common"), F.count_if(F.expr(once)).alias("reviewers"))
    overlap = pairs.groupBy("cell", "p", "q").agg(
        F.count(F.lit(1)).alias("app_pairs"), F.sum("common").alias("pair_reviewers"), F.sum("reviewers").alias("shared_reviewers"))
    name = lambda i, number: F.broadcast(numbers.select(F.col("name").alias(f"name{i}"), F.col("publisher").alias(number)))
    return overlap.join(name(1, "p"), "p").join(name(2, "q"), "q").select(
        F.least("name1", "name2").alias("publisher1"), F.greatest("name1", "name2").alias("publisher2"),
        "app_pairs", "pair_reviewers", "shared_reviewers")
