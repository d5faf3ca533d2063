"""App-to-app similarity from shared reviewers.

The heavy step is pairing each reviewer's apps: a reviewer of k apps has k(k-1)/2 pairs, and one
reviewer (the anonymous id 0, or a very active account) can hold a large share of all memberships.
There are far more pairs than memberships, so pairs are never shuffled. The plan

1. reduces reviews to distinct (reviewer, app) memberships, aggregating partially before the shuffle;
2. deals the apps into blocks and lists each reviewer's apps by block;
3. sends every two of a reviewer's lists to the cell of their two blocks. A list of many apps
   travels once for each other block, not once for each pair;
4. makes and counts the pairs in their cell. All pairs of the same two apps meet in one cell.

The number of blocks follows from the number of pairs, so that a cell's pairs fit in a task's memory. It is
kept low, since every block more sends the lists to one more cell.
Each app's review count travels with its id and needs no join with the pairs.

No reviewer is capped: every pair with a common reviewer is produced.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Apps one task pairs for a single reviewer before that reviewer is split.
APPS_PER_SLICE = 2000

# Pairs that are counted in one task, on average, while there are few blocks. They leave enough tasks to work in parallel.
PAIRS_PER_CELL = 2_000_000
# With more blocks than these, cells grow first, up to so many times the pairs. Their counts still fit in a task's memory.
FEW_BLOCKS = 8
CELL_GROWTH = 8
# Nearly every pair of apps is another one, and ranking sorts them too, so their cells grow less. Larger ones spill to disk.
PAIR_CELL_GROWTH = 2

# Cut-offs of the games map export: app ids below 500,000, Jaccard above 0.1.
MAP_MAX_APPID = 500000
MAP_JACCARD_THRESHOLD = 0.1
# Alternative export weighted by the overlap coefficient, kept above 0.2.
MAP_OVERLAP_THRESHOLD = 0.2

SIMILARITY_METRICS = ("jaccard", "dice", "overlap", "cosine")


def reviewer_apps(reviews: DataFrame) -> DataFrame:
    """Distinct (steamid, appid) memberships; steamid 0 groups all anonymous reviews."""
    return reviews.select(F.col("author.steamid").alias("steamid"), "appid").distinct()


def review_counts(reviews: DataFrame) -> DataFrame:
    """Review rows per app (two reviews by one author count twice)."""
    return reviews.groupBy("appid").agg(F.count(F.lit(1)).alias("reviews"))


def reviewer_pair_load(memberships: DataFrame) -> DataFrame:
    """Apps k and pairs k(k-1)/2 of every reviewer with at least two apps."""
    per = memberships.groupBy("steamid").agg(F.count(F.lit(1)).alias("apps"))
    return (per.where(F.col("apps") >= 2)
            .select("steamid", "apps", (F.col("apps") * (F.col("apps") - 1) / 2).cast("bigint").alias("pairs")))


def sliced_pairs(left: DataFrame, right: DataFrame, apps_per_slice: int = APPS_PER_SLICE) -> DataFrame:
    """Join (steamid, appid1) with (steamid, appid2, ...) per reviewer, split for hot reviewers.

    A reviewer with k > ``apps_per_slice`` left rows gets ceil(k / apps_per_slice)
    slices: each left row goes to one slice (by a hash of its app) and the
    reviewer's right rows are copied into every slice, so every combination is
    made exactly once and one reviewer's combinations spread over many tasks.
    """
    per = left.groupBy("steamid").agg(F.count(F.lit(1)).alias("k"))
    # Only reviewers above the slice size are listed; there are at most
    # rows / apps_per_slice of them, and adaptive execution broadcasts the list
    # when its measured size is small.
    hot = (per.where(F.col("k") > apps_per_slice)
           .select("steamid", F.ceil(F.col("k") / F.lit(apps_per_slice)).cast("int").alias("_fan")))
    sliced_left = left.join(hot, "steamid", "left").select(
        *left.columns,
        F.pmod(F.xxhash64("appid1"), F.coalesce("_fan", F.lit(1))).cast("int").alias("_slice"))
    extra = [c for c in right.columns if c != "steamid"]
    sliced_right = right.join(hot, "steamid", "left").select(
        "steamid", *extra, F.explode(F.sequence(F.lit(0), F.coalesce("_fan", F.lit(1)) - 1)).alias("_slice"))
    return sliced_left.join(sliced_right, ["steamid", "_slice"]).drop("_slice")


def co_review_pairs(memberships: DataFrame, apps_per_slice: int = APPS_PER_SLICE) -> DataFrame:
    """One row per reviewer and unordered pair of its apps, ``appid1 < appid2``."""
    left = memberships.select("steamid", F.col("appid").alias("appid1"))
    right = memberships.select("steamid", F.col("appid").alias("appid2"))
    return (sliced_pairs(left, right, apps_per_slice)
            .where(F.col("appid1") < F.col("appid2"))
            .select("steamid", "appid1", "appid2"))


def block_count(pairs: float, pairs_per_cell: int, growth: int = CELL_GROWTH) -> int:
    """Number of blocks at which a cell gets about ``pairs_per_cell`` of so many pairs, or up to ``growth`` times as many."""
    small, large = (math.ceil(math.sqrt(2 * pairs / most)) for most in (pairs_per_cell, growth * pairs_per_cell))
    return max(1, min(small, FEW_BLOCKS), large)


def _blocks(memberships: DataFrame, pairs_per_cell: int, growth: int = CELL_GROWTH) -> int:
    pairs = reviewer_pair_load(memberships).agg(F.sum(F.col("pairs").cast("double"))).first()[0] or 0
    return block_count(pairs, pairs_per_cell, growth)


def pairs_in_cells(members: DataFrame, group: list[str], blocks: int, key: str = "node") -> DataFrame:
    """Every two nodes of each group once, as ``a`` and ``b``, with the ``cell`` in which all pairs of these two meet.

    ``members`` holds the ``group`` columns and ``node``, each node once in a group. ``key`` tells nodes apart.
    """
    # The partitioning by group serves both the lists and their join.
    lists = members.repartition(*group).groupBy(*group, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block")) \
        .agg(F.collect_list("node").alias("nodes"))
    one, other = (lists.select(*group, F.col("block").alias(f"block{i}"), F.col("nodes").alias(f"nodes{i}")) for i in (1, 2))
    # Cells are numbered row by row below the diagonal of the block grid.
    cell = (F.col("block2") * (F.col("block2") + 1) / 2).cast("int") + F.col("block1")
    dealt = one.join(other, group).where("block1 < block2 or (block1 = block2 and size(nodes1) > 1)") \
        .select(cell.alias("cell"), (F.col("block1") == F.col("block2")).alias("same"), "nodes1", "nodes2") \
        .repartitionById(blocks * (blocks + 1) // 2, F.col("cell"))
    a, b = (key.replace("node", side, 1) for side in "ab")
    return dealt.select("cell", "same", "nodes2", F.explode("nodes1").alias("a")).select("cell", "same", "a", F.explode("nodes2").alias("b")) \
        .where(f"{a} < {b} or ({a} > {b} and not same)").drop("same")


def count_in_cells(members: DataFrame, blocks: int) -> DataFrame:
    """Common reviewers (``shared_reviewers``) of every two nodes, ``node1 < node2``, from (steamid, node) rows."""
    return pairs_in_cells(members, ["steamid"], blocks).groupBy("cell", F.least("a", "b").alias("node1"), F.greatest("a", "b").alias("node2")) \
        .agg(F.count(F.lit(1)).alias("shared_reviewers")).drop("cell")


def shared_reviewer_counts(memberships: DataFrame, pairs_per_cell: int = PAIRS_PER_CELL) -> DataFrame:
    """Distinct common reviewers per app pair with at least one."""
    members = memberships.select("steamid", F.col("appid").alias("node"))
    return count_in_cells(members, _blocks(memberships, pairs_per_cell, PAIR_CELL_GROWTH)) \
        .select(F.col("node1").alias("appid1"), F.col("node2").alias("appid2"), "shared_reviewers")


def weighted_memberships(reviews: DataFrame) -> DataFrame:
    """(steamid, appid, rows): each reviewer-app membership with its review rows."""
    return (reviews.select(F.col("author.steamid").alias("steamid"), "appid")
            .groupBy("steamid", "appid").agg(F.count(F.lit(1)).alias("rows")))


def shared_reviewers(reviews: DataFrame, pairs_per_cell: int = PAIRS_PER_CELL, growth: int = PAIR_CELL_GROWTH) -> DataFrame:
    """The ``app_shared_reviewers`` table from loaded reviews.

    shared_reviewers counts distinct reviewers of both apps; reviews1 and
    reviews2 count review rows, so repeat reviews lower the scores. Pairs with
    no common reviewer are absent.
    """
    return pair_table(weighted_memberships(reviews), pairs_per_cell, growth)


def pair_table(weighted: DataFrame, pairs_per_cell: int = PAIRS_PER_CELL, growth: int = PAIR_CELL_GROWTH) -> DataFrame:
    """``shared_reviewers`` from (steamid, appid, rows) memberships."""
    counts = weighted.groupBy("appid").agg(F.sum("rows").alias("reviews"))
    # An app's id and its review count in one number, ordered by id.
    node = F.shiftleft(F.col("appid").cast("bigint"), 32) + F.col("reviews")
    members = weighted.select("steamid", "appid").join(counts, "appid").select("steamid", node.alias("node"))
    appid = lambda i: F.shiftright(f"node{i}", 32).cast("int").alias(f"appid{i}")
    count = lambda i: F.col(f"node{i}").bitwiseAND(F.lit(2**32 - 1)).alias(f"reviews{i}")
    return count_in_cells(members, _blocks(weighted, pairs_per_cell, growth)) \
        .select(appid(1), appid(2), count(1), count(2), "shared_reviewers")


def pair_similarity(pairs: DataFrame) -> DataFrame:
    """Jaccard, Dice, overlap and cosine of each pair, NULL where a denominator is 0."""
    s = F.col("shared_reviewers").cast("double")
    a = F.col("reviews1").cast("double")
    b = F.col("reviews2").cast("double")
    return pairs.select(
        "appid1", "appid2", "reviews1", "reviews2", "shared_reviewers",
        F.try_divide(s, a + b - s).alias("jaccard"),
        F.try_divide(2.0 * s, a + b).alias("dice"),
        F.try_divide(s, F.least(a, b)).alias("overlap"),
        F.try_divide(s, F.sqrt(a * b)).alias("cosine"),
    )


def graph_nodes(apps: DataFrame, max_appid: int = MAP_MAX_APPID) -> DataFrame:
    """Games-map nodes: apps below the id cut, sized log base 1.1 of (1 + reviews)."""
    return (apps.where(F.col("appid") < max_appid)
            .select(F.col("appid").alias("id"), F.col("name").alias("label"),
                    F.log(1.1, (F.col("reviews.total_reviews").cast("double") + 1.0)).alias("size"))
            .orderBy("id"))


def graph_edges(similarity: DataFrame, metric: str = "jaccard",
                threshold: float = MAP_JACCARD_THRESHOLD,
                max_appid: int = MAP_MAX_APPID) -> DataFrame:
    """Games-map edges: pairs below the id cut whose metric is strictly above ``threshold``."""
    if metric not in SIMILARITY_METRICS:
        raise ValueError(f"unknown similarity metric {metric!r}")
    return (similarity
            .where((F.col(metric) > threshold) & (F.col("appid1") < max_appid)
                   & (F.col("appid2") < max_appid))
            .select(F.col("appid1").alias("source"), F.col("appid2").alias("target"),
                    F.col(metric).alias("weight"))
            .orderBy("source", "target"))


def both_directions(similarity: DataFrame) -> DataFrame:
    """Each pair as two directed rows (appid, other, jaccard, shared_reviewers)."""
    way = lambda one, other: F.struct(F.col(one).alias("appid"), F.col(other).alias("other"), "jaccard", "shared_reviewers")
    # Not a union, which would build the pairs once for each direction.
    return similarity.select(F.inline(F.array(way("appid1", "appid2"), way("appid2", "appid1"))))


def top_similar_apps(similarity: DataFrame, k: int = 10) -> DataFrame:
    """Per app, the ``k`` most similar other apps by Jaccard; ties to the smaller id.

    A ``row_number() <= k`` window becomes a per-app group limit, applied before
    the shuffle as well as after it, so a popular app's many pairs never travel whole.
    """
    w = Window.partitionBy("appid").orderBy(F.col("jaccard").desc_nulls_last(), F.col("other"))
    return (both_directions(similarity)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("appid", F.col("rank").cast("int"), F.col("other").alias("similar_appid"),
                    "jaccard", "shared_reviewers"))


def nearest_apps(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``top_similar_apps`` of loaded reviews."""
    return top_similar_apps(pair_similarity(shared_reviewers(reviews)), k)


def node_degrees(edges: DataFrame) -> DataFrame:
    """Degree and weighted degree of every endpoint of an undirected edge list."""
    ends = (edges.select(F.col("source").alias("appid"), "weight")
            .unionByName(edges.select(F.col("target").alias("appid"), "weight")))
    return ends.groupBy("appid").agg(F.count(F.lit(1)).alias("degree"),
                                     F.sum("weight").alias("weighted_degree"))
