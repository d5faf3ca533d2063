"""Iterative graph algorithms on the games map: connected components and PageRank.

Both iterate joins and aggregates over DataFrames. The inputs are checkpointed
once, and each round's state is written to the shared checkpoint folder: a
round's plan starts from plain rows however many rounds went before, and a lost
executor costs one round at most. Convergence checks return single numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import cut_lineage, save_round


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each (source, target, weight) edge as (src, dst, weight)."""
    fwd = edges.select(F.col("source").alias("src"), F.col("target").alias("dst"), "weight")
    back = edges.select(F.col("target").alias("src"), F.col("source").alias("dst"), "weight")
    return fwd.unionByName(back)


def graph_vertices(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Node ids plus every edge endpoint, once each."""
    ends = edges.select(F.col("source").alias("appid")).unionByName(edges.select(F.col("target").alias("appid")))
    return nodes.select("appid").unionByName(ends).distinct()


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Most rows in one file of a round, and the fewest files.
ROWS_PER_FILE = 500_000
LEAST_FILES = 8


def _files(df: DataFrame) -> int:
    """Files for a table of this many rows that every round reads; many tiny ones would cost more than the round."""
    return min(_partitions(df), LEAST_FILES + df.count() // ROWS_PER_FILE)


class NotConvergedError(RuntimeError):
    """An iteration reached its round limit before its result was final."""


def connected_components(vertices: DataFrame, edges: DataFrame, id_column: str = "appid",
                         max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest id in its connected component.

    Vertices point to smaller ones of their component. In a round each learns the
    smallest grandparent among its neighbours, points to it, and also makes its
    old parent do so; then pointers are shortened. Whole trees join at once, so
    the rounds grow with the logarithm of the longest chain. It stops when no
    pointer changes, and raises ``NotConvergedError`` after ``max_rounds``.
    """
    links = save_round(edges.select(F.col("source").alias("src"), F.col("target").alias("dst"))
                        .unionByName(edges.select(F.col("target").alias("src"), F.col("source").alias("dst")))
                        .coalesce(_files(edges)))
    own = F.col(id_column)
    state = save_round(vertices.select(own.alias("id"), own.alias("parent"), own.alias("above")))
    files = _files(state)
    for _ in range(max_rounds):
        learned = links.join(state.select(F.col("id").alias("src"), "above"), "src").groupBy(F.col("dst").alias("id")) \
            .agg(F.min("above").alias("offer"))
        # NULL stands for no offer, which least() ignores.
        known = state.join(learned, "id", "left")
        moved = known.select(F.explode(F.array(
            F.struct("id", F.least("above", "offer").alias("parent"), F.col("parent").alias("old"), F.col("above").alias("old_above")),
            F.struct(F.col("parent").alias("id"), F.col("offer").alias("parent"), F.lit(None).alias("old"), F.lit(None).alias("old_above"))
        )).alias("p")).select("p.*").groupBy("id").agg(
            F.min("parent").alias("parent"), F.max("old").alias("old"), F.max("old_above").alias("old_above"))
        above = moved.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
        state = save_round(moved.join(above, "parent").select(
            "id", "parent", "above", ((F.col("parent") != F.col("old")) | (F.col("above") != F.col("old_above"))).alias("changed"))
                           .coalesce(files))
        if state.where("changed").isEmpty():
            return state.select(F.col("id").alias(id_column), F.col("parent").alias("component"))
    raise NotConvergedError(f"components still change after {max_rounds} rounds")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-7, max_rounds: int = 1000) -> DataFrame:
    """Weighted PageRank on an undirected edge list; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over neighbours u of rank(u) w(u,v) / W(u)
    + sum over vertices without edges of rank(u) / N).

    Vertices without edges all share one rank, and since they are exactly the
    vertices whose rank is spread evenly, that rank has the closed form
    (1 - d) / (N - d k) for k such vertices; it is also the constant term of
    every other vertex. Only vertices with edges are iterated, until the largest
    relative change in a round is below ``tolerance``; ``NotConvergedError`` is
    raised if that takes more than ``max_rounds``.

    The walk matrix of an undirected graph has real eigenvalues in [-1, 1], so
    the damped iteration's spectrum lies in [-d, d] and Chebyshev
    semi-iteration applies: it shrinks the error by about
    (1 - sqrt(1 - d^2)) / d per round (0.56 for d = 0.85) instead of d.
    """
    spark = vertices.sparkSession
    parts = _partitions(vertices)
    links = undirected(edges)
    out_weight = links.groupBy("src").agg(F.sum("weight").alias("_w"))
    shares = cut_lineage(links.join(out_weight, "src")
                         .select("src", "dst", (F.col("weight") / F.col("_w")).alias("share"))
                         .repartition(parts, "src"))
    vertex_ids = cut_lineage(vertices.select("appid"))
    n = vertex_ids.count()
    if n == 0:
        return spark.createDataFrame([], "appid int, rank double")
    linked_ids = shares.select(F.col("src").alias("appid")).distinct()
    k = n - linked_ids.count()
    base = (1.0 - damping) / (n - damping * k)
    ranks = cut_lineage(linked_ids.select("appid", F.lit(base / (1.0 - damping)).alias("rank"))
                        .repartition(parts, "appid"))
    state = ranks.select("appid", "rank", F.col("rank").alias("_prev"))
    omega = 1.0
    rho2 = damping * damping
    for round_no in range(1, max_rounds + 1):
        if round_no == 1 and ranks.isEmpty():
            break
        # Chebyshev weights for a spectrum in [-d, d]: 1, 2 / (2 - d^2), then 1 / (1 - d^2 w / 4).
        omega = 1.0 if round_no == 1 else (2.0 / (2.0 - rho2) if round_no == 2 else 1.0 / (1.0 - rho2 * omega / 4.0))
        flow = shares.join(state.select(F.col("appid").alias("src"), F.col("rank").alias("_r")), "src") \
            .groupBy(F.col("dst").alias("appid")).agg(F.sum(F.col("share") * F.col("_r")).alias("_in"))
        step = flow.join(state, "appid").select(
            "appid",
            (F.lit(omega) * (F.lit(base) + damping * F.col("_in") - F.col("_prev"))
             + F.col("_prev")).alias("rank"),
            F.col("rank").alias("_prev"))
        state = save_round(step)
        delta = state.agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank"))).first()[0]
        ranks = state.select("appid", "rank")
        if delta is not None and delta < tolerance:
            break
    else:
        raise NotConvergedError(f"ranks still change by more than {tolerance} after {max_rounds} rounds")
    isolated = vertex_ids.join(ranks, "appid", "left_anti").select("appid", F.lit(base).alias("rank"))
    return ranks.unionByName(isolated)


def pagerank_error(ranks: DataFrame, edges: DataFrame, damping: float = 0.85) -> float:
    """An upper bound on the relative error of every rank.

    Divided by the edge weight of its vertex, a rank is a damped average over the neighbours. In that
    scale one more step shrinks the largest error by ``damping``, so the largest error is at most
    the largest change of that step divided by (1 - damping).
    """
    links = undirected(edges)
    weights = links.groupBy("src").agg(F.sum("weight").alias("_w"))
    own = weights.withColumnRenamed("src", "appid").join(ranks, "appid")
    n, linked = ranks.count(), own.count()
    if not linked:
        return 0.0
    base = (1.0 - damping) / (n - damping * (n - linked))
    flow = links.join(own.select(F.col("appid").alias("src"), (F.col("rank") / F.col("_w")).alias("_r")), "src") \
        .groupBy(F.col("dst").alias("appid")).agg(F.sum(F.col("weight") * F.col("_r")).alias("_in"))
    change = F.abs(F.lit(base) + damping * F.col("_in") - F.col("rank")) / F.col("_w")
    largest, least = own.join(flow, "appid").agg(F.max(change), F.min(F.col("rank") / F.col("_w"))).first()
    return largest / (1.0 - damping) / least
