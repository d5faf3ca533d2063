"""Distributions of the catalogue: review histogram, heatmaps, revenue curve, deciles.

Bin numbers are plain column arithmetic and counts are partial aggregates, so
the shuffled data is one row per bin and task. The revenue curve needs a global
rank; it is built from a range-partitioned sort plus a running total of the
per-partition sizes, never from a window over the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from storelens.session import cut_lineage

HEATMAP_X_EDGES = 100
HEATMAP_Y_BINS = 100
HEATMAP_SCALES = ("linear", "log")


def review_histogram(apps: DataFrame, max_reviews: int = 100000, bin_width: int = 500) -> DataFrame:
    """Apps per fixed-width bin of store review count, empty bins included.

    Edges run from 0 in steps of ``bin_width`` to the first multiple at or above
    ``max_reviews``. Bins are ``[lo, hi)`` except the last, which also takes its
    upper edge. NULL, negative and larger counts are not counted.
    """
    if bin_width <= 0 or max_reviews <= 0:
        raise ValueError("review_histogram needs a positive maximum and bin width")
    bins = -(-max_reviews // bin_width)
    top = bins * bin_width
    x = F.col("reviews.total_reviews").cast("bigint")
    counted = (apps.where(x.isNotNull() & (x >= 0) & (x <= top))
               .select(F.least(F.floor(x / bin_width).cast("int"), F.lit(bins - 1)).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("apps")))
    spark = apps.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counted, "bin", "left")
            .select("bin", (F.col("bin").cast("bigint") * bin_width).alias("lo"),
                    ((F.col("bin").cast("bigint") + 1) * bin_width).alias("hi"),
                    F.coalesce("apps", F.lit(0)).cast("bigint").alias("apps")))


def max_store_reviews(apps: DataFrame) -> int | None:
    """The largest store review count over all apps (a single number)."""
    return apps.agg(F.max("reviews.total_reviews")).first()[0]


def log_edges(review_min: int, review_max: int, count: int = HEATMAP_X_EDGES) -> list[float]:
    """``count`` log-spaced edges from ``review_min`` to ``review_max``, ends pinned exactly."""
    lo, hi = math.log10(review_min), math.log10(review_max)
    edges = [10 ** (lo + i * (hi - lo) / (count - 1)) for i in range(count)]
    edges[0], edges[-1] = float(review_min), float(review_max)
    return edges


def review_heatmap(apps: DataFrame, review_min: int = 0, review_max: int = -1,
                   review_scale: str = "linear") -> DataFrame:
    """Apps per cell of store review count (x) by percent positive (y).

    99 x bins (100 edges) and 100 y bins; the last bin of each axis is closed,
    so 99% and 100% share one. Linear x edges start at 0 whatever ``review_min``
    is, which only filters rows; log edges start at ``review_min`` (at least 1).
    A negative ``review_max`` means the largest count over all apps, taken before
    filtering. Empty cells are omitted.
    """
    if review_scale not in HEATMAP_SCALES:
        raise ValueError(f"unknown review scale {review_scale!r}")
    if review_scale == "log":
        review_min = max(review_min, 1)
    top = review_max if review_max >= 0 else max_store_reviews(apps)
    schema = "x_bin int, y_bin int, x_lo double, x_hi double, apps bigint"
    spark = apps.sparkSession
    if top is None or top <= 0 or (review_scale == "log" and top <= review_min):
        return spark.createDataFrame([], schema)
    x = F.col("reviews.total_reviews").cast("bigint")
    p = F.col("reviews.percent_positive")
    last = HEATMAP_X_EDGES - 2
    rows = apps.where(x.isNotNull() & p.isNotNull() & (x >= review_min) & (x <= top)
                      & (p >= 0) & (p <= 100))
    if review_scale == "linear":
        nbins = HEATMAP_X_EDGES - 1
        x_bin = F.least(F.floor((x * nbins) / F.lit(top)).cast("int"), F.lit(last))
        binned = rows.select(x_bin.alias("x_bin"), F.least(p, F.lit(HEATMAP_Y_BINS - 1)).alias("y_bin"))
        counted = binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("apps"))
        return counted.select(
            "x_bin", "y_bin",
            (F.lit(float(top)) * F.col("x_bin") / nbins).alias("x_lo"),
            (F.lit(float(top)) * (F.col("x_bin") + 1) / nbins).alias("x_hi"),
            "apps")
    edges = log_edges(review_min, top)
    edge_array = F.array(*[F.lit(e) for e in edges])
    x_bin = F.least(F.size(F.filter(edge_array, lambda e: e <= x.cast("double"))) - 1, F.lit(last))
    binned = rows.select(x_bin.alias("x_bin"), F.least(p, F.lit(HEATMAP_Y_BINS - 1)).alias("y_bin"))
    counted = binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("apps"))
    return counted.select(
        "x_bin", "y_bin",
        F.element_at(edge_array, F.col("x_bin") + 1).alias("x_lo"),
        F.element_at(edge_array, F.col("x_bin") + 2).alias("x_hi"),
        "apps")


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """Number rows 0..n-1 in ascending ``order_cols`` order, across all partitions.

    The rows are range-partitioned and sorted; each partition's size is counted,
    a running total over those few sizes gives each partition's first rank, and
    a row's rank is that offset plus its place in the partition. Give a unique
    last column (an id), so a long run of equal values can still be split
    between partitions.

    Counting and numbering must see the same partitions. Other columns than the
    sorted ones would be left out of the count, whose smaller partitions adaptive
    execution merges differently, so such rows are checkpointed after the sort.
    """
    ordered = (df.orderBy(*order_cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    if set(df.columns) - set(order_cols):
        ordered = cut_lineage(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition of the sort, so broadcasting it is bounded by the partition count.
    placed = ordered.join(F.broadcast(offsets), "_part")
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return placed.select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + within).cast("bigint").alias(rank_col),
        *[c for c in df.columns])


def revenue_curve(paid: DataFrame) -> DataFrame:
    """Paid-app revenue estimates in ascending order, numbered from 0."""
    rows = paid.where(F.col("revenue_estimate").isNotNull()).select("revenue_estimate", "appid")
    return global_rank(rows, ["revenue_estimate", "appid"]).select("rank", "revenue_estimate")


def decile_positions(n: int, percents=tuple(range(0, 101, 10))) -> list[tuple[int, float, int, float]]:
    """(percent, position, floor rank, fraction) for ``n`` sorted values."""
    out = []
    for p in percents:
        pos = (n - 1) * p / 100
        lo = math.floor(pos)
        out.append((p, float(pos), int(lo), float(pos - lo)))
    return out


def revenue_deciles(curve: DataFrame) -> DataFrame:
    """Position (n-1) x p / 100 and the linearly interpolated revenue there, p = 0, 10, ..., 100.

    Only the ranks that the eleven positions touch are read from the curve.
    """
    spark: SparkSession = curve.sparkSession
    n = curve.count()
    schema = T.StructType([T.StructField("percent", T.IntegerType()),
                           T.StructField("position", T.DoubleType()),
                           T.StructField("lo", T.LongType()),
                           T.StructField("frac", T.DoubleType())])
    if n == 0:
        return spark.createDataFrame([], "percent int, position double, revenue double")
    # Both ends of each position find their values in one read of the curve.
    wanted = spark.createDataFrame(decile_positions(n), schema)
    ends = wanted.select("*", F.explode(F.array(F.col("lo"), F.col("lo") + 1)).alias("rank"))
    value = F.col("revenue_estimate").cast("double")
    found = curve.where(F.col("rank").isin([lo + i for _, _, lo, _ in decile_positions(n) for i in (0, 1)])).join(ends, "rank")
    per = found.groupBy("percent", "position", "frac").agg(
        F.max(F.when(F.col("rank") == F.col("lo"), value)).alias("v_lo"), F.max(F.when(F.col("rank") > F.col("lo"), value)).alias("v_hi"))
    revenue = F.when(F.col("frac") == 0, F.col("v_lo")).otherwise(
        F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    return per.select("percent", "position", revenue.alias("revenue"))


def approx_revenue_deciles(paid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Revenue at p = 0, 10, ..., 100 from a mergeable quantile summary.

    ``percentile_approx`` keeps a rank error of at most n / ``accuracy``; the
    ends use the exact minimum and maximum.
    """
    percents = list(range(0, 101, 10))
    v = F.col("revenue_estimate").cast("double")
    rows = paid.where(F.col("revenue_estimate").isNotNull())
    summary = rows.agg(
        F.percentile_approx(v, [p / 100 for p in percents], accuracy).alias("q"),
        F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(F.lit(1)).alias("n"))
    exploded = summary.where(F.col("n") > 0).select("lo", "hi", F.posexplode("q").alias("i", "value"))
    return exploded.select(
        (F.col("i") * 10).cast("int").alias("percent"),
        F.when(F.col("i") == 0, F.col("lo")).when(F.col("i") == len(percents) - 1, F.col("hi"))
        .otherwise(F.col("value")).alias("revenue"))
