"""Approximate answers from mergeable sketches and locality-sensitive hashing.

* distinct reviewers per app: theta sketches, exact below their nominal size;
* heavy reviewers: a frequent-items sketch finds a bounded candidate list, which
  is then counted exactly;
* strongly overlapping apps: MinHash signatures banded into buckets give
  candidate pairs, whose Jaccard is then computed exactly from the memberships.
  Hot reviewers never expand into all their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.similarity import APPS_PER_SLICE, sliced_pairs
from storelens.session import cut_lineage

# Theta sketch size (log2 of nominal entries): exact up to 16,384 distinct values,
# relative standard error about 0.8% above that.
THETA_LG_NOM_ENTRIES = 14

# Heavy reviewers: report shares above REPORT_SHARE, never below IGNORE_SHARE.
REPORT_SHARE = 0.001
IGNORE_SHARE = 0.0005

# MinHash banding: BANDS bands of ROWS_PER_BAND hashes. A pair with Jaccard J
# becomes a candidate with probability 1 - (1 - J^3)^64: above 0.99999 at 0.6.
BANDS = 64
ROWS_PER_BAND = 3
# Verified pairs at or above this exact Jaccard are reported.
MINHASH_THRESHOLD = 0.5


def approx_distinct_reviewers(reviews: DataFrame, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> DataFrame:
    """Estimated distinct reviewers per app from a theta sketch per app and task."""
    steamid = F.col("author.steamid")
    return reviews.groupBy("appid").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(steamid, lg_nom_entries)).cast("double")
        .alias("reviewers_estimate"))


def heavy_reviewers(reviews: DataFrame, report_share: float = REPORT_SHARE,
                    ignore_share: float = IGNORE_SHARE) -> DataFrame:
    """Reviewers holding more than ``report_share`` of the loaded reviews.

    One pass builds a frequent-items sketch (bounded size, merged across tasks)
    and counts all rows; the sketch's candidates, at most ``2 / ignore_share``
    ids, are then counted exactly, and those at or above the midpoint of the two
    shares are reported with their exact count.
    """
    spark = reviews.sparkSession
    keys = reviews.select(F.col("author.steamid").alias("steamid"))
    k = int(2 / ignore_share)
    summary = keys.agg(
        F.expr(f"approx_top_k(steamid, {k}, {20 * k})").alias("top"),
        F.count(F.lit(1)).alias("n")).first()
    n = summary["n"]
    candidates = [row["item"] for row in (summary["top"] or [])]
    if n == 0 or not candidates:
        return spark.createDataFrame([], "steamid bigint, reviews_estimate bigint")
    cut = n * (report_share + ignore_share) / 2
    counted = (keys.where(F.col("steamid").isin(candidates))
               .groupBy("steamid").agg(F.count(F.lit(1)).alias("reviews_estimate")))
    return counted.where(F.col("reviews_estimate") >= cut)


def band_buckets(memberships: DataFrame, bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Per app, one bucket for each band of its MinHash signature.

    Every hash is an aggregate of its own, so a membership stays one row and only
    signatures are shuffled.
    """
    hashes = [F.min(F.xxhash64("steamid", F.lit(i))).alias(f"h{i}") for i in range(bands * rows_per_band)]
    buckets = [F.xxhash64(*[f"h{b * rows_per_band + i}" for i in range(rows_per_band)]) for b in range(bands)]
    return memberships.groupBy("appid").agg(*hashes).select("appid", F.array(*buckets).alias("buckets"))


def candidate_pairs(signed: DataFrame, apps_per_slice: int = APPS_PER_SLICE) -> DataFrame:
    """App pairs that share the bucket of at least one band.

    Apps with equal signatures form a group, such as all those with one and the same reviewer.
    Only one app of each group enters the buckets; pairs within a group are made once, split
    over many tasks.
    """
    groups = signed.groupBy("buckets").agg(F.min("appid").alias("group"))
    members = signed.join(groups, "buckets").select("group", "appid")
    side = lambda i: groups.select(F.col("group").alias(f"group{i}"), F.posexplode("buckets").alias("band", "bucket"))
    met = side(1).join(side(2), ["band", "bucket"]).where("group1 < group2").select("group1", "group2").distinct()
    member = lambda i: members.select(F.col("group").alias(f"group{i}"), F.col("appid").alias(f"appid{i}"))
    across = met.join(member(1), "group1").join(member(2), "group2")
    within = sliced_pairs(*[members.select(F.col("group").alias("steamid"), F.col("appid").alias(f"appid{i}")) for i in (1, 2)],
                          apps_per_slice).where("appid1 < appid2")
    return across.select(F.least("appid1", "appid2").alias("appid1"), F.greatest("appid1", "appid2").alias("appid2")) \
        .unionByName(within.select("appid1", "appid2"))


def exact_jaccard(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Set Jaccard of each given pair over distinct reviewers.

    The intersection is counted by walking the smaller side's reviewers, so a
    popular app paired with a small one costs only the small one's size.
    """
    sizes = memberships.groupBy("appid").agg(F.count(F.lit(1)).alias("n"))
    sized = (pairs.join(sizes.select(F.col("appid").alias("appid1"), F.col("n").alias("n1")), "appid1")
             .join(sizes.select(F.col("appid").alias("appid2"), F.col("n").alias("n2")), "appid2"))
    small_first = F.col("n1") <= F.col("n2")
    oriented = sized.select("appid1", "appid2", "n1", "n2",
                            F.when(small_first, F.col("appid1")).otherwise(F.col("appid2")).alias("walk"),
                            F.when(small_first, F.col("appid2")).otherwise(F.col("appid1")).alias("probe"))
    walked = oriented.join(memberships.select(F.col("appid").alias("walk"), "steamid"), "walk")
    hits = walked.join(memberships.select(F.col("appid").alias("probe"), "steamid"), ["probe", "steamid"],
                       "left_semi")
    inter = hits.groupBy("appid1", "appid2").agg(F.count(F.lit(1)).alias("shared"))
    return (oriented.join(inter, ["appid1", "appid2"])
            .select("appid1", "appid2",
                    (F.col("shared") / (F.col("n1") + F.col("n2") - F.col("shared"))).cast("double")
                    .alias("jaccard_estimate")))


def minhash_similar_pairs(memberships: DataFrame, threshold: float = MINHASH_THRESHOLD) -> DataFrame:
    """App pairs whose distinct reviewer sets have Jaccard at or above ``threshold``.

    Candidates come from MinHash banding; each candidate's Jaccard is then
    computed exactly, so no reported pair is below the threshold.
    """
    # Read several times below; one short row for each app.
    signed = cut_lineage(band_buckets(memberships))
    candidates = candidate_pairs(signed)
    scored = exact_jaccard(candidates, memberships)
    return scored.where(F.col("jaccard_estimate") >= threshold)
