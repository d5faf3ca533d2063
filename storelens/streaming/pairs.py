"""Incremental maintenance of the shared-reviewer pair table from a stream.

Each micro-batch's change events (+1 / -1 as a review is first counted or replaced) are summed
per (reviewer, app) and added to the row counts of memberships. A membership that
appears (count 0 -> positive) adds 1 to the pair of its app with every other
app of the same reviewer; one that vanishes subtracts 1 from its pairs. Only
pairs of the batch's reviewers are touched, and the per-reviewer join is sliced
for reviewers with many apps. The first batch has no earlier pairs to change and may hold years of reviews,
so its pairs are counted as in the batch build. They also carry their apps' review counts, which hold until
a second batch arrives, so reading them needs no join.

Change logs hold the state: counted records, memberships, pair counts and per-app review
counts. A batch reads each log as it was before the batch, so a batch replayed
after a restart gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.similarity import APPS_PER_SLICE, pair_table, sliced_pairs
from storelens.streaming.changelog import SNAPSHOT_EVERY, ChangeLog
from storelens.streaming.review_changes import ReviewChanges

MEMBERSHIP_SCHEMA = T.StructType([T.StructField("steamid", T.LongType()), T.StructField("appid", T.IntegerType()),
                                  T.StructField("rows", T.LongType())])
PAIR_SCHEMA = T.StructType([T.StructField("appid1", T.IntegerType()), T.StructField("appid2", T.IntegerType()),
                            T.StructField("shared_reviewers", T.LongType())])
# Pairs of the first batch, as the pair table has them.
FIRST_PAIR_SCHEMA = T.StructType([*PAIR_SCHEMA.fields[:2], T.StructField("reviews1", T.LongType()), T.StructField("reviews2", T.LongType()),
                                  PAIR_SCHEMA.fields[2]])
COUNT_SCHEMA = T.StructType([T.StructField("appid", T.IntegerType()), T.StructField("reviews", T.LongType())])


def pair_deltas(changed: DataFrame, members: DataFrame, sign: int,
                apps_per_slice: int = APPS_PER_SLICE) -> DataFrame:
    """+/-1 per unordered pair made by memberships ``changed`` against a reviewer's ``members``.

    ``members`` includes the changed ones; a pair of two changed memberships of
    one reviewer is counted once.
    """
    flagged = members.join(changed.withColumn("_changed", F.lit(True)), ["steamid", "appid"], "left") \
        .select("steamid", F.col("appid").alias("appid2"), F.coalesce("_changed", F.lit(False)).alias("_both"))
    joined = sliced_pairs(changed.select("steamid", F.col("appid").alias("appid1")), flagged, apps_per_slice)
    kept = joined.where((F.col("appid1") != F.col("appid2"))
                        & (~F.col("_both") | (F.col("appid1") < F.col("appid2"))))
    return kept.select(F.least("appid1", "appid2").alias("appid1"), F.greatest("appid1", "appid2").alias("appid2"),
                       F.lit(sign).cast("long").alias("delta"))


class PairTableMaintainer:
    """foreachBatch handler keeping the pair table and per-app counts current."""

    def __init__(self, folder: str, snapshot_every: int = SNAPSHOT_EVERY):
        self.reviews = ReviewChanges(folder, snapshot_every)
        self.members = ChangeLog(f"{folder}/memberships", ["steamid", "appid"], snapshot_every)
        self.pairs = ChangeLog(f"{folder}/pairs", ["appid1", "appid2"], snapshot_every)
        self.counts = ChangeLog(f"{folder}/counts", ["appid"], snapshot_every)

    def apply(self, places: DataFrame, batch_id: int) -> None:
        spark = places.sparkSession
        # Partitioned on the reviewer, the key every join below uses.
        deltas = self.reviews.events(places, batch_id).repartition("steamid") \
            .groupBy("steamid", "appid").agg(F.sum("sign").alias("_delta")).where(F.col("_delta") != 0)
        before = self.members.current(spark, MEMBERSHIP_SCHEMA, before=batch_id)
        touched = before.join(deltas.select("steamid").distinct(), "steamid", "left_semi").persist()
        compared = deltas.join(touched.select("steamid", "appid", F.col("rows").alias("_old")),
                               ["steamid", "appid"], "left") \
            .withColumn("_old", F.coalesce("_old", F.lit(0).cast("long"))) \
            .withColumn("rows", F.col("_old") + F.col("_delta")).persist()
        changed = compared.select("steamid", "appid", "rows")
        appear = compared.where((F.col("_old") == 0) & (F.col("rows") > 0)).select("steamid", "appid")
        vanish = compared.where((F.col("_old") > 0) & (F.col("rows") == 0)).select("steamid", "appid")
        kept_before = touched.where(F.col("rows") > 0).select("steamid", "appid")
        after = (touched.join(changed.select("steamid", "appid"), ["steamid", "appid"], "left_anti")
                 .unionByName(changed).where(F.col("rows") > 0).select("steamid", "appid"))
        if self.members.batches(spark, before=batch_id):
            pairs = pair_deltas(appear, after, 1).unionByName(pair_deltas(vanish, kept_before, -1)) \
                .groupBy("appid1", "appid2").agg(F.sum("delta").alias("shared_reviewers")).where(F.col("shared_reviewers") != 0)
        else:
            pairs = pair_table(changed.where(F.col("rows") > 0))
        self.pairs.add(pairs, batch_id)
        self.counts.add(compared.groupBy("appid").agg(F.sum("_delta").alias("reviews")), batch_id)
        self.members.write_batch(changed, batch_id)
        compared.unpersist()
        touched.unpersist()

    def current(self, spark) -> DataFrame:
        """The pair table: pairs with a common reviewer and both apps' review rows."""
        if self.pairs.batches(spark) == [0]:
            return self.pairs.current(spark, FIRST_PAIR_SCHEMA)
        pairs = self.pairs.current(spark, PAIR_SCHEMA).where(F.col("shared_reviewers") > 0)
        counts = self.counts.current(spark, COUNT_SCHEMA).where(F.col("reviews") > 0)
        c1 = counts.select(F.col("appid").alias("appid1"), F.col("reviews").alias("reviews1"))
        c2 = counts.select(F.col("appid").alias("appid2"), F.col("reviews").alias("reviews2"))
        return pairs.join(c1, "appid1").join(c2, "appid2").select(
            "appid1", "appid2", "reviews1", "reviews2", "shared_reviewers")
