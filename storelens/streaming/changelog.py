"""An idempotent change log for streaming queries.

Each micro-batch's changed rows are written to their own folder,
``<path>/_batch=<id>``, replacing it if the batch is replayed after a restart,
so a batch lands exactly once. The current table is the newest row per key
across batches.

Every ``snapshot_every`` batches the current table is written whole to
``<path>-snapshots/<id>``. Readers take the newest finished snapshot and the
batches after it, so reading doesn't slow down with the age of the stream. Older
batches and snapshots are no longer read and can be deleted by a retention job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.loading import keep_one_per_key
from storelens.sources.tables import finished_folders

SNAPSHOT_EVERY = 20


class ChangeLog:
    def __init__(self, path: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY):
        self.path = path.rstrip("/")
        self.keys = keys
        self.snapshot_every = snapshot_every

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/_batch={batch_id}"

    def batches(self, spark: SparkSession, before: int | None = None) -> list[int]:
        """Ids of the logged batches, or of those before one of them."""
        logged = {int(name.removeprefix("_batch=")) for name in finished_folders(spark, self.path, "part-*")}
        return sorted(n for n in logged if before is None or n < before)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.batch_path(batch_id))
        if (batch_id + 1) % self.snapshot_every == 0:
            table = self.current(batch.sparkSession, batch.schema, before=batch_id + 1)
            table.write.mode("overwrite").parquet(f"{self.path}-snapshots/{batch_id}")

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Log new totals: each column of ``deltas`` that isn't a key is added to the key's last total."""
        totals = [c for c in deltas.columns if c not in self.keys]
        if not self.batches(deltas.sparkSession, before=batch_id):
            self.write_batch(deltas.select(*self.keys, *totals), batch_id)
            return
        deltas = deltas.persist()
        own = deltas.select(*(F.col(k).alias(f"_{k}") for k in self.keys), *(F.col(c).alias(f"_{c}") for c in totals))
        same_key = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys))
        before = self.current(deltas.sparkSession, deltas.schema, before=batch_id).join(own, same_key, "left_semi")
        self.write_batch(own.join(before, same_key, "left").select(
            *(F.col(f"_{k}").alias(k) for k in self.keys),
            *((F.col(f"_{c}") + F.coalesce(c, F.lit(0))).alias(c) for c in totals)), batch_id)
        deltas.unpersist()

    def current(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Newest logged row per key; an empty table before the first batch.

        ``before`` limits the log to earlier batches, which is the state a batch
        (or its replay after a restart) starts from.
        """
        try:
            logged = spark.read.schema(T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])) \
                .parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)
        if before is not None:
            logged = logged.where(F.col("_batch") < before)
        snapshots = [int(name) for name in finished_folders(spark, f"{self.path}-snapshots")]
        newest = max((n for n in snapshots if before is None or n < before), default=None)
        if newest is not None:
            snapshot = spark.read.schema(schema).parquet(f"{self.path}-snapshots/{newest}")
            logged = logged.where(F.col("_batch") > newest).unionByName(
                snapshot.withColumn("_batch", F.lit(newest).cast("long")))
        elif len(self.batches(spark, before)) < 2:
            # A batch has one row per key, so there is nothing to compare.
            return logged.drop("_batch")
        return keep_one_per_key(logged, self.keys, [F.col("_batch").desc()]).drop("_batch")
