"""Changes of the loaded reviews, found micro-batch by micro-batch.

Of all records with one review id, the one with the smallest (file name, position) counts. A
better copy can arrive after the review was counted, perhaps for another app or day. Each
micro-batch is therefore reduced to its best record per review id and compared with the records
that counted before: a new review gives an event of +1, a replaced one +1 for the new record and
-1 for the old. Summing the events keeps any count per app, day or reviewer right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import loading
from storelens.streaming.changelog import SNAPSHOT_EVERY, ChangeLog

RECORD = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("rec_pos", T.LongType()),
    T.StructField("appid", T.IntegerType()), T.StructField("steamid", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("voted_up", T.BooleanType())])
WINNERS = T.StructType([T.StructField("recommendationid", T.LongType()), T.StructField("kept", RECORD), T.StructField("replaced", RECORD)])


def review_places(records: DataFrame) -> DataFrame:
    """The narrow columns of good review records that counting needs."""
    return loading.good_review_records(records).select(
        loading.strict_integer("recommendationid", "bigint", "recommendationid").alias("recommendationid"),
        "file_name", F.col("rec_pos").cast("bigint").alias("rec_pos"), "appid",
        F.coalesce(loading.strict_integer("author.steamid", "bigint", "steamid"), F.lit(0).cast("bigint"))
        .alias("steamid"),
        F.to_date(loading.epoch_to_timestamp("timestamp_created")).alias("day"), "voted_up")


class ReviewChanges:
    """Remembers the record that counts for each review id."""

    def __init__(self, folder: str, snapshot_every: int = SNAPSHOT_EVERY):
        self.winners = ChangeLog(f"{folder}/winners", ["recommendationid"], snapshot_every)

    def events(self, places: DataFrame, batch_id: int) -> DataFrame:
        """``appid``, ``steamid``, ``day``, ``voted_up`` and ``sign`` (+1 or -1) of what the batch changes."""
        spark = places.sparkSession
        record = F.struct(*RECORD.names)
        best = places.groupBy("recommendationid").agg(F.min(record).alias("kept"))
        before = self.winners.current(spark, WINNERS, before=batch_id).select(
            "recommendationid", F.col("kept").alias("replaced"))
        place = lambda side: F.struct(f"{side}.file_name", f"{side}.rec_pos")
        changed = best.join(before, "recommendationid", "left").where(
            F.col("replaced").isNull() | (place("kept") < place("replaced")))
        self.winners.write_batch(changed.select(*WINNERS.names), batch_id)
        written = spark.read.schema(WINNERS).parquet(self.winners.batch_path(batch_id))

        def event(side: str, sign: int):
            return F.struct(*(F.col(f"{side}.{c}").alias(c) for c in ("appid", "steamid", "day", "voted_up")),
                            F.lit(sign).cast("long").alias("sign"))
        sides = F.when(F.col("replaced").isNull(), F.array(event("kept", 1))).otherwise(
            F.array(event("kept", 1), event("replaced", -1)))
        return written.select(F.explode(sides).alias("event")).select("event.*")
