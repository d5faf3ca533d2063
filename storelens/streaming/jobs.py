"""Streaming versions of the loads and counters.

Review records and store items are read as streams of appended landing rows.
The first-record-wins load and the last-record-wins upsert are streaming
aggregations (``min`` / ``max`` over a struct led by the landing order), so a
better record replaces the kept one even when it arrives later. Running counts
need retractions when a better record moves a review to another app or
day, so each micro-batch is turned into +1 / -1 change events (see
``storelens.streaming.review_changes``), whose sums are added to the totals. Every
query checkpoints its offsets, and writes through idempotent per-batch change logs, so a
restart resumes without loss or double counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import loading, similarity
from storelens.plans.common import LOADED_REVIEWS_SQL, with_ctes
from storelens.session import warehouse_dir
from storelens.sources.landing import table_path
from storelens.streaming.changelog import ChangeLog
from storelens.streaming.pairs import PairTableMaintainer
from storelens.streaming.review_changes import ReviewChanges, review_places

# Part of the folder's name; a new layout of logs and checkpoints starts afresh.
LAYOUT = 3


def stream_folder(spark: SparkSession, name: str, source: str, warehouse: str | None = None) -> str:
    """Checkpoint and log folder of one streaming job over one source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/streams-{LAYOUT}/{name}-{tag}"


def _landed(data_dir: str, table: str) -> str:
    """Pattern of a table's landing files, or folders of part files."""
    return f"{data_dir.rstrip('/')}/{table}{{,-*}}.parquet"


def landed_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The landing files of ``table`` that are in ``data_dir`` now, read as a batch."""
    return spark.read.parquet(_landed(data_dir, table))


def read_stream(spark: SparkSession, data_dir: str, table: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """Landing rows of ``table`` as a stream of Parquet files arriving in ``data_dir``.

    Files named ``<table>.parquet`` or ``<table>-<anything>.parquet``, and the part files of
    folders with such names, are picked up in arrival order: all that are there, or
    ``files_per_trigger`` in each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_landed(data_dir, table))


def run_to_end(stream: DataFrame, folder: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, then stop; the checkpoint makes reruns resume."""
    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(apply)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# ---------------------------------------------------------------------------
# reviews
# ---------------------------------------------------------------------------

def first_reviews(records: DataFrame) -> DataFrame:
    """Streaming first-record-wins load: one row per review id, updated as better records arrive."""
    typed = loading.normalize_reviews(loading.good_review_records(records))
    payload = [c for c in loading.REVIEW_COLUMNS if c != "recommendationid"]
    best = typed.groupBy("recommendationid").agg(
        F.min(F.struct("file_name", "rec_pos", *payload)).alias("_best"))
    return best.select("recommendationid", *[F.col(f"_best.{c}").alias(c) for c in payload])


def stream_load_reviews(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the reviews table current from a stream of review records."""
    source = table_path(data_dir, "review_records")
    folder = stream_folder(spark, "reviews", source, warehouse)
    records = landed_rows(spark, data_dir, "review_records")
    log = ChangeLog(f"{folder}/log", ["recommendationid"])
    run_to_end(first_reviews(read_stream(spark, data_dir, "review_records", records.schema)), folder, log.write_batch)
    schema = loading.load_reviews(records).schema
    return log.current(spark, schema).select(*loading.REVIEW_COLUMNS)


def _keep_totals(spark: SparkSession, data_dir: str, name: str, key: str, totals: dict[str, Column],
                 schema: str, warehouse: str | None) -> DataFrame:
    """Sums of change events per key, kept current from the stream of review records."""
    folder = stream_folder(spark, name, table_path(data_dir, "review_records"), warehouse)
    changes, log = ReviewChanges(folder), ChangeLog(f"{folder}/log", [key])

    def apply(places: DataFrame, batch_id: int) -> None:
        sums = [F.sum(value).alias(column) for column, value in totals.items()]
        log.add(changes.events(places, batch_id).groupBy(key).agg(*sums), batch_id)

    records = landed_rows(spark, data_dir, "review_records")
    run_to_end(review_places(read_stream(spark, data_dir, "review_records", records.schema)), folder, apply)
    return log.current(spark, T.StructType.fromDDL(schema)).where(F.col("reviews") > 0)


def stream_app_review_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Running count of loaded reviews per app."""
    return _keep_totals(spark, data_dir, "app_review_counts", "appid", {"reviews": F.col("sign")},
                        "appid int, reviews bigint", warehouse)


def stream_daily_review_volume(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Running review volume per creation day; late records count in their own day."""
    positive = F.when(F.col("voted_up"), F.col("sign")).otherwise(0)
    return _keep_totals(spark, data_dir, "daily_review_volume", "day", {"reviews": F.col("sign"), "positive": positive},
                        "day date, reviews bigint, positive bigint", warehouse)


def stream_shared_reviewers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Maintain the shared-reviewer pair table incrementally as review records arrive.

    Each micro-batch's changed memberships update only the pairs of their reviewers (see
    ``storelens.streaming.pairs``).
    """
    folder = stream_folder(spark, "shared_reviewers", table_path(data_dir, "review_records"), warehouse)
    records = landed_rows(spark, data_dir, "review_records")
    maintainer = PairTableMaintainer(f"{folder}/state")
    run_to_end(review_places(read_stream(spark, data_dir, "review_records", records.schema)), folder, maintainer.apply)
    return maintainer.current(spark)


def stream_pair_similarity(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the scored pair table current: the streamed pairs with Jaccard, Dice, overlap and cosine.

    Scores are worked out on reading, since one new review changes those of all pairs of its app.
    """
    return similarity.pair_similarity(stream_shared_reviewers(spark, data_dir, warehouse))


# ---------------------------------------------------------------------------
# apps
# ---------------------------------------------------------------------------

def latest_apps(store_items: DataFrame) -> DataFrame:
    """Streaming last-record-wins upsert: one row per app, replaced by any later-landed record."""
    typed = loading.normalize_apps(store_items)
    payload = [c for c in loading.APP_COLUMNS if c != "appid"]
    best = typed.groupBy("appid").agg(F.max(F.struct("batch_file", "item_pos", *payload)).alias("_best"))
    return best.select("appid", *[F.col(f"_best.{c}").alias(c) for c in payload])


def stream_upsert_apps(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the apps table current from a stream of store records."""
    source = table_path(data_dir, "store_items")
    folder = stream_folder(spark, "apps", source, warehouse)
    items = landed_rows(spark, data_dir, "store_items")
    log = ChangeLog(f"{folder}/log", ["appid"])
    run_to_end(latest_apps(read_stream(spark, data_dir, "store_items", items.schema)), folder, log.write_batch)
    schema = loading.load_apps(items).schema
    return log.current(spark, schema).select(*loading.APP_COLUMNS)


# The streams' end states in plain SQL over the landing tables, for checks.
STREAM_DAILY_REVIEW_VOLUME_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT CAST(timestamp_created AS DATE) AS day, count(*) AS reviews, count(*) FILTER (WHERE voted_up) AS positive
FROM loaded_reviews GROUP BY 1""")
