"""Readers for the landing data.

Two kinds of input are supported:

* landing tables: Parquet copies of the landing files, one row per JSON array
  element, with the file name and the position in the file as columns
  (``tag_list``, ``app_list``, ``store_items``, ``review_records``, ``review_files``);
* the raw landing files themselves (app-list CSV, the tag JSON file, store-item
  batch JSON files, per-app review JSON files), which the ``scan_*`` functions turn
  into exactly the landing-table shape, so every job runs on either.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from storelens.functions.columns import BLANKS, utc_wall_time

LANDING_TABLES = ("tag_list", "app_list", "store_items", "review_records", "review_files")

# Landing schemas. Figures that may arrive quoted are read as text and parsed later.
TAG_LIST_SCHEMA = T.StructType([
    T.StructField("tagid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tag_pos", T.IntegerType()),
])

# A tag as the catalogue file holds it; its place in the file is not part of it.
RAW_TAG_SCHEMA = T.StructType(TAG_LIST_SCHEMA.fields[:2])

SUMMARY_MAP = T.MapType(T.StringType(), T.StringType())

STORE_ITEM_SCHEMA = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("reviews", T.StructType([T.StructField("summary_filtered", SUMMARY_MAP)])),
    T.StructField("release", T.StructType([T.StructField("steam_release_date", T.LongType())])),
    T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("tagid", T.IntegerType()), T.StructField("weight", T.IntegerType())]))),
    T.StructField("basic_info", T.StructType([
        T.StructField("publishers", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("developers", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    ])),
    T.StructField("best_purchase_option", SUMMARY_MAP),
])

REVIEW_AUTHOR_RAW = T.StructType([
    T.StructField("steamid", T.StringType()),
    T.StructField("num_games_owned", T.IntegerType()),
    T.StructField("num_reviews", T.IntegerType()),
    T.StructField("playtime_forever", T.IntegerType()),
    T.StructField("playtime_last_two_weeks", T.IntegerType()),
    T.StructField("playtime_at_review", T.IntegerType()),
    T.StructField("last_played", T.LongType()),
])

REVIEW_RECORD_SCHEMA = T.StructType([
    T.StructField("recommendationid", T.StringType()),
    T.StructField("author", REVIEW_AUTHOR_RAW),
    T.StructField("review", T.StringType()),
    T.StructField("timestamp_created", T.LongType()),
    T.StructField("timestamp_updated", T.LongType()),
    T.StructField("voted_up", T.BooleanType()),
    T.StructField("votes_funny", T.LongType()),
    T.StructField("weighted_vote_score", T.StringType()),
    T.StructField("comment_count", T.IntegerType()),
    T.StructField("steam_purchase", T.BooleanType()),
    T.StructField("received_for_free", T.BooleanType()),
    T.StructField("written_during_early_access", T.BooleanType()),
    T.StructField("primarily_steam_deck", T.BooleanType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table (Parquet) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


# ---------------------------------------------------------------------------
# Raw landing files
# ---------------------------------------------------------------------------

def scan_app_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported app-list CSV (with a header) into the ``app_list`` shape."""
    raw = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return raw.select(
        F.col("appid").cast("bigint").alias("appid"),
        F.col("name"),
        F.col("last_modified").cast("bigint").alias("last_modified"),
        F.col("price_change_number").cast("bigint").alias("price_change_number"),
    )


def scan_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read the tag catalogue JSON file: one row per element of ``response.tags``.

    A file without a tag list gives no rows.
    """
    schema = T.StructType([T.StructField("response", T.StructType([
        T.StructField("tags", T.ArrayType(RAW_TAG_SCHEMA))]))])
    raw = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    return (raw.select(F.posexplode("response.tags").alias("tag_pos", "tag"))
            .select("tag.tagid", "tag.name", F.col("tag_pos").cast("int")))


def scan_store_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.json`` store-item batch file of ``folder``.

    One row per element of ``response.store_items``, with the batch file name,
    the position in the file and the file's modification time as fetch time.
    """
    schema = T.StructType([T.StructField("response", T.StructType([
        T.StructField("store_items", T.ArrayType(STORE_ITEM_SCHEMA))]))])
    raw = (spark.read.schema(schema)
           .json(folder, multiLine=True, pathGlobFilter="*.json", mode="FAILFAST")
           .select("response", F.col("_metadata.file_name").alias("batch_file"),
                   utc_wall_time("_metadata.file_modification_time").alias("fetched_at")))
    items = raw.select("batch_file", "fetched_at",
                       F.posexplode("response.store_items").alias("item_pos", "item"))
    return items.select("item.*", "batch_file", F.col("item_pos").cast("int"), "fetched_at")


def scan_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the review landing folder: name, size, modification time and the file's tail.

    Each file is read whole (``wholetext``), so this is meant for auditing, not
    for loading. The tail is the last 200 characters before trailing
    blanks or, in files of several lines, the last line if it is longer, and the blanks.
    """
    raw = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    # Length of the last line that isn't blank; 0 for a file of one line.
    ended = F.rtrim(F.col("value"), F.lit(BLANKS))
    last_line = F.when(ended.contains("\n"), F.length(F.substring_index(ended, "\n", -1))).otherwise(0)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
        utc_wall_time("_metadata.file_modification_time").alias("modified_at"),
        F.substring("value", F.greatest(F.lit(1), F.length(ended) + 1 - F.greatest(F.lit(200), last_line)),
                    F.length("value")).alias("tail"),
    )


def scan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-app review files ``<appid>.json`` (top-level arrays) into ``review_records``.

    Only names of digits plus ``.json`` are read, so abandoned fetches
    (``<appid>-failed.json``) never pass as good data; a truncated file fails the
    scan. The position in the file comes from the order of the parsed rows.
    """
    raw = (spark.read.schema(REVIEW_RECORD_SCHEMA)
           .json(folder, multiLine=True, mode="FAILFAST", pathGlobFilter="[0-9]*.json")
           .withColumn("file_name", F.col("_metadata.file_name"))
           .where(F.col("file_name").rlike(r"^[0-9]+\.json$"))
           .withColumn("_row", F.monotonically_increasing_id()))
    # One multi-line file is never split, so row ids grow through each file in order.
    pos = F.row_number().over(Window.partitionBy("file_name").orderBy("_row")) - 1
    cols = [f.name for f in REVIEW_RECORD_SCHEMA.fields]
    ordered = ["recommendationid", "file_name", "rec_pos"] + [c for c in cols if c != "recommendationid"]
    return raw.withColumn("rec_pos", pos.cast("int")).select(*ordered)


def list_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``size_bytes`` of every ``*.json`` file in a folder, or of one file; contents aren't read.

    Spark's scans pass over empty files, so the names come from the listing that a scan starts with.
    """
    files = spark.read.format("binaryFile").load(path, pathGlobFilter="*.json")
    names = spark.createDataFrame([(unquote(name.rsplit("/", 1)[-1]),) for name in files.inputFiles()], "file_name string")
    sizes = files.select(F.col("_metadata.file_name").alias("file_name"), F.col("length").alias("size_bytes"))
    return names.join(sizes, "file_name", "left").fillna(0, ["size_bytes"])


def parse_raw_lists(spark: SparkSession, path: str, list_name: str, element: T.StructType) -> DataFrame:
    """Elements of ``response.<list_name>`` in JSON files, bad files included.

    Returns ``file_name``, ``bad``, ``place`` and ``element``. A file that isn't valid, or has no such
    list, gives one row with ``bad`` set; an empty list gives one row without a place.
    """
    schema = T.StructType([T.StructField("response", T.StructType([T.StructField(list_name, T.ArrayType(element))])),
                           T.StructField("_bad", T.StringType())])
    raw = spark.read.schema(schema).json(path, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="_bad", pathGlobFilter="*.json")
    found = F.col(f"response.{list_name}")
    bad = F.col("_bad").isNotNull() | found.isNull()
    return raw.select(F.col("_metadata.file_name").alias("file_name"), bad.alias("bad"),
                      F.posexplode_outer(F.when(~bad, found)).alias("place", "element"))


def parse_raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the files ``<digits>.json``, with ``file_name``, ``rec_pos`` and ``bad``.

    A record is bad if it doesn't parse or has no id; a truncated file gives at least one such
    record. ``rec_pos`` grows through each file, but not by one.
    """
    schema = T.StructType([*REVIEW_RECORD_SCHEMA.fields, T.StructField("_bad", T.StringType())])
    raw = spark.read.schema(schema).json(folder, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="_bad",
                                         pathGlobFilter="[0-9]*.json")
    # A multi-line file is never split, so row ids keep the order of its records.
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("rec_pos"),
                      (F.col("_bad").isNotNull() | F.col("recommendationid").isNull()).alias("bad"),
                      *REVIEW_RECORD_SCHEMA.names).where(F.col("file_name").rlike(r"^[0-9]+\.json$"))


def scan_app_list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten saved app-list pages (``response.apps``) into one row per listed app.

    Apps repeated across overlapping pages stay repeated, as in the exported list.
    """
    schema = T.StructType([T.StructField("response", T.StructType([
        T.StructField("apps", T.ArrayType(T.StructType([
            T.StructField("appid", T.LongType()), T.StructField("name", T.StringType()),
            T.StructField("last_modified", T.LongType()), T.StructField("price_change_number", T.LongType())]))),
        T.StructField("last_appid", T.LongType()), T.StructField("have_more_results", T.BooleanType())]))])
    pages = spark.read.schema(schema).json(folder, multiLine=True, pathGlobFilter="*.json", mode="FAILFAST")
    return pages.select(F.inline("response.apps"))
