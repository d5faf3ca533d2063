"""Write-stage jobs: load the typed tables, merge increments, publish the pair table.

Every job takes the landing folder and an optional warehouse folder (default:
``storelens.session.warehouse_dir``), writes its tables through a checked
stage and returns what it wrote. Reruns on the same input give the same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import row_digest
from storelens.operators import loading, merging, similarity
from storelens.plans.common import LOADED_TAGS_SQL, PAIR_TABLE_CTES, typed_apps_sql, typed_reviews_sql, with_ctes
from storelens.plans.similarity_jobs import SHARED_REVIEWERS_SQL
from storelens.sources.landing import read_table
from storelens.sources.tables import export_csv, publish_checked, read_csv, read_published, table_path

# Split points of the incremental loads: store records fetched before this
# moment form the current apps table, review files modified before the other
# one the current reviews table, tag elements before position 300 the current tags.
APPS_SPLIT = dt.datetime(2026, 11, 12)
REVIEWS_SPLIT = dt.datetime(2026, 12, 5)
TAGS_SPLIT_POS = 300

# Table with the ids of reviews that were removed on request.
ERASED = "erased_reviews"

APP_LIST_SCHEMA = "appid bigint, name string, last_modified bigint, price_change_number bigint"


def _ntz(moment: dt.datetime):
    return F.expr(f"TIMESTAMP_NTZ'{moment:%Y-%m-%d %H:%M:%S}'")


def publish_tags(tags: DataFrame, warehouse: str | None = None) -> tuple[DataFrame, int]:
    return publish_checked(tags, table_path(tags.sparkSession, "tags", warehouse), ["tagid"])


def publish_apps(apps: DataFrame, warehouse: str | None = None) -> tuple[DataFrame, int]:
    return publish_checked(apps, table_path(apps.sparkSession, "apps", warehouse), ["appid"])


def without_erased(reviews: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Leave out reviews that were removed from this warehouse on request."""
    erased = read_published(reviews.sparkSession, table_path(reviews.sparkSession, ERASED, warehouse))
    return reviews if erased is None else reviews.join(erased, "recommendationid", "left_anti").select(*reviews.columns)


def publish_reviews(reviews: DataFrame, warehouse: str | None = None) -> tuple[DataFrame, int]:
    path = table_path(reviews.sparkSession, "reviews", warehouse)
    return publish_checked(without_erased(reviews, warehouse), path, ["recommendationid"])


def publish_pairs(reviews: DataFrame, warehouse: str | None = None) -> tuple[DataFrame, int]:
    """Build the shared-reviewer pair table from ``reviews`` and publish it checked."""
    pairs = similarity.shared_reviewers(reviews)
    return publish_checked(pairs, table_path(reviews.sparkSession, "app_shared_reviewers", warehouse),
                           ["appid1", "appid2"], listed=True)


def load_tags(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the ``tags`` table from the tag catalogue landing rows."""
    return publish_tags(loading.load_tags(read_table(spark, data_dir, "tag_list")), warehouse)[0]


def load_apps(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the ``apps`` table from the landed store-item batches."""
    return publish_apps(loading.load_apps(read_table(spark, data_dir, "store_items")), warehouse)[0]


def load_reviews(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the ``reviews`` table from the landed review files."""
    return publish_reviews(loading.load_reviews(read_table(spark, data_dir, "review_records")), warehouse)[0]


def publish_shared_reviewers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the pair table from the loaded reviews and publish it through a checked stage."""
    reviews = loading.load_reviews(read_table(spark, data_dir, "review_records"))
    return publish_pairs(without_erased(reviews, warehouse), warehouse)[0]


def build_store_database(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole write stage: tags, apps, reviews, then the pair table from the written reviews.

    Returns one row per written table with its row count.
    """
    counts = [
        ("tags", publish_tags(loading.load_tags(read_table(spark, data_dir, "tag_list")), warehouse)[1]),
        ("apps", publish_apps(loading.load_apps(read_table(spark, data_dir, "store_items")), warehouse)[1]),
    ]
    reviews, n_reviews = publish_reviews(
        loading.load_reviews(read_table(spark, data_dir, "review_records")), warehouse)
    counts.append(("reviews", n_reviews))
    counts.append(("app_shared_reviewers", publish_pairs(reviews, warehouse)[1]))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_app_list(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the app list, repeats included, as a CSV data set with a header; return it read back."""
    path = table_path(spark, "exports/app_list", warehouse)
    export_csv(read_table(spark, data_dir, "app_list").select("appid", "name", "last_modified",
                                                                "price_change_number"), path)
    return read_csv(spark, path, APP_LIST_SCHEMA)


def split_store_items(store_items: DataFrame, split: dt.datetime = APPS_SPLIT) -> tuple[DataFrame, DataFrame]:
    before = F.col("fetched_at") < _ntz(split)
    return store_items.where(before), store_items.where(~before)


def _earlier(df: DataFrame, name: str, keys: list[str], warehouse: str | None, listed: bool = False) -> DataFrame:
    """Publish the state before an increment beside the table itself, whose readers never see the shorter part."""
    return publish_checked(df, table_path(df.sparkSession, f"{name}_before_increment", warehouse), keys, listed)[0]


def upsert_apps_incremental(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the earlier store records, then merge the later ones into the apps table."""
    early, late = split_store_items(read_table(spark, data_dir, "store_items"))
    current = _earlier(loading.load_apps(early), "apps", ["appid"], warehouse)
    merged = merging.upsert(current, loading.load_apps(late), ["appid"])
    return publish_apps(merged, warehouse)[0]


def upsert_tags_incremental(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the first part of the tag catalogue, then merge the rest into the tags table."""
    tag_list = read_table(spark, data_dir, "tag_list")
    current = _earlier(loading.load_tags(tag_list.where(F.col("tag_pos") < TAGS_SPLIT_POS)), "tags", ["tagid"], warehouse)
    incoming = loading.load_tags(tag_list.where(F.col("tag_pos") >= TAGS_SPLIT_POS))
    return publish_tags(merging.upsert(current, incoming, ["tagid"]), warehouse)[0]


def split_review_records(review_records: DataFrame, review_files: DataFrame,
                         split: dt.datetime = REVIEWS_SPLIT) -> tuple[DataFrame, DataFrame]:
    """Records of files modified before ``split`` (or not listed), and the rest."""
    later = review_files.where(F.col("modified_at") >= _ntz(split)).select("file_name")
    current = review_records.join(later, "file_name", "left_anti")
    incoming = review_records.join(later, "file_name", "left_semi")
    return current, incoming


def merged_reviews(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the earlier review files, then add the later ones' unseen review ids."""
    current_rows, incoming_rows = split_review_records(
        read_table(spark, data_dir, "review_records"), read_table(spark, data_dir, "review_files"))
    current = _earlier(without_erased(loading.load_reviews(current_rows), warehouse), "reviews", ["recommendationid"], warehouse)
    merged = merging.insert_new(current, loading.load_reviews(incoming_rows), ["recommendationid"])
    return publish_reviews(merged, warehouse)[0]


def insert_new_reviews_incremental(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reviews table after an incremental landing: unseen ids appended, current rows untouched."""
    return merged_reviews(spark, data_dir, warehouse)


def refresh_shared_reviewers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and republish the pair table from the merged reviews table."""
    return publish_pairs(merged_reviews(spark, data_dir, warehouse), warehouse)[0]


def table_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows before and after, keys added, and keys whose row differs (NULLs equal), as one row."""
    side = lambda df, name: df.select(*keys, row_digest([c for c in after.columns if c not in keys]).alias(name))
    both = side(before, "old").join(side(after, "new"), keys, "full_outer")
    there = lambda name: F.count(name).cast("bigint")
    return both.agg(there("old").alias("rows_before"), F.count_if(F.col("old").isNull()).alias("added"),
                    F.count_if(F.col("old") != F.col("new")).alias("changed"), there("new").alias("rows_after"))


def pair_changes(before: DataFrame, after: DataFrame, reviews: DataFrame, new: DataFrame) -> tuple[int, int, int, int]:
    """The figures of ``table_changes`` for a pair table whose ``reviews`` gained the ``new`` ones and lost none.

    No pair goes away then. A new review changes its game's review count, and with it every pair of the game;
    all other pairs stay as they were. They are counted from the reviews, since comparing the two tables
    row by row would shuffle both.
    """
    untouched = similarity.reviewer_apps(reviews).join(new.select("appid").distinct(), "appid", "left_anti")
    rows_before, rows_after = before.count(), after.count()
    return rows_before, rows_after - rows_before, rows_before - similarity.shared_reviewer_counts(untouched).count(), rows_after


def refresh_store_database(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge a new landing into all four tables and report per table what changed.

    Each table becomes current only after its check; the state before stays beside it. Applying
    the same landing again adds and changes nothing.
    """
    before = lambda name: read_published(spark, table_path(spark, f"{name}_before_increment", warehouse))
    keys = {"tags": ["tagid"], "apps": ["appid"], "reviews": ["recommendationid"]}
    after = {"tags": upsert_tags_incremental(spark, data_dir, warehouse), "apps": upsert_apps_incremental(spark, data_dir, warehouse),
             "reviews": merged_reviews(spark, data_dir, warehouse)}
    reports = [table_changes(before(name), table, keys[name]).select(F.lit(name).alias("table_name"), "*")
               for name, table in after.items()]
    pairs_before = _earlier(similarity.shared_reviewers(before("reviews")), "app_shared_reviewers", ["appid1", "appid2"], warehouse, listed=True)
    pairs = publish_pairs(after["reviews"], warehouse)[0]
    new = after["reviews"].join(before("reviews").select("recommendationid"), "recommendationid", "left_anti")
    changes = ("app_shared_reviewers", *pair_changes(pairs_before, pairs, after["reviews"], new))
    return reduce(DataFrame.unionByName, reports).unionByName(spark.createDataFrame([changes], reports[0].schema))


_LATER_FILES = "file_name IN (SELECT file_name FROM review_files WHERE modified_at >= TIMESTAMP '2026-12-05 00:00:00')"
_EARLY_REVIEWS = typed_reviews_sql(f"NOT ({_LATER_FILES})")
_LATE_REVIEWS = typed_reviews_sql(_LATER_FILES)
_MERGED_REVIEWS = f"""
SELECT * FROM ({_EARLY_REVIEWS}) c
UNION ALL
SELECT * FROM ({_LATE_REVIEWS}) i
WHERE i.recommendationid NOT IN (SELECT recommendationid FROM ({_EARLY_REVIEWS}) c2)"""

LOAD_TAGS_SQL = with_ctes(LOADED_TAGS_SQL, body="SELECT tagid, tagname FROM loaded_tags")

UPSERT_TAGS_INCREMENTAL_SQL = LOAD_TAGS_SQL

LOAD_APPS_SQL = typed_apps_sql()

UPSERT_APPS_INCREMENTAL_SQL = f"""
WITH cur AS ({typed_apps_sql("fetched_at < TIMESTAMP '2026-11-12 00:00:00'")}),
inc AS ({typed_apps_sql("fetched_at >= TIMESTAMP '2026-11-12 00:00:00'")})
SELECT * FROM cur WHERE appid NOT IN (SELECT appid FROM inc)
UNION ALL SELECT * FROM inc"""

LOAD_REVIEWS_SQL = typed_reviews_sql()

INSERT_NEW_REVIEWS_INCREMENTAL_SQL = _MERGED_REVIEWS

EXPORT_APP_LIST_SQL = "SELECT appid, name, last_modified, price_change_number FROM app_list"

PUBLISH_SHARED_REVIEWERS_SQL = SHARED_REVIEWERS_SQL

REFRESH_SHARED_REVIEWERS_SQL = with_ctes(
    f"loaded_reviews AS (SELECT recommendationid, appid, author.steamid AS steamid FROM ({_MERGED_REVIEWS}) m)",
    PAIR_TABLE_CTES,
    body="SELECT appid1, appid2, reviews1, reviews2, shared_reviewers FROM shared")

_EARLY_PAIRS = with_ctes(
    f"loaded_reviews AS (SELECT recommendationid, appid, author.steamid AS steamid FROM ({_EARLY_REVIEWS}) m)",
    PAIR_TABLE_CTES,
    body="SELECT appid1, appid2, reviews1, reviews2, shared_reviewers FROM shared")


def _changes_sql(name: str, before: str, after: str, *keys: str) -> str:
    same = " AND ".join(f"b.{key} = a.{key}" for key in keys)
    return f"""
SELECT '{name}' AS table_name, count(b.{keys[0]}) AS rows_before, count(*) FILTER (b.{keys[0]} IS NULL) AS added,
       count(*) FILTER (b.{keys[0]} = a.{keys[0]} AND a IS DISTINCT FROM b) AS changed, count(a.{keys[0]}) AS rows_after
FROM ({before}) b FULL JOIN ({after}) a ON {same}"""


REFRESH_STORE_DATABASE_SQL = " UNION ALL ".join([
    _changes_sql("tags", LOAD_TAGS_SQL.replace("FROM tag_list", f"FROM tag_list WHERE tag_pos < {TAGS_SPLIT_POS}"),
                 UPSERT_TAGS_INCREMENTAL_SQL, "tagid"),
    _changes_sql("apps", typed_apps_sql("fetched_at < TIMESTAMP '2026-11-12 00:00:00'"), UPSERT_APPS_INCREMENTAL_SQL, "appid"),
    _changes_sql("reviews", _EARLY_REVIEWS, _MERGED_REVIEWS, "recommendationid"),
    _changes_sql("app_shared_reviewers", _EARLY_PAIRS, REFRESH_SHARED_REVIEWERS_SQL, "appid1", "appid2")])

BUILD_STORE_DATABASE_SQL = f"""
SELECT 'tags' AS table_name, count(*)::BIGINT AS row_count FROM ({LOAD_TAGS_SQL}) t
UNION ALL SELECT 'apps', count(*)::BIGINT FROM ({LOAD_APPS_SQL}) a
UNION ALL SELECT 'reviews', count(*)::BIGINT FROM ({LOAD_REVIEWS_SQL}) r
UNION ALL SELECT 'app_shared_reviewers', count(*)::BIGINT FROM ({SHARED_REVIEWERS_SQL}) p"""
