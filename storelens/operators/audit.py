"""Audits of the landing data: review files, fetch progress, rejects, duplicates, gaps.

Each audit is a set of grouped aggregates and equi-joins on file name or app
id. Per-file record counts use distinct positions, aggregated partially before
the shuffle, so the one very large review file is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import BLANKS, row_digest
from pyspark.sql.window import Window

from storelens.operators.loading import GOOD_REVIEW_FILE

FAILED_SUFFIX = "-failed.json"
_TRAILING_BLANKS = r"\s+$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_EDGE_BLANKS = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _ends_array(tail: Column) -> Column:
    """The file text, trailing white space removed, ends with ``]``."""
    return F.regexp_replace(tail, _TRAILING_BLANKS, "").endswith("]")


def _decimal_name(appid: Column, suffix: str) -> Column:
    """The landing file name of an app id written in plain decimal."""
    return F.concat(appid.cast("bigint").cast("string"), F.lit(suffix))


def positions_per_file(review_records: DataFrame) -> DataFrame:
    """Distinct record positions per landed file name."""
    return (review_records.select("file_name", "rec_pos").distinct()
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("positions")))


def review_file_status(review_files: DataFrame, review_records: DataFrame) -> DataFrame:
    """One row per non-empty landed review file: complete, failed or corrupt.

    Failed fetches also report the resume cursor, the last line of the file.
    Record counts are distinct positions; a corrupt file has no count.
    """
    files = review_files.where(F.col("size_bytes") > 0)
    status = (F.when(F.col("file_name").endswith(FAILED_SUFFIX), F.lit("failed"))
              .when(_ends_array(F.col("tail")), F.lit("complete"))
              .otherwise(F.lit("corrupt")))
    # The cursor is the last non-empty line: trailing blanks go first, then the text after the last break.
    last_line = F.regexp_replace(
        F.element_at(F.split(F.regexp_replace(F.col("tail"), _TRAILING_BLANKS, ""), "\n"), -1), _EDGE_BLANKS, "")
    counted = files.join(positions_per_file(review_records), "file_name", "left")
    with_status = counted.withColumn("status", status)
    return with_status.select(
        "file_name",
        F.regexp_extract("file_name", r"^([0-9]+)", 1).try_cast("int").alias("appid"),
        "status",
        F.when(F.col("status") == "corrupt", F.lit(None).cast("bigint"))
         .otherwise(F.coalesce("positions", F.lit(0)).cast("bigint")).alias("reviews"),
        F.when(F.col("status") == "failed", last_line).alias("cursor"))


def good_file_appids(review_files: DataFrame) -> DataFrame:
    """File names of complete review files (non-empty, ending with ``]``)."""
    return review_files.where((F.col("size_bytes") > 0) & _ends_array(F.col("tail"))).select("file_name")


def pending_review_apps(app_list: DataFrame, review_files: DataFrame) -> DataFrame:
    """Listed apps that still need a review fetch, with whether a failed file exists.

    An app is done when ``<appid>.json`` is listed, non-empty and complete; apps
    with only a failed, truncated or empty file, or none, are pending.
    """
    apps = app_list.select("appid").distinct()
    good = good_file_appids(review_files).withColumn("_good", F.lit(True))
    failed = review_files.select("file_name").withColumn("_failed", F.lit(True))
    named = apps.select("appid", _decimal_name(F.col("appid"), ".json").alias("_good_name"),
                        _decimal_name(F.col("appid"), FAILED_SUFFIX).alias("_failed_name"))
    pending = named.join(good, named["_good_name"] == good["file_name"], "left_anti")
    flagged = pending.join(failed, pending["_failed_name"] == failed["file_name"], "left")
    return flagged.select(F.col("appid").cast("bigint"),
                          F.coalesce("_failed", F.lit(False)).alias("has_failed_file"))


def review_coverage(apps: DataFrame, review_files: DataFrame, review_records: DataFrame) -> DataFrame:
    """Landed against expected reviews per app, plus an overall row with appid NULL.

    landed counts distinct positions of ``<appid>.json`` when that file is
    complete; ratio is landed / expected, NULL when expected is 0 or NULL.
    """
    complete = review_files.where(_ends_array(F.col("tail"))).select("file_name")
    landed = positions_per_file(review_records).join(complete, "file_name")
    per_app = (apps.select("appid", F.col("reviews.total_reviews").cast("bigint").alias("expected"),
                           _decimal_name(F.col("appid"), ".json").alias("file_name"))
               .join(landed, "file_name", "left")
               .select("appid", "expected",
                       F.coalesce("positions", F.lit(0)).cast("bigint").alias("landed")))
    total = per_app.agg(F.sum("expected").cast("bigint").alias("expected"),
                        F.sum("landed").cast("bigint").alias("landed")) \
        .select(F.lit(None).cast("int").alias("appid"), "expected", "landed")
    rows = per_app.unionByName(total)
    ratio = F.when((F.col("expected").isNull()) | (F.col("expected") == 0), F.lit(None)) \
        .otherwise(F.col("landed") / F.col("expected")).cast("double")
    return rows.select("appid", "expected", "landed", ratio.alias("ratio"))


def review_load_rejects(review_records: DataFrame) -> DataFrame:
    """Landed record positions the review load does not keep, with the first reason that applies.

    A position is a (file_name, rec_pos); its rows are copies. Kept positions
    hold the first record of their id among good files; a kept position with
    more than one row is reported as a double landing.
    """
    positions = review_records.groupBy("file_name", "rec_pos").agg(
        F.count(F.lit(1)).alias("rows"), F.first("recommendationid").alias("recommendationid"))
    good_name = F.col("file_name").rlike(GOOD_REVIEW_FILE)
    id_ok = F.col("recommendationid").rlike(_INTEGER_TEXT) & \
        F.trim("recommendationid", F.lit(BLANKS)).try_cast("bigint").isNotNull()
    typed = positions.withColumn("_id", F.when(good_name & id_ok, F.trim("recommendationid", F.lit(BLANKS)).try_cast("bigint")))
    # Only positions that can be kept are ranked, so rows without a usable id
    # (failed files, bad names or ids) never gather under one NULL window key.
    first = Window.partitionBy("_id").orderBy("file_name", "rec_pos")
    candidates = typed.where(F.col("_id").isNotNull()).withColumn("_kept", F.row_number().over(first) == 1)
    ranked = candidates.unionByName(typed.where(F.col("_id").isNull()).withColumn("_kept", F.lit(False)))
    reason = (F.when(F.col("_kept"), F.lit("double_landing"))
              .when(F.col("file_name").endswith(FAILED_SUFFIX), F.lit("failed_file"))
              .when(~good_name, F.lit("bad_name"))
              .when(~id_ok, F.lit("bad_id"))
              .otherwise(F.lit("repeat_id")))
    out = ranked.where(~F.col("_kept") | (F.col("rows") > 1))
    return out.select("file_name", "rec_pos", "recommendationid", reason.alias("reason"),
                      (F.col("rows") - F.when(F.col("_kept"), 1).otherwise(0)).cast("bigint").alias("extra_rows"))


def duplicate_review_ids(review_records: DataFrame) -> DataFrame:
    """Review ids held by more than one landed row, across all files.

    exact_copies counts rows beyond the distinct rows; differs tells whether two
    rows disagree outside file name and position (NULL equal to NULL). Rows are
    compared by digests, so review texts stay out of the shuffle.
    """
    content = [c for c in review_records.columns if c not in ("file_name", "rec_pos")]
    rows = review_records.select(
        F.trim("recommendationid", F.lit(BLANKS)).try_cast("bigint").alias("_id"), "file_name", "rec_pos",
        row_digest(content).alias("_content")).where(F.col("_id").isNotNull())
    per_file = rows.groupBy("_id", "file_name", "rec_pos", "_content").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_file.groupBy("_id").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.countDistinct("file_name").alias("files"),
        (F.min("_content") != F.max("_content")).alias("differs"))
    return per_id.where(F.col("records") > 1).select(
        F.col("_id").alias("recommendationid"), "records", "files",
        (F.col("records") - F.col("_distinct_rows")).alias("exact_copies"), "differs")


def _comparable(c: Column, kind: str) -> Column:
    """Make map-holding columns comparable: maps become key-sorted entry lists."""
    if kind == "map":
        return F.array_sort(F.map_entries(c))
    if kind == "reviews":
        return F.when(c.isNull(), F.lit(None)).otherwise(
            F.struct(F.array_sort(F.map_entries(c["summary_filtered"])).alias("summary_filtered")))
    return c


def store_item_conflicts(store_items: DataFrame) -> DataFrame:
    """Apps with more than one landed store record, their versions and the record the load keeps."""
    version = F.struct(
        F.col("name"), _comparable(F.col("reviews"), "reviews").alias("reviews"), F.col("release"),
        F.col("tags"), F.col("basic_info"),
        _comparable(F.col("best_purchase_option"), "map").alias("best_purchase_option"))
    grouped = store_items.groupBy("appid").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("batch_file").alias("batch_files"),
        F.countDistinct(version).alias("versions"),
        F.max(F.struct("batch_file", "item_pos")).alias("_kept"))
    return grouped.where(F.col("records") > 1).select(
        "appid", "records", "batch_files", "versions",
        F.col("_kept.batch_file").alias("kept_batch"), F.col("_kept.item_pos").alias("kept_pos"))


def catalog_gaps(app_list: DataFrame, store_items: DataFrame, review_files: DataFrame) -> DataFrame:
    """Apps missing from the app list, the store items or the review files."""
    listed = app_list.select("appid").distinct().withColumn("listed", F.lit(True))
    stored = store_items.select("appid").distinct().withColumn("has_store_item", F.lit(True))
    digits = F.regexp_extract("file_name", r"^([0-9]+)(-failed)?\.json$", 1)
    suffix = F.when(F.col("file_name").endswith(FAILED_SUFFIX), F.lit(FAILED_SUFFIX)).otherwise(F.lit(".json"))
    files = (review_files.where(digits != "")
             .select(digits.try_cast("bigint").alias("appid"), "file_name", suffix.alias("_suffix"))
             .where(F.col("appid").isNotNull()
                    & (F.concat(F.col("appid").cast("string"), F.col("_suffix")) == F.col("file_name")))
             .select("appid").distinct().withColumn("has_review_file", F.lit(True)))
    apps = listed.join(stored, "appid", "full_outer").join(files, "appid", "left")
    flags = apps.select("appid", F.coalesce("listed", F.lit(False)).alias("listed"),
                        F.coalesce("has_store_item", F.lit(False)).alias("has_store_item"),
                        F.coalesce("has_review_file", F.lit(False)).alias("has_review_file"))
    return flags.where(~(F.col("listed") & F.col("has_store_item") & F.col("has_review_file")))


def fetch_plan(apps: DataFrame, review_files: DataFrame, review_records: DataFrame) -> DataFrame:
    """How far the review fetch of the given apps has come, and a row with appid NULL for all of them.

    An app is pending until its review file is complete. ``cursor`` is where a failed fetch of a
    pending app stopped.
    """
    names = apps.select("appid", F.col("reviews.total_reviews").cast("bigint").alias("expected"),
                        _decimal_name(F.col("appid"), ".json").alias("file_name"),
                        _decimal_name(F.col("appid"), FAILED_SUFFIX).alias("failed_name"))
    good = good_file_appids(review_files)
    landed = positions_per_file(review_records).join(good, "file_name", "right") \
        .select("file_name", F.coalesce("positions", F.lit(0)).alias("landed"))
    last_line = F.regexp_replace(F.substring_index(F.regexp_replace("tail", _TRAILING_BLANKS, ""), "\n", -1), _EDGE_BLANKS, "")
    stopped = review_files.select(F.col("file_name").alias("failed_name"), last_line.alias("cursor"))
    per_app = names.join(landed, "file_name", "left").join(stopped, "failed_name", "left").select(
        "appid", "expected", F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
        F.col("landed").isNull().alias("pending"), F.when(F.col("landed").isNull(), F.col("cursor")).alias("cursor"))
    total = per_app.agg(F.coalesce(F.sum("expected"), F.lit(0)).alias("expected"), F.coalesce(F.sum("landed"), F.lit(0)).alias("landed"),
                        F.coalesce(F.bool_or("pending"), F.lit(False)).alias("pending"))
    return per_app.unionByName(total.select(F.lit(None).cast("int").alias("appid"), "*", F.lit(None).cast("string").alias("cursor")))
