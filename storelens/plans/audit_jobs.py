"""Audit jobs over the landing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import audit
from storelens.plans.common import LOADED_APPS_SQL, loaded_apps, with_ctes
from storelens.sources.landing import read_table

# Tag whose apps' review fetch is followed closely.
FOLLOWED_TAG = 913553


def review_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty landed review file as complete, failed or corrupt."""
    return audit.review_file_status(read_table(spark, data_dir, "review_files"),
                                    read_table(spark, data_dir, "review_records"))


def pending_review_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed apps that still need a review fetch."""
    return audit.pending_review_apps(read_table(spark, data_dir, "app_list"),
                                     read_table(spark, data_dir, "review_files"))


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed against expected review counts per app and overall."""
    return audit.review_coverage(loaded_apps(spark, data_dir), read_table(spark, data_dir, "review_files"),
                                 read_table(spark, data_dir, "review_records"))


def chosen_apps_fetch_plan(spark: SparkSession, data_dir: str, apps: DataFrame | None = None) -> DataFrame:
    """Fetch progress of chosen apps (column ``appid``); by default the apps tagged ``FOLLOWED_TAG``."""
    loaded = loaded_apps(spark, data_dir)
    chosen = loaded.where(F.array_contains("tagids.tagid", FOLLOWED_TAG)) if apps is None else loaded.join(apps, "appid", "left_semi")
    return audit.fetch_plan(chosen, read_table(spark, data_dir, "review_files"), read_table(spark, data_dir, "review_records"))


def review_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed review records the load does not keep, with their reason."""
    return audit.review_load_rejects(read_table(spark, data_dir, "review_records"))


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids landed more than once."""
    return audit.duplicate_review_ids(read_table(spark, data_dir, "review_records"))


def store_item_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps with more than one landed store record."""
    return audit.store_item_conflicts(read_table(spark, data_dir, "store_items"))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps missing from one of the landing sources."""
    return audit.catalog_gaps(read_table(spark, data_dir, "app_list"), read_table(spark, data_dir, "store_items"),
                              read_table(spark, data_dir, "review_files"))


_POSITIONS = "positions AS (SELECT file_name, count(DISTINCT rec_pos) AS n FROM review_records GROUP BY file_name)"

REVIEW_FILE_STATUS_SQL = with_ctes(_POSITIONS, body=r"""
SELECT f.file_name, CAST(regexp_extract(f.file_name, '^([0-9]+)', 1) AS INTEGER) AS appid, s.status,
       CASE WHEN s.status = 'corrupt' THEN NULL ELSE coalesce(p.n, 0) END::BIGINT AS reviews,
       CASE WHEN s.status = 'failed' THEN regexp_replace(string_split(regexp_replace(f.tail, '\s+$', ''), chr(10))[-1], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') END AS cursor
FROM review_files f
JOIN (SELECT file_name, CASE WHEN suffix(file_name, '-failed.json') THEN 'failed'
                             WHEN suffix(regexp_replace(tail, '\s+$', ''), ']') THEN 'complete'
                             ELSE 'corrupt' END AS status
      FROM review_files) s ON s.file_name = f.file_name
LEFT JOIN positions p ON p.file_name = f.file_name
WHERE f.size_bytes > 0""")

PENDING_REVIEW_APPS_SQL = r"""
SELECT DISTINCT a.appid, (a.appid::VARCHAR || '-failed.json') IN (SELECT file_name FROM review_files) AS has_failed_file
FROM app_list a
WHERE (a.appid::VARCHAR || '.json') NOT IN (
  SELECT file_name FROM review_files
  WHERE size_bytes > 0 AND suffix(regexp_replace(tail, '\s+$', ''), ']'))"""

REVIEW_COVERAGE_SQL = with_ctes(LOADED_APPS_SQL, _POSITIONS, r"""
per_app AS (
  SELECT a.appid, a.total_reviews::BIGINT AS expected, coalesce(l.n, 0)::BIGINT AS landed
  FROM loaded_apps a LEFT JOIN (
    SELECT p.file_name, p.n FROM positions p JOIN review_files f ON f.file_name = p.file_name
    WHERE suffix(regexp_replace(f.tail, '\s+$', ''), ']')) l
  ON l.file_name = a.appid::VARCHAR || '.json')""", body="""
SELECT appid, expected, landed,
       CASE WHEN expected IS NULL OR expected = 0 THEN NULL ELSE landed::DOUBLE / expected END AS ratio
FROM (SELECT * FROM per_app
      UNION ALL SELECT NULL, sum(expected)::BIGINT, sum(landed)::BIGINT FROM per_app) r""")

REVIEW_LOAD_REJECTS_SQL = r"""
WITH pos AS (
  SELECT file_name, rec_pos, count(*) AS n_rows, any_value(recommendationid) AS recommendationid,
         regexp_matches(file_name, '^[0-9]+\.json$') AS good_name,
         TRY_CAST(trim(any_value(recommendationid)) AS BIGINT) AS id
  FROM review_records GROUP BY file_name, rec_pos),
ranked AS (
  SELECT *, good_name AND id IS NOT NULL AND
            row_number() OVER (PARTITION BY CASE WHEN good_name THEN id END ORDER BY file_name, rec_pos) = 1
            AS kept
  FROM pos)
SELECT file_name, rec_pos, recommendationid,
       CASE WHEN kept THEN 'double_landing'
            WHEN suffix(file_name, '-failed.json') THEN 'failed_file'
            WHEN NOT good_name THEN 'bad_name'
            WHEN id IS NULL THEN 'bad_id'
            ELSE 'repeat_id' END AS reason,
       (n_rows - CASE WHEN kept THEN 1 ELSE 0 END)::BIGINT AS extra_rows
FROM ranked WHERE NOT kept OR n_rows > 1"""

DUPLICATE_REVIEW_IDS_SQL = """
WITH r AS (SELECT *, TRY_CAST(trim(recommendationid) AS BIGINT) AS id FROM review_records)
SELECT id AS recommendationid, count(*) AS records, count(DISTINCT file_name) AS files,
       count(*) - count(DISTINCT (recommendationid, file_name, rec_pos, author, review, timestamp_created,
         timestamp_updated, voted_up, votes_funny, weighted_vote_score, comment_count, steam_purchase,
         received_for_free, written_during_early_access, primarily_steam_deck)) AS exact_copies,
       count(DISTINCT (recommendationid, author, review, timestamp_created,
         timestamp_updated, voted_up, votes_funny, weighted_vote_score, comment_count, steam_purchase,
         received_for_free, written_during_early_access, primarily_steam_deck)) > 1 AS differs
FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

STORE_ITEM_CONFLICTS_SQL = """
SELECT appid, count(*) AS records, count(DISTINCT batch_file) AS batch_files,
       count(DISTINCT (name,
         CASE WHEN reviews IS NULL THEN NULL
              ELSE list_sort(map_entries(reviews.summary_filtered)) END,
         release, tags, basic_info, list_sort(map_entries(best_purchase_option)))) AS versions,
       arg_max(batch_file, (batch_file, item_pos)) AS kept_batch,
       arg_max(item_pos, (batch_file, item_pos)) AS kept_pos
FROM store_items GROUP BY appid HAVING count(*) > 1"""

CATALOG_GAPS_SQL = r"""
WITH ids AS (SELECT appid FROM app_list UNION SELECT appid FROM store_items),
files AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '^([0-9]+)', 1) AS BIGINT) AS appid FROM review_files
  WHERE file_name = TRY_CAST(regexp_extract(file_name, '^([0-9]+)', 1) AS BIGINT)::VARCHAR || '.json'
     OR file_name = TRY_CAST(regexp_extract(file_name, '^([0-9]+)', 1) AS BIGINT)::VARCHAR || '-failed.json')
SELECT appid, listed, has_store_item, has_review_file FROM (
  SELECT i.appid,
         i.appid IN (SELECT appid FROM app_list) AS listed,
         i.appid IN (SELECT appid FROM store_items) AS has_store_item,
         i.appid IN (SELECT appid FROM files WHERE appid IS NOT NULL) AS has_review_file
  FROM ids i) g
WHERE NOT (listed AND has_store_item AND has_review_file)"""
