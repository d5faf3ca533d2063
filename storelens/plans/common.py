"""Shared inputs of the jobs: the loaded tags, apps and reviews of a landing folder.

The SQL constants state the same loads in plain SQL over the landing tables
(registered as views under their names); the test suite runs them on DuckDB
to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import loading
from storelens.sources.landing import read_table


def loaded_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_tags(read_table(spark, data_dir, "tag_list"))


def loaded_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_apps(read_table(spark, data_dir, "store_items"))


def loaded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_reviews(read_table(spark, data_dir, "review_records"))


# Loaded apps as flat columns: last record per app by (batch_file, item_pos).
LOADED_APPS_SQL = r"""
loaded_apps AS (
  SELECT CAST(appid AS INTEGER) AS appid, name,
    CASE WHEN reviews IS NULL OR reviews.summary_filtered IS NULL
              OR NOT map_contains(reviews.summary_filtered, 'review_count') THEN 0
         ELSE CAST(trim(reviews.summary_filtered['review_count']) AS INTEGER) END AS total_reviews,
    CASE WHEN reviews IS NULL OR reviews.summary_filtered IS NULL
              OR NOT map_contains(reviews.summary_filtered, 'percent_positive') THEN 0
         ELSE CAST(trim(reviews.summary_filtered['percent_positive']) AS INTEGER) END AS percent_positive,
    CASE WHEN release.steam_release_date IS NULL OR release.steam_release_date = 0 THEN NULL
         ELSE make_timestamp(release.steam_release_date * 1000000) END AS release_date,
    CASE WHEN best_purchase_option IS NULL
              OR NOT map_contains(best_purchase_option, 'final_price_in_cents') THEN CAST(0 AS DECIMAL(12,2))
         ELSE CAST(CAST(trim(best_purchase_option['final_price_in_cents']) AS BIGINT) / 100.0 AS DECIMAL(12,2))
    END AS price,
    coalesce(tags, []) AS tags,
    coalesce(list_transform(basic_info.publishers, lambda p: p.name), []) AS publishers
  FROM (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY batch_file DESC, item_pos DESC) AS rn
    FROM store_items) s
  WHERE rn = 1
)"""

# Loaded tags: integer id, name of the largest position per id.
LOADED_TAGS_SQL = r"""
loaded_tags AS (
  SELECT tagid, tagname FROM (
    SELECT CAST(trim(tagid) AS INTEGER) AS tagid, name AS tagname,
           row_number() OVER (PARTITION BY CAST(trim(tagid) AS INTEGER) ORDER BY tag_pos DESC) AS rn
    FROM tag_list) t
  WHERE rn = 1
)"""

# Loaded reviews as flat columns: good files only, first record per id by (file_name, rec_pos).
LOADED_REVIEWS_SQL = r"""
loaded_reviews AS (
  SELECT CAST(trim(recommendationid) AS BIGINT) AS recommendationid,
         CAST(regexp_extract(file_name, '^([0-9]+)', 1) AS INTEGER) AS appid,
         coalesce(CAST(trim(author.steamid) AS BIGINT), 0) AS steamid,
         author.steamid IS NULL AS anonymous,
         author.playtime_at_review AS playtime_at_review,
         review, voted_up, votes_funny, received_for_free, written_during_early_access,
         primarily_steam_deck,
         CAST(weighted_vote_score AS DECIMAL(38,20)) AS weighted_vote_score,
         make_timestamp(timestamp_created * 1000000) AS timestamp_created,
         make_timestamp(timestamp_updated * 1000000) AS timestamp_updated
  FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(trim(recommendationid) AS BIGINT)
                                 ORDER BY file_name, rec_pos) AS rn
    FROM review_records
    WHERE regexp_matches(file_name, '^[0-9]+\.json$')) r
  WHERE rn = 1
)"""

# Pair table over loaded reviews: distinct common reviewers and each side's review rows.
PAIR_TABLE_CTES = r"""
memberships AS (SELECT DISTINCT steamid, appid FROM loaded_reviews),
counts AS (SELECT appid, count(*) AS reviews FROM loaded_reviews GROUP BY appid),
pairs AS (
  SELECT a.appid AS appid1, b.appid AS appid2, count(*) AS shared_reviewers
  FROM memberships a JOIN memberships b ON a.steamid = b.steamid AND a.appid < b.appid
  GROUP BY 1, 2
),
shared AS (
  SELECT p.appid1, p.appid2, c1.reviews AS reviews1, c2.reviews AS reviews2, p.shared_reviewers
  FROM pairs p JOIN counts c1 ON c1.appid = p.appid1 JOIN counts c2 ON c2.appid = p.appid2
),
similarity AS (
  SELECT *, shared_reviewers::DOUBLE / (reviews1 + reviews2 - shared_reviewers) AS jaccard,
         2.0 * shared_reviewers / (reviews1 + reviews2) AS dice,
         shared_reviewers::DOUBLE / least(reviews1, reviews2) AS overlap,
         shared_reviewers / sqrt(reviews1::DOUBLE * reviews2) AS cosine
  FROM shared
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Join CTE fragments and a final SELECT into one statement."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body


def _figure(key: str) -> str:
    m = "reviews.summary_filtered"
    return (f"CASE WHEN reviews IS NULL OR {m} IS NULL OR NOT map_contains({m}, '{key}') THEN 0 "
            f"ELSE CAST(trim({m}['{key}']) AS INTEGER) END")


# Typed apps rows (all columns of the apps table) from store_items rows.
TYPED_APPS_SELECT = f"""
  CAST(appid AS INTEGER) AS appid, name,
  struct_pack(total_reviews := {_figure('review_count')}, percent_positive := {_figure('percent_positive')},
              review_score := {_figure('review_score')}) AS reviews,
  CASE WHEN release.steam_release_date IS NULL OR release.steam_release_date = 0 THEN NULL
       ELSE make_timestamp(release.steam_release_date * 1000000) END AS release_date,
  coalesce(tags, []) AS tagids,
  coalesce(list_transform(basic_info.publishers, lambda p: p.name), []) AS publishers,
  coalesce(list_transform(basic_info.developers, lambda p: p.name), []) AS developers,
  CASE WHEN best_purchase_option IS NULL
            OR NOT map_contains(best_purchase_option, 'final_price_in_cents') THEN CAST(0 AS DECIMAL(12,2))
       ELSE CAST(CAST(trim(best_purchase_option['final_price_in_cents']) AS BIGINT) / 100.0 AS DECIMAL(12,2))
  END AS price"""


def typed_apps_sql(where: str = "TRUE") -> str:
    """Full apps table over the store_items rows matching ``where``, last record per app."""
    return f"""
SELECT {TYPED_APPS_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY batch_file DESC, item_pos DESC) AS rn
  FROM store_items WHERE {where}) s
WHERE rn = 1"""


# Typed reviews rows (all columns of the reviews table) from review_records rows.
TYPED_REVIEWS_SELECT = """
  CAST(trim(recommendationid) AS BIGINT) AS recommendationid,
  CAST(regexp_extract(file_name, '^([0-9]+)', 1) AS INTEGER) AS appid,
  struct_pack(steamid := coalesce(CAST(trim(author.steamid) AS BIGINT), 0),
              num_games_owned := author.num_games_owned, num_reviews := author.num_reviews,
              playtime_forever := author.playtime_forever,
              playtime_last_two_weeks := author.playtime_last_two_weeks,
              playtime_at_review := author.playtime_at_review,
              last_played := make_timestamp(author.last_played * 1000000)) AS author,
  review, make_timestamp(timestamp_created * 1000000) AS timestamp_created,
  make_timestamp(timestamp_updated * 1000000) AS timestamp_updated,
  voted_up, votes_funny, CAST(weighted_vote_score AS DECIMAL(38,20)) AS weighted_vote_score,
  comment_count, steam_purchase, received_for_free, written_during_early_access, primarily_steam_deck"""


def typed_reviews_sql(where: str = "TRUE") -> str:
    """Full reviews table over good-file review_records rows matching ``where``, first record per id."""
    return rf"""
SELECT {TYPED_REVIEWS_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(trim(recommendationid) AS BIGINT)
                               ORDER BY file_name, rec_pos) AS rn
  FROM review_records
  WHERE regexp_matches(file_name, '^[0-9]+\.json$') AND ({where})) r
WHERE rn = 1"""
