"""Jobs over the loaded reviews: per-app profiles, monthly volume, reviewers, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import coordination, loading, profiles, review_stats, review_trends, review_words
from storelens.plans.common import (
    LOADED_APPS_SQL, LOADED_REVIEWS_SQL, LOADED_TAGS_SQL, PAIR_TABLE_CTES, loaded_apps, loaded_reviews, loaded_tags, with_ctes)
from storelens.sources.landing import read_table
from storelens.sources.tables import publish_checked, table_path


def app_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, reviewers, positive share, median playtime and date range per app."""
    return review_stats.app_review_summary(loaded_reviews(spark, data_dir))


def review_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, positive and edited reviews per app and creation month."""
    return review_stats.review_monthly_volume(loaded_reviews(spark, data_dir))


def store_vs_loaded_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store percent positive against the positive share of the loaded reviews."""
    return review_stats.store_vs_loaded_positivity(loaded_apps(spark, data_dir), loaded_reviews(spark, data_dir))


def helpful_reviews_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most helpful reviews of each app."""
    return review_stats.helpful_reviews(loaded_reviews(spark, data_dir), 3)


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each app's loaded reviews by language."""
    return review_stats.review_language_mix(loaded_reviews(spark, data_dir), read_table(spark, data_dir, "review_languages"))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, apps, positive votes and first and last review per reviewer."""
    return review_stats.reviewer_activity(loaded_reviews(spark, data_dir))


def review_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymous, free, early-access, deck, blank and bogus-vote counts per app."""
    records = read_table(spark, data_dir, "review_records")
    return review_stats.review_quality_flags(loading.load_reviews(records, extra=("anonymous",)))


def review_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text length statistics per app."""
    return review_stats.review_text_stats(loaded_reviews(spark, data_dir))


def next_game_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which games reviewers go on to after each game."""
    return review_trends.next_game_moves(loaded_reviews(spark, data_dir))


def review_surge_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly reviews per game, with weeks of unusually many negative ones marked."""
    return review_trends.review_surge_weeks(loaded_reviews(spark, data_dir))


def coordinated_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of reviewers who reviewed two or more of the same games within a day of each other."""
    return coordination.coordinated_reviewers(loaded_reviews(spark, data_dir))


def app_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words typical of each game's reviews and rare in those of other games."""
    return review_words.distinctive_words(loaded_reviews(spark, data_dir))


def publish_game_profiles(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the ``game_profiles`` table: one wide row per game for dashboards. A rerun replaces it."""
    rows = profiles.game_profiles(loaded_apps(spark, data_dir), loaded_tags(spark, data_dir), loaded_reviews(spark, data_dir),
                                  read_table(spark, data_dir, "review_languages"))
    return publish_checked(rows, table_path(spark, "game_profiles", warehouse), ["appid"])[0]


APP_REVIEW_SUMMARY_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT appid, count(*) AS reviews, count(DISTINCT steamid) AS reviewers,
       count(*) FILTER (WHERE voted_up) AS positive,
       (count(*) FILTER (WHERE voted_up))::DOUBLE / count(*) AS positive_share,
       median(playtime_at_review)::DOUBLE AS median_playtime,
       min(timestamp_created) AS first_review, max(timestamp_created) AS last_review
FROM loaded_reviews GROUP BY appid""")

REVIEW_MONTHLY_VOLUME_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT appid, CAST(date_trunc('month', timestamp_created) AS DATE) AS month, count(*) AS reviews,
       count(*) FILTER (WHERE voted_up) AS positive,
       count(*) FILTER (WHERE timestamp_updated > timestamp_created) AS edited
FROM loaded_reviews GROUP BY 1, 2""")

STORE_VS_LOADED_POSITIVITY_SQL = with_ctes(LOADED_APPS_SQL, LOADED_REVIEWS_SQL, body="""
SELECT a.appid, a.percent_positive AS store_percent, r.loaded_percent,
       r.loaded_percent - a.percent_positive AS gap
FROM loaded_apps a JOIN (
  SELECT appid, 100.0 * count(*) FILTER (WHERE voted_up) / count(*) AS loaded_percent
  FROM loaded_reviews GROUP BY appid) r ON r.appid = a.appid""")

HELPFUL_REVIEWS_TOP3_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT appid, rank::INTEGER AS rank, recommendationid, weighted_vote_score FROM (
  SELECT appid, recommendationid, weighted_vote_score,
         row_number() OVER (PARTITION BY appid ORDER BY weighted_vote_score DESC, recommendationid) AS rank
  FROM loaded_reviews WHERE weighted_vote_score IS NOT NULL) r
WHERE rank <= 3""")

REVIEWER_ACTIVITY_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT steamid, count(*) AS reviews, count(DISTINCT appid) AS apps,
       count(*) FILTER (WHERE voted_up) AS positive,
       min(timestamp_created) AS first_review, max(timestamp_created) AS last_review
FROM loaded_reviews GROUP BY steamid""")

REVIEW_QUALITY_FLAGS_SQL = with_ctes(LOADED_REVIEWS_SQL, body=r"""
SELECT appid, count(*) AS reviews,
       count(*) FILTER (WHERE anonymous) AS anonymous,
       count(*) FILTER (WHERE received_for_free) AS free,
       count(*) FILTER (WHERE written_during_early_access) AS early_access,
       count(*) FILTER (WHERE primarily_steam_deck) AS deck,
       count(*) FILTER (WHERE primarily_steam_deck IS NULL) AS deck_unknown,
       count(*) FILTER (WHERE review IS NULL
                        OR regexp_matches(review, '^[\s\p{Z}\x{85}\x{0B}]*$')) AS blank,
       count(*) FILTER (WHERE votes_funny = 4294967295) AS bogus_funny
FROM loaded_reviews GROUP BY appid""")

REVIEW_TEXT_STATS_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT appid, count(review) AS texts, avg(length(review))::DOUBLE AS avg_chars,
       max(length(review))::INTEGER AS max_chars,
       count(*) FILTER (WHERE length(review) > 8000) AS long_reviews
FROM loaded_reviews GROUP BY appid""")

NEXT_GAME_MOVES_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT from_appid, to_appid, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_appid) AS share,
       median(seconds) / 86400 AS median_days
FROM (SELECT appid AS from_appid, lead(appid) OVER w AS to_appid, epoch(lead(created) OVER w) - epoch(created) AS seconds
      FROM (SELECT steamid, appid, min(timestamp_created) AS created FROM loaded_reviews
            WHERE steamid <> 0 AND timestamp_created IS NOT NULL GROUP BY 1, 2)
      WINDOW w AS (PARTITION BY steamid ORDER BY created, appid))
WHERE to_appid IS NOT NULL
GROUP BY 1, 2""")

REVIEW_SURGE_WEEKS_SQL = with_ctes(LOADED_REVIEWS_SQL, """
weekly AS (
  SELECT appid, CAST(date_trunc('week', timestamp_created) AS DATE) AS week, count(*) AS reviews,
         count(*) FILTER (NOT voted_up) AS negative
  FROM loaded_reviews WHERE timestamp_created IS NOT NULL GROUP BY 1, 2
),
levels AS (
  SELECT w.*, CASE WHEN w.week - (SELECT min(f.week) FROM weekly f WHERE f.appid = w.appid) >= 182 THEN
           (SELECT coalesce(sum(b.negative), 0) FROM weekly b
            WHERE b.appid = w.appid AND b.week < w.week AND b.week >= w.week - 182) / 26.0::DOUBLE END AS usual
  FROM weekly w
)""", body="SELECT *, coalesce(negative >= 5 AND negative > 3 * usual, false) AS surge FROM levels")

COORDINATED_REVIEWERS_SQL = with_ctes(LOADED_REVIEWS_SQL, """
firsts AS (
  SELECT steamid, appid, epoch(timestamp_created) AS at, voted_up FROM loaded_reviews
  WHERE steamid <> 0 AND timestamp_created IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY steamid, appid ORDER BY timestamp_created, recommendationid) = 1
)""", body="""
SELECT a.steamid AS steamid1, b.steamid AS steamid2, count(*) AS apps, count(*) FILTER (a.voted_up = b.voted_up) AS agreeing
FROM firsts a JOIN firsts b ON a.appid = b.appid AND a.steamid < b.steamid AND abs(a.at - b.at) <= 86400
GROUP BY 1, 2 HAVING count(*) > 1""")

APP_DISTINCTIVE_WORDS_SQL = with_ctes(LOADED_REVIEWS_SQL, r"""
used AS (
  SELECT appid, word, count(*) AS reviews
  FROM (SELECT appid, unnest(list_distinct(regexp_extract_all(lower(review), '[\p{L}\p{M}]+'))) AS word FROM loaded_reviews)
  GROUP BY 1, 2
),
scored AS (
  SELECT u.appid, word, reviews,
         round(reviews / n * ln((SELECT count(DISTINCT appid) FROM loaded_reviews) / count(*) OVER (PARTITION BY word)), 9) AS score
  FROM used u JOIN (SELECT appid, count(*) AS n FROM loaded_reviews GROUP BY 1) s ON s.appid = u.appid
)""", body="""
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY score DESC, word)::INTEGER AS rank, word, reviews, score
FROM scored WHERE reviews >= 3 AND score > 0
QUALIFY rank <= 10""")

PUBLISH_GAME_PROFILES_SQL = with_ctes(LOADED_APPS_SQL, LOADED_TAGS_SQL, LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, """
top_tags AS (
  SELECT appid, tagname AS top_tag
  FROM (SELECT appid, unnest(tags) AS tag FROM loaded_apps) a JOIN loaded_tags t ON t.tagid = a.tag.tagid
  QUALIFY row_number() OVER (PARTITION BY appid ORDER BY a.tag.weight DESC NULLS LAST, t.tagid) = 1
),
totals AS (
  SELECT appid, count(*) AS reviews, count(DISTINCT steamid) AS reviewers, count(*) FILTER (voted_up) / count(*) AS positive_share
  FROM loaded_reviews GROUP BY 1
),
main AS (
  SELECT appid, language AS main_language FROM loaded_reviews JOIN review_languages USING (recommendationid)
  WHERE language IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY appid ORDER BY count(*) DESC, language) = 1
),
nearest AS (
  SELECT appid, other AS similar_appid, jaccard
  FROM (SELECT appid1 AS appid, appid2 AS other, jaccard FROM similarity UNION ALL SELECT appid2, appid1, jaccard FROM similarity)
  QUALIFY row_number() OVER (PARTITION BY appid ORDER BY jaccard DESC, other) = 1
)""", body="""
SELECT appid, name, price, price * CAST(total_reviews AS DECIMAL(10,0)) * 24.5 AS revenue_estimate, top_tag,
       coalesce(reviews, 0) AS reviews, coalesce(reviewers, 0) AS reviewers, positive_share, main_language, similar_appid, jaccard
FROM loaded_apps LEFT JOIN top_tags USING (appid) LEFT JOIN totals USING (appid)
LEFT JOIN main USING (appid) LEFT JOIN nearest USING (appid)""")
