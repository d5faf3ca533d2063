"""Release-calendar jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import releases
from storelens.plans.common import LOADED_APPS_SQL, loaded_apps, loaded_tags, with_ctes

# Cut-off day and year span of the calendar reports.
AS_OF = dt.date(2025, 12, 31)
FIRST_YEAR, LAST_YEAR = 2010, 2025


def released_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps released on or before the cut-off, in 2010 to 2025."""
    return releases.released_apps(loaded_apps(spark, data_dir), AS_OF, range(FIRST_YEAR, LAST_YEAR + 1))


def tag_release_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps and store reviews per tag and release year, to see which tags grow."""
    return releases.tag_release_trends(loaded_apps(spark, data_dir), loaded_tags(spark, data_dir), AS_OF)


def daily_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases per day up to the cut-off."""
    return releases.daily_releases(loaded_apps(spark, data_dir), AS_OF)


def release_calendar_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily releases of 2010 to 2025 over each year's busiest day."""
    daily = releases.daily_releases(loaded_apps(spark, data_dir), AS_OF, range(FIRST_YEAR, LAST_YEAR + 1))
    return releases.normalized_releases(daily)


def release_calendar_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """All years' daily releases folded onto one leap year."""
    return releases.merged_year_releases(releases.daily_releases(loaded_apps(spark, data_dir), AS_OF))


def release_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of 2010 to 2025 with week column, weekday and normalized releases."""
    values = release_calendar_normalized(spark, data_dir)
    return releases.release_calendar(values, FIRST_YEAR, LAST_YEAR) \
        .select("day", "year", "dayofyear", "weekday", "week", "value")


def release_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps, paid apps, mean paid price and store reviews per release year."""
    return releases.release_year_summary(loaded_apps(spark, data_dir))


def publisher_release_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of releases per publisher, with gaps of at most 30 days."""
    return releases.publisher_release_runs(loaded_apps(spark, data_dir), AS_OF)


_RELEASED = """
released AS (
  SELECT appid, CAST(release_date AS DATE) AS day FROM loaded_apps
  WHERE release_date IS NOT NULL AND CAST(release_date AS DATE) <= DATE '2025-12-31'
)"""

RELEASED_APPS_SQL = with_ctes(LOADED_APPS_SQL, _RELEASED, body="""
SELECT appid, day AS release_day FROM released WHERE year(day) BETWEEN 2010 AND 2025""")

DAILY_RELEASES_SQL = with_ctes(LOADED_APPS_SQL, _RELEASED, body="""
SELECT day, count(*) AS releases FROM released GROUP BY day ORDER BY day""")

RELEASE_CALENDAR_NORMALIZED_SQL = with_ctes(LOADED_APPS_SQL, _RELEASED, body="""
SELECT day, releases, releases / max(releases) OVER (PARTITION BY year(day)) AS normalized
FROM (SELECT day, count(*) AS releases FROM released WHERE year(day) BETWEEN 2010 AND 2025 GROUP BY day) d""")

RELEASE_CALENDAR_MERGED_SQL = with_ctes(LOADED_APPS_SQL, _RELEASED, body="""
SELECT make_date(2000, month(day), day(day)) AS day, count(*) AS releases FROM released GROUP BY 1""")

RELEASE_CALENDAR_GRID_SQL = with_ctes(LOADED_APPS_SQL, _RELEASED, body="""
SELECT g.day, year(g.day)::INTEGER AS year, dayofyear(g.day)::INTEGER AS dayofyear,
       isodow(g.day)::INTEGER - 1 AS weekday,
       ((dayofyear(g.day) - 1 + isodow(make_date(year(g.day), 1, 1)) - 1) // 7)::INTEGER AS week,
       n.normalized AS value
FROM (SELECT CAST(d AS DATE) AS day FROM range(DATE '2010-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)) g
LEFT JOIN (
  SELECT day, releases / max(releases) OVER (PARTITION BY year(day)) AS normalized
  FROM (SELECT day, count(*) AS releases FROM released WHERE year(day) BETWEEN 2010 AND 2025 GROUP BY day) d
) n ON n.day = g.day""")

RELEASE_YEAR_SUMMARY_SQL = with_ctes(LOADED_APPS_SQL, body="""
SELECT year(release_date)::INTEGER AS year, count(*) AS apps, count(*) FILTER (WHERE price > 0) AS paid_apps,
       avg(price) FILTER (WHERE price > 0)::DOUBLE AS avg_paid_price,
       sum(total_reviews)::BIGINT AS store_reviews
FROM loaded_apps GROUP BY 1""")


PUBLISHER_RELEASE_RUNS_SQL = with_ctes(LOADED_APPS_SQL, _RELEASED, body="""
SELECT publisher, min(day) AS first_day, max(day) AS last_day, count(*) AS releases
FROM (SELECT *, sum(starts) OVER (PARTITION BY publisher ORDER BY day, appid) AS run
      FROM (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY publisher ORDER BY day, appid) <= 30 THEN 0 ELSE 1 END AS starts
            FROM (SELECT DISTINCT a.appid, r.day, p.publisher
                  FROM loaded_apps a JOIN released r USING (appid), unnest(a.publishers) AS p(publisher)
                  WHERE p.publisher IS NOT NULL)))
GROUP BY publisher, run""")
