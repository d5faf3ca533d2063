"""Distribution jobs: review histogram, heatmaps, revenue curves and deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import catalog, distributions, revenue_summaries
from storelens.plans.common import LOADED_APPS_SQL, loaded_apps, with_ctes
from storelens.sources.tables import publish_checked, table_path

# Tag of the filtered revenue curve.
CURVE_TAG = 913553


def review_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps per 500-review bin up to 100,000 reviews, empty bins included."""
    return distributions.review_histogram(loaded_apps(spark, data_dir))


def review_heatmap_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-count by percent-positive heatmap, linear bins up to the largest count."""
    return distributions.review_heatmap(loaded_apps(spark, data_dir))


def review_heatmap_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap of apps with 100 to 10,000 reviews; linear bins start at 0."""
    return distributions.review_heatmap(loaded_apps(spark, data_dir), review_min=100, review_max=10000)


def review_heatmap_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap with log-spaced review bins from 10 up to the largest count."""
    return distributions.review_heatmap(loaded_apps(spark, data_dir), review_min=10, review_scale="log")


def revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-app revenue estimates in ascending order, numbered from 0."""
    return distributions.revenue_curve(catalog.paid_app_revenue(loaded_apps(spark, data_dir)))


def revenue_curve_tag_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue curve of the paid apps carrying one tag."""
    paid = catalog.paid_app_revenue(loaded_apps(spark, data_dir), whitelist=[CURVE_TAG], blacklist=[])
    return distributions.revenue_curve(paid)


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guide-line positions and revenues at every tenth percentile of the curve."""
    return distributions.revenue_deciles(revenue_curve(spark, data_dir))


def approx_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at every tenth percentile from a quantile summary, no sort."""
    return distributions.approx_revenue_deciles(catalog.paid_app_revenue(loaded_apps(spark, data_dir)))


def tag_year_revenue_quantiles(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Revenue deciles per tag and release year, and per tag over all years, from stored summaries.

    Publishes the summaries as table ``tag_year_revenue``; all figures come from that table.
    """
    apps = loaded_apps(spark, data_dir)
    summaries = revenue_summaries.tag_year_summaries(apps, catalog.paid_app_revenue(apps))
    stored = publish_checked(summaries, table_path(spark, "tag_year_revenue", warehouse), ["tagid", "year"])[0]
    years = stored.where("year is not null")
    return revenue_summaries.revenue_percentiles(years.unionByName(revenue_summaries.all_years(stored)))


REVIEW_HISTOGRAM_SQL = with_ctes(LOADED_APPS_SQL, body="""
SELECT g.bin::INTEGER AS bin, (g.bin * 500)::BIGINT AS lo, ((g.bin + 1) * 500)::BIGINT AS hi,
       coalesce(c.apps, 0)::BIGINT AS apps
FROM range(200) g(bin) LEFT JOIN (
  SELECT least(total_reviews // 500, 199) AS bin, count(*) AS apps FROM loaded_apps
  WHERE total_reviews BETWEEN 0 AND 100000 GROUP BY 1) c ON c.bin = g.bin""")


def _linear_heatmap_sql(review_min: str, top: str) -> str:
    return with_ctes(LOADED_APPS_SQL, f"m AS ({top})", body=f"""
SELECT x_bin::INTEGER AS x_bin, y_bin::INTEGER AS y_bin, m.top * x_bin / 99.0 AS x_lo,
       m.top * (x_bin + 1) / 99.0 AS x_hi, count(*) AS apps
FROM (SELECT least((total_reviews::BIGINT * 99) // (SELECT top FROM m), 98) AS x_bin,
             least(percent_positive, 99) AS y_bin
      FROM loaded_apps
      WHERE total_reviews IS NOT NULL AND percent_positive BETWEEN 0 AND 100
        AND total_reviews >= {review_min} AND total_reviews <= (SELECT top FROM m)
        AND (SELECT top FROM m) > 0) b, m
GROUP BY b.x_bin, b.y_bin, m.top""")


REVIEW_HEATMAP_DEFAULT_SQL = _linear_heatmap_sql("0", "SELECT max(total_reviews) AS top FROM loaded_apps")
REVIEW_HEATMAP_LINEAR_SQL = _linear_heatmap_sql("100", "SELECT 10000 AS top")

REVIEW_HEATMAP_LOG_SQL = with_ctes(
    LOADED_APPS_SQL,
    "m AS (SELECT max(total_reviews)::DOUBLE AS top FROM loaded_apps)",
    """edges AS (
  SELECT i, CASE WHEN i = 0 THEN 10.0 WHEN i = 99 THEN m.top
                 ELSE pow(10, log10(10) + i * (log10(m.top) - log10(10)) / 99) END AS e
  FROM range(100) r(i), m WHERE m.top > 10)""",
    body="""
SELECT x_bin::INTEGER AS x_bin, y_bin::INTEGER AS y_bin, lo.e AS x_lo, hi.e AS x_hi, count(*) AS apps
FROM (SELECT least((SELECT count(*) FROM edges WHERE e <= a.total_reviews) - 1, 98) AS x_bin,
             least(percent_positive, 99) AS y_bin
      FROM loaded_apps a
      WHERE total_reviews IS NOT NULL AND percent_positive BETWEEN 0 AND 100
        AND total_reviews >= 10 AND total_reviews <= (SELECT top FROM m)
        AND (SELECT top FROM m) > 10) b
JOIN edges lo ON lo.i = b.x_bin JOIN edges hi ON hi.i = b.x_bin + 1
GROUP BY 1, 2, 3, 4""")

_PAID_REVENUE = "(price * CAST(total_reviews AS DECIMAL(10,0)) * 24.5)"

REVENUE_CURVE_SQL = with_ctes(LOADED_APPS_SQL, body=f"""
SELECT (row_number() OVER (ORDER BY r) - 1)::BIGINT AS rank, r AS revenue_estimate
FROM (SELECT {_PAID_REVENUE} AS r FROM loaded_apps WHERE price > 0) p WHERE r IS NOT NULL""")

REVENUE_CURVE_TAG_FILTERED_SQL = with_ctes(LOADED_APPS_SQL, body=f"""
SELECT (row_number() OVER (ORDER BY r) - 1)::BIGINT AS rank, r AS revenue_estimate
FROM (SELECT {_PAID_REVENUE} AS r FROM loaded_apps
      WHERE price > 0 AND list_contains(list_transform(tags, lambda t: t.tagid), {CURVE_TAG})) p
WHERE r IS NOT NULL""")

REVENUE_DECILES_SQL = with_ctes(
    LOADED_APPS_SQL,
    f"v AS (SELECT {_PAID_REVENUE}::DOUBLE AS r FROM loaded_apps WHERE price > 0 AND total_reviews IS NOT NULL)",
    body="""
SELECT (i * 10)::INTEGER AS percent, ((SELECT count(*) FROM v) - 1) * i * 10 / 100.0 AS position,
       q[i + 1] AS revenue
FROM (SELECT quantile_cont(r, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q
      FROM v HAVING count(*) > 0) s, range(11) t(i)""")
