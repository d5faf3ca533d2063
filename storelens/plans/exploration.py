"""The exploration stage: the data behind the charts of releases, revenue and reviews, written as tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import catalog, distributions, releases
from storelens.plans import distribution_jobs as charts
from storelens.plans import release_jobs
from storelens.plans.common import loaded_apps
from storelens.session import save_round
from storelens.sources.tables import publish_checked, table_path


def write_exploration_data(apps: DataFrame, as_of: dt.date | None = None, years: Iterable[int] | None = None,
                           whitelist: list[int] | None = None, blacklist: list[int] | None = None, bin_width: int = 500,
                           histogram_max: int = 100_000, linear_range: tuple[int, int] = (100, 10_000),
                           log_range: tuple[int, int] = (10, -1), warehouse: str | None = None) -> DataFrame:
    """Publish eight chart tables under ``exploration/`` and report each one's rows and the games it shows.

    ``as_of`` is the last release day (default: today), ``years`` restricts the normalized calendar, the tag lists
    choose the games of the filtered revenue curve, and the ranges are the heatmaps' review axes; a negative end means
    the largest count. Every run publishes new versions. An empty table is published with its columns.
    """
    spark = apps.sparkSession
    # The landing is loaded once for all eight.
    apps = save_round(apps.select("appid", "name", "reviews", "release_date", "price", "tagids", "publishers"))
    written: dict[str, tuple[DataFrame, int]] = {}

    def write(name: str, table: DataFrame, *keys: str) -> DataFrame:
        written[name] = publish_checked(table, table_path(spark, f"exploration/{name}", warehouse), list(keys))
        return written[name][0]

    heatmap = lambda ends, scale: distributions.review_heatmap(apps, *ends, review_scale=scale)
    write("release_calendar_normalized", releases.normalized_releases(releases.daily_releases(apps, as_of, years)), "day")
    write("release_calendar_merged", releases.merged_year_releases(releases.daily_releases(apps, as_of)), "day")
    curve = write("revenue_curve", distributions.revenue_curve(catalog.paid_app_revenue(apps)), "rank")
    write("revenue_curve_tag_filtered", distributions.revenue_curve(catalog.paid_app_revenue(apps, whitelist, blacklist)), "rank")
    write("revenue_deciles", distributions.revenue_deciles(curve), "percent")
    write("review_histogram", distributions.review_histogram(apps, histogram_max, bin_width), "bin")
    write("review_heatmap_linear", heatmap(linear_range, "linear"), "x_bin", "y_bin")
    write("review_heatmap_log", heatmap(log_range, "log"), "x_bin", "y_bin")

    report = []
    for name, (table, rows) in written.items():
        counted = next((c for c in ("releases", "apps") if c in table.columns), None)
        shown = table.agg(F.sum(counted)).first()[0] or 0 if counted else written["revenue_curve"][1] if name == "revenue_deciles" else rows
        report.append((name, rows, shown))
    return spark.createDataFrame(report, "data_set string, row_count bigint, apps bigint")


def build_exploration_data(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The chart tables of a landing folder, with the settings of the single chart jobs."""
    years = range(release_jobs.FIRST_YEAR, release_jobs.LAST_YEAR + 1)
    return write_exploration_data(loaded_apps(spark, data_dir), release_jobs.AS_OF, years, [charts.CURVE_TAG], [], warehouse=warehouse)


def _size_sql(name: str, shown: str, sql: str) -> str:
    return f"SELECT '{name}' AS data_set, count(*) AS row_count, coalesce({shown}, 0)::BIGINT AS apps FROM ({sql})"


BUILD_EXPLORATION_DATA_SQL = " UNION ALL ".join([
    _size_sql("release_calendar_normalized", "sum(releases)", release_jobs.RELEASE_CALENDAR_NORMALIZED_SQL),
    _size_sql("release_calendar_merged", "sum(releases)", release_jobs.RELEASE_CALENDAR_MERGED_SQL),
    _size_sql("revenue_curve", "count(*)", charts.REVENUE_CURVE_SQL),
    _size_sql("revenue_curve_tag_filtered", "count(*)", charts.REVENUE_CURVE_TAG_FILTERED_SQL),
    _size_sql("revenue_deciles", f"(SELECT count(*) FROM ({charts.REVENUE_CURVE_SQL}))", charts.REVENUE_DECILES_SQL),
    _size_sql("review_histogram", "sum(apps)", charts.REVIEW_HISTOGRAM_SQL),
    _size_sql("review_heatmap_linear", "sum(apps)", charts.REVIEW_HEATMAP_LINEAR_SQL),
    _size_sql("review_heatmap_log", "sum(apps)", charts.REVIEW_HEATMAP_LOG_SQL)])
