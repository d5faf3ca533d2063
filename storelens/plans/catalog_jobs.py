"""Catalogue jobs: the apps view, tag filter, revenue lists and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.functions.sql import register_tags_filter
from storelens.operators import catalog
from storelens.plans.common import LOADED_APPS_SQL, LOADED_TAGS_SQL, loaded_apps, loaded_tags, with_ctes
from storelens.sources.landing import read_table

# Tag test of the tag-filter report: apps carrying both 1044906 and 392787 but not 538811.
REPORT_WHITELIST = [1044906, 392787]
REPORT_BLACKLIST = [538811]


def apps_catalog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """All apps with the exact revenue estimate and weighted tag names."""
    return catalog.catalog_view(loaded_apps(spark, data_dir), loaded_tags(spark, data_dir))


def tag_filtered_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag whitelist/blacklist test evaluated on every app."""
    return catalog.tag_filtered(loaded_apps(spark, data_dir), REPORT_WHITELIST, REPORT_BLACKLIST)


def tags_filter_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag test called by name from SQL text, with NULL, whitelist and blacklist arguments."""
    register_tags_filter(spark)
    return spark.sql("""
        SELECT appid,
               tags_filter(tagids, NULL, NULL) AS passes_none,
               tags_filter(tagids, array(1044906, 392787), array()) AS passes_white,
               tags_filter(tagids, array(), array(538811, NULL)) AS passes_black
        FROM {apps}""", apps=loaded_apps(spark, data_dir))


def paid_app_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid apps with their revenue estimate; paid apps without reviews stay at 0."""
    return catalog.paid_app_revenue(loaded_apps(spark, data_dir))


def app_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-app store review summary and release date."""
    return catalog.app_review_stats(loaded_apps(spark, data_dir))


def total_store_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed store reviews over all apps and over the listed apps."""
    return catalog.total_store_reviews(loaded_apps(spark, data_dir), read_table(spark, data_dir, "app_list"))


def rescale_percent_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent positive mapped onto -1..1."""
    return catalog.rescaled_percent_positive(loaded_apps(spark, data_dir))


def publisher_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps, reviews and revenue per publisher."""
    return catalog.publisher_revenue(loaded_apps(spark, data_dir))


def tag_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps, paid apps, revenue and mean percent positive per known tag."""
    return catalog.tag_revenue_summary(loaded_apps(spark, data_dir), loaded_tags(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps per pair of tag ids carried together."""
    return catalog.tag_cooccurrence(loaded_apps(spark, data_dir))


_REVENUE = "(price * CAST(total_reviews AS DECIMAL(10,0)) * 24.5)"

APPS_CATALOG_VIEW_SQL = with_ctes(LOADED_APPS_SQL, LOADED_TAGS_SQL, body=f"""
SELECT a.appid, a.name, a.total_reviews, a.price, {_REVENUE} AS revenue_estimate, n.tagnames
FROM loaded_apps a LEFT JOIN (
  SELECT appid, list(struct_pack(tagname := tagname, weight := weight) ORDER BY pos) AS tagnames
  FROM (SELECT a.appid, u.pos, u.tag.weight AS weight, t.tagname
        FROM loaded_apps a,
             LATERAL (SELECT unnest(a.tags) AS tag, generate_subscripts(a.tags, 1) AS pos) u
        JOIN loaded_tags t ON t.tagid = u.tag.tagid) x
  GROUP BY appid) n ON n.appid = a.appid""")

_TAG_IDS = "list_filter(list_transform(tags, lambda t: t.tagid), lambda x: x IS NOT NULL)"
_TAGS_FILTER = """
  (coalesce(len({w}) = 0, true) OR len(list_intersect(""" + _TAG_IDS + """, {w})) = len({w}))
  AND NOT coalesce(len(list_intersect(""" + _TAG_IDS + """,
                                      list_filter({b}, lambda x: x IS NOT NULL))) > 0, false)"""


def _tags_filter_sql(whitelist: str, blacklist: str) -> str:
    return _TAGS_FILTER.format(w=whitelist, b=blacklist)


TAG_FILTERED_APPS_SQL = with_ctes(LOADED_APPS_SQL, body=f"""
SELECT appid, {_tags_filter_sql('[1044906, 392787]::INTEGER[]', '[538811]::INTEGER[]')} AS passes
FROM loaded_apps""")

TAGS_FILTER_SQL_SQL = with_ctes(LOADED_APPS_SQL, body=f"""
SELECT appid,
  {_tags_filter_sql('NULL::INTEGER[]', 'NULL::INTEGER[]')} AS passes_none,
  {_tags_filter_sql('[1044906, 392787]::INTEGER[]', '[]::INTEGER[]')} AS passes_white,
  {_tags_filter_sql('[]::INTEGER[]', '[538811, NULL]::INTEGER[]')} AS passes_black
FROM loaded_apps""")

PAID_APP_REVENUE_SQL = with_ctes(LOADED_APPS_SQL, body=f"""
SELECT appid, price, total_reviews, {_REVENUE} AS revenue_estimate
FROM loaded_apps WHERE price > 0""")

APP_REVIEW_STATS_SQL = with_ctes(LOADED_APPS_SQL, body="""
SELECT appid, name, total_reviews, percent_positive, release_date FROM loaded_apps""")

TOTAL_STORE_REVIEWS_SQL = with_ctes(LOADED_APPS_SQL, body="""
SELECT sum(total_reviews)::BIGINT AS all_apps,
       sum(total_reviews) FILTER (WHERE appid IN (SELECT CAST(appid AS INTEGER) FROM app_list))::BIGINT
         AS listed_apps
FROM loaded_apps""")

RESCALE_PERCENT_POSITIVE_SQL = with_ctes(LOADED_APPS_SQL, body="""
SELECT appid, -1.0 + (percent_positive - 0) * 2.0 / 100.0 AS score FROM loaded_apps""")

PUBLISHER_REVENUE_SQL = with_ctes(LOADED_APPS_SQL, body=f"""
SELECT publisher, count(*) AS apps, count(*) FILTER (WHERE price > 0) AS paid_apps,
       sum(total_reviews)::BIGINT AS store_reviews,
       coalesce(sum({_REVENUE}), 0)::DECIMAL(38,3) AS revenue_estimate
FROM (SELECT *, unnest(list_distinct(publishers)) AS publisher FROM loaded_apps) p
GROUP BY publisher""")

TAG_REVENUE_SUMMARY_SQL = with_ctes(LOADED_APPS_SQL, LOADED_TAGS_SQL, body=f"""
SELECT t.tagid, t.tagname, count(*) AS apps, count(*) FILTER (WHERE price > 0) AS paid_apps,
       coalesce(sum({_REVENUE}), 0)::DECIMAL(38,3) AS revenue_estimate,
       avg(percent_positive)::DOUBLE AS avg_percent_positive
FROM (SELECT *, unnest(list_distinct(list_filter(list_transform(tags, lambda t: t.tagid),
                                                 lambda x: x IS NOT NULL))) AS tid
      FROM loaded_apps) a
JOIN loaded_tags t ON t.tagid = a.tid
GROUP BY t.tagid, t.tagname""")

TAG_COOCCURRENCE_SQL = with_ctes(LOADED_APPS_SQL, body="""
SELECT a.tid AS tagid1, b.tid AS tagid2, count(*) AS apps FROM
  (SELECT DISTINCT appid, unnest(list_transform(tags, lambda t: t.tagid)) AS tid FROM loaded_apps) a
  JOIN (SELECT DISTINCT appid, unnest(list_transform(tags, lambda t: t.tagid)) AS tid FROM loaded_apps) b
  ON a.appid = b.appid AND a.tid < b.tid
GROUP BY 1, 2""")
