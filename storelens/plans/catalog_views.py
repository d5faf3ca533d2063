"""The store's tables and views, registered by name for Spark SQL.

``register_catalog`` exposes the typed tables (``apps``, ``tags``, ``reviews``,
``app_shared_reviewers``) and four views on them: the apps view with revenue and
tag names, the pair table with its similarity scores, and the games-map node and
edge lists. The tag filter is registered as a SQL function as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import revenue_estimate
from storelens.functions.sql import register_tags_filter
from storelens.operators import catalog, similarity
from storelens.plans.common import (
    LOADED_APPS_SQL, LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, loaded_apps, loaded_reviews, loaded_tags, with_ctes)

VIEWS = ("apps", "tags", "reviews", "app_shared_reviewers", "apps_view", "app_shared_reviewers_view",
         "games_map_nodes_gephi_view", "games_map_edges_gephi_view")


def register_catalog(spark: SparkSession, tables: dict) -> list[str]:
    """Register ``tables`` (name -> DataFrame of apps, tags, reviews, optionally the pairs) and the views.

    When ``app_shared_reviewers`` is not given it is built from ``reviews``.
    Returns the registered names.
    """
    apps, tags, reviews = tables["apps"], tables["tags"], tables["reviews"]
    pairs = tables.get("app_shared_reviewers")
    if pairs is None:
        pairs = similarity.shared_reviewers(reviews)
    views = {
        "apps": apps, "tags": tags, "reviews": reviews, "app_shared_reviewers": pairs,
        "apps_view": catalog.resolve_tag_names(
            apps.withColumn("revenue_estimate", revenue_estimate("price", F.col("reviews.total_reviews"))), tags),
        "app_shared_reviewers_view": similarity.pair_similarity(pairs),
    }
    views["games_map_nodes_gephi_view"] = similarity.graph_nodes(apps)
    views["games_map_edges_gephi_view"] = similarity.graph_edges(views["app_shared_reviewers_view"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_tags_filter(spark)
    return list(views)


SIMILAR_GAMES = """
SELECT s.appid1, s.appid2, a.name AS name1, b.name AS name2, s.jaccard,
       a.revenue_estimate AS revenue1, b.revenue_estimate AS revenue2
FROM app_shared_reviewers_view s
LEFT JOIN apps_view a ON a.appid = s.appid1
LEFT JOIN apps_view b ON b.appid = s.appid2
WHERE s.jaccard > 0.1"""


def query_catalog(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Answer a SQL statement over the tables and views of a landing folder.

    The names live in a session of their own, so views of the caller's session stay as they are.
    """
    own = spark.newSession()
    register_catalog(own, {"apps": loaded_apps(own, data_dir), "tags": loaded_tags(own, data_dir),
                           "reviews": loaded_reviews(own, data_dir)})
    return own.sql(statement)


def sql_catalogue_similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of similar games with their names and revenue estimates, asked in SQL."""
    return query_catalog(spark, data_dir, SIMILAR_GAMES)


SQL_CATALOGUE_SIMILAR_GAMES_SQL = with_ctes(LOADED_APPS_SQL, LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, body="""
SELECT s.appid1, s.appid2, a.name AS name1, b.name AS name2, s.jaccard,
       CAST(a.price * a.total_reviews * 24.5 AS DECIMAL(27,3)) AS revenue1,
       CAST(b.price * b.total_reviews * 24.5 AS DECIMAL(27,3)) AS revenue2
FROM similarity s LEFT JOIN loaded_apps a ON a.appid = s.appid1 LEFT JOIN loaded_apps b ON b.appid = s.appid2
WHERE s.jaccard > 0.1""")
