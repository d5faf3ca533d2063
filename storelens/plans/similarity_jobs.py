"""Jobs of the similarity graph: memberships, pairs, scores and the games map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import loading, publishers, recommendations
from storelens.operators import similarity as sim
from storelens.operators.similar_pairs import pairs_above_jaccard
from storelens.sources.landing import read_table
from storelens.sources.tables import export_csv, read_csv, table_path

NODE_SCHEMA = "id int, label string, size double"
EDGE_SCHEMA = "source int, target int, weight double"
from storelens.plans.common import (
    LOADED_APPS_SQL, LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, loaded_apps, loaded_reviews, with_ctes)


def reviewer_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewer-to-app memberships of the loaded reviews."""
    return sim.reviewer_apps(loaded_reviews(spark, data_dir))


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded review rows per app."""
    return sim.review_counts(loaded_reviews(spark, data_dir))


def co_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reviewer with every unordered pair of the apps it reviewed."""
    return sim.co_review_pairs(sim.reviewer_apps(loaded_reviews(spark, data_dir)))


def reviewer_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps and pairs each reviewer adds to the pair build; spots the hot reviewers."""
    return sim.reviewer_pair_load(sim.reviewer_apps(loaded_reviews(spark, data_dir)))


def shared_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app pair table of shared reviewers (not yet published)."""
    return sim.shared_reviewers(loaded_reviews(spark, data_dir))


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-reviewer pairs scored by Jaccard, Dice, overlap and cosine."""
    return sim.pair_similarity(shared_reviewers(spark, data_dir))


def publisher_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared reviewers between publishers, for a publisher-level map."""
    return publishers.publisher_pair_overlap(loaded_apps(spark, data_dir), loaded_reviews(spark, data_dir))


def shared_reviewers_no_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair table built without loaded reviews that carry no author id.

    The load runs first (first record per id wins); the anonymous winners are then
    removed, so they add no reviewer, no pair and no review count.
    """
    records = read_table(spark, data_dir, "review_records")
    reviews = loading.load_reviews(records, extra=("anonymous",)).where(~F.col("anonymous"))
    return sim.shared_reviewers(reviews)


def games_map_nodes(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Node list of the games map, ordered by id, written as a CSV node list with a header."""
    path = table_path(spark, "exports/games_map/nodes", warehouse)
    export_csv(sim.graph_nodes(loaded_apps(spark, data_dir)), path)
    return read_csv(spark, path, NODE_SCHEMA).orderBy("id")


def _map_pairs(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    """Pairs above a Jaccard threshold among the apps that the map shows."""
    return pairs_above_jaccard(loaded_reviews(spark, data_dir).where(F.col("appid") < sim.MAP_MAX_APPID), threshold)


def games_map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge list of the games map: Jaccard strictly above 0.1, both ids below the cut."""
    return sim.graph_edges(sim.pair_similarity(_map_pairs(spark, data_dir, sim.MAP_JACCARD_THRESHOLD)))


def export_games_map_edges(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           metric: str = "jaccard", threshold: float = sim.MAP_JACCARD_THRESHOLD) -> DataFrame:
    """Write an edge list as CSV with a header, ordered by source and target; return it read back."""
    path = table_path(spark, f"exports/games_map/edges_{metric}", warehouse)
    pairs = _map_pairs(spark, data_dir, threshold) if metric == "jaccard" else shared_reviewers(spark, data_dir)
    export_csv(sim.graph_edges(sim.pair_similarity(pairs), metric=metric, threshold=threshold), path)
    return read_csv(spark, path, EDGE_SCHEMA).orderBy("source", "target")


def games_map_edges_csv(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The default edge list, written as CSV for a graph viewer."""
    return export_games_map_edges(spark, data_dir, warehouse)


def games_map_edges_overlap(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Alternative edge list weighted by the overlap coefficient, kept above 0.2, written as CSV."""
    return export_games_map_edges(spark, data_dir, warehouse, "overlap", sim.MAP_OVERLAP_THRESHOLD)


def top_similar_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's ten most similar apps by Jaccard."""
    return sim.nearest_apps(loaded_reviews(spark, data_dir))


def reviewer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten games for every reviewer, similar to those the reviewer voted up and not yet reviewed."""
    return recommendations.recommend_apps(loaded_reviews(spark, data_dir))


def graph_node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and weighted degree of each app in the default games map."""
    return sim.node_degrees(games_map_edges(spark, data_dir))


REVIEWER_APPS_SQL = with_ctes(LOADED_REVIEWS_SQL, body="SELECT DISTINCT steamid, appid FROM loaded_reviews")

REVIEW_COUNTS_SQL = with_ctes(
    LOADED_REVIEWS_SQL, body="SELECT appid, count(*) AS reviews FROM loaded_reviews GROUP BY appid")

CO_REVIEW_PAIRS_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT a.steamid, a.appid AS appid1, b.appid AS appid2
FROM (SELECT DISTINCT steamid, appid FROM loaded_reviews) a
JOIN (SELECT DISTINCT steamid, appid FROM loaded_reviews) b
  ON a.steamid = b.steamid AND a.appid < b.appid""")

REVIEWER_PAIR_LOAD_SQL = with_ctes(LOADED_REVIEWS_SQL, body="""
SELECT steamid, count(DISTINCT appid) AS apps,
       (count(DISTINCT appid) * (count(DISTINCT appid) - 1) // 2)::BIGINT AS pairs
FROM loaded_reviews GROUP BY steamid HAVING count(DISTINCT appid) >= 2""")

SHARED_REVIEWERS_SQL = with_ctes(
    LOADED_REVIEWS_SQL, PAIR_TABLE_CTES,
    body="SELECT appid1, appid2, reviews1, reviews2, shared_reviewers FROM shared")

PAIR_SIMILARITY_SQL = with_ctes(LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, body="SELECT * FROM similarity")

SHARED_REVIEWERS_NO_ANONYMOUS_SQL = with_ctes(
    LOADED_REVIEWS_SQL.replace("loaded_reviews AS", "all_reviews AS"),
    "loaded_reviews AS (SELECT * FROM all_reviews WHERE NOT anonymous)",
    PAIR_TABLE_CTES,
    body="SELECT appid1, appid2, reviews1, reviews2, shared_reviewers FROM shared")

GAMES_MAP_NODES_SQL = with_ctes(LOADED_APPS_SQL, body="""
SELECT appid AS id, name AS label, log(total_reviews + 1.0) / log(1.1) AS size
FROM loaded_apps WHERE appid < 500000 ORDER BY id""")

GAMES_MAP_EDGES_SQL = with_ctes(LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, body="""
SELECT appid1 AS source, appid2 AS target, jaccard AS weight FROM similarity
WHERE jaccard > 0.1 AND appid1 < 500000 AND appid2 < 500000 ORDER BY source, target""")

GAMES_MAP_EDGES_CSV_SQL = GAMES_MAP_EDGES_SQL

GAMES_MAP_EDGES_OVERLAP_SQL = with_ctes(LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, body="""
SELECT appid1 AS source, appid2 AS target, overlap AS weight FROM similarity
WHERE overlap > 0.2 AND appid1 < 500000 AND appid2 < 500000 ORDER BY source, target""")

TOP_SIMILAR_APPS_SQL = with_ctes(LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, body="""
SELECT appid, rank::INTEGER AS rank, other AS similar_appid, jaccard, shared_reviewers FROM (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY jaccard DESC, other) AS rank FROM (
    SELECT appid1 AS appid, appid2 AS other, jaccard, shared_reviewers FROM similarity
    UNION ALL
    SELECT appid2, appid1, jaccard, shared_reviewers FROM similarity) d) r
WHERE rank <= 10""")

REVIEWER_RECOMMENDATIONS_SQL = with_ctes(LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, """
directed AS (
  SELECT appid1 AS appid, appid2 AS other, jaccard FROM similarity
  UNION ALL SELECT appid2, appid1, jaccard FROM similarity),
neighbours AS (
  SELECT * FROM directed QUALIFY row_number() OVER (PARTITION BY appid ORDER BY jaccard DESC, other) <= 10),
liked AS (SELECT DISTINCT steamid, appid FROM loaded_reviews WHERE steamid <> 0 AND voted_up),
scored AS (
  SELECT l.steamid, n.other AS appid, round(sum(n.jaccard), 9) AS score
  FROM liked l JOIN neighbours n ON n.appid = l.appid
  LEFT JOIN memberships m ON m.steamid = l.steamid AND m.appid = n.other
  WHERE m.appid IS NULL GROUP BY 1, 2)""", body="""
SELECT steamid, row_number() OVER (PARTITION BY steamid ORDER BY score DESC, appid)::INTEGER AS rank, appid, score
FROM scored QUALIFY rank <= 10""")

GRAPH_NODE_DEGREES_SQL = with_ctes(LOADED_REVIEWS_SQL, PAIR_TABLE_CTES, body="""
SELECT appid, count(*) AS degree, sum(weight) AS weighted_degree FROM (
  SELECT appid1 AS appid, jaccard AS weight FROM similarity
  WHERE jaccard > 0.1 AND appid1 < 500000 AND appid2 < 500000
  UNION ALL
  SELECT appid2, jaccard FROM similarity
  WHERE jaccard > 0.1 AND appid1 < 500000 AND appid2 < 500000) e
GROUP BY appid""")

PUBLISHER_PAIR_OVERLAP_SQL = with_ctes(LOADED_APPS_SQL, LOADED_REVIEWS_SQL, """
memberships AS (SELECT DISTINCT steamid, appid FROM loaded_reviews),
published AS (SELECT DISTINCT appid, publisher FROM (SELECT appid, unnest(publishers) AS publisher FROM loaded_apps) u
              WHERE publisher IS NOT NULL),
links AS (
  SELECT DISTINCT p.publisher AS publisher1, q.publisher AS publisher2, a.steamid,
         least(a.appid, b.appid) AS appid1, greatest(a.appid, b.appid) AS appid2
  FROM memberships a JOIN memberships b ON a.steamid = b.steamid AND a.appid <> b.appid
  JOIN published p ON p.appid = a.appid JOIN published q ON q.appid = b.appid AND p.publisher < q.publisher
)""", body="""
SELECT publisher1, publisher2, count(DISTINCT (appid1, appid2)) AS app_pairs, count(*) AS pair_reviewers,
       count(DISTINCT steamid) AS shared_reviewers
FROM links GROUP BY 1, 2""")
