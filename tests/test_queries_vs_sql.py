"""Every job with a SQL statement of its result must match that SQL run on DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from storelens.plans import (
    audit_jobs, catalog_jobs, catalog_views, distribution_jobs, exploration, release_jobs, review_jobs, similarity_jobs, store_jobs)
from storelens.streaming import jobs as stream_jobs

CASES = [
    (similarity_jobs, "reviewer_apps"), (similarity_jobs, "review_counts"),
    (similarity_jobs, "co_review_pairs"), (similarity_jobs, "reviewer_pair_load"),
    (similarity_jobs, "shared_reviewers"), (similarity_jobs, "pair_similarity"),
    (similarity_jobs, "shared_reviewers_no_anonymous"), (similarity_jobs, "games_map_nodes"),
    (similarity_jobs, "games_map_edges"), (similarity_jobs, "games_map_edges_csv"),
    (similarity_jobs, "games_map_edges_overlap"),
    (similarity_jobs, "top_similar_apps"), (similarity_jobs, "graph_node_degrees"),
    (catalog_jobs, "apps_catalog_view"), (catalog_jobs, "tag_filtered_apps"),
    (catalog_jobs, "tags_filter_sql"), (catalog_jobs, "paid_app_revenue"),
    (catalog_jobs, "app_review_stats"), (catalog_jobs, "total_store_reviews"),
    (catalog_jobs, "rescale_percent_positive"), (catalog_jobs, "publisher_revenue"),
    (catalog_jobs, "tag_revenue_summary"), (catalog_jobs, "tag_cooccurrence"),
    (distribution_jobs, "review_histogram"), (distribution_jobs, "review_heatmap_default"),
    (distribution_jobs, "review_heatmap_linear"), (distribution_jobs, "review_heatmap_log"),
    (distribution_jobs, "revenue_curve"), (distribution_jobs, "revenue_curve_tag_filtered"),
    (distribution_jobs, "revenue_deciles"),
    (release_jobs, "released_apps"), (release_jobs, "daily_releases"),
    (release_jobs, "release_calendar_normalized"), (release_jobs, "release_calendar_merged"),
    (release_jobs, "release_calendar_grid"), (release_jobs, "release_year_summary"),
    (review_jobs, "app_review_summary"), (review_jobs, "review_monthly_volume"),
    (review_jobs, "store_vs_loaded_positivity"), (review_jobs, "helpful_reviews_top3"),
    (review_jobs, "reviewer_activity"), (review_jobs, "review_quality_flags"),
    (review_jobs, "review_text_stats"),
    (audit_jobs, "review_file_status"), (audit_jobs, "pending_review_apps"),
    (audit_jobs, "review_coverage"), (audit_jobs, "review_load_rejects"),
    (audit_jobs, "duplicate_review_ids"), (audit_jobs, "store_item_conflicts"),
    (audit_jobs, "catalog_gaps"),
    (store_jobs, "load_tags"), (store_jobs, "load_apps"), (store_jobs, "load_reviews"),
    (store_jobs, "export_app_list"), (store_jobs, "upsert_apps_incremental"),
    (store_jobs, "upsert_tags_incremental"), (store_jobs, "insert_new_reviews_incremental"),
    (store_jobs, "publish_shared_reviewers"), (store_jobs, "build_store_database"),
    (store_jobs, "refresh_shared_reviewers"), (store_jobs, "refresh_store_database"),
    (similarity_jobs, "reviewer_recommendations"),
    (stream_jobs, "stream_daily_review_volume"),
    (similarity_jobs, "publisher_pair_overlap"), (catalog_views, "sql_catalogue_similar_games"),
    (release_jobs, "publisher_release_runs"), (review_jobs, "next_game_moves"), (review_jobs, "review_surge_weeks"),
    (review_jobs, "coordinated_reviewers"), (review_jobs, "app_distinctive_words"), (review_jobs, "publish_game_profiles"),
    (exploration, "build_exploration_data"),
]

# Jobs whose result equals another job's statement.
SAME_AS = {
    "stream_load_reviews": store_jobs.LOAD_REVIEWS_SQL,
    "stream_app_review_counts": similarity_jobs.REVIEW_COUNTS_SQL,
    "stream_upsert_apps": store_jobs.LOAD_APPS_SQL,
    "stream_shared_reviewers": similarity_jobs.SHARED_REVIEWERS_SQL,
    "stream_pair_similarity": similarity_jobs.PAIR_SIMILARITY_SQL,
}


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_small_scale(spark, sf001, module, name):
    assert_same_rows(getattr(module, name)(spark, sf001), sf001, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", sorted(SAME_AS))
def test_streams_end_state(spark, sf001, name):
    assert_same_rows(getattr(stream_jobs, name)(spark, sf001), sf001, SAME_AS[name])


@pytest.mark.parametrize("module,name", [
    (similarity_jobs, "pair_similarity"), (similarity_jobs, "top_similar_apps"),
    (similarity_jobs, "publisher_pair_overlap"), (catalog_views, "sql_catalogue_similar_games"),
    (catalog_jobs, "apps_catalog_view"), (distribution_jobs, "revenue_deciles"),
    (review_jobs, "app_review_summary"), (audit_jobs, "review_load_rejects"),
    (audit_jobs, "duplicate_review_ids"), (store_jobs, "load_apps"), (store_jobs, "load_reviews"),
    (similarity_jobs, "games_map_edges"), (similarity_jobs, "reviewer_recommendations"),
    (store_jobs, "refresh_store_database"), (release_jobs, "publisher_release_runs"),
    (review_jobs, "next_game_moves"), (review_jobs, "review_surge_weeks"),
    (review_jobs, "coordinated_reviewers"), (review_jobs, "app_distinctive_words"), (review_jobs, "publish_game_profiles"),
    (exploration, "build_exploration_data"),
], ids=lambda v: v if isinstance(v, str) else "")
def test_odd_rows(spark, odd, module, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    assert_same_rows(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"))
