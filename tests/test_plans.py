"""Plan properties: no Python in batch plans, narrow scans, group limits, no global windows."""

from __future__ import annotations

import pytest

from storelens.plans import catalog_jobs, distribution_jobs, review_jobs, similarity_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    similarity_jobs.pair_similarity, similarity_jobs.top_similar_apps, catalog_jobs.apps_catalog_view,
    catalog_jobs.publisher_revenue, distribution_jobs.revenue_curve, distribution_jobs.review_heatmap_log,
    review_jobs.app_review_summary, review_jobs.review_quality_flags,
], ids=lambda f: f.__name__)
def test_batch_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_pair_build_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(similarity_jobs.pair_similarity(spark, sf001))
    assert "review:string" not in plan and "author:struct<steamid:string>" in plan


def test_dedup_and_top_k_use_group_limits(spark, sf001):
    assert "WindowGroupLimit" in _plan(similarity_jobs.top_similar_apps(spark, sf001))
    assert "WindowGroupLimit" in _plan(review_jobs.helpful_reviews_top3(spark, sf001))


def test_revenue_curve_has_no_single_partition_window(spark, sf001):
    plan = _plan(distribution_jobs.revenue_curve(spark, sf001))
    assert "rangepartitioning" in plan.lower()
    # the only unpartitioned window runs over one row per sort partition
    assert plan.count("SinglePartition") <= 1


def test_pairs_are_not_shuffled(spark, sf001):
    """Pairs are counted and scored where they are made: no exchange lies above the lists of apps."""
    plan = _plan(similarity_jobs.pair_similarity(spark, sf001))
    assert "Generate explode" in plan[:plan.index("Exchange")]


def test_reviewers_meetings_are_not_shuffled(spark, sf001):
    """Meetings of two reviewers are counted where they are made."""
    plan = _plan(review_jobs.coordinated_reviewers(spark, sf001))
    assert "Generate explode" in plan[:plan.index("Exchange")]


def test_publisher_pairs_are_not_shuffled(spark, sf001):
    """App pairs that link publishers are counted where they are made, and the result needs no join of large tables."""
    plan = _plan(similarity_jobs.publisher_pair_overlap(spark, sf001))
    assert "SortMergeJoin" not in plan[:plan.index("Generate explode")] and "hashpartitioning" not in plan[:plan.index("Generate explode")]


def test_both_directions_build_the_pairs_once(spark, sf001):
    plan = _plan(similarity_jobs.top_similar_apps(spark, sf001))
    assert "Union" not in plan and plan.count("Generate explode(nodes1") == 1
