"""The pair table at size: few lists sent to cells, and a key check that doesn't shuffle a row for each pair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import similarity
from storelens.sources.tables import PublishCheckError, publish_checked
from storelens.streaming.changelog import ChangeLog


def test_cells_grow_before_there_are_many_blocks(spark):
    """One reviewer of 400 apps makes 79,800 pairs."""
    members = spark.range(400).select(F.lit(1).cast("bigint").alias("steamid"), F.col("id").cast("int").alias("appid"))
    assert [similarity._blocks(members, most) for most in (100_000, 10_000, 1_000, 100)] == [2, 4, 8, 15]
    pairs = similarity.shared_reviewer_counts(members, 100)
    assert pairs.count() == pairs.distinct().count() == 79_800


def test_pairs_to_rank_are_made_in_small_cells(spark, monkeypatch):
    """Ranking sorts a cell's pairs in memory, so the cells stay small however many pairs there are."""
    for pairs in (10**8, 10**9, 10**10):
        blocks = similarity.block_count(pairs, similarity.PAIRS_PER_CELL, similarity.PAIR_CELL_GROWTH)
        assert pairs / (blocks * blocks / 2) <= 4_000_000
    asked, blocks_for = [], similarity._blocks
    monkeypatch.setattr(similarity, "_blocks", lambda *how: asked.append(how[2]) or blocks_for(*how))
    reviews = spark.range(60).select(F.struct((F.col("id") % 7).alias("steamid")).alias("author"), (F.col("id") % 9).cast("int").alias("appid"))
    ranked = similarity.nearest_apps(reviews, 3)
    assert asked == [similarity.PAIR_CELL_GROWTH]
    similarity.shared_reviewers(reviews)
    similarity.shared_reviewer_counts(similarity.reviewer_apps(reviews))
    assert asked == [similarity.PAIR_CELL_GROWTH] * 3
    assert sorted(ranked.collect()) == sorted(similarity.top_similar_apps(similarity.pair_similarity(similarity.shared_reviewers(reviews)), 3).collect())


def test_listed_keys_are_checked(spark, scratch_dir):
    rows = lambda *pairs: spark.createDataFrame(pairs, "a int, b int").repartition(3)
    good = rows((1, 1), (1, 2), (1, None), (2, 1), (None, 1), (None, None))
    assert publish_checked(good, f"{scratch_dir}/pairs", ["a", "b"], listed=True)[1] == 6
    assert publish_checked(good.where("false"), f"{scratch_dir}/none", ["a", "b"], listed=True)[1] == 0
    for repeated in ((1, 2), (1, None), (None, 1)):
        with pytest.raises(PublishCheckError):
            publish_checked(good.unionByName(rows(repeated)), f"{scratch_dir}/pairs", ["a", "b"], listed=True)


def test_one_logged_batch_is_read_as_it_is(spark, scratch_dir):
    """A log of one batch needs no comparison of batches, so its rows aren't shuffled; a second one adds to it."""
    log = ChangeLog(f"{scratch_dir}/log", ["k"])
    log.add(spark.createDataFrame([(1, 5), (2, 7)], "k int, n long"), 0)
    first = log.current(spark, T.StructType.fromDDL("k int, n long"))
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, first.collect())) == [(1, 5), (2, 7)]
    for _ in range(2):  # the second time as after a restart
        log.add(spark.createDataFrame([(2, -3), (3, 1)], "k int, n long"), 1)
        assert sorted(map(tuple, log.current(spark, first.schema).collect())) == [(1, 5), (2, 4), (3, 1)]
