"""Pairs above a similarity threshold against all pairs, and merges into bucketed tables."""

from __future__ import annotations

import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from storelens.operators import similarity
from storelens.plans import review_buckets
from storelens.sources.buckets import add_unseen, open_buckets, unseen_rows


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "steamid long, appid int").select(F.struct("steamid").alias("author"), "appid")


def _made_up_reviews(seed: int) -> list[tuple[int, int]]:
    """Reviews of 60 apps: author 0 on each, some busy authors, many rare ones, repeated reviews and twin apps."""
    rng = random.Random(seed)
    rows = [(0, app) for app in range(60)]
    rows += [(rng.randrange(1, 6), rng.randrange(60)) for _ in range(200)]
    rows += [(int(rng.random() ** 2 * 300) + 6, int(rng.random() ** 2 * 60)) for _ in range(1500)]
    return rows + [(author, 59) for author, app in rows if app == 0] + rows[:40]


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_a_merge_shuffles_only_the_landing(spark, scratch_dir):
    path = f"{scratch_dir}/it's a table"
    rows = lambda ids: spark.createDataFrame([(i, f"text {i}") for i in ids], "id long, text string")
    assert add_unseen(rows(range(100)), path, "id", 4) == 100
    table = open_buckets(spark, path, rows([0]).schema, "id", 4)
    plan = _plan(unseen_rows(table, rows(range(90, 120)), "id", 4))
    assert plan.count("Exchange") == 1 and "SelectedBucketsCount: 4 out of 4" in plan
    assert add_unseen(rows(range(90, 120)), path, "id", 4) == 20
    assert add_unseen(rows(range(90, 120)), path, "id", 4) == 0
    # A session that doesn't know the table yet finds all its rows.
    name = [t.name for t in spark.catalog.listTables() if t.name.startswith("buckets_")]
    for each in name:
        spark.sql(f"DROP TABLE {each}")
    again = open_buckets(spark, path, rows([0]).schema, "id", 4)
    assert sorted(tuple(r) for r in again.collect()) == [(i, f"text {i}") for i in range(120)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bucketed_reviews_equal_the_plain_merge(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(review_buckets.append_review_landings(spark, data_dir), data_dir, review_buckets.APPEND_REVIEW_LANDINGS_SQL)
