"""Streams over landing rows that arrive in several files, in shuffled order, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql import types as T

from oracle import normalized
from storelens.operators import loading, similarity
from storelens.streaming import jobs as stream_jobs
from storelens.streaming.changelog import ChangeLog
from storelens.streaming.pairs import PairTableMaintainer
from storelens.streaming.review_changes import ReviewChanges


def _land(spark, source_dir, table, target_dir, parts, seed, first=None):
    """Write a landing table as ``parts`` files of shuffled rows; return the file paths in arrival order."""
    rows = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet")) \
        .withColumn("_part", F.pmod(F.xxhash64(F.rand(seed)), F.lit(parts)))
    paths = []
    for part in range(parts):
        path = os.path.join(target_dir, f"_incoming-{table}-{part}")
        rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, data_dir, table, count):
    for i, path in enumerate(paths[:count]):
        name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(path, name), os.path.join(data_dir, f"{table}-{i:03d}.parquet"))


def test_review_streams_match_batch_and_survive_restarts(spark, sf001, scratch_dir):
    data_dir = os.path.join(scratch_dir, "landing")
    os.makedirs(data_dir)
    warehouse = os.path.join(scratch_dir, "warehouse")
    paths = _land(spark, sf001, "review_records", scratch_dir, 4, seed=5)
    # the batch load reads the same rows
    shutil.copy(os.path.join(sf001, "review_records.parquet"), os.path.join(scratch_dir, "all.parquet"))
    batch_reviews = loading.load_reviews(spark.read.parquet(os.path.join(scratch_dir, "all.parquet")))

    _arrive(paths, data_dir, "review_records", 2)
    ref_dir = os.path.join(scratch_dir, "ref")
    os.makedirs(ref_dir)
    _arrive(paths, ref_dir, "review_records", 2)
    partial = loading.load_reviews(spark.read.parquet(ref_dir))
    early = stream_jobs.stream_load_reviews(spark, data_dir, warehouse)
    assert normalized(early.collect()) == normalized(partial.collect())

    _arrive(paths, data_dir, "review_records", 4)
    loaded = stream_jobs.stream_load_reviews(spark, data_dir, warehouse)
    assert normalized(loaded.collect()) == normalized(batch_reviews.collect())
    again = stream_jobs.stream_load_reviews(spark, data_dir, warehouse)
    assert again.count() == batch_reviews.count()

    pairs_early_dir = os.path.join(scratch_dir, "pairs-landing")
    os.makedirs(pairs_early_dir)
    _arrive(paths, pairs_early_dir, "review_records", 2)
    early_pairs = stream_jobs.stream_shared_reviewers(spark, pairs_early_dir, warehouse)
    assert sorted(early_pairs.collect()) == sorted(similarity.shared_reviewers(partial).collect())
    _arrive(paths, pairs_early_dir, "review_records", 4)
    pairs = stream_jobs.stream_shared_reviewers(spark, pairs_early_dir, warehouse)
    assert sorted(pairs.collect()) == sorted(similarity.shared_reviewers(batch_reviews).collect())

    counts = stream_jobs.stream_app_review_counts(spark, data_dir, warehouse)
    want = similarity.review_counts(batch_reviews)
    assert sorted(counts.collect()) == sorted(want.collect())
    assert sorted(stream_jobs.stream_app_review_counts(spark, data_dir, warehouse).collect()) == sorted(want.collect())


def test_app_stream_keeps_last_landed_record(spark, sf001, scratch_dir):
    data_dir = os.path.join(scratch_dir, "landing")
    os.makedirs(data_dir)
    paths = _land(spark, sf001, "store_items", scratch_dir, 3, seed=9)
    _arrive(paths, data_dir, "store_items", 3)
    shutil.copy(os.path.join(sf001, "store_items.parquet"), os.path.join(scratch_dir, "items.parquet"))
    want = loading.load_apps(spark.read.parquet(os.path.join(scratch_dir, "items.parquet")))
    got = stream_jobs.stream_upsert_apps(spark, data_dir, os.path.join(scratch_dir, "warehouse"))
    assert normalized(got.collect()) == normalized(want.collect())


def test_pairs_of_one_batch_are_read_without_a_join(spark, scratch_dir):
    """There are far more pairs than reviews, so they aren't joined with the review counts until these change. The rows are made up."""
    schema = "recommendationid long, file_name string, rec_pos long, appid int, steamid long, day date, voted_up boolean"
    review = lambda number, app, author: (number, f"{app}.json", number, app, author, dt.date(2020, 1, 1), True)
    maintainer = PairTableMaintainer(f"{scratch_dir}/pairs")
    maintainer.apply(spark.createDataFrame([review(1, 5, 70), review(2, 6, 70), review(3, 6, 70), review(4, 7, 71)], schema), 0)
    first = maintainer.current(spark)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert [tuple(r) for r in first.collect()] == [(5, 6, 1, 2, 1)]
    # Another review of app 5 changes the count of its pair, though no reviewer is added to it.
    maintainer.apply(spark.createDataFrame([review(5, 5, 72)], schema), 1)
    assert [tuple(r) for r in maintainer.current(spark).collect()] == [(5, 6, 2, 2, 1)]


def test_running_totals_follow_replaced_reviews_across_snapshots(spark, scratch_dir):
    """Better copies arrive late and move a review to another app, day or vote. All rows are made up."""
    schema = "recommendationid long, file_name string, rec_pos long, appid int, steamid long, day date, voted_up boolean"
    day = dt.date(2020, 1, 1)
    batches = [
        [(1, "5.json", 0, 5, 70, day, True), (2, "5.json", 1, 5, 71, None, None), (2, "5.json", 1, 5, 71, None, None)],
        [(1, "4.json", 9, 4, 70, day, False), (3, "6.json", 0, 6, 70, day, True)],
        [(1, "7.json", 0, 7, 70, day, True), (2, "5.json", 0, 6, 71, day, True)],
        [(4, "9.json", 0, 6, 70, day, True)],
    ]
    changes = ReviewChanges(f"{scratch_dir}/changes", snapshot_every=2)
    log = ChangeLog(f"{scratch_dir}/log", ["day"], snapshot_every=2)
    pairs = PairTableMaintainer(f"{scratch_dir}/pairs", snapshot_every=2)
    for number in (0, 1, 1, 2, 3, 3):  # batches 1 and 3 are replayed, as after a restart
        places = spark.createDataFrame(batches[number], schema)
        log.add(changes.events(places, number).groupBy("day").agg(F.sum("sign").alias("reviews")), number)
        pairs.apply(places, number)
        totals = {r.day: r.reviews for r in log.current(spark, T.StructType.fromDDL("day date, reviews long")).collect()}
        assert totals == [{day: 1, None: 1}, {day: 2, None: 1}, {day: 3, None: 0}, {day: 4, None: 0}][number]
    # Reviewer 70 ends with apps 4 and 6, the latter reviewed twice; reviewer 71 moved from app 5 to 6.
    assert [tuple(r) for r in pairs.current(spark).collect()] == [(4, 6, 1, 3, 1)]
    assert sorted(os.listdir(f"{scratch_dir}/log-snapshots")) == ["1", "3"]
