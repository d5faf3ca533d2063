"""Edge cases of the loads, exports and audits, and worked examples. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from storelens.operators import (
    audit, distributions, graph, loading, merging, publishers, recommendations, releases, revenue_summaries, review_stats,
    sketches)
from storelens.plans import store_jobs
from storelens.session import warehouse_dir
from storelens.sources import landing
from storelens.sources.tables import export_csv, read_csv
from storelens.streaming import jobs as stream_jobs

APP = "appid int, release_date timestamp_ntz, price decimal(10,2), reviews struct<total_reviews: int>, tagids array<struct<tagid: int, weight: int>>"


def test_unfinished_graph_results_raise(spark):
    edges = spark.range(40).selectExpr("cast(id as int) as source", "cast(id + 1 as int) as target", "1.0D as weight")
    vertices = spark.range(41).selectExpr("cast(id as int) as appid")
    with pytest.raises(graph.NotConvergedError):
        graph.connected_components(vertices, edges, max_rounds=2)
    with pytest.raises(graph.NotConvergedError):
        graph.pagerank(vertices, edges, max_rounds=2)


def test_components_of_long_chains_take_few_rounds(spark):
    # Two low ids at the ends of a chain of 2,000, beside a pair and a single vertex.
    chain = [0, *range(1999, 1, -1), 1]
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (5000, 5001)], "source int, target int")
    vertices = spark.createDataFrame([(i,) for i in [*chain, 5000, 5001, 6000]], "appid int")
    found = {r.appid: r.component for r in graph.connected_components(vertices, edges, max_rounds=30).collect()}
    assert found == {**dict.fromkeys(chain, 0), 5000: 5000, 5001: 5000, 6000: 6000}


def test_revenue_summaries_stay_within_one_percent(spark, scratch_dir):
    # One group far larger than its sketch, a small one, and a game without a date.
    apps = spark.range(30000).selectExpr(
        "cast(id as int) as appid", "if(id = 7, null, make_timestamp_ntz(2020 + if(id < 5, 0, 1), 1, 1, 0, 0, 0)) as release_date",
        "array(named_struct('tagid', 1, 'weight', 1), named_struct('tagid', 1, 'weight', 2), named_struct('tagid', cast(null as int), 'weight', 1)) as tagids")
    paid = spark.range(30000).selectExpr("cast(id as int) as appid", "cast((id * 7919) % 30000 as decimal(27,3)) as revenue_estimate")
    stored = revenue_summaries.tag_year_summaries(apps, paid)
    exact = {i: (i * 7919) % 30000 for i in range(30000)}
    groups = {2020: range(5), 2021: [i for i in exact if i >= 5 and i != 7], None: exact}
    found = revenue_summaries.revenue_percentiles(stored.where("year is not null").unionByName(revenue_summaries.all_years(stored))).collect()
    assert len(found) == 33
    for row in found:
        values = sorted(exact[i] for i in groups[row.year])
        n, at = len(values), (len(values) - 1) * row.percent / 100
        slack = 0 if row.percent in (0, 100) else 0.01 * n
        assert row.apps == n and values[max(0, int(at - slack))] <= row.revenue <= values[min(n - 1, -int(-(at + slack) // 1))]


def test_global_ranks_keep_wide_rows(spark):
    # Wide rows and small target partitions, so that partitions are merged by size.
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        wide = spark.range(4000).selectExpr("(id * 37) % 4000 as id", "sha2(string(id), 512) as text").repartition(7)
        ranked = distributions.global_rank(wide, ["id"], "place")
        assert ranked.where("id = place").count() == 4000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_long_cursor_and_trailing_blanks(spark, scratch_dir):
    cursor = "c" * 300
    for name, text in {"1-failed.json": f"[{{}}]\n\n{cursor}\n", "2.json": "[]" + " " * 400 + "\n"}.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    files = landing.scan_review_files(spark, scratch_dir)
    none = spark.createDataFrame([], "file_name string, rec_pos int")
    got = {r.file_name: (r.status, r.cursor) for r in audit.review_file_status(files, none).collect()}
    assert got == {"1-failed.json": ("failed", cursor), "2.json": ("complete", None)}


def test_csv_keeps_blanks_at_the_ends(spark, scratch_dir):
    rows = [(1, " a "), (2, "\tb\n"), (3, ""), (4, None)]
    export_csv(spark.createDataFrame(rows, "id int, name string"), f"{scratch_dir}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch_dir}/csv", "id int, name string").collect())) == rows


def test_ids_with_any_white_space(spark):
    tags = spark.createDataFrame([("\t5", "Five", 0), (" 6\n", "Six", 1)], "tagid string, name string, tag_pos int")
    assert {r.tagid for r in loading.load_tags(tags).collect()} == {5, 6}


def test_file_names_without_digits(spark):
    files = spark.createDataFrame([("notes.json", 5, "[]")], "file_name string, size_bytes long, tail string")
    none = spark.createDataFrame([], "file_name string, rec_pos int")
    assert audit.review_file_status(files, none).first().appid is None


def test_mean_price_is_not_rounded(spark):
    day = dt.datetime(2020, 5, 1)
    apps = spark.createDataFrame([(1, day, 1, (1,), []), (2, day, 1, (1,), []), (3, day, 2, (1,), [])], APP.replace("decimal(10,2)", "int"))
    assert releases.release_year_summary(apps).first().avg_paid_price == 4 / 3


def test_tables_stay_in_place_between_sessions(spark):
    assert warehouse_dir(spark) == warehouse_dir(spark.newSession()) == spark.conf.get("spark.storelens.warehouse.dir")
    other = spark.newSession()
    other.conf.unset("spark.storelens.warehouse.dir")
    assert spark.sparkContext.getCheckpointDir() is None or spark.sparkContext.getCheckpointDir() not in warehouse_dir(other)


def test_streams_read_folders_of_part_files(spark, scratch_dir):
    rows = spark.range(100).selectExpr("id", "id % 7 as v")
    rows.repartition(3).write.parquet(f"{scratch_dir}/numbers.parquet")
    rows.coalesce(1).write.parquet(f"{scratch_dir}/numbers-2.parquet")
    stream = stream_jobs.read_stream(spark, scratch_dir, "numbers", rows.schema)
    query = stream.writeStream.format("memory").queryName("numbers_read").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("numbers_read").count() == stream_jobs.landed_rows(spark, scratch_dir, "numbers").count() == 200


def test_tag_release_trends(spark):
    d = dt.datetime
    apps = spark.createDataFrame([
        (1, d(2020, 1, 1), None, (10,), [(7, 1), (7, 2), (8, 1)]), (2, d(2020, 12, 31, 23), None, (None,), [(7, 1)]),
        (3, d(2020, 3, 1), None, (5,), None), (4, d(2025, 12, 31, 23), None, None, [(7, 1)]), (5, d(2026, 1, 1), None, (1,), [(7, 1)]),
        (6, None, None, (1,), [(7, 1)]), (7, d(2021, 1, 1), None, (1,), [(99, 1)])], APP)
    tags = spark.createDataFrame([(7, "Puzzle"), (8, None)], "tagid int, tagname string")
    got = sorted(tuple(r) for r in releases.tag_release_trends(apps, tags, dt.date(2025, 12, 31)).collect())
    assert got == [(7, "Puzzle", 2020, 2, 10, 2 / 3), (7, "Puzzle", 2025, 1, 0, 1.0), (8, None, 2020, 1, 10, 1 / 3)]


def test_review_language_mix(spark):
    reviews = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4), (2, 5)], "appid int, recommendationid long")
    languages = spark.createDataFrame([(1, "german"), (2, "german"), (3, None), (9, "french")], "recommendationid long, language string")
    got = {(r.appid, r.language): (r.reviews, r.share) for r in review_stats.review_language_mix(reviews, languages).collect()}
    assert got == {(1, "german"): (2, 0.5), (1, None): (2, 0.5), (2, None): (1, 1.0)}


def test_fetch_plan(spark):
    apps = spark.createDataFrame([(1, None, None, (10,), None), (2, None, None, (None,), None), (3, None, None, (4,), None)], APP)
    files = spark.createDataFrame([("1.json", 9, "[]\n"), ("1-failed.json", 9, "[]\n\nold"), ("2-failed.json", 9, "[]\n\n abc= \n\n"),
                                   ("3.json", 9, "[{")], "file_name string, size_bytes long, tail string")
    records = spark.createDataFrame([("1.json", 0), ("1.json", 0), ("1.json", 1), ("3.json", 0)], "file_name string, rec_pos int")
    got = {r.appid: tuple(r)[1:] for r in audit.fetch_plan(apps, files, records).collect()}
    assert got == {1: (10, 2, False, None), 2: (None, 0, True, "abc="), 3: (4, 0, True, None), None: (14, 2, True, None)}
    assert [tuple(r) for r in audit.fetch_plan(apps.where("false"), files, records).collect()] == [(None, 0, 0, False, None)]


def test_publisher_pair_overlap(spark):
    apps = spark.createDataFrame([(1, ["A", "B"]), (2, ["B", None]), (3, ["A", "A"]), (4, []), (5, None)], "appid int, publishers array<string>")
    seen = [(70, 1), (71, 1), (71, 2), (72, 1), (72, 2), (72, 3), (72, 3), (73, 3), (73, 4), (73, 9)]
    reviews = spark.createDataFrame([((s,), a) for s, a in seen], "author struct<steamid: long>, appid int")
    # Reviewer 70 knows both publishers by one app only. Pairs 1-2 (two reviewers), 1-3 and 2-3 (one each) link them.
    assert [tuple(r) for r in publishers.publisher_pair_overlap(apps, reviews).collect()] == [("A", "B", 3, 4, 2)]


def test_recommendations(spark):
    # Reviewers 1 to 4; games 10 and 20 share three of them, 30 shares reviewer 4 with 20. Made up for the test.
    seen = [(1, 10, True), (1, 20, True), (2, 10, True), (2, 20, False), (3, 10, True), (3, 20, True), (4, 20, True), (4, 30, True),
            (5, 10, True), (5, 10, False), (6, 30, False), (0, 10, True)]
    reviews = spark.createDataFrame([((s,), a, v) for s, a, v in seen], "author struct<steamid: long>, appid int, voted_up boolean")
    got = sorted(map(tuple, recommendations.recommend_apps(reviews).collect()))
    near, far = round(3 / (6 + 4 - 3), 9), round(1 / (4 + 2 - 1), 9)
    assert got == [(1, 1, 30, far), (3, 1, 30, far), (4, 1, 10, near), (5, 1, 20, near)]


def test_duplicate_ids_by_hand(spark):
    rows = [("1", "a.json", 0, "x"), ("1", "a.json", 0, "x"), (" 1", "b.json", 3, "x"), ("2", "a.json", 1, None), ("2", "b.json", 1, None),
            ("3", "a.json", 2, "y"), (None, "a.json", 4, "z"), (None, "a.json", 4, "z"), ("4", "c.json", 0, None), ("4", "c.json", 0, "")]
    records = spark.createDataFrame(rows, "recommendationid string, file_name string, rec_pos int, review string")
    got = {r.recommendationid: tuple(r)[1:] for r in audit.duplicate_review_ids(records).collect()}
    assert got == {1: (3, 2, 1, True), 2: (2, 2, 0, False), 4: (2, 1, 0, True)}


def test_apps_with_one_common_reviewer_pair_up(spark):
    members = spark.createDataFrame([(0, a) for a in range(30)] + [(s, 99) for s in range(40)], "steamid long, appid int")
    pairs = sketches.minhash_similar_pairs(members).collect()
    assert {(r.appid1, r.appid2) for r in pairs} == {(a, b) for b in range(30) for a in range(b)} and len(pairs) == 435


def test_table_changes_and_repeated_refresh(spark):
    table = lambda rows: spark.createDataFrame(rows, "id int, name string, tags array<string>")
    before, after = table([(1, "a", None), (2, None, ["x"]), (3, "c", [])]), table([(1, "a", None), (2, None, ["y"]), (3, "c", []), (4, "d", [])])
    assert tuple(store_jobs.table_changes(before, after, ["id"]).first()) == (3, 1, 1, 4)
    assert tuple(store_jobs.table_changes(after, merging.upsert(after, after.where("id > 1"), ["id"]), ["id"]).first()) == (4, 0, 0, 4)
