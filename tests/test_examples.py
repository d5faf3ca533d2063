"""Worked examples on small rows built here, including odd rows.

All ids, names, reviewers and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import ids_filter, rescale
from storelens.functions.sql import register_tags_filter
from storelens.operators import (
    catalog, distributions, graph, loading, merging, releases, review_stats, similarity, sketches)
from storelens.sources import landing
from storelens.sources.tables import PublishCheckError, export_csv, publish_checked, read_csv, read_published

STORE_SCHEMA = T.StructType(landing.STORE_ITEM_SCHEMA.fields + [
    T.StructField("batch_file", T.StringType()), T.StructField("item_pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType())])
RECORD_FIELDS = [f.name for f in landing.REVIEW_RECORD_SCHEMA.fields]


def store_item(appid, batch, pos, summary=None, release=1577836800, tags=None, offer=None, name=None,
               publishers=("Pub",)):
    basic = {"publishers": [{"name": p} for p in publishers], "developers": [{"name": "Dev"}]}
    return (appid, name or f"App {appid}", None if summary is None else {"summary_filtered": summary},
            {"steam_release_date": release}, tags, basic, offer, batch, pos, dt.datetime(2026, 11, 1))


def review_record(rid, file_name, pos, steamid, voted_up=True, created=1600000000, score="0.5", review="ok"):
    author = None if steamid == "no-author" else {
        "steamid": steamid, "num_games_owned": 1, "num_reviews": 1, "playtime_forever": 10,
        "playtime_last_two_weeks": 0, "playtime_at_review": pos * 10, "last_played": created}
    return Row(recommendationid=rid, file_name=file_name, rec_pos=pos, author=author, review=review,
               timestamp_created=created, timestamp_updated=created + (pos % 2), voted_up=voted_up,
               votes_funny=0, weighted_vote_score=score, comment_count=0, steam_purchase=True,
               received_for_free=False, written_during_early_access=False, primarily_steam_deck=None)


def records_df(spark, rows):
    schema = landing.REVIEW_RECORD_SCHEMA
    ordered = ["recommendationid", "file_name", "rec_pos"] + [c for c in RECORD_FIELDS if c != "recommendationid"]
    full = T.StructType([T.StructField("recommendationid", T.StringType()),
                         T.StructField("file_name", T.StringType()), T.StructField("rec_pos", T.IntegerType())]
                        + [f for f in schema.fields if f.name != "recommendationid"])
    return spark.createDataFrame([tuple(r[c] for c in ordered) for r in rows], full)


# ---------------------------------------------------------------------------
# tag filter
# ---------------------------------------------------------------------------

TRUTH_TABLE = [
    ([1, 2, 3], None, None, True), ([1, 2, 3], [], [], True), ([1, 2, 3], [1, 2], [], True),
    ([1, 2, 3], [1, 9], [], False), ([1, 2, 3], [1, 1], [], False), ([1, 2, 3], [1, None], [], False),
    ([1, 2, 3], [], [3], False), ([1, 2, 3], [], [9, None], True), ([1, 2, 3], [1], [1], False),
    ([], [1], [], False), (None, [1], [], False), (None, [], [1], True), ([1, 1], [1], [], True),
]


def test_tag_filter_truth_table(spark):
    rows = [(i, ids, w, b) for i, (ids, w, b, _) in enumerate(TRUTH_TABLE)]
    df = spark.createDataFrame(rows, "i int, ids array<int>, w array<int>, b array<int>")
    got = {r.i: r.passes for r in df.select("i", ids_filter(F.col("ids"), F.col("w"), F.col("b"))
                                            .alias("passes")).collect()}
    assert got == {i: want for i, (*_, want) in enumerate(TRUTH_TABLE)}


def test_tag_filter_sql_function(spark):
    register_tags_filter(spark)
    rows = [(i, None if ids is None else [{"tagid": t, "weight": 5} for t in ids], w, b)
            for i, (ids, w, b, _) in enumerate(TRUTH_TABLE)]
    spark.createDataFrame(rows, "i int, tagids array<struct<tagid:int,weight:int>>, w array<int>, b array<int>") \
        .createOrReplaceTempView("truth")
    got = {r.i: r.p for r in spark.sql("SELECT i, tags_filter(tagids, w, b) AS p FROM truth").collect()}
    assert got == {i: want for i, (*_, want) in enumerate(TRUTH_TABLE)}


# ---------------------------------------------------------------------------
# loads
# ---------------------------------------------------------------------------

def test_load_apps_missing_versus_null(spark):
    items = [
        store_item(10, "b.json", 0, {"review_count": "100", "percent_positive": "90"}, tags=[{"tagid": 1, "weight": 50}],
                   offer={"final_price_in_cents": "1999"}),
        store_item(20, "b.json", 1, None, release=0, offer={"final_price_in_cents": "500"}),
        store_item(30, "b.json", 2, {"review_count": None, "percent_positive": " 7 "}, release=None, offer={}),
        store_item(40, "b.json", 3, {"review_count": "1"}, offer={"final_price_in_cents": None}, publishers=()),
        # an older record of app 10 in an earlier batch: the later batch wins
        store_item(10, "a.json", 9, {"review_count": "5"}, offer=None),
    ]
    apps = {r.appid: r for r in loading.load_apps(spark.createDataFrame(items, STORE_SCHEMA)).collect()}
    assert apps[10].reviews.total_reviews == 100 and apps[10].price == Decimal("19.99")
    assert apps[20].reviews.total_reviews == 0 and apps[20].release_date is None and apps[20].tagids == []
    assert apps[30].reviews.total_reviews is None and apps[30].reviews.percent_positive == 7
    assert apps[30].price == Decimal("0.00") and apps[30].release_date is None
    assert apps[40].price is None and apps[40].publishers == [] and apps[40].reviews.review_score == 0
    assert apps[10].release_date == dt.datetime(2020, 1, 1)


def test_load_apps_fails_on_bad_figure(spark):
    items = [store_item(10, "b.json", 0, {"review_count": "12x"})]
    with pytest.raises(Exception, match="review_count"):
        loading.load_apps(spark.createDataFrame(items, STORE_SCHEMA)).collect()


def test_load_tags_last_name_wins_and_bad_id_fails(spark):
    tags = spark.createDataFrame([(" 5", "Old", 0), ("5", None, 3), ("6", "Six ", 1)], "tagid string, name string, tag_pos int")
    got = {r.tagid: r.tagname for r in loading.load_tags(tags).collect()}
    assert got == {5: None, 6: "Six "}
    bad = spark.createDataFrame([("x5", "X", 0)], "tagid string, name string, tag_pos int")
    with pytest.raises(Exception, match="tagid"):
        loading.load_tags(bad).collect()


def shared_example(spark):
    rows = [
        review_record("1", "10.json", 0, "101"), review_record("2", "10.json", 1, "102"),
        review_record("3", "10.json", 2, "103"), review_record("4", "10.json", 3, "101"),
        review_record("5", "20.json", 0, "101"), review_record("6", "20.json", 1, "102"),
        review_record("7", "30.json", 0, "102"), review_record("8", "30.json", 1, None),
        review_record("5", "30.json", 2, "103"),
        review_record("10", "40.json", 0, "104"), review_record("9", "600000.json", 0, "no-author"),
        # an abandoned fetch repeating a record: skipped
        review_record("11", "40-failed.json", 0, "101"),
    ]
    return records_df(spark, rows)


def test_load_reviews_first_record_wins(spark):
    reviews = {r.recommendationid: r for r in loading.load_reviews(shared_example(spark)).collect()}
    assert sorted(reviews) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert reviews[5].appid == 20
    assert reviews[8].author.steamid == 0 and reviews[9].author.steamid == 0
    assert reviews[9].author.num_games_owned is None


def test_shared_reviewers_worked_example(spark):
    pairs = similarity.pair_similarity(similarity.shared_reviewers(loading.load_reviews(shared_example(spark))))
    got = {(r.appid1, r.appid2): (r.reviews1, r.reviews2, r.shared_reviewers, round(r.jaccard, 6)) for r in pairs.collect()}
    assert got == {(10, 20): (4, 2, 2, 0.5), (10, 30): (4, 2, 1, 0.2), (20, 30): (2, 2, 1, 0.333333),
                   (30, 600000): (2, 1, 1, 0.5)}
    edges = {(r.source, r.target) for r in similarity.graph_edges(pairs).collect()}
    assert edges == {(10, 20), (10, 30), (20, 30)}


def test_sliced_pairs_match_brute_force(spark):
    """A hot reviewer is split into slices; the pairs must not change."""
    rng = random.Random(7)
    members = {(0, a) for a in range(60)} | {(rng.randrange(1, 30), rng.randrange(60)) for _ in range(300)}
    df = spark.createDataFrame(sorted(members), "steamid long, appid int")
    want = {}
    by_reviewer = {}
    for s, a in members:
        by_reviewer.setdefault(s, set()).add(a)
    for apps in by_reviewer.values():
        for x in apps:
            for y in apps:
                if x < y:
                    want[(x, y)] = want.get((x, y), 0) + 1
    for per_slice in (3, 7, 1000):
        got = {(r.appid1, r.appid2): r.shared_reviewers
               for r in similarity.shared_reviewer_counts(df, per_slice).collect()}
        assert got == want


# ---------------------------------------------------------------------------
# distributions and calendar
# ---------------------------------------------------------------------------

def apps_with_counts(spark, counts, percents=None):
    percents = percents or [50] * len(counts)
    rows = [store_item(i + 1, "b.json", i, None if c is None else {"review_count": str(c), "percent_positive": str(p)})
            for i, (c, p) in enumerate(zip(counts, percents))]
    return loading.load_apps(spark.createDataFrame(rows, STORE_SCHEMA))


def test_histogram_matches_numpy(spark):
    counts = [0, 0, 499, 500, 100000, 100001, 250, 73000, None]
    hist = distributions.review_histogram(apps_with_counts(spark, counts))
    got = [r.apps for r in hist.orderBy("bin").collect()]
    edges = np.arange(0, 100001, 500)
    # an app without a review summary counts as 0 reviews
    want, _ = np.histogram([0 if c is None else c for c in counts], bins=edges)
    assert got == list(want)


def test_linear_heatmap_cells(spark):
    apps = apps_with_counts(spark, [100, 500, 10000, 10001, 99], [90, 100, 99, 50, 50])
    got = {(r.x_bin, r.y_bin): r.apps for r in distributions.review_heatmap(apps, 100, 10000).collect()}
    assert got == {(0, 90): 1, (4, 99): 1, (98, 99): 1}


def test_log_heatmap_keeps_the_maximum(spark):
    counts = [10, 11, 57, 9999, 10000, 9]
    got = distributions.review_heatmap(apps_with_counts(spark, counts), 10, -1, "log").collect()
    assert sum(r.apps for r in got) == 5
    assert max(r.x_bin for r in got) == 98


def test_revenue_curve_and_deciles_match_numpy(spark):
    rng = random.Random(3)
    values = [Decimal(rng.randrange(0, 10000)) / 4 for _ in range(137)] + [Decimal(5)] * 5
    paid = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "appid int, revenue_estimate decimal(27,3)")
    curve = distributions.revenue_curve(paid.repartition(5))
    ranked = [r.revenue_estimate for r in curve.orderBy("rank").collect()]
    assert ranked == sorted(values)
    assert [r.rank for r in curve.orderBy("rank").collect()] == list(range(len(values)))
    got = {r.percent: r.revenue for r in distributions.revenue_deciles(curve).collect()}
    want = np.percentile([float(v) for v in values], list(range(0, 101, 10)))
    assert np.allclose([got[p] for p in range(0, 101, 10)], want)


def test_release_calendar_example(spark):
    days = [(1, dt.datetime(2019, 3, 1)), (2, dt.datetime(2019, 3, 1, 20)), (3, dt.datetime(2020, 2, 29)),
            (4, dt.datetime(2020, 3, 1)), (5, dt.datetime(2020, 3, 1)), (6, dt.datetime(2020, 3, 1)),
            (7, dt.datetime(2020, 3, 1)), (8, dt.datetime(2031, 1, 1)), (9, None)]
    apps = spark.createDataFrame(days, "appid int, release_date timestamp_ntz")
    daily = releases.daily_releases(apps, dt.date(2025, 12, 31))
    assert [(r.day, r.releases) for r in daily.collect()] == [
        (dt.date(2019, 3, 1), 2), (dt.date(2020, 2, 29), 1), (dt.date(2020, 3, 1), 4)]
    norm = {r.day: r.normalized for r in releases.normalized_releases(daily).collect()}
    assert norm == {dt.date(2019, 3, 1): 1.0, dt.date(2020, 2, 29): 0.25, dt.date(2020, 3, 1): 1.0}
    merged = {r.day: r.releases for r in releases.merged_year_releases(daily).collect()}
    assert merged == {dt.date(2000, 2, 29): 1, dt.date(2000, 3, 1): 6}
    grid = {r.day: r for r in releases.release_calendar(releases.normalized_releases(daily), 2021, 2021).collect()}
    assert len(grid) == 365 and grid[dt.date(2021, 1, 1)].week == 0 and grid[dt.date(2021, 1, 4)].week == 1
    assert grid[dt.date(2021, 1, 4)].weekday == 0


def test_rescale_needs_a_range(spark):
    df = spark.createDataFrame([(0,), (50,), (150,)], "p int")
    assert [r.s for r in df.select(rescale("p", (0, 100), (-1, 1)).alias("s")).collect()] == [-1.0, 0.0, 2.0]
    with pytest.raises(ValueError):
        rescale("p", (5, 5), (0, 1))


def test_exact_median(spark):
    df = spark.createDataFrame([(1, 5), (1, 1), (1, 3), (2, 4), (2, 8), (2, None), (3, None)], "k int, v int")
    got = {r.k: r.median for r in review_stats.exact_median(df, "k", "v").collect()}
    assert got == {1: 3.0, 2: 6.0}


# ---------------------------------------------------------------------------
# publishing, merges, CSV
# ---------------------------------------------------------------------------

def test_publish_checked_replaces_and_keeps_stage_on_failure(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    published, n = publish_checked(good, path, ["k"])
    assert n == 2 and published.count() == 2
    again, n = publish_checked(good, path, ["k"])
    assert n == 2 and again.count() == 2
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(PublishCheckError) as err:
        publish_checked(bad, path, ["k"])
    assert os.path.isdir(err.value.stage)
    assert sorted(read_published(spark, path).collect()) == [(1, "a"), (2, "b")]
    # A table can be rewritten from itself, and who reads the earlier version can finish.
    publish_checked(read_published(spark, path).where("k = 1"), path, ["k"])
    assert read_published(spark, path).count() == 1 and again.count() == 2
    assert read_published(spark, os.path.join(scratch_dir, "none")) is None


def test_upsert_and_insert_new(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    inc = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(merging.upsert(cur, inc, ["k"]).collect()) == [(1, "a"), (2, None), (3, "c")]
    assert sorted(merging.insert_new(cur, inc, ["k"]).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    twice = merging.insert_new(merging.insert_new(cur, inc, ["k"]), inc, ["k"])
    assert twice.count() == 3


def test_csv_round_trip(spark, scratch_dir):
    rows = [(1, 'Quote "here", comma', 5, 1), (1, 'Quote "here", comma', 5, 1), (2, "line\nbreak", None, 2),
            (3, "", 0, 0), (4, None, 1, 1)]
    schema = "appid bigint, name string, last_modified bigint, price_change_number bigint"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "apps_csv")
    export_csv(df, path)
    assert sorted(read_csv(spark, path, schema).collect(), key=str) == sorted(df.collect(), key=str)


# ---------------------------------------------------------------------------
# sketches and graphs
# ---------------------------------------------------------------------------

def test_minhash_pairs_against_exact(spark):
    rng = random.Random(11)
    sets = {a: set(rng.sample(range(400), rng.randrange(5, 60))) for a in range(40)}
    sets[100] = set(sets[1]) | {1000}
    sets[101] = set(list(sets[2])[: len(sets[2]) // 2 + 1])
    df = spark.createDataFrame([(s, a) for a, ss in sets.items() for s in ss], "steamid long, appid int")
    got = {(r.appid1, r.appid2): r.jaccard_estimate for r in sketches.minhash_similar_pairs(df).collect()}
    for x in sets:
        for y in sets:
            if x < y:
                j = len(sets[x] & sets[y]) / len(sets[x] | sets[y])
                if j >= 0.6:
                    assert (x, y) in got
                if (x, y) in got:
                    assert j >= 0.3 and abs(got[(x, y)] - j) < 1e-9


def test_components_and_pagerank_against_brute_force(spark):
    edges = [(1, 2, 0.5), (2, 3, 0.2), (4, 5, 1.0), (7, 9, 0.3), (9, 8, 0.9), (8, 7, 0.15)]
    ed = spark.createDataFrame(edges, "source int, target int, weight double")
    vertices = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "appid int")
    comp = {r.appid: r.component for r in graph.connected_components(vertices, ed).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 7, 10: 10}
    pr = {r.appid: r.rank for r in graph.pagerank(vertices, ed).collect()}
    ids = sorted(pr)
    ix = {a: i for i, a in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for s, t, x in edges:
        w[ix[s], ix[t]] += x
        w[ix[t], ix[s]] += x
    out = w.sum(1)
    r = np.full(len(ids), 1 / len(ids))
    for _ in range(3000):
        flow = (w / np.where(out[:, None] > 0, out[:, None], 1)).T @ r
        r = 0.15 / len(ids) + 0.85 * (flow + r[out == 0].sum() / len(ids))
    got = np.array([pr[a] for a in ids])
    assert np.max(np.abs(got - r) / r) < 1e-5
    assert abs(got.sum() - 1) < 1e-9


def test_heavy_reviewers_exact_for_candidates(spark):
    rows = [review_record(str(i), f"{i % 50}.json", i, "7" if i % 3 == 0 else str(1000 + i)) for i in range(3000)]
    reviews = loading.load_reviews(records_df(spark, rows))
    got = {r.steamid: r.reviews_estimate for r in sketches.heavy_reviewers(reviews).collect()}
    assert got == {7: 1000}


def test_theta_estimate_exact_for_small_apps(spark):
    rows = [review_record(str(i), f"{i % 4}.json", i, str(i % 97)) for i in range(2000)]
    reviews = loading.load_reviews(records_df(spark, rows))
    est = {r.appid: r.reviewers_estimate for r in sketches.approx_distinct_reviewers(reviews).collect()}
    exact = {r.appid: r.n for r in reviews.groupBy("appid").agg(F.countDistinct("author.steamid").alias("n")).collect()}
    assert est == {k: float(v) for k, v in exact.items()}


def test_tag_names_null_when_no_tag_is_known(spark):
    items = [store_item(1, "b.json", 0, tags=[{"tagid": 1, "weight": 50}, {"tagid": 99, "weight": 3},
                                              {"tagid": 2, "weight": 30}]),
             store_item(2, "b.json", 1, tags=[{"tagid": 99, "weight": 1}]), store_item(3, "b.json", 2, tags=None)]
    apps = loading.load_apps(spark.createDataFrame(items, STORE_SCHEMA))
    tags = spark.createDataFrame([(1, "Action"), (2, "Puzzle")], "tagid int, tagname string")
    got = {r.appid: r.tagnames for r in catalog.catalog_view(apps, tags).collect()}
    assert [tuple(t) for t in got[1]] == [("Action", 50), ("Puzzle", 30)]
    assert got[2] is None and got[3] is None


# ---------------------------------------------------------------------------
# raw landing files
# ---------------------------------------------------------------------------

def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_raw_landing_files(spark, scratch_dir):
    import json
    items_dir = os.path.join(scratch_dir, "items")
    os.makedirs(items_dir)
    batch = {"response": {"store_items": [
        {"appid": 10, "name": "Ten", "reviews": {"summary_filtered": {"review_count": "3"}},
         "release": {"steam_release_date": 1577836800}, "tags": [{"tagid": 1, "weight": 9}],
         "basic_info": {"publishers": [{"name": "P \"q\""}], "developers": []},
         "best_purchase_option": {"final_price_in_cents": "499"}},
        {"appid": 20, "name": "Twenty"}]}}
    _write(os.path.join(items_dir, "10-20.json"), json.dumps(batch, indent=2))
    items = landing.scan_store_items(spark, items_dir)
    apps = {r.appid: r for r in loading.load_apps(items).collect()}
    assert apps[10].price == Decimal("4.99") and apps[10].publishers == ['P "q"']
    assert apps[20].reviews.total_reviews == 0 and apps[20].tagids == []

    tags_path = os.path.join(scratch_dir, "tags.json")
    _write(tags_path, json.dumps({"response": {"tags": [{"tagid": "7", "name": "Seven"}, {"tagid": 8, "name": "Eight"}]}},
                                 indent=2))
    assert {r.tagid: r.tagname for r in loading.load_tags(landing.scan_tags(spark, tags_path)).collect()} == \
        {7: "Seven", 8: "Eight"}

    reviews_dir = os.path.join(scratch_dir, "reviews")
    os.makedirs(reviews_dir)
    record = {"recommendationid": "900", "author": {"steamid": "76561190000000001"}, "review": "good",
              "timestamp_created": 1600000000, "timestamp_updated": 1600000000, "voted_up": True,
              "weighted_vote_score": "0.5"}
    _write(os.path.join(reviews_dir, "10.json"), json.dumps([record, dict(record, recommendationid="901")], indent=2))
    _write(os.path.join(reviews_dir, "20.json"), "[]")
    # an abandoned fetch: a partial array, a blank line and the cursor (made up for the test)
    _write(os.path.join(reviews_dir, "30-failed.json"), json.dumps([dict(record, recommendationid="902")]) + "\n\nAoJ4abc")
    records = landing.scan_reviews(spark, reviews_dir)
    got = sorted((r.file_name, r.rec_pos, r.recommendationid) for r in records.collect())
    assert got == [("10.json", 0, "900"), ("10.json", 1, "901")]
    files = {r.file_name: r for r in landing.scan_review_files(spark, reviews_dir).collect()}
    assert files["30-failed.json"].tail.endswith("AoJ4abc") and files["20.json"].size_bytes == 2

    csv_path = os.path.join(scratch_dir, "applist.csv")
    _write(csv_path, 'appid,name,last_modified,price_change_number\n10,"Ten, the game",5,1\n10,"Ten, the game",5,1\n')
    assert landing.scan_app_list(spark, csv_path).count() == 2


def test_catalog_views_answer_sql(spark, sf001):
    from storelens.plans.catalog_views import register_catalog
    from storelens.plans.common import loaded_apps, loaded_reviews, loaded_tags
    names = register_catalog(spark, {"apps": loaded_apps(spark, sf001), "tags": loaded_tags(spark, sf001),
                                     "reviews": loaded_reviews(spark, sf001)})
    assert len(names) == 8
    n_apps = spark.sql("SELECT count(*) FROM apps_view").first()[0]
    assert n_apps == spark.sql("SELECT count(*) FROM apps").first()[0]
    paid = spark.sql("SELECT count(*) FROM apps_view WHERE price > 0 AND tags_filter(tagids, NULL, array())").first()[0]
    assert 0 < paid <= n_apps
    scores = spark.sql("SELECT min(jaccard), max(overlap) FROM app_shared_reviewers_view").first()
    assert 0 < scores[0] and scores[1] <= 1
    assert spark.sql("SELECT count(*) FROM games_map_edges_gephi_view").first()[0] >= 0


def test_total_reviews_over_ids(spark):
    rows = [store_item(i, "b.json", i, {"review_count": str(i * 10)}) for i in range(1, 5)]
    apps = loading.load_apps(spark.createDataFrame(rows, STORE_SCHEMA))
    assert catalog.total_reviews(apps).first()[0] == 100
    assert catalog.total_reviews(apps, [1, 3]).first()[0] == 40
    assert catalog.total_reviews(apps, [99]).first()[0] is None
    ids = spark.createDataFrame([(2,), (2,), (4,)], "appid long")
    assert catalog.total_reviews(apps, ids).first()[0] == 60


def test_app_list_pages_keep_repeats(spark, scratch_dir):
    import json
    pages = os.path.join(scratch_dir, "pages")
    os.makedirs(pages)
    for i, apps in enumerate([[1, 2], [2, 3]]):
        _write(os.path.join(pages, f"page{i}.json"), json.dumps({"response": {
            "apps": [{"appid": a, "name": f"A{a}", "last_modified": 1, "price_change_number": 2} for a in apps],
            "have_more_results": i == 0, "last_appid": apps[-1]}}, indent=2))
    got = sorted(r.appid for r in landing.scan_app_list_pages(spark, pages).collect())
    assert got == [1, 2, 2, 3]


def test_catalogue_worked_example(spark):
    """Five apps: figures quoted or not, missing summary, missing and NULL price, an id above the cut."""
    items = [
        store_item(10, "b.json", 0, {"review_count": "100", "percent_positive": "90"}, offer={"final_price_in_cents": "1999"},
                   tags=[{"tagid": 1, "weight": 50}, {"tagid": 2, "weight": 30}]),
        store_item(20, "b.json", 1, None, offer={"final_price_in_cents": "500"}),
        store_item(30, "b.json", 2, {"review_count": "500", "percent_positive": "100"}, offer=None,
                   tags=[{"tagid": 2, "weight": 10}, {"tagid": 99, "weight": 5}]),
        store_item(40, "b.json", 3, {"review_count": "100000", "percent_positive": "57"},
                   offer={"final_price_in_cents": None}, tags=[{"tagid": 99, "weight": 1}]),
        store_item(600000, "b.json", 4, {"review_count": "100001", "percent_positive": "80"},
                   offer={"final_price_in_cents": "100"}, tags=[{"tagid": 1, "weight": 7}, {"tagid": 3, "weight": 2}]),
    ]
    apps = loading.load_apps(spark.createDataFrame(items, STORE_SCHEMA))
    paid = catalog.paid_app_revenue(apps)
    revenue = {r.appid: r.revenue_estimate for r in paid.collect()}
    assert revenue == {10: Decimal("48975.500"), 20: Decimal("0.000"), 600000: Decimal("2450024.500")}
    curve = [float(r.revenue_estimate) for r in distributions.revenue_curve(paid).orderBy("rank").collect()]
    assert curve == [0.0, 48975.5, 2450024.5]
    deciles = {r.percent: r.revenue for r in distributions.revenue_deciles(distributions.revenue_curve(paid)).collect()}
    assert abs(deciles[10] - 9795.1) < 1e-6 and deciles[50] == 48975.5 and abs(deciles[90] - 1969814.7) < 1e-6
    nodes = {r.id: r.size for r in similarity.graph_nodes(apps).collect()}
    assert 600000 not in nodes and abs(nodes[10] - 48.422115) < 1e-6 and nodes[20] == 0.0
    hist = {r.bin: r.apps for r in distributions.review_histogram(apps).collect() if r.apps}
    assert hist == {0: 2, 1: 1, 199: 1}
    cells = {(r.x_bin, r.y_bin): r.apps for r in distributions.review_heatmap(apps, 100, 10000).collect()}
    assert cells == {(0, 90): 1, (4, 99): 1}


def _tags_filter_by_hand(ids, white, black):
    present = set(i for i in (ids or []) if i is not None)
    if white:
        if len([w for w in white if w in present]) != len(white) or len(set(white)) != len(white) \
                or any(w is None for w in white):
            return False
    return not any(b is not None and b in present for b in (black or []))


def test_tag_filter_properties(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    small = st.one_of(st.none(), st.integers(0, 6))
    lists = st.one_of(st.none(), st.lists(small, max_size=5))
    cases = []

    @settings(max_examples=150, deadline=None, database=None)
    @given(lists, lists, lists)
    def collect(ids, white, black):
        cases.append((ids, white, black))

    collect()
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, ids array<int>, w array<int>, b array<int>")
    got = {r.i: r.p for r in df.select("i", ids_filter(F.col("ids"), F.col("w"), F.col("b")).alias("p")).collect()}
    assert got == {i: _tags_filter_by_hand(*c) for i, c in enumerate(cases)}


def test_review_file_audits_on_built_listing(spark):
    from storelens.operators import audit
    # a made-up landing folder listing: complete, empty array, failed, truncated and zero-byte files
    files = spark.createDataFrame([
        ("10.json", 120, dt.datetime(2026, 12, 1), '  }\n]\n'),
        ("20.json", 2, dt.datetime(2026, 12, 1), "[]"),
        ("30-failed.json", 90, dt.datetime(2026, 11, 30), '  }\n]\n\ncursor+abc=\n'),
        ("30.json", 60, dt.datetime(2026, 12, 2), '"review": "trunc'),
        ("40.json", 0, dt.datetime(2026, 12, 2), ""),
    ], "file_name string, size_bytes long, modified_at timestamp_ntz, tail string")
    records = records_df(spark, [review_record("1", "10.json", 0, "5"), review_record("1", "10.json", 0, "5"),
                                 review_record("2", "10.json", 1, "6"), review_record("3", "30-failed.json", 0, "7")])
    status = {r.file_name: (r.status, r.reviews, r.cursor) for r in audit.review_file_status(files, records).collect()}
    assert status == {"10.json": ("complete", 2, None), "20.json": ("complete", 0, None),
                      "30-failed.json": ("failed", 1, "cursor+abc="), "30.json": ("corrupt", None, None)}
    app_list = spark.createDataFrame([(10,), (20,), (30,), (40,), (50,), (50,)], "appid long")
    pending = {r.appid: r.has_failed_file for r in audit.pending_review_apps(app_list, files).collect()}
    assert pending == {30: True, 40: False, 50: False}
