"""Erased and coordinated reviewers, typical words and game profiles. All reviews are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from storelens.operators.coordination import coordinated_reviewers
from storelens.operators.profiles import top_tags
from storelens.operators.review_words import distinctive_words
from storelens.operators.similarity import shared_reviewers
from storelens.plans import exploration
from storelens.sources.landing import STORE_ITEM_SCHEMA
from storelens.sources.tables import read_published, table_path
from storelens.operators.loading import load_apps

REVIEW = "recommendationid bigint, appid int, author struct<steamid: bigint>, timestamp_created timestamp_ntz, voted_up boolean, review string"
START = dt.datetime(2020, 1, 1)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def meetings(reviews, within=86400):
    """Every pair of reviewers compared on every game."""
    first = {}
    for number, appid, (steamid,), at, up, _ in reviews:
        if steamid and at and (at, number) < first.get((steamid, appid), (dt.datetime.max, 0))[:2]:
            first[steamid, appid] = (at, number, up)
    found = []
    for a, b in combinations(sorted({s for s, _ in first}), 2):
        near = [(first[a, g][2], first[b, g][2]) for s, g in first
                if s == a and (b, g) in first and abs((first[a, g][0] - first[b, g][0]).total_seconds()) <= within]
        if len(near) > 1:
            found.append((a, b, len(near), sum(x is not None and x == y for x, y in near)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_coordinated_reviewers_equal_a_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    # Game 1 is by far the most reviewed; times are whole half days, so many lie exactly a day apart.
    reviews = [(i, rng.choice([1, 1, 1, *range(2, 8)]), (rng.randrange(30),),
                rng.choice([None, *(START + dt.timedelta(hours=12 * rng.randrange(16)) for _ in range(9))]),
                rng.choice([True, False, None]), None) for i in range(260)]
    expected = meetings(reviews)
    assert len(expected) > 20
    assert rows_of(coordinated_reviewers(spark.createDataFrame(reviews, REVIEW))) == expected


def test_reviewers_who_share_only_their_most_reviewed_games_meet(spark):
    day = lambda n: START + dt.timedelta(days=n)
    pairs = [(1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 2, 1), (3, 1, 50), (4, 1, 90), (5, 2, 0), (5, 1, 9), (6, 3, 0)]
    reviews = [(i, appid, (who,), day(n), True, None) for i, (who, appid, n) in enumerate(pairs)]
    assert rows_of(coordinated_reviewers(spark.createDataFrame(reviews, REVIEW))) == [(1, 2, 2, 2)]
    assert coordinated_reviewers(spark.createDataFrame([], REVIEW)).isEmpty()


def test_many_cells_count_the_same_meetings(spark):
    rng = random.Random(7)
    reviews = [(i, rng.randrange(4), (rng.randrange(40),), START + dt.timedelta(hours=12 * rng.randrange(6)), True, None) for i in range(200)]
    assert rows_of(coordinated_reviewers(spark.createDataFrame(reviews, REVIEW), meetings_per_cell=20)) == meetings(reviews)


def test_typical_words_ignore_case_and_repeats_within_a_review(spark):
    texts = {1: ["Über-Schiff, SCHIFF!", "schiff gut", "das Schiff", None, ""], 2: ["gut gut gut", "gut", "GUT1gut"], 3: [None, "das"]}
    reviews = [(i, appid, (1,), START, True, text) for i, (appid, text) in enumerate((a, t) for a, ts in texts.items() for t in ts)]
    words = rows_of(distinctive_words(spark.createDataFrame(reviews, REVIEW)))
    assert words == [(1, 1, "schiff", 3, 0.659167373), (2, 1, "gut", 3, 0.405465108)]


def test_heaviest_known_tag(spark):
    apps = spark.createDataFrame([(1, [(9, 99), (3, 5), (2, 5)]), (2, [(2, None), (3, 0)]), (3, [(9, 1)]), (4, [])],
                                 "appid int, tagids array<struct<tagid: int, weight: int>>")
    tags = spark.createDataFrame([(2, "two "), (3, None)], "tagid int, tagname string")
    assert rows_of(top_tags(apps, tags)) == [(1, "two "), (2, None)]


def test_charts_of_an_empty_store_are_written(spark, scratch_dir):
    apps = load_apps(spark.createDataFrame([], STORE_ITEM_SCHEMA).selectExpr("*", "'' as batch_file", "0 as item_pos"))
    report = exploration.write_exploration_data(apps, warehouse=scratch_dir).collect()
    assert {row[0]: row[1:] for row in report} == {
        name: (200 if name == "review_histogram" else 0, 0) for name in (
            "release_calendar_normalized", "release_calendar_merged", "revenue_curve", "revenue_curve_tag_filtered",
            "revenue_deciles", "review_histogram", "review_heatmap_linear", "review_heatmap_log")}
    assert read_published(spark, table_path(spark, "exploration/revenue_deciles", scratch_dir)).columns == ["percent", "position", "revenue"]
