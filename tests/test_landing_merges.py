"""Raw landing files, good and broken, and merges of landings. All files and rows are made up for the tests."""

from __future__ import annotations

import json
import os
import random

from storelens.operators.similarity import shared_reviewers
from storelens.plans.store_jobs import pair_changes, table_changes


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pair_changes_equal_a_comparison_of_the_tables(spark):
    rng = random.Random(3)
    made = [(i, rng.randrange(25), (rng.randrange(12),)) for i in range(60)]
    reviews = spark.createDataFrame(made, "recommendationid long, appid int, author struct<steamid: long>")
    for first_new in (0, 40, 55, 60):
        before, after = shared_reviewers(reviews.where(f"recommendationid < {first_new}")), shared_reviewers(reviews)
        new = reviews.where(f"recommendationid >= {first_new}")
        assert pair_changes(before, after, reviews, new) == tuple(table_changes(before, after, ["appid1", "appid2"]).first())
