"""The reviews table in buckets: a landing is added without shuffling or rewriting the reviews already there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import loading
from storelens.plans.store_jobs import INSERT_NEW_REVIEWS_INCREMENTAL_SQL, split_review_records, without_erased
from storelens.session import run_id
from storelens.sources.buckets import add_unseen, open_buckets
from storelens.sources.landing import read_table
from storelens.sources.tables import table_path

KEY = "recommendationid"
# For a table of terabytes, choose as many buckets as keep each near a gigabyte: they can't be changed later.
BUCKETS = 16


def add_review_landing(review_records: DataFrame, path: str, warehouse: str | None = None, buckets: int = BUCKETS) -> int:
    """Load landed review records and add those with new ids to the bucketed table in ``path``; returns how many.

    Reviews erased from ``warehouse`` on request stay out.
    """
    return add_unseen(without_erased(loading.load_reviews(review_records), warehouse), path, KEY, buckets)


def append_review_landings(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Start a bucketed reviews table from the earlier review files, add the later ones, and return the table.

    The table lies in a folder of this run, so that it starts empty.
    """
    path = table_path(spark, f"reviews_in_buckets-{run_id()}", warehouse)
    early, late = split_review_records(read_table(spark, data_dir, "review_records"), read_table(spark, data_dir, "review_files"))
    for landing in (early, late):
        add_review_landing(landing, path, warehouse)
    return open_buckets(spark, path, loading.load_reviews(late).schema, KEY, BUCKETS)


APPEND_REVIEW_LANDINGS_SQL = INSERT_NEW_REVIEWS_INCREMENTAL_SQL
