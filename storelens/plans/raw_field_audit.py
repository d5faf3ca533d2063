"""Audit of the raw store-item files for fields that were added, dropped or retyped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.raw_fields import field_changes, file_fields
from storelens.session import save_round


def store_item_field_changes(spark: SparkSession, known_folder: str, landed_folder: str) -> DataFrame:
    """Compare the fields of newly landed store-item files with those of the files loaded so far.

    Run it before a load: a field that the load reads and that is reported as missing or retyped would become NULL.
    """
    known, landed = (save_round(file_fields(spark, folder, "store_items")) for folder in (known_folder, landed_folder))
    return field_changes(known, landed)
