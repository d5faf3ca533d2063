"""Incremental merges into keyed tables.

Plain Parquet has no MERGE, so a merge is expressed as joins: the rows of the
current table whose key is absent from the other side, plus that side's rows.
Both sides are shuffled once on the key; the result is written to a new
location by the caller, never over the table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace current rows with the same key whole; other rows stay."""
    kept = current.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def insert_new(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows unchanged, plus the incoming rows whose key is not yet present."""
    new = incoming.join(current.select(*keys), keys, "left_anti")
    return current.unionByName(new.select(*current.columns))
