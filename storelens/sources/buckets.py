"""Tables kept in buckets by their key, to which new rows are added in place.

Rows with equal keys always lie in the same bucket. A merge therefore shuffles only the arriving rows, reads only
the keys of the table, and writes only rows that are new: its cost follows the landing, not the table. Spark's
catalogue knows about buckets, plain folders don't, so a table is registered under a name made from its folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def open_buckets(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """The bucketed table in the folder ``path``, empty if the folder is new.

    ``schema``, ``key`` and ``buckets`` must be those that the table began with.
    """
    return spark.table(_registered(spark, path, schema, key, buckets))


def _registered(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> str:
    name = "buckets_" + hashlib.sha256(path.encode()).hexdigest()[:20]
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    # Another session may have added files.
    spark.catalog.refreshTable(name)
    return name


def unseen_rows(table: DataFrame, incoming: DataFrame, key: str, buckets: int) -> DataFrame:
    """Incoming rows whose key the bucketed table doesn't hold, one partition for each bucket.

    The merge join reads the table bucket by bucket; without the hint a small landing's plan could copy the keys
    of the whole table to every executor.
    """
    return incoming.repartition(buckets, key).join(table.select(key).hint("merge"), key, "left_anti").select(*table.columns)


def add_unseen(incoming: DataFrame, path: str, key: str, buckets: int) -> int:
    """Add the rows with new keys to the bucketed table in ``path`` and return their number.

    Keys must be unique within ``incoming``. A merge that failed can run again: rows that are
    already there are left alone. Only one merge may write to a table at a time.
    """
    spark = incoming.sparkSession
    name = _registered(spark, path, incoming.schema, key, buckets)
    before = spark.table(name).count()
    unseen_rows(spark.table(name), incoming, key, buckets).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).count() - before
