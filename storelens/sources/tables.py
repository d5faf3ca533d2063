"""Writing tables: checked publishing in versions, CSV exports.

A published table is a folder of versions, each a plain Parquet folder. A result is written once,
to a new version, and checked there. Only then an empty marker file beside the version's data
makes it the current one, which is a single step on every store. A failed check leaves the earlier
version current and the rejected one in place for inspection. Who reads an earlier version can
finish; versions that are no longer needed can be deleted by a retention job.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.session import run_id, warehouse_dir


# Marks a version that passed its checks. Spark skips files whose names begin with an underscore.
CHECKED = "_CHECKED"


class PublishCheckError(RuntimeError):
    """A new version failed its checks; its folder is kept and never becomes current."""

    def __init__(self, message: str, stage: str):
        super().__init__(f"{message} (stage kept at {stage})")
        self.stage = stage


def table_path(spark: SparkSession, name: str, warehouse: str | None = None) -> str:
    return f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/{name}"


def _file_system(spark: SparkSession, path: str):
    """A Hadoop path and the file system that holds it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_folders(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of the folders in ``path`` that hold the marker file."""
    pattern, files = _file_system(spark, f"{path}/*/{marker}")
    return [found.getPath().getParent().getName() for found in files.globStatus(pattern) or []]


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a published table, or None before the first."""
    versions = finished_folders(spark, path, CHECKED)
    return spark.read.parquet(f"{path.rstrip('/')}/{max(versions)}") if versions else None


def _rows_and_repeats(table: DataFrame, keys: list[str], listed: bool) -> tuple[int, bool]:
    """Row count, and whether a key occurs twice, in one pass."""
    if not listed:
        per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), (F.count(F.lit(1)) > 1).alias("twice"))
    else:
        # A set of the second keys travels for each first key, which is far smaller than one row for each pair of keys.
        first, second = keys
        several = F.count(F.lit(1)) > F.size(F.collect_set(second)) + F.when(F.count_if(F.col(second).isNull()) > 0, 1).otherwise(0)
        per_key = table.groupBy(first).agg(F.count(F.lit(1)).alias("rows"), several.alias("twice"))
    check = per_key.agg(F.sum("rows"), F.bool_or("twice")).first()
    return check[0] or 0, bool(check[1])


def write_version(df: DataFrame, path: str, keys: list[str], listed: bool = False) -> tuple[DataFrame, int, str]:
    """Write ``df`` as a new version of the table at ``path`` and check that its keys are unique.

    ``df`` may read the table itself. Returns the new version, its row count and its folder. Readers don't
    see it before ``make_current``. ``listed`` suits large tables with two keys where many rows share the first one
    and the second keys of each fit in a task's memory.
    """
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/v{time.time_ns():020d}-{run_id()}"
    df.write.mode("errorifexists").parquet(version)
    published = spark.read.parquet(version)
    if keys:
        rows, twice = _rows_and_repeats(published, keys, listed)
        if twice:
            raise PublishCheckError(f"keys {keys} are not unique in the new version", version)
    else:
        rows = published.count()
    return published, rows, version


def make_current(spark: SparkSession, version: str) -> None:
    """Let readers of a table see the checked version in this folder."""
    marker, files = _file_system(spark, f"{version}/{CHECKED}")
    files.create(marker).close()


def publish_checked(df: DataFrame, path: str, keys: list[str], listed: bool = False) -> tuple[DataFrame, int]:
    """Write ``df`` as a new version of the table at ``path`` and make it current if its keys are unique.

    ``df`` may read the table itself. Returns the new version and its row count. ``listed`` is that of ``write_version``.
    """
    published, rows, version = write_version(df, path, keys, listed)
    make_current(df.sparkSession, version)
    return published, rows


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV data set with a header line.

    Fields holding the delimiter, quotes or line breaks are quoted, with quotes
    doubled, so the rows read back unchanged with ``read_csv``.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", None).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a data set written by ``export_csv`` with the given schema.

    An unquoted empty field is NULL and a quoted one an empty string; the null
    marker is set to a control character so empty strings are not turned into NULL.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", "\u0001")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def export_graph(nodes: DataFrame, edges: DataFrame, folder: str) -> tuple[str, str]:
    """Write a node list (ordered by id) and an edge list (ordered by source, target) as CSV.

    The sort is global, so the part files, read in name order, list the rows in order.
    """
    node_path, edge_path = f"{folder.rstrip('/')}/nodes", f"{folder.rstrip('/')}/edges"
    export_csv(nodes.orderBy("id"), node_path)
    export_csv(edges.orderBy("source", "target"), edge_path)
    return node_path, edge_path
