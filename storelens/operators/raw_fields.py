"""Which fields raw JSON files hold, and how newly landed files differ from those already known.

The store can add, drop or retype fields without notice, and a load with a fixed schema would read a
retyped field as NULL. Files are parsed into variants here, so no schema is needed beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Levels of nesting that are told apart: basic_info, publishers, their elements, name.
DEPTH = 4


def _kind(value: Column) -> Column:
    """OBJECT, ARRAY, NUMBER, STRING, BOOLEAN and so on; NULL for a JSON null, which fits every type."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z_]+", 0)
    return F.when(name.isin("BIGINT", "DECIMAL", "DOUBLE"), "NUMBER").when(name != "VOID", name)


def file_fields(spark: SparkSession, folder: str, list_name: str, depth: int = DEPTH) -> DataFrame:
    """``file_name``, ``path`` and ``kinds`` of all fields in the elements of ``response.<list_name>``.

    A path such as ``basic_info.publishers[].name`` leads to the field. A file that isn't valid JSON or has no such
    list gives one row whose ``path`` is NULL, an empty list one row whose path is empty.
    """
    raw = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    found = F.try_variant_get(F.try_parse_json("value"), f"$.response.{list_name}", "variant")
    lists = raw.select(F.col("_metadata.file_name").alias("file_name"), F.when(_kind(found) == "ARRAY", found).alias("at"))

    def explode(rows: DataFrame) -> DataFrame:
        """Go one level down: ``pos``, ``key`` and ``value`` of each part; NULLs where there is none."""
        return rows.lateralJoin(spark.tvf.variant_explode_outer(F.col("at").outer()))

    # Each row is one way down into an element, with the fields met on it.
    root = F.when(F.col("at").isNotNull(), "")
    rows = explode(lists).select("file_name", root.alias("path"), F.col("value").alias("at"),
                                 F.array(F.struct(root.alias("path"), F.lit(None).cast("string").alias("kind"))).alias("fields"))
    name = F.when(F.col("key").isNull(), "[]").when(F.col("path") == "", F.col("key")).otherwise(F.concat(F.lit("."), "key"))
    for _ in range(depth):
        rows = explode(rows).select("file_name", F.when(F.col("pos").isNotNull(), F.concat("path", name)).alias("path"),
                                    F.col("value").alias("at"), "fields")
        met = F.array_append("fields", F.struct("path", _kind(F.col("at")).alias("kind")))
        rows = rows.withColumn("fields", F.when(F.col("path").isNull(), F.col("fields")).otherwise(met))
    return (rows.select("file_name", F.inline("fields")).groupBy("file_name", "path")
            .agg(F.array_sort(F.collect_set("kind")).alias("kinds")))


def field_changes(known: DataFrame, landed: DataFrame) -> DataFrame:
    """How the fields of landed files differ from those of known files; both come from ``file_fields``.

    Returns ``file_name``, ``path``, ``change``, ``kinds`` and ``known_kinds``. A field is ``added`` if no known
    file has it, ``retyped`` if it holds a kind of value that it never held before, and ``missing`` if every known
    file with elements has it and the landed one, which has elements too, doesn't. Fields that were always NULL
    before can't be retyped. A file that can't be read is ``unreadable``.
    """
    filled = known.where("path <> ''")
    files = filled.select("file_name").distinct().count()
    before = filled.groupBy("path").agg(F.count(F.lit(1)).alias("files"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("known_kinds"))
    new_kinds = F.size(F.array_except("kinds", "known_kinds")) > 0
    change = (F.when(F.col("path").isNull(), "unreadable").when(F.col("known_kinds").isNull(), "added")
              .when((F.size("known_kinds") > 0) & new_kinds, "retyped"))
    differing = (landed.where("path is null or path <> ''").join(before, "path", "left").withColumn("change", change)
                 .where("change is not null").select("file_name", "path", "change", "kinds", "known_kinds"))
    # Fields that every file has: no more than a single file holds.
    always = [row["path"] for row in before.where(F.col("files") == files).select("path").collect()]
    lacking = F.array_except(F.lit(always).cast("array<string>"), F.collect_set("path"))
    missing = (landed.where("path <> ''").groupBy("file_name").agg(lacking.alias("paths"))
               .select("file_name", F.explode("paths").alias("path")).join(before, "path")
               .select("file_name", "path", F.lit("missing").alias("change"), F.array().cast("array<string>").alias("kinds"), "known_kinds"))
    return differing.unionByName(missing)
