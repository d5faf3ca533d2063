"""SQL-callable functions, so the tag filter works from SQL text as well."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The tag filter as a SQL function; same rules as ``columns.ids_filter``.
TAGS_FILTER_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION tags_filter(
    tagids ARRAY<STRUCT<tagid: INT, weight: INT>>,
    whitelist ARRAY<INT>,
    blacklist ARRAY<INT>)
RETURNS BOOLEAN
RETURN
  coalesce(
    whitelist IS NULL OR size(whitelist) = 0
    OR size(array_intersect(
         filter(coalesce(transform(tagids, t -> t.tagid), array()), x -> x IS NOT NULL),
         whitelist)) = size(whitelist),
    false)
  AND NOT coalesce(
    arrays_overlap(
      filter(coalesce(transform(tagids, t -> t.tagid), array()), x -> x IS NOT NULL),
      filter(blacklist, x -> x IS NOT NULL)),
    false)
"""


def register_tags_filter(spark: SparkSession) -> None:
    """Make ``tags_filter(tagids, whitelist, blacklist)`` callable from SQL text."""
    spark.sql(TAGS_FILTER_FUNCTION)
