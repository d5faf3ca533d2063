"""Removing passages of lines that occur again across a corpus.

Every three consecutive lines of a text form a window. Windows overlap, so a repeated passage
of any length of three lines or more is covered by its windows. The first occurrence, by
document id and then position, stays; the lines covered by later occurrences go. A removed line
always has an earlier copy, so one copy of every line stays in the corpus.

A text of one or two lines is one window of all its lines, so it goes if an earlier text is the
same. Repeats of one or two lines inside longer texts are outside this method and stay.

Lines without words are skipped when windows are formed, and white space at the ends of a line
doesn't count. Hashes of 128 bits stand for the lines of a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import cut_lineage

WINDOW_LINES = 3


def line_windows(text: Column, window_lines: int = WINDOW_LINES) -> Column:
    """Array of (digest, lines): each window's hash and the numbers of its lines in the text."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        F.regexp_replace(line, r"^\s+|\s+$", "").alias("line"), i.alias("at")))
    lines = F.filter(lines, lambda line: line["line"] != "")
    windows = F.transform(F.array(lines), lambda all_: F.when(F.size(all_) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_) - window_lines, F.lit(0))), lambda i: F.struct(
            F.unhex(F.md5(F.concat_ws("\n", *(F.get(all_, i + k)["line"] for k in range(window_lines))))).alias("digest"),
            F.array_compact(F.array(*(F.get(all_, i + k)["at"] for k in range(window_lines)))).alias("lines")))))
    return F.element_at(windows, 1)


def repeated_line_numbers(docs: DataFrame, id_column: str, text_column: str,
                          window_lines: int = WINDOW_LINES) -> DataFrame:
    """``id``, ``version`` (hash of the text) and ``repeated``, the line numbers that have an earlier copy."""
    # The text is hashed once, not again for each of its windows.
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
                        line_windows(F.col(text_column), window_lines).alias("windows")).select("id", "version", F.explode("windows").alias("w"))
    place = F.struct("id", "version", F.element_at("w.lines", 1).alias("line"))
    windows = keyed.select(F.col("w.digest").alias("digest"), place.alias("place"), "w.lines")
    # Smallest and largest place need one value per task and window, however often a passage occurs.
    repeated = cut_lineage(windows.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                           .where(F.col("first") < F.col("last")).select("digest", "first"))
    later = windows.join(repeated, "digest").where(F.col("first") < F.col("place"))
    return (later.select("place.id", "place.version", F.explode("lines").alias("line"))
            .groupBy("id", "version").agg(F.collect_set("line").alias("repeated")))


def _line_flags(numbers: Column) -> Column:
    """An array that holds true at each of the given places, up to the last, so that a line finds its own at once."""
    def flags(ordered: Column) -> Column:
        return F.flatten(F.transform(ordered, lambda at, i: F.concat(
            F.array_repeat(F.lit(False), at - F.coalesce(F.get(ordered, i - 1), F.lit(-1)) - 1), F.array(F.lit(True)))))
    return F.element_at(F.transform(F.array(F.sort_array(numbers)), flags), 1)


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          length_column: str | None = None, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Texts without the lines that an earlier passage already holds.

    Returns the columns of ``docs``, with ``text_column`` shortened and, where given,
    ``length_column`` set to the new number of characters. Documents stay even if no line is left:
    their text is then empty. NULL and unaffected texts stay as they are. Rows with equal id and
    text count as one document and are all kept alike; a NULL id comes before all others.
    """
    names = [f"`{c}`" for c in docs.columns]
    repeated = repeated_line_numbers(docs, id_column, text_column, window_lines) \
        .select("id", "version", _line_flags(F.col("repeated")).alias("repeated"))
    keyed = docs.select(F.struct(*names).alias("document"), F.col(id_column).alias("own_id"),
                        F.xxhash64(text_column).alias("own_version"))
    joined = keyed.join(repeated, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_version") == F.col("version")), "left")
    kept = F.array_join(F.filter(F.split(F.col(f"document.{text_column}"), "\n"),
                                 lambda line, i: ~F.coalesce(F.get(F.col("repeated"), i), F.lit(False))), "\n")
    text = F.when(F.col("repeated").isNull(), F.col(f"document.{text_column}")).otherwise(kept)
    out = joined.select("document", text.alias("shortened"), F.col("repeated").isNotNull().alias("changed"))
    columns = []
    for name in docs.columns:
        column = F.col(f"document.`{name}`")
        if name == text_column:
            column = F.col("shortened")
        elif name == length_column:
            column = F.when(F.col("changed"), F.length("shortened").cast(docs.schema[name].dataType)).otherwise(column)
        columns.append(column.alias(name))
    return out.select(*columns)
