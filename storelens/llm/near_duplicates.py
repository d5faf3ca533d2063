"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes of the
document's word shingles. Fingerprints link if they differ in at most two bits, and linked
fingerprints form groups.

Links are found through bit counts. Sixteen segments of four bits give a point with
sixteen coordinates from 0 to 4. Each differing bit moves a coordinate by at most one, so the
Manhattan distance of two points is never above the bit distance. Two points at distance
two or less share a grid cell that is at most one step away from both: every fingerprint is
listed in its own cell and the adjacent ones, cells are joined, and the bits of each
candidate pair are compared. In crowded cells the pairs would grow with the square of the
cell's size; fingerprints there are listed under all fingerprints one bit away instead, where
a common entry is an exact link and each entry has 65 members at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.text_batches import steps
from storelens.operators.graph import connected_components
from storelens.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Fingerprints in a cell from which on pairs are no longer compared one by one.
CROWDED = 200
# Shingles whose 64 bits are counted at once.
COUNTED_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text; 0 without words. A text with fewer words than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), COUNTED_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[i:i + COUNTED_AT_ONCE], ends[i:i + COUNTED_AT_ONCE])], ">u8")
        bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(starts)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
                     fingerprint_column: str = "fingerprint") -> DataFrame:
    """Replace ``text_column`` by the text's fingerprint as a signed long."""
    fields = [f for f in docs.schema.fields if f.name != text_column]
    schema = T.StructType([*fields, T.StructField(fingerprint_column, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text_column):
            prints = [fingerprint(text, shingle_words) for text in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=schema.names)

    return docs.mapInArrow(run, schema)


def bit_counts(print_: Column) -> Column:
    """Number of set bits in each group of four, in that group's four bits."""
    ones = [F.shiftrightunsigned(print_, k).bitwiseAND(F.lit(0x1111111111111111)) for k in range(4)]
    return ones[0] + ones[1] + ones[2] + ones[3]


# From a point to its own cell and the next ones along each coordinate. Points are raised by one
# in every coordinate, so that no step carries over into another.
RAISED = 0x1111111111111111
CELL_STEPS = [0, *(sign << 4 * segment for segment in range(16) for sign in (1, -1))]
# Changes of a fingerprint by no bit or one bit, as signed longs.
FLIPS = [0, *(1 << i for i in range(63)), -(1 << 63)]


def link_fingerprints(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (source, target) that connect all fingerprints at most two bits apart.

    ``prints`` has one distinct fingerprint per row, in column ``fingerprint``.
    """
    cells = (prints.select("fingerprint", (bit_counts(F.col("fingerprint")) + RAISED).alias("point"),
                           F.explode(F.lit(CELL_STEPS)).alias("step"))
             .select("fingerprint", (F.col("point") + F.col("step")).alias("cell")))
    full = cut_lineage(cells.groupBy("cell").count().where(F.col("count") > crowded).select("cell"))
    sparse = cells.join(full, "cell", "left_anti")
    one = sparse.select("cell", F.col("fingerprint").alias("source"))
    other = sparse.select("cell", F.col("fingerprint").alias("target"))
    distance = F.bit_count(F.col("source").bitwiseXOR(F.col("target")))
    near = one.join(other, "cell").where((F.col("source") < F.col("target")) & (distance <= MAX_DISTANCE))
    # A bit away from a fingerprint: every pair of members of one entry is at most two bits apart.
    dense = cells.join(full, "cell", "left_semi").select("fingerprint").distinct()
    entries = (dense.select("fingerprint", F.explode(F.lit(FLIPS)).alias("flip"))
               .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("entry"))
               .agg(F.min("fingerprint").alias("source"), F.collect_set("fingerprint").alias("members"))
               .where(F.size("members") > 1)
               .select("source", F.explode("members").alias("target")).where(F.col("source") != F.col("target")))
    return near.select("source", "target").unionByName(entries).distinct()


def _first_of_each_group(docs: DataFrame, id_column: str, text_column: str,
                         shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints by document, and ``first`` (id and text hash) of the group of each fingerprint."""
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
                        F.col(text_column).alias("text"))
    prints = cut_lineage(add_fingerprints(keyed, "text", shingle_words))
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "version")
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min(place).alias("own_first")))
    links = cut_lineage(link_fingerprints(firsts.select("fingerprint")))
    ends = links.select(F.col("source").alias("fingerprint")).unionByName(
        links.select(F.col("target").alias("fingerprint"))).distinct()
    linked = connected_components(ends, links, "fingerprint").join(firsts, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("own_first").alias("first"))
    linked = linked.join(smallest, "component").select("fingerprint", "first")
    named = firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("first", "own_first").alias("first"))
    return prints, cut_lineage(named)


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``id_column``, ``fingerprint`` (signed long) and ``component_id``, the smallest id in
    the group. Texts without words share fingerprint 0. Repeated rows stay repeated; a group
    whose ids are all NULL has a NULL ``component_id``.
    """
    prints, named = _first_of_each_group(docs, id_column, text_column, shingle_words)
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", F.col("first.id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    A document without an id stays only if its group has no id at all; of rows that repeat
    the same id and text one stays.
    """
    _, named = _first_of_each_group(docs, id_column, text_column, shingle_words)
    first = named.select(F.col("first.id").alias("id"), F.col("first.version").alias("version")).distinct()
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                        F.col(id_column).alias("own_id"), F.xxhash64(text_column).alias("own_version"))
    kept = keyed.join(first, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_version") == F.col("version")), "left_semi")
    order = Window.partitionBy("own_id", "own_version").orderBy("own_id")
    return kept.withColumn("copy", F.row_number().over(order)).where(F.col("copy") == 1).select("document.*")
