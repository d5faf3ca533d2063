"""Compressed files of token ids, written and read in parallel.

Every text is encoded with a tokenizer, an end id follows it, and all ids are stored in the order
of the document ids. The ids are compressed with a static range asymmetric numeral system: one
table of id frequencies, counted over the whole corpus, serves all files. A block holds
``BLOCK_TOKENS`` ids in ``LANES`` interleaved streams and can be decoded alone. Many blocks are
coded at once as one NumPy array.

The format is a folder of Parquet files, which Spark writes safely from any executor:

* ``frequencies``: id and frequency; the frequencies sum to 2 ** ``PRECISION``.
* ``tokens``: rows of consecutive whole documents. ``shard`` and ``place`` give the rows' order;
  ``doc_ids`` and ``lengths`` list the documents; ``blocks`` holds a checkpoint for each block: where
  its words begin, its number of ids and their CRC-32; ``states`` and ``words`` are the coder's output.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from storelens.llm.text_batches import MAX_WORDS, WordNumbers, ranges, steps

END_ID = 0
PRECISION = 20
LANES = 32
BLOCK_TOKENS = 1 << 16
# Ids in one row of the token table, about; a longer document has a row of its own.
ROW_TOKENS = 32 * BLOCK_TOKENS
LEAST_STATE = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)
P = np.uint64(PRECISION)

# White space as the tokenizer's split pattern knows it. No token joins text across the start of a match.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# The split pattern of byte-level tokenizers, for texts in Latin letters: every match is encoded alone.
_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
PIECE = re.compile(f"'(?:[sdmt]|ll|ve|re)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_SPACE}{_LETTERS}{_DIGITS}]+"
                   f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
OTHER_SCRIPT = re.compile("[^\x01-\u024f\u2010-\u2027\u20ac]")
# Stands between pieces that are encoded together. No merge of the tokenizer may hold it.
BETWEEN = "\0"
PIECES_AT_ONCE = 200
# Ids that a task remembers before it starts over.
MAX_IDS = 8 * MAX_WORDS


class TextEncoder:
    """Encodes texts in one task and remembers the ids of the pieces it has met.

    Splitting takes the tokenizers library longer than merging, so where the tokenizer splits by
    the usual byte-level pattern, Latin texts are split here and their new pieces encoded many at once.
    A text that holds an added token, such as an end-of-text mark, is encoded whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(definition)
        self.merger = None
        parts = json.loads(definition)
        added = [re.escape(token["content"]) for token in parts.get("added_tokens") or () if token["content"]]
        self.added = re.compile("|".join(added)) if added else None
        splitter = parts.get("pre_tokenizer") or {}
        if (parts.get("normalizer") is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                and not splitter["add_prefix_space"]):
            merger = Tokenizer(self.tokenizer.model)
            merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            (symbol,), (self.between,) = (lambda e: (e.tokens, e.ids))(merger.encode(BETWEEN, add_special_tokens=False))
            if not any(symbol in token and symbol != token for token in merger.get_vocab()):
                self.merger = merger
        self._forget()

    def _forget(self) -> None:
        self.pieces = WordNumbers()
        self.ids, self.starts, self.counts = (np.zeros(0, np.int64) for _ in range(3))

    def _remember(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, np.cumsum(counts) - counts + len(self.ids)])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])

    def _encode_chunks(self, chunks: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        self._remember(np.array([i for own in encoded for i in own], np.int64),
                       np.fromiter(map(len, encoded), np.int64, len(encoded)))

    def _encode_pieces(self, pieces: list[str]) -> None:
        joined = [BETWEEN.join(pieces[i:i + PIECES_AT_ONCE]) + BETWEEN for i in range(0, len(pieces), PIECES_AT_ONCE)]
        found = self.merger.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int64) for e in found])
        inside = ids != self.between
        self._remember(ids[inside], np.diff(np.cumsum(inside)[~inside], prepend=0))

    def _split(self, text: str) -> re.Pattern[str] | None:
        """The pattern that cuts the text into pieces; None if it is encoded whole."""
        if self.added and self.added.search(text):
            return None
        return PIECE if self.merger is not None and not OTHER_SCRIPT.search(text) else CHUNK

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``END_ID``, and the number of ids of each."""
        if len(self.pieces) > MAX_WORDS or len(self.ids) > MAX_IDS:
            self._forget()
        if not self.pieces:
            self.pieces[None]  # stands for the end of a text
            self.pieces.take_fresh()
            self._remember(np.array([END_ID]), np.array([1]))
        end, numbers = np.array([self.pieces[None]]), [None] * len(texts)
        splits = [self._split(text or "") for text in texts]
        for split, encode in ((PIECE, self._encode_pieces), (CHUNK, self._encode_chunks), (None, self._encode_chunks)):
            for i, text in enumerate(texts):
                if splits[i] is split:
                    numbers[i] = self.pieces.numbers(split.findall(text or "") if split else [text])
            if fresh := self.pieces.take_fresh():
                encode(fresh)
        ends = np.cumsum([len(n) + 1 for n in numbers])
        numbers = np.concatenate([part for own in numbers for part in (own, end)])
        counts = self.counts[numbers]
        return self.ids[ranges(self.starts[numbers], counts)], np.diff(np.cumsum(counts)[ends - 1], prepend=0)


class RangeCoder:
    """Static rANS with 64-bit states and 32-bit words over the shared frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.begins = (np.cumsum(self.frequencies) - self.frequencies).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    @staticmethod
    def normalize(counts: np.ndarray) -> np.ndarray:
        """Frequencies that sum to 2 ** PRECISION, with at least one for every id that occurs."""
        used = counts > 0
        spare = (1 << PRECISION) - int(used.sum())
        frequencies = used + (counts.astype(np.float64) / max(1, counts.sum()) * spare).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - int(frequencies.sum())
        return frequencies

    @staticmethod
    def _shape(count: int) -> tuple[int, int]:
        return -(-count // BLOCK_TOKENS), -(-min(count, BLOCK_TOKENS) // LANES)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Final states (blocks x lanes), the words of all blocks, and where each block's words begin."""
        blocks, length = self._shape(len(ids))
        grid = np.full(blocks * BLOCK_TOKENS if blocks > 1 else length * LANES, -1)
        grid[:len(ids)] = ids
        grid = grid.reshape(blocks, length, LANES)
        states = np.full((blocks, LANES), LEAST_STATE)
        words, written = np.zeros(grid.shape, np.uint32), np.zeros(grid.shape, bool)
        for step in range(length - 1, -1, -1):
            symbol = grid[:, step]
            there = symbol >= 0
            frequency = np.where(there, self.frequencies[symbol], np.uint64(1))
            full = there & (states >> (np.uint64(63) - P) >= frequency)
            words[:, step], written[:, step] = states & LOW_WORD, full
            shifted = np.where(full, states >> WORD_BITS, states)
            times, rest = np.divmod(shifted, frequency)
            states = np.where(there, (times << P) + rest + self.begins[symbol], shifted)
        begins = np.concatenate([[0], np.cumsum(written.sum(axis=(1, 2)))[:-1]])
        return states, words[written], begins

    def decode(self, states: np.ndarray, words: np.ndarray, begins: np.ndarray, count: int) -> np.ndarray:
        """The ids of all blocks, each from its own checkpoint."""
        blocks, length = self._shape(count)
        grid = np.zeros((blocks, length, LANES), np.uint32)
        there = np.arange(blocks * length * LANES).reshape(grid.shape) < count
        states, at = states.copy(), begins.copy()
        words = np.append(words, np.uint32(0)).astype(np.uint64)
        for step in range(length):
            slot = states & np.uint64((1 << PRECISION) - 1)
            symbol = self.slots[slot]
            grid[:, step] = symbol
            following = self.frequencies[symbol] * (states >> P) + slot - self.begins[symbol]
            following = np.where(there[:, step], following, states)
            low = following < LEAST_STATE
            rank = np.cumsum(low, axis=1)
            word = words[np.minimum(at[:, None] + rank - 1, len(words) - 1)]
            states = np.where(low, following << WORD_BITS | word, following)
            at = at + rank[:, -1]
        return grid.ravel()[:count]


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def add_counts(total: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The sum of two arrays of counts, the shorter one continued by zeros."""
    longer, shorter = (total, more) if len(total) >= len(more) else (more, total)
    longer = longer.copy()
    longer[:len(shorter)] += shorter
    return longer


def _id_counts(encoded: DataFrame) -> DataFrame:
    """How often every id occurs, from the counts that each encoding task left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total = add_counts(total, np.frombuffer(zstandard.decompress(packed.as_py()), "<i8"))
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    left = encoded.where("counts is not null").select("counts")
    return left.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Write all texts as token files under ``folder``, which must not exist yet.

    Documents are in the order of their ids, NULL first, and repeated ids in the order of their tokens. A
    NULL or empty text has the end id alone. The encoded texts are kept beside the result
    in ``encoded`` until the files are complete.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    id_field = T.StructField("doc_id", docs.schema[id_column].dataType)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, total = TextEncoder(definition.value), zstandard.ZstdCompressor(level=1), np.zeros(0, np.int64)
        for batch in steps(batches, "text"):
            ids, counts = encoder.encode(batch.column(1).to_pylist())
            parts = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])
            total = add_counts(total, np.bincount(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([packer.compress(p.tobytes()) for p in parts], pa.binary()),
                                              pa.nulls(len(parts), pa.binary())], names=schema.names)
        # The last row of a task has no document, but the counts of all its ids.
        yield pa.RecordBatch.from_arrays([pa.nulls(1, id_type), pa.nulls(1, pa.binary()), pa.array([packer.compress(total.tobytes())])],
                                         names=schema.names)

    schema = T.StructType([id_field, T.StructField("ids", T.BinaryType()), T.StructField("counts", T.BinaryType())])
    id_type = to_arrow_schema(T.StructType([id_field])).field(0).type
    docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(encode, schema) \
        .write.option("compression", "none").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    # One row for each id of the vocabulary at most.
    found = _id_counts(encoded).toArrow()
    counts = np.zeros(max([END_ID, *found.column("id").to_pylist()]) + 1, np.int64)
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    frequencies = RangeCoder.normalize(counts)
    spark.createDataFrame(pa.table({"id": np.arange(len(counts)), "frequency": frequencies})) \
        .coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, place = RangeCoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            states, words, begins = coder.encode(ids)
            blocks = [{"begin": int(b), "n": len(own), "crc32": _crc32(own)}
                      for b, own in zip(begins, np.split(ids, range(BLOCK_TOKENS, len(ids), BLOCK_TOKENS)))]
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "place": place, "doc_ids": doc_ids, "lengths": [len(p) for p in parts], "blocks": blocks,
                "states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes()}], schema=arrow_schema)
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(zstandard.decompress(packed.as_py()), "<u4").astype(np.int64))
                size += len(parts[-1])
                if size >= ROW_TOKENS:
                    yield row()
                    place, doc_ids, parts, size = place + 1, [], [], 0
        if parts:
            yield row()

    rows = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("place", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(id_field.dataType)), T.StructField("lengths", T.ArrayType(T.LongType())),
        *T._parse_datatype_string("blocks array<struct<begin: long, n: long, crc32: long>>, states binary, words binary").fields])
    arrow_schema = to_arrow_schema(rows)
    # Only document ids are sampled for the ranges; equal ones share a partition.
    texts = encoded.where("counts is null").select("doc_id", "ids")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, rows).write.option("compression", "none").parquet(f"{folder}/tokens")


def read_token_files(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """Read token files back, one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and ``ids`` (array
    of int) or, with ``digest``, ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit
    integers. A block whose own checksum differs fails the read.
    """
    table = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toArrow()
    shared = spark.sparkContext.broadcast(table.column("frequency").to_numpy())
    tokens = spark.read.parquet(f"{folder}/tokens")
    # One small row for each row of the files gives every row its place in the whole.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = tokens.select("shard", "place", size.alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    before = lambda *order: F.coalesce(F.sum("size").over(
        Window.partitionBy(*order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = sizes.withColumn("inside", before("shard", "place")).join(
        shards.select("shard", before("shard").alias("outside")), "shard").select(
        "shard", "place", (F.col("inside") + F.col("outside")).alias("start"))
    value = T.StructField("ids_crc32", T.LongType()) if digest else T.StructField("ids", T.ArrayType(T.IntegerType(), False))
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("place", T.IntegerType()),
                           T.StructField("doc_id", tokens.schema["doc_ids"].dataType.elementType),
                           T.StructField("inside", T.LongType()), T.StructField("n_tokens", T.LongType()), value])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                shard, place, doc_ids, lengths, blocks, states, words = (column[i].as_py() for column in batch.columns)
                ids = coder.decode(np.frombuffer(states, "<u8").reshape(-1, LANES), np.frombuffer(words, "<u4"),
                                   np.array([b["begin"] for b in blocks]), sum(b["n"] for b in blocks))
                for n, block in enumerate(blocks):
                    if _crc32(ids[n * BLOCK_TOKENS:(n + 1) * BLOCK_TOKENS]) != block["crc32"]:
                        raise ValueError(f"block {n} of row {place} in shard {shard} is damaged")
                ends = np.cumsum(lengths)
                parts = np.split(ids, ends[:-1])
                values = pa.array([_crc32(p) for p in parts]) if digest else pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(parts), pa.int32()), pa.array([place] * len(parts), pa.int32()),
                     pa.array(doc_ids, batch.column(2).type.value_type), pa.array(ends - lengths), pa.array(lengths, pa.int64()), values],
                    names=schema.names)

    return tokens.mapInArrow(unpack, schema).join(begins, ["shard", "place"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", value.name)
