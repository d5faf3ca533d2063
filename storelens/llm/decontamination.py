"""Finding and removing passages of benchmark items in documents.

Texts are lower-cased (A-Z) and cut into words of letters, digits and non-ASCII
characters. Every run of ten consecutive words of an item is a window; an item of
fewer words is one window. The windows go to all tasks as a sorted set of hashes.
A task numbers the words of its documents by the benchmark's vocabulary, hashes the
runs of known words, looks them up, and compares the words of each hit.

A benchmark too large for one broadcast is scanned in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.session import save_round
from storelens.llm.text_batches import steps

WINDOW_WORDS = 10
# Benchmark text in one broadcast; its vocabulary and windows take about ten times as much memory.
BLOCK_CHARS = 8_000_000
# Bytes to lower case; bytes outside words to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
MULTIPLIERS = np.random.default_rng(10).integers(1, 2**63, 64, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
MATCHES = "array<struct<first: int, after: int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowSet:
    """The distinct windows of some benchmark items, by their number of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS) -> None:
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            width = min(window_words, len(ids))
            for i in range(len(ids) - width + 1 if width else 0):
                owner = owners.setdefault(tuple(ids[i:i + width]), set())
                if item_id is not None:
                    owner.add(item_id)
        self.by_width = {}
        for width in sorted({len(w) for w in owners}):
            windows = np.array([w for w in owners if len(w) == width], np.int64)
            hashes = hash_windows(windows.T)
            order = np.argsort(hashes, kind="stable")
            items_of = [sorted(owners[tuple(w)]) for w in windows[order].tolist()]
            self.by_width[width] = hashes[order], windows[order], items_of

    def hits(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[list[str]]]]:
        """For each width: where windows occur in ``ids``, and the items that hold them."""
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for width, (hashes, windows, items_of) in self.by_width.items():
            if len(ids) < width:
                continue
            at = np.flatnonzero(unknown[width:] == unknown[:-width])
            found = hash_windows([ids[at + i] for i in range(width)]) if len(at) else np.zeros(0, np.uint64)
            row = np.searchsorted(hashes, found)
            same = np.flatnonzero(hashes[np.minimum(row, len(hashes) - 1)] == found)
            at, row = at[same], row[same]
            # Windows with equal hashes lie side by side: compare the words with each of them.
            where, which = [], []
            while len(at):
                equal = (windows[row] == ids[at[:, None] + np.arange(width)]).all(axis=1)
                where.append(at[equal])
                which.append(row[equal])
                following = np.minimum(row + 1, len(hashes) - 1)
                more = ~equal & (row + 1 < len(hashes)) & (hashes[following] == hashes[row])
                at, row = at[more], row[more] + 1
            if where:
                yield width, np.concatenate(where), [items_of[r] for r in np.concatenate(which)]


def hash_windows(columns: np.ndarray | list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(columns[0]), np.uint64)
    for column, multiplier in zip(columns, np.resize(MULTIPLIERS, len(columns))):
        total += column.astype(np.uint64) * multiplier
    return total ^ (total >> np.uint64(31))


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str, window_words: int,
                     block_chars: int) -> list[Broadcast]:
    """Broadcast window sets, each of about ``block_chars`` characters of benchmark text at most."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // block_chars) + 1
    sc = benchmark.sparkSession.sparkContext
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return [sc.broadcast(WindowSet([tuple(r) for r in items.where(block == n).collect()], window_words))
            for n in range(blocks)]


def _covered(texts: list[str | None], windows: WindowSet, earlier: list | None = None
             ) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Which words of all texts lie in a window, where each text's words begin, and the items of each text."""
    get, ids, starts = windows.vocabulary.get, [], [0]
    for text in texts:
        words = words_of(text)
        ids.append(np.fromiter((get(w, 0) for w in words), np.int64, len(words)))
        ids.append(np.zeros(1, np.int64))  # keeps windows inside one text
        starts.append(starts[-1] + len(words) + 1)
    ids, starts = np.concatenate(ids), np.array(starts)
    change = np.zeros(len(ids) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for width, at, owners in windows.hits(ids):
        np.add.at(change, at, 1)
        np.add.at(change, at + width, -1)
        for row, owner in zip((np.searchsorted(starts, at, side="right") - 1).tolist(), owners):
            items[row].update(owner)
    for row, spans in enumerate(earlier or []):
        for span in spans:
            change[starts[row] + span["first"]] += 1
            change[starts[row] + span["after"]] -= 1
    return np.cumsum(change[:-1]) > 0, starts, items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_id_column: str = "item_id", item_text_column: str = "text",
                            window_words: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where each document repeats benchmark items.

    Returns ``id_column``, ``n_words`` (long), ``passages`` (array of word ranges, first to
    ``after``, in order and apart) and ``item_ids`` (sorted array of the items found). NULL and
    empty texts have no words. Items without an id still mark words. Repeated rows stay repeated.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType())]
                          + T._parse_datatype_string(f"passages {MATCHES}, item_ids array<string>").fields)

    def scan(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in steps(batches, "text"):
                texts = batch.column(1).to_pylist()
                hit, starts, items = _covered(texts, shared.value, batch.column(3).to_pylist())
                items = [sorted(new.union(old)) for new, old in zip(items, batch.column(4).to_pylist())]
                edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
                first, after = edges[::2], edges[1::2]
                row = np.searchsorted(starts, first, side="right") - 1
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))]).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array((x - starts[row]).astype(np.int32)) for x in (first, after)],
                                                   names=["first", "after"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.diff(starts) - 1),
                     pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(items, pa.list_(pa.string()))],
                    names=schema.names)
        return run

    found = docs.select(F.col(id_column), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr(f"cast(array() as {MATCHES})").alias("passages"),
                        F.expr("cast(array() as array<string>)").alias("item_ids"))
    # What a block found is written before the next one, so that no task holds two of them.
    for n, shared in enumerate(benchmark_blocks(benchmark, item_id_column, item_text_column, window_words, block_chars)):
        found = (save_round(found) if n else found).mapInArrow(scan(shared), schema)
    return found.drop("text")


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                              item_id_column: str = "item_id", item_text_column: str = "text", cut: bool = False,
                              window_words: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Drop the documents that hold a benchmark window, or only ``cut`` the passages out of them.

    All columns and all other rows stay as they are. A cut leaves the text around the passage.
    """
    def clean(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in steps(batches, text_column):
                column = batch.schema.get_field_index(text_column)
                texts = batch.column(column).to_pylist()
                hit, starts, _ = _covered(texts, shared.value)
                dirty = np.add.reduceat(np.append(hit, False).astype(np.int64), starts[:-1]) > 0
                if cut:
                    for row in np.flatnonzero(dirty):
                        texts[row] = cut_words(texts[row], hit[starts[row]:starts[row + 1] - 1])
                    yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.column(column).type))
                else:
                    yield batch.filter(pa.array(~dirty))
        return run

    for n, shared in enumerate(benchmark_blocks(benchmark, item_id_column, item_text_column, window_words, block_chars)):
        docs = (save_round(docs) if n else docs).mapInArrow(clean(shared), docs.schema)
    return docs


def cut_words(text: str, hit: np.ndarray) -> str:
    """The text without its marked words and what stands between two of them."""
    kept, begin, inside = [], 0, False
    for match, marked in zip(WORD.finditer(text), hit.tolist()):
        if marked and not inside:
            kept.append(text[begin:match.start()])
        if marked:
            begin = match.end()
        inside = marked
    return "".join([*kept, text[begin:]])
