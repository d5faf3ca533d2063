"""Helpers for tasks that work on Arrow batches of texts.

Corpora repeat their words, so most operators look at every distinct word once
and reach the words of all documents through integer indexes in NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that one step of a task handles at once. One longer document is a step of its own.
STEP_BYTES = 4 << 20
# Distinct words that a task remembers before it starts over, which bounds its memory.
MAX_WORDS = 400_000


def steps(batches: Iterable[pa.RecordBatch], text_column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``step_bytes`` of text or one document."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        step = np.cumsum(lengths, dtype=np.int64) // step_bytes
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


class WordNumbers(dict):
    """Numbers words in the order of their first appearance; ``fresh`` lists those not yet taken."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: Sequence) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_fresh(self) -> list:
        fresh, self.fresh = self.fresh, []
        return fresh


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()), dtype=np.int64)


def sums_by_document(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Sum of the values of each document's words; documents without words get zero."""
    running = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    ends = np.cumsum(word_counts)
    return running[ends] - running[ends - word_counts]
