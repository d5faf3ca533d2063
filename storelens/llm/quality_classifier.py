"""A quality classifier for graded ratings: ordinal regression with cumulative links.

Ratings are ordered grades 0, 1, ... K. One weighted sum over a text's hashed features places it
on a line, and K ordered thresholds cut the line into grades:

    P(grade >= k) = sigmoid(score - threshold_k)

The features are the distinct words of a text: for each, its lower-case form, its first five
letters and what surrounds its letters (punctuation, capitals). They share one table of weights.
The model gives each text its expected grade and the probability of reaching a given grade.

The model is fitted on a bounded sample of rated texts; every text is scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.text_batches import MAX_WORDS, WordNumbers, steps, sums_by_document

BUCKETS = 1 << 18
# Rated texts in the sample, about; fitting takes some 50 KB for each on the driver.
SAMPLE_DOCUMENTS = 7_000
# Features in fewer rated texts than this say nothing about others.
LEAST_DOCUMENTS = 4
ROUNDS = 100
LEARNING_RATE = 0.05
PENALTY = 1e-3
LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Buckets of a word's three features."""
    lowered = word.lower()
    letters = "".join(LETTERS.findall(lowered))
    shape = LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)[:8]
    return [xxhash.xxh32_intdigest(f, 7) % BUCKETS for f in ("w" + letters, "p" + letters[:5], "s" + shape)]


class Features:
    """Distinct words of texts in one task, with their feature buckets."""

    def __init__(self) -> None:
        self.words = WordNumbers()
        self.buckets = np.zeros((0, 3), np.int64)

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct buckets of each text, one text after another, and their number per text."""
        if len(self.words) > MAX_WORDS:
            self.__init__()
        numbers = [self.words.numbers(list(set((text or "").split()))) for text in texts]
        if fresh := self.words.take_fresh():
            self.buckets = np.concatenate([self.buckets, np.array([word_features(w) for w in fresh])])
        owner = np.repeat(np.arange(len(texts)), [3 * len(n) for n in numbers])
        found = np.unique(owner * BUCKETS + self.buckets[np.concatenate(numbers)].ravel())
        return found % BUCKETS, np.bincount(found // BUCKETS, minlength=len(texts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """Feature weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, columns: np.ndarray, counts: np.ndarray, grades: np.ndarray, rounds: int = ROUNDS) -> GradeModel:
        """Maximum likelihood with a quadratic penalty, by Adam on all texts at once.

        ``columns`` are the buckets of all texts and ``counts`` how many each text has. The
        thresholds stay ordered because the gaps between them are exponentials.
        """
        top = max(1, int(grades.max()))
        rows = np.repeat(np.arange(len(counts)), counts)
        frequent = np.bincount(columns, minlength=BUCKETS) >= LEAST_DOCUMENTS
        rows, columns = rows[frequent[columns]], columns[frequent[columns]]
        used, columns = np.unique(columns, return_inverse=True)
        # Grades differ in size; each counts the same in total.
        share = np.bincount(grades, minlength=top + 1)
        cost = (1 / (np.count_nonzero(share) * share[grades]))
        values = np.concatenate([np.zeros(len(used)), [-0.5], np.zeros(top - 1)])
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, rounds + 1):
            weights, first, gaps = values[:len(used)], values[len(used)], np.exp(values[len(used) + 1:])
            thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
            score = np.bincount(rows, weights=weights[columns], minlength=len(grades))
            tail = np.hstack([np.ones((len(grades), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(grades), 1))])
            here = np.arange(len(grades))
            p = np.maximum(tail[here, grades] - tail[here, grades + 1], 1e-9)
            slope = tail * (1 - tail)
            # Derivatives of log p by the score, and by each threshold.
            by_score = (slope[here, grades] - slope[here, grades + 1]) / p * cost
            by_threshold = np.zeros(top + 2)
            np.add.at(by_threshold, grades, -slope[here, grades] / p * cost)
            np.add.at(by_threshold, grades + 1, slope[here, grades + 1] / p * cost)
            by_threshold = by_threshold[1:top + 1]
            later = np.cumsum(by_threshold[::-1])[::-1]
            gradient = -np.concatenate([np.bincount(columns, weights=by_score[rows], minlength=len(used)) - PENALTY * weights,
                                        later[:1], later[1:] * gaps])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
            values = values - LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        table = np.zeros(BUCKETS)
        table[used] = values[:len(used)]
        return cls(table, thresholds)

    def tails(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of each text."""
        return _sigmoid(sums_by_document(self.weights[buckets], counts)[:, None] - self.thresholds)


def train(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", grade_column: str = "grade",
          text_column: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> GradeModel | None:
    """Fit the model on about ``sample_documents`` rated texts, chosen by a hash of their ids.

    ``ratings`` has an id and a grade, a whole number from 0; rows without a grade are left out. Only
    the sample's ids and grades are broadcast. Without any graded text there is no model.
    """
    ratings = ratings.where(F.col(grade_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(grade_column).cast("long").alias("grade"))
    share = min(1.0, sample_documents / max(1, ratings.count()))
    sample = ratings.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")) \
        .join(F.broadcast(sample), "id").select("text", "grade")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in steps(batches, "text"):
            buckets, counts = features.of(batch.column(0).to_pylist())
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.astype(np.int32)))],
                names=["grade", "buckets"])

    table = chosen.mapInArrow(run, "grade long, buckets array<int>").toArrow()
    if not table.num_rows:
        return None
    buckets = table.column("buckets").combine_chunks()
    counts = np.diff(buckets.offsets.to_numpy())
    return GradeModel.fit(buckets.flatten().to_numpy().astype(np.int64), counts, table.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel | None, least_grade: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Expected grade of every text (``expected_grade``) and the probability of ``least_grade`` or more (``p_tail``).

    A NULL or empty text has no features and gets what the thresholds alone say. Repeated rows stay repeated.
    Grades above all known ones have probability 0; without a model both columns are NULL.
    """
    if model is None:
        return docs.select(id_column, F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("p_tail"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[id_column], *T._parse_datatype_string("expected_grade double, p_tail double").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in steps(batches, "text"):
            tails = shared.value.tails(*features.of(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tails.sum(axis=1)), pa.array(tails[:, least_grade - 1] if least_grade <= tails.shape[1] else np.zeros(len(tails)))], names=schema.names)

    return docs.select(F.col(id_column), F.col(text_column).alias("text")).mapInArrow(run, schema)
