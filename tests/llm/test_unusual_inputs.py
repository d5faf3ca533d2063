"""Empty tables, missing labels and long texts. All credentials and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import (
    decontamination, quality_classifier, repeated_lines, secret_scan, sentence_pieces)

DOCS = "doc_id int, text string, lang string"


def test_pieces_of_an_empty_table(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    docs = spark.createDataFrame([], DOCS)
    assert sentence_pieces.encode_documents(docs, os.path.join(folder, "piece_bpe_32k.model")).collect() == []


def test_grade_weights_follow_the_likelihood():
    """After the fit, no small change of a weight or threshold makes the grades more likely."""
    rng = np.random.default_rng(4)
    grades = rng.integers(0, 3, 90)
    texts = [np.unique(np.concatenate([[g], rng.integers(3, 12, 4)])) for g in grades]
    columns, counts = np.concatenate(texts), np.array([len(t) for t in texts])
    model = quality_classifier.GradeModel.fit(columns, counts, grades, rounds=4000)

    def loss(weights, thresholds):
        score = np.array([weights[t].sum() for t in texts])
        tail = np.hstack([np.ones((90, 1)), 1 / (1 + np.exp(thresholds - score[:, None])), np.zeros((90, 1))])
        p = tail[np.arange(90), grades] - tail[np.arange(90), grades + 1]
        cost = 1 / (3 * np.bincount(grades)[grades])
        return -(cost * np.log(p)).sum() + quality_classifier.PENALTY / 2 * (weights ** 2).sum()

    least, step = loss(model.weights, model.thresholds), 1e-4
    for at in range(12):
        change = np.zeros_like(model.weights)
        change[at] = step
        slope = (loss(model.weights + change, model.thresholds) - loss(model.weights - change, model.thresholds)) / (2 * step)
        assert abs(slope) < 2e-3, (at, slope)
    for at in range(2):
        change = np.eye(2)[at] * step
        assert abs(loss(model.weights, model.thresholds + change) - least) / step < 2e-3


def test_long_texts_are_scanned_like_short_ones(spark):
    """Secrets in a text of many parts stand where a scan of the text as a whole finds them."""
    word = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    pieces = [[word(i)[:32], f"token =  '{word(i)[:20].upper()}'", "secret  :  short", "AKIA" + word(i)[:20].upper(), f'api_key"  = "{word(i)}', "text\n", "a  b"][i % 7]
              for i in range(900)]
    text = " ".join(pieces)
    docs = spark.createDataFrame([(1, text), (2, "x" * 9000 + text[:5000]), (3, "\n" * 5000 + "token=" + word(1))], "doc_id int, text string")
    whole = docs.select("doc_id", secret_scan._scan(F.col("text")).alias("s")).select("doc_id", "s.base", "s.every")
    rows = lambda df: {r[0]: (r[1], r[2]) for r in df.collect()}
    found = rows(secret_scan.find_secrets(docs))
    assert found == rows(whole) and len(found[1][0]) > 500


def test_lines_far_apart_are_removed_by_their_places(spark):
    lines = [f"line {i}" for i in range(3000)]
    copy = ["new"] + lines[10:20] + ["other"] * 2 + lines[2000:2003] + ["end"]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(copy))], "doc_id int, text string")
    found = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found == {1: "\n".join(lines), 2: "new\nother\nother\nend"}


def test_many_benchmark_blocks_change_nothing(spark):
    items = [(f"i{k}", " ".join(f"w{k}x{i}" for i in range(12))) for k in range(6)]
    docs = spark.createDataFrame([(k, f"before {text} after") for k, (_, text) in enumerate(items)] + [(9, "clean"), (10, None)], "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = lambda **more: sorted(map(str, decontamination.find_benchmark_passages(docs, benchmark, **more).collect()))
    assert rows(block_chars=80) == rows()
    kept = lambda **more: sorted(r.doc_id for r in decontamination.remove_benchmark_passages(docs, benchmark, **more).collect())
    assert kept(block_chars=80) == kept() == [9, 10]
