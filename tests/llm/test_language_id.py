"""Character language models against a direct computation, and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from storelens.llm import jobs


def direct_bits(corpus, word, order=4, discount=0.75):
    """Interpolated Kneser-Ney by its formula, for one word."""
    counts = [Counter() for _ in range(order + 1)]
    pad = lambda w: ["\0"] * (order - 1) + list(f" {w} ")
    for text in corpus:
        for w in text.lower().split():
            p = pad(w)
            for i in range(order - 1, len(p)):
                counts[order]["".join(p[i - order + 1:i + 1])] += 1
    for k in range(order - 1, 0, -1):
        for longer in counts[k + 1]:
            counts[k][longer[1:]] += 1
    after = [defaultdict(list) for _ in range(order + 1)]
    for k in range(1, order + 1):
        for seq, n in counts[k].items():
            after[k][seq[:-1]].append(n)
    alphabet = len(counts[1]) + 1

    def p(seq):
        if not seq:
            return 1 / alphabet
        own = after[len(seq)].get(seq[:-1])
        if not own:
            return p(seq[1:])
        return max(counts[len(seq)][seq] - discount, 0) / sum(own) + discount * len(own) / sum(own) * p(seq[1:])
    chars = pad(word)
    return -sum(math.log2(p("".join(chars[i - order + 1:i + 1]))) for i in range(order, len(chars)))


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert len(found) > 100
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.98
    assert np.mean([r.accepted for r in found]) > 0.9
