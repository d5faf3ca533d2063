"""Piece encoding and token files against their libraries, and the grade model on held-out texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from storelens.llm import jobs, quality_classifier, sentence_pieces, token_files


@pytest.fixture(scope="module")
def texts():
    """Texts made up for these tests, with odd white space, scripts and lengths."""
    rnd = random.Random(5)
    alphabet = list("abcdefghij klmnop  ABC012.,;=(){}\n\t_-'日本é😀\x85　\x1c▁ ")
    odd = [None, "", " ", "  ", "it's  we'll\n \nfoo \n\n bar \t", "<|endoftext|> <s>", "x" * 3000, "=" * 50, "a  b", "end ", "end "]
    return odd + ["".join(rnd.choices(alphabet, k=rnd.randint(1, 200))) for _ in range(500)] + ["the quick brown fox " * 9000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(6)


def test_pieces_equal_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = jobs.tokenizer_file(jobs.PIECE_MODEL)
    library = SentencePieceProcessor(model_file=path)
    encoded = sentence_pieces.encode_documents(docs, path, verify=True)
    for row in encoded.collect():
        assert row.piece_ids == library.encode(texts[row.doc_id] or ""), row.doc_id
        assert row.restored and row.n_pieces == len(row.piece_ids)
    for row in sentence_pieces.decode_documents(encoded, path).collect():
        assert row.text == (texts[row.doc_id] or "").replace("▁", " ")


def test_long_text_without_spaces_takes_the_suffix_array(monkeypatch):
    from sentencepiece import SentencePieceProcessor
    path = jobs.tokenizer_file(jobs.PIECE_MODEL)
    library, encoder = SentencePieceProcessor(model_file=path), sentence_pieces.Encoder(sentence_pieces.PieceModel.load(path))
    rnd = random.Random(9)
    # Made-up strings of common Chinese, Japanese and Thai characters, some with a Latin word inside.
    ranges = [(0x4E00, 0x5200), (0x3041, 0x30F6), (0x0E01, 0x0E2E)]
    texts = ["".join(rnd.choice(["。", "Spark", *(chr(rnd.randint(*r)) for _ in range(20))]) for _ in range(n)) for r in ranges for n in (250, 4000)]
    def refuse(*_):
        raise AssertionError("merged pair by pair")
    monkeypatch.setattr(sentence_pieces, "merge_pairs", refuse)
    ids, counts = encoder.encode(texts)
    expected = [library.encode(text) for text in texts]
    assert counts.tolist() == list(map(len, expected)) and ids.tolist() == [i for own in expected for i in own]


def test_token_files(spark, docs, texts, scratch_dir):
    from tokenizers import Tokenizer
    path = jobs.tokenizer_file(jobs.BYTE_TOKENIZER)
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch_dir}/files", path)
    start, digests = 0, {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/files", digest=True).collect()}
    for row in sorted(token_files.read_token_files(spark, f"{scratch_dir}/files").collect()):
        want = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert row.ids == want and row.start == start and row.n_tokens == len(want), row.doc_id
        assert digests[row.doc_id].ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    assert len(digests) == len(texts)


def test_empty_token_files(spark, docs, scratch_dir):
    token_files.write_token_files(docs.where("false"), f"{scratch_dir}/none", jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").isEmpty()


@pytest.mark.parametrize("size", [1, 31, 65_536, 65_537, 200_000])
def test_range_coder(size):
    rnd = np.random.default_rng(size)
    ids = np.minimum(rnd.zipf(1.3, size), 50_000) - 1
    coder = token_files.RangeCoder(token_files.RangeCoder.normalize(np.bincount(ids, minlength=50_001)))
    states, words, begins = coder.encode(ids)
    assert (coder.decode(states, words, begins, size) == ids).all()


def test_grades(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/../sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf01}/../sf0.1/labels.parquet").selectExpr(
        "doc_id", "if(toxic = 1, 0, 1 + quality) as grade", "doc_id % 4 = 0 as held_out")
    model = quality_classifier.train(docs, labels.where("not held_out"))
    assert (np.diff(model.thresholds) > 0).all()
    graded = quality_classifier.grade_documents(docs, model, 2).join(labels.where("held_out"), "doc_id").collect()
    mean = [np.mean([r.expected_grade for r in graded if r.grade == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2]
    assert np.mean([r.p_tail >= jobs.LEAST_TOP_PROBABILITY for r in graded if r.grade == 2]) > 0.9
    assert np.mean([r.p_tail >= jobs.LEAST_TOP_PROBABILITY for r in graded if r.grade == 0]) < 0.35
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "!?")], "doc_id int, text string")
    assert quality_classifier.grade_documents(odd, model, 1).count() == 3


def test_text_encoder_agrees_with_the_library():
    """Odd splits, scripts and control characters; all texts are made up."""
    from tokenizers import Tokenizer
    with open(jobs.tokenizer_file(jobs.BYTE_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    encoder, library = token_files.TextEncoder(definition), Tokenizer.from_str(definition)
    pick = random.Random(3)
    texts = [None, "", "  \n\n a", "a\0b c", "it's 'sfoo we'll", "<|endoftext|> x", "end <|endoftext|> next", "\u65e5<|endoftext|><|endoftext|>\n a", "<|endoftext| >", "x" * 5000, "\u65e5\u672c a, it's", "\u0440\u0443 b"]
    texts += ["".join(pick.choice(" \t\n\r'sdlvetm.,09aZ\xe9\xdf\xbd\xb2\x85\xa0\x1c\x1f\u2019\u0100\u024f\u20ac\xad") for _ in range(40))
              for _ in range(3000)]
    ids, counts = encoder.encode(texts)
    want = [e.ids + [token_files.END_ID] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]
