"""The corpus pipeline stage by stage. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from storelens.llm import jobs, sentence_pieces


def test_stages_drop_what_they_should_and_keep_clean_documents(spark, scratch_dir):
    rnd = random.Random(11)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(3, 9))) for _ in range(3000)]
    line = lambda n: " ".join(rnd.sample(words, n)).capitalize() + "."
    text = lambda: "\n".join(line(14) for _ in range(12))
    clean = [text() for _ in range(30)]
    passage, question = "\n".join(line(20) for _ in range(4)), line(24)
    rows = list(enumerate(clean)) + [
        (100, clean[3]), (101, clean[4] + " "),             # copies
        (102, "buy now " * 60), (103, "short"), (104, None), (105, ""),  # rejected by the rules
        (110, text() + "\n" + passage), (111, text() + "\n" + passage + "\n" + text()),
        (120, text() + "\n" + question + "\n" + text())]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    kept, dropped = {row[0] for row in rows}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch_dir)
        assert after.columns == docs.columns
        after.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        left = {row.doc_id for row in docs.select("doc_id").collect()}
        dropped[name], kept = kept - left, left
    assert dropped["quality_rules"] == {102, 103, 104, 105} and dropped["decontamination"] == {120}
    assert dropped["repeated_lines"] | dropped["near_duplicates"] == {100, 101}
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert all(texts[i] == clean[i] for i in range(30))
    assert passage in texts[110] and passage.split("\n")[1] not in texts[111]

    encoded = corpus_pipeline.run(spark, scratch_dir)
    decoded = sentence_pieces.decode_documents(encoded, jobs.tokenizer_file(jobs.PIECE_MODEL))
    assert {row.doc_id: row.text for row in decoded.collect()} == texts
