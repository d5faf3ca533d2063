"""The corpus operators applied to whole tables with production settings.

Each job takes the session and the folder that holds ``documents``, ``benchmark``, ``labels``,
``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    centroid_clusters, dataset_manifest, decontamination, host_trust, language_id, near_duplicates, personal_data,
    quality_classifier, quality_rules, repeated_lines, secret_scan, sentence_pieces, token_files)
from storelens.session import require_checkpoint_dir, run_id

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Training counts every grade alike although most documents are good, so a good one rarely falls below this.
LEAST_TOP_PROBABILITY = 0.2
PAGE_RULES = [host_trust.Rule("allow", "org"), host_trust.Rule("block", "example.org", "/es/"),
              host_trust.Rule("block", "example.org", "/en/1"), host_trust.Rule("allow", "com", "/fr/"),
              host_trust.Rule("block", "com", "/de/")]


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")


def _sha256_of_list(items: Column) -> Column:
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def _count(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def describe_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as text: kind:first:after, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["first"], s["after"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the pattern matches, and all spans."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    kinds = secret_scan.KINDS
    return found.select("doc_id", *(_count("base_secrets", i).alias(f"n_{kinds[i]}") for i in range(3)),
                        F.sha2(describe_spans(F.col("base_secrets"), kinds).cast("binary"), 256).alias("base_sha256"),
                        describe_spans(F.col("secrets"), kinds).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what is written plainly, and all spans."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    kinds = personal_data.KINDS
    return found.select("doc_id", *(_count("base_spans", i).alias(f"n_{kind}") for i, kind in enumerate(kinds)),
                        F.sha2(describe_spans(F.col("base_spans"), kinds).cast("binary"), 256).alias("base_sha256"),
                        describe_spans(F.col("spans"), kinds).alias("spans"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them restores its text."""
    return sentence_pieces.encode_documents(documents(spark, data_dir), tokenizer_file(PIECE_MODEL), verify=True)


def graded_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; and whether it is worth keeping."""
    docs = documents(spark, data_dir)
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", grade.alias("grade"))
    graded = quality_classifier.grade_documents(docs, quality_classifier.train(docs, labels), least_grade=2)
    return graded.select("doc_id", "expected_grade", F.col("p_tail").alias("p_good"),
                         F.coalesce(F.col("p_tail") >= LEAST_TOP_PROBABILITY, F.lit(True)).alias("kept"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and describe each document's ids."""
    folder = f"{require_checkpoint_dir(spark)}/token-files-{run_id()}"
    token_files.write_token_files(documents(spark, data_dir), folder, tokenizer_file(BYTE_TOKENIZER))
    return token_files.read_token_files(spark, folder, digest=True)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the benchmark items found."""
    found = decontamination.find_benchmark_passages(
        documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["after"] - p["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        _sha256_of_list(F.col("item_ids")).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"), "item_ids", "passages")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    groups = near_duplicates.group_near_duplicates(documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document, its failed rules and the verdicts on them."""
    ledger = quality_rules.rule_ledger(documents(spark, data_dir))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.rejected("base").alias("base_failed"),
                         (~quality_rules.rejected("v1")).alias("kept"), "failed_rules", "n_lines", "n_capitals")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines of passages that an earlier document holds."""
    return repeated_lines.remove_repeated_lines(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from models of the labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = language_id.train(docs.where(~held_out), may_be_empty=True)
    found = language_id.identify(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "bits", "accepted")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the manifest of the table, half of them received without their line breaks."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    received = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    proofs = dataset_manifest.prove_rows(docs, "doc_id", "source", dataset_manifest.row_digest([*others, F.col("text")]),
                                         dataset_manifest.row_digest([*others, received]))
    return proofs.withColumnRenamed("id", "doc_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the address rules, or by the links of its host."""
    judged = host_trust.judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES)
    return judged.withColumnRenamed("id", "page_id")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of sixteen centroids for every embedding, with a digest of the centroid."""
    found = centroid_clusters.cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        _sha256_of_list(F.col("centroid").cast("array<string>")).alias("centroid_sha256"))
