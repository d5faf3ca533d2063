"""Prepares a table of documents for language-model training.

``STAGES`` lists the steps in order. Each function takes the session, the documents its
predecessor kept and the folder with the other tables, and returns a DataFrame. ``run``
writes the result of every stage as Parquet and reads it back for the next one, so a lost
executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import decontamination, near_duplicates, quality_rules, repeated_lines, sentence_pieces
from storelens.llm.jobs import PIECE_MODEL, tokenizer_file
from storelens.session import require_checkpoint_dir, run_id


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality policy rejects."""
    return quality_rules.keep_good_documents(docs, "v1")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of lines that an earlier document holds, and documents of which nothing is left."""
    shortened = repeated_lines.remove_repeated_lines(docs, length_column="n_chars")
    return shortened.where("text rlike '[^ \\t-\\r]'")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts as SentencePiece ids."""
    return sentence_pieces.encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_copies),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the encoded documents."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{run_id()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
