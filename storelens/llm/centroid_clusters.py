"""Centroid clustering of embeddings in exact integer arithmetic.

Components are quantised to integers, so neighbouring pairs of components take few distinct
values. Vectors are therefore stored once as chunks: for every pair of dimensions a dictionary of
its distinct values, and for every vector a code for each pair. Nothing is lost. A round computes
the distance of each dictionary entry to each centroid once and adds these up by code, instead of
going through the components of every vector. A chunk holds a bounded number of vectors and has
its own dictionaries, so neither grows with the table. Only centroids and their sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.session import cut_lineage

# Dimensions that share a dictionary, and vectors in a chunk; codes take 16 bits.
BLOCK_DIMENSIONS = 2
CHUNK_VECTORS = 16_384


def complete(vector: Column, dimensions: int) -> Column:
    """Whether a vector has all its components and each is a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def quantise(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; raises if squared distances could leave 64 bits."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    largest = math.isqrt((1 << 62) // max(vectors.shape[1], 1)) // 2
    if scaled.size and np.abs(scaled).max() > largest:
        raise ValueError(f"components beyond {largest / scale:g} need a smaller scale")
    return scaled.astype(np.int64)


class Chunk:
    """Vectors as codes into the distinct values of each block of dimensions."""

    def __init__(self, dictionaries: list[np.ndarray], codes: np.ndarray):
        self.dictionaries, self.codes = dictionaries, codes

    @classmethod
    def encode(cls, vectors: np.ndarray) -> Chunk:
        dictionaries, codes = [], []
        for at in range(0, vectors.shape[1], BLOCK_DIMENSIONS):
            block = vectors[:, at:at + BLOCK_DIMENSIONS]
            # Pairs of integers of at most 31 bits are told apart as one integer.
            keys = block[:, 0] if block.shape[1] == 1 else (block[:, 0] << 32) + block[:, 1]
            _, first, code = np.unique(keys, return_index=True, return_inverse=True)
            dictionaries.append(block[first])
            codes.append(code.astype(np.uint16))
        return cls(dictionaries, np.stack(codes))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller at equal distance, and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        at = 0
        for values, codes in zip(self.dictionaries, self.codes):
            width = values.shape[1]
            apart = ((values[:, None, :] - centroids[None, :, at:at + width]) ** 2).sum(axis=2)
            total += apart[codes]
            at += width
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Sum of the vectors of each cluster, from how often each distinct value occurs in it."""
        parts = []
        for values, codes in zip(self.dictionaries, self.codes):
            often = np.bincount(cluster * len(values) + codes, minlength=clusters * len(values))
            parts.append(often.reshape(clusters, len(values)) @ values)
        return np.concatenate(parts, axis=1)

    def to_row(self, ids: pa.Array) -> list[pa.Array]:
        return [pa.array([ids.to_pylist()], pa.list_(ids.type)),
                pa.array([[len(values) for values in self.dictionaries]], pa.list_(pa.int32())),
                pa.array([np.concatenate(self.dictionaries, axis=None).astype("<i4").tobytes()], pa.binary()),
                pa.array([self.codes.astype("<u2").tobytes()], pa.binary())]

    @classmethod
    def from_row(cls, row: dict, dimensions: int) -> Chunk:
        flat, at, dictionaries = np.frombuffer(row["dictionaries"], "<i4").astype(np.int64), 0, []
        for first, size in zip(range(0, dimensions, BLOCK_DIMENSIONS), row["sizes"]):
            width = min(BLOCK_DIMENSIONS, dimensions - first)
            dictionaries.append(flat[at:at + size * width].reshape(size, width))
            at += size * width
        return cls(dictionaries, np.frombuffer(row["codes"], "<u2").reshape(len(dictionaries), -1))


def encode_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Chunks of the quantised vectors, from the columns ``id`` and ``vector``."""
    id_type = vectors.schema["id"].dataType
    schema = T.StructType([T.StructField("ids", T.ArrayType(id_type)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
                           T.StructField("dictionaries", T.BinaryType()), T.StructField("codes", T.BinaryType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_VECTORS):
                part = batch.slice(at, CHUNK_VECTORS)
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                chunk = Chunk.encode(quantise(flat.reshape(-1, dimensions), scale))
                yield pa.RecordBatch.from_arrays(chunk.to_row(part.column("id")), names=schema.names)

    return vectors.mapInArrow(encode, schema)


def first_centroids(vectors: DataFrame, clusters: int, dimensions: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 hashes, together with the seed, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = vectors.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    return quantise(np.array([row["vector"] for row in chosen], np.float64).reshape(-1, dimensions), scale)


def _cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> list:
    """Size, summed distance and summed components of every cluster, added up on the executors."""
    clusters, dimensions = centroids.shape
    names = ["members", "distance", *(f"c{i}" for i in range(dimensions))]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, 2 + dimensions), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk.from_row(row, dimensions)
                cluster, distance = chunk.nearest(centroids)
                total[:, 0] += np.bincount(cluster, minlength=clusters)
                np.add.at(total[:, 1], cluster, distance)
                total[:, 2:] += chunk.sums(cluster, clusters)
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], names=["cluster", *names])

    schema = ", ".join(f"{name} bigint" for name in ["cluster", *names])
    return chunks.mapInArrow(add_up, schema).groupBy("cluster").agg(*(F.sum(name).alias(name) for name in names)).collect()


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = 16,
                    dimensions: int = 64, scale: int = 64, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every complete vector to the nearest of ``clusters`` centroids.

    Each round replaces a centroid by the floor of its vectors' mean; one without vectors stays as
    it is. Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid``, the list of its components.

    Vectors that are NULL, have another number of components, or hold NULL, NaN or an infinite
    number are left out. Repeated rows all count. With fewer vectors than ``clusters``, there are
    as many centroids as vectors; a table without vectors gives no rows.
    """
    kept = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(
        complete(F.col("vector"), dimensions))
    centroids = first_centroids(kept, clusters, dimensions, scale, seed)
    chunks = cut_lineage(encode_vectors(kept, dimensions, scale))
    for _ in range(rounds):
        moved = centroids.copy()
        for row in _cluster_sums(chunks, centroids):
            moved[row["cluster"]] = [total // row["members"] for total in row[3:]]
        centroids = moved
    inertia = {row["cluster"]: row["distance"] for row in _cluster_sums(chunks, centroids)} if len(centroids) else {}

    id_type = vectors.schema[id_column].dataType
    assigned = T.StructType([T.StructField("id", id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.select(["sizes", "dictionaries", "codes"]).to_pylist()):
                cluster, distance = Chunk.from_row(row, dimensions).nearest(centroids)
                yield pa.RecordBatch.from_arrays([batch.column("ids")[at].values, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=assigned.names)

    # One row for each centroid.
    described = vectors.sparkSession.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), centroid) for number, centroid in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return chunks.mapInArrow(assign, assigned).join(F.broadcast(described), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
