"""Exact centroid clustering of integer vectors kept as codes of distinct subvectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.stored import stored

LARGEST = 1 << 27
CHUNK = 16_384
ENCODED = "ids array<bigint>, codes binary, sizes array<int>, subvectors binary"


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``(vec_id, whole)``: each component of ``vectors(vec_id, embedding)`` as floor(scale * x).

    Vectors of another length, or with a null or non-finite component or one of ``LARGEST`` and
    more once scaled (squared distances would leave 64 bits), are left out.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits = (F.size("embedding") == dimensions) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(fits).select(F.col("vec_id").cast("long"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("whole"))


def encode_blocks(whole: DataFrame, dimensions: int, block: int) -> DataFrame:
    """Vectors as chunks of up to ``CHUNK``, each with a dictionary per block of ``block`` dimensions.

    Like a page of a column file, a chunk lists the distinct subvectors that occur in each block and
    keeps a vector as their codes, so nothing is lost and no dictionary grows with the table.
    """

    def encode(ids: list, rows: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.concatenate(rows)
        found = [np.unique(matrix[:, i:i + block], axis=0, return_inverse=True) for i in range(0, dimensions, block)]
        codes = np.stack([c.reshape(-1) for _, c in found]).astype("<u2")
        return pa.RecordBatch.from_arrays(
            [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())), pa.array([codes.tobytes()]),
             pa.array([[len(v) for v, _ in found]], pa.list_(pa.int32())),
             pa.array([b"".join(np.ascontiguousarray(v, "<i4").tobytes() for v, _ in found)])],
            ["ids", "codes", "sizes", "subvectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0
        for batch in batches:
            matrix, at = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions), 0
            while at < len(matrix):
                taken = min(CHUNK - held, len(matrix) - at)
                ids.append(batch.column(0).slice(at, taken))
                rows.append(matrix[at:at + taken].copy())
                at, held = at + taken, held + taken
                if held == CHUNK:
                    yield encode(ids, rows)
                    ids, rows, held = [], [], 0
        if held:
            yield encode(ids, rows)

    return whole.mapInArrow(run, ENCODED)


class Chunk:
    """One stored chunk with every vector's nearest centroid.

    Each distinct subvector is compared with the centroids once; a vector's distance is the sum of
    what its codes stand for.  Of equally near centroids the lowest counts.
    """

    def __init__(self, codes: bytes, sizes: list[int], subvectors: bytes, centroids: np.ndarray, block: int):
        self.codes = np.frombuffer(codes, "<u2").reshape(len(sizes), -1)
        values, at, self.words, total = np.frombuffer(subvectors, "<i4").astype(np.int64), 0, [], 0
        for i, size in enumerate(sizes):
            width = min(block, centroids.shape[1] - i * block)
            words = values[at:at + size * width].reshape(size, width)
            gaps = words[:, None, :] - centroids[None, :, i * block:i * block + width]
            total = total + (gaps * gaps).sum(axis=2)[self.codes[i]]
            self.words.append(words)
            at += size * width
        self.nearest = total.argmin(axis=1)
        self.distance = total[np.arange(len(total)), self.nearest]

    def sums(self, k: int) -> np.ndarray:
        """Per centroid the number of its vectors and the sum of each component, counted by code."""
        found = [np.bincount(self.nearest, minlength=k)[:, None]]
        for codes, words in zip(self.codes, self.words):
            times = np.bincount(codes.astype(np.int64) * k + self.nearest, minlength=len(words) * k)
            found.append(times.reshape(-1, k).T @ words)
        return np.hstack(found)


def _chunks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, block: int) -> Iterator[tuple[pa.Scalar, Chunk]]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, codes, sizes, subvectors = (column[i] for column in batch.columns)
            yield ids, Chunk(codes.as_py(), sizes.as_py(), subvectors.as_py(), centroids, block)


def _new_centroids(encoded: DataFrame, centroids: np.ndarray, block: int) -> np.ndarray:
    """The floor of each cluster's mean; a cluster without vectors keeps its centroid."""
    k, width = len(centroids), centroids.shape[1] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((chunk.sums(k) for _, chunk in _chunks(batches, centroids, block)), np.zeros((k, width), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    totals = encoded.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {r["place"]: int(r["total"]) for r in totals.collect()}
    count = [found.get(i * width, 0) for i in range(k)]
    return np.array([[found[i * width + j] // count[i] for j in range(1, width)] if count[i] else centroids[i] for i in range(k)], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
                    block: int = 2) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors(vec_id, embedding)`` around ``k`` centroids in ``rounds`` rounds of exact integer arithmetic.

    Returns ``(assigned, centroids)``: ``(vec_id, cluster, distance)`` for every vector that
    ``integer_vectors`` keeps, and ``(cluster, centroid, n_vectors, inertia)``; distances are squared.
    The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256.

    Vectors are encoded and stored once; a round reads the codes and sends ``k`` sums per task.  Only
    centroids come to the driver.  Repeated rows count each time and may be several first centroids;
    a null vec_id hashes as an empty one.  With fewer vectors than ``k`` there are fewer clusters.
    """
    whole = integer_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select(order.alias("order"), "whole").orderBy("order", "whole").limit(k).collect()
    centroids = np.array([r["whole"] for r in first], np.int64).reshape(len(first), dimensions)
    spark, sizes = vectors.sparkSession, "cluster int, centroid array<bigint>, n_vectors long, inertia long"
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], sizes)
    encoded = stored(encode_blocks(whole, dimensions, block), "codes")
    for _ in range(rounds):
        centroids = _new_centroids(encoded, centroids, block)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in _chunks(batches, centroids, block):
            yield pa.RecordBatch.from_arrays([ids.values, pa.array(chunk.nearest, pa.int32()), pa.array(chunk.distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = stored(encoded.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    totals = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(
        F.count("*").alias("n"), F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    found = [(i, c.tolist(), totals[i]["n"] if i in totals else 0, int(totals[i]["inertia"]) if i in totals else 0) for i, c in enumerate(centroids)]
    return assigned, spark.createDataFrame(found, sizes)
