"""Centroid clustering of whole-number vectors with scalar lookup tables.

Components become whole numbers, of which few different ones occur. In each
round a task tabulates, for every dimension, the squared difference between
each occurring value and each centroid. A vector's distances are then sums of
table rows, gathered by its values, and no difference is computed twice.

Tasks return one partial sum for each centroid, so what the driver gathers in
a round depends on the number of centroids and dimensions, not on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.common import prepare, stage

#: Largest component for which every squared distance fits into 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", length: int = 64,
                  scale: int = 256) -> DataFrame:
    """``id, v`` with ``v`` the components' ``floor(scale * x)``.

    Vectors that are null, of another length, or hold null or non-finite
    components are left out. Components whose whole number lies beyond
    :data:`LARGEST` raise an error, as their distances can't be held exactly.
    """
    whole = F.transform(vectors[vector], lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vectors[vector]) == length) & F.forall(
        vectors[vector], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall("v", lambda x: F.abs(x) <= LARGEST)
    rows = vectors.where(usable).select(vectors[key].alias("id"), whole.alias("v"))
    return rows.select("id", F.when(fits, F.col("v").cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"a vector component is beyond {LARGEST} after scaling"))).alias("v"))


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` from all centroids, by table lookup."""
    total = np.zeros((len(x), len(centroids)), np.int64)
    for d in range(x.shape[1]):
        values, place = np.unique(x[:, d], return_inverse=True)
        table = (values[:, None].astype(np.int64) - centroids[None, :, d]) ** 2
        total += table[place]
    return total


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster, n, total``: what each task adds to the members and component sums of each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                nearest = distances(x, centroids).argmin(1)
                order = np.argsort(nearest, kind="stable")
                found, starts = np.unique(nearest[order], return_index=True)
                totals[found] += np.add.reduceat(x[order].astype(np.int64), starts, axis=0)
                counts += np.bincount(nearest, minlength=len(centroids))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some]),
                                          pa.array(list(totals[some]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    return rows.select("v").mapInArrow(run, "cluster int, n bigint, total array<bigint>")


def refined(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: ``floor(sum / count)`` of their vectors; empty ones stay."""
    parts = _sums(rows, centroids).select("cluster", "n", F.posexplode("total").alias("d", "part"))
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "d").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.d] = r.total // r.n
    return moved


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 40, rounds: int = 5,
            seed: str = "2", length: int = 64, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Assign every usable vector to one of ``clusters`` centroids.

    Returns ``<key>, cluster, distance`` for each row that
    :func:`whole_vectors` keeps, and the final centroids. ``distance`` is
    squared; ties go to the smaller cluster number. The first centroids are
    the vectors whose ``<seed>:<key>`` has the smallest SHA-256 digests, ties
    by their components. Repeated rows count each time, and a null key counts
    as an empty one. With fewer vectors than clusters each vector starts a
    centroid; without any, the result is empty.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = stage(whole_vectors(vectors, key, vector, length, scale), "vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(lot, "v").limit(clusters).select("v").collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(len(first), length)
    for _ in range(rounds if first else 0):
        centroids = refined(rows, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = distances(_matrix(batch), centroids)
                nearest = found.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(nearest, pa.int32()), pa.array(found[np.arange(len(found)), nearest])],
                    ["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, cluster int, distance bigint").withColumnRenamed("id", key), centroids)
