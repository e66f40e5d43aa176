"""Exact top-k inner-product search with two cover trees.

Candidates are dealt into blocks and queries into groups of bounded size.
Each pair of a block and a group is searched by one task with a tree on
either side. A node stands for all vectors within its covering radius, so a
pair of nodes is skipped when even the largest inner product that their
centres and radii allow is below the worst k-th score of the query node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsift.llm.common import prepare, stage

#: Vectors in a candidate block and in a query group.
BLOCK_ROWS, GROUP_ROWS = 8192, 4096

#: Vectors below which a node is searched directly.
LEAF_ROWS = 1024


class Tree:
    """A cover tree over the rows of ``x``, stored as nested ranges of ``order``.

    Every child centre covers its rows within the child's radius, and centres
    of siblings lie further apart than the radius that was asked of them.
    """

    def __init__(self, x: np.ndarray):
        self.order = np.arange(len(x))
        self.nodes: list[tuple[int, int, np.ndarray, float, float, list[int]]] = []
        self._build(x, 0, len(x), 0)

    def _build(self, x: np.ndarray, start: int, end: int, centre: int) -> int:
        rows = self.order[start:end]
        middle = x[centre]
        gaps = np.sqrt(np.maximum(((x[rows] - middle) ** 2).sum(1), 0))
        radius = float(gaps.max(initial=0.0))
        number = len(self.nodes)
        children: list[int] = []
        self.nodes.append((start, end, middle, radius, float(np.sqrt(middle @ middle)), children))
        if len(rows) <= LEAF_ROWS or radius == 0:
            return number
        reach, left, parts = radius * 0.7, rows, []
        while len(left) and len(parts) < 16:  # what no centre covers is taken together
            near = np.sqrt(((x[left] - x[left[0]]) ** 2).sum(1)) <= reach
            parts.append(left[near])
            left = left[~near]
        few = [p for p in parts if len(p) < LEAF_ROWS // 8] + [left]  # too small for nodes of their own
        parts = [p for p in parts if len(p) >= LEAF_ROWS // 8]
        if any(map(len, few)):
            parts.append(np.concatenate(few))
        if len(parts) == 1 or max(map(len, parts)) > 0.95 * len(rows):  # too even to part by distance
            half = rows[np.argsort(gaps, kind="stable")]
            parts = [half[:len(half) // 2], half[len(half) // 2:]]
        at = start
        for part in parts:
            self.order[at:at + len(part)] = part
            at += len(part)
        at = start
        for part in parts:
            children.append(self._build(x, at, at + len(part), part[0]))
            at += len(part)
        return number


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, point_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (score, identifier) for each query, -1 where there are fewer.

    A row never matches its own identifier; ties go to smaller identifiers.
    """
    none = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), none)
    found = np.full((len(queries), k), -1, np.int64)
    if not len(queries) or not len(points):
        return scores, found
    exact = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * queries.shape[1] < 2.0 ** 53
    # Whole numbers of this size multiply exactly as doubles; larger ones need integers.
    q, p = (queries, points) if exact else (queries.astype(np.int64).astype(object),
                                            points.astype(np.int64).astype(object))
    qt, pt = Tree(queries), Tree(points)
    slack = 1e-9

    def bound(a: int, b: int) -> float:
        _, _, ca, ra, na, _ = qt.nodes[a]
        _, _, cb, rb, nb, _ = pt.nodes[b]
        top = float(ca @ cb) + na * rb + nb * ra + ra * rb
        return top + slack * (abs(top) + (na + ra) * (nb + rb))

    def visit(a: int, b: int) -> None:
        qs, qe, _, ra, _, qc = qt.nodes[a]
        ps, pe, _, rb, _, pc = pt.nodes[b]
        rows = qt.order[qs:qe]
        if bound(a, b) < scores[rows, -1].min():
            return
        if not pc and not qc:
            for at in range(ps, pe, 4096):
                _direct(rows, pt.order[at:min(at + 4096, pe)])
        elif pc and (not qc or rb >= ra):
            for c in sorted(pc, key=lambda c: -bound(a, c)):
                visit(a, c)
        else:
            for c in qc:
                visit(c, b)

    def _direct(rows: np.ndarray, cols: np.ndarray) -> None:
        made = q[rows] @ p[cols].T
        made = (made if exact else np.clip(made, none + 1, -(none + 1))).astype(np.int64)
        made[query_ids[rows][:, None] == point_ids[cols][None, :]] = none
        better = (made >= scores[rows, -1:]).any(1)
        rows, made = rows[better], made[better]
        if not len(rows):
            return
        s = np.concatenate([scores[rows], made], 1)
        row, col = np.nonzero(s >= np.partition(s, -k, 1)[:, -k, None])  # the k best and their ties
        score = s[row, col]
        name = np.where(col < k, found[rows[row], np.minimum(col, k - 1)], point_ids[cols[np.maximum(col - k, 0)]])
        order = np.lexsort((name, -_rank(score), row))
        place = np.arange(len(row)) - np.searchsorted(row, row)
        order = order[place < k].reshape(len(rows), k)
        scores[rows], found[rows] = score[order], name[order]

    visit(0, 0)
    return scores, found


def _rank(s: np.ndarray) -> np.ndarray:
    """Numbers in the order of ``s`` whose signs can be turned without overflow."""
    return np.unique(s, return_inverse=True)[1]


def quantised(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Turn each component into ``floor(scale * x)`` and drop unusable vectors.

    Null vectors and those with null or non-finite components take no part.
    """
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & good).withColumn(vector, parts)


def top_k(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` highest inner products for every row where ``is_query`` holds.

    ``vectors`` must hold whole numbers (see :func:`quantised`). Returns
    ``query_id, rank, <key>, score``, ties to the smaller key, never a row's
    own key. Vectors are compared with those of their own length only. Rows
    repeated with the same key and vector count once.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v"),
                          F.size(vector).alias("d")).where("id is not null and d > 0").dropDuplicates(["id", "v"])
    rows = stage(rows.withColumn("query", F.coalesce(is_query(F.col("id")), F.lit(False))), "vectors")
    sizes = rows.groupBy("d").agg(F.count("*").alias("n"), F.count_if("query").alias("q")).collect()
    sizes = [(r.d, math.ceil(r.n / BLOCK_ROWS), math.ceil(r.q / GROUP_ROWS)) for r in sizes if r.q]
    if not sizes:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score bigint")
    dims = vectors.sparkSession.createDataFrame(sizes, "d int, blocks int, groups int")
    dealt = rows.join(F.broadcast(dims), "d")  # a row for each vector length
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    points = dealt.select("d", "id", "v", F.lit(False).alias("asks"), every("groups").alias("g"),
                          F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("b"))
    asks = dealt.where("query").select("d", "id", "v", F.lit(True).alias("asks"),
                                       F.pmod(F.xxhash64("id"), "groups").cast("int").alias("g"),
                                       every("blocks").alias("b"))

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        x = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asking = table.column("asks").to_numpy()
        query_ids = ids[asking]
        scores, found = search(x[asking], query_ids, x[~asking], ids[~asking], k)
        real = scores > np.iinfo(np.int64).min
        return pa.table({"query_id": np.repeat(query_ids, real.sum(1)), "id": found[real], "score": scores[real]})

    best = (points.unionByName(asks).groupBy("d", "g", "b")
            .applyInArrow(run, "query_id bigint, id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
