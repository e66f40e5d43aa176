"""Compressed vectors (product quantisation) and search that reads them first.

A vector's direction is cut into 25 short parts. For each part a codebook has
256 patterns, learnt from the store, and a byte names the nearest one. So a
vector of 64 components takes 25 bytes, a tenth of its size as floats, and the
codebook stays the same size however large the store is.

A search scores all codes with one table lookup for each byte, then reads the
full vectors of the best candidates only and ranks these exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions.vectors import DIMENSION
from docsift.operators.ivf import unit_rows
from docsift.operators.search import STORE_KEYS, _best_rows, _row_number, _vectors, asked_once, for_askers, matrix, pack
from docsift.session import ship_package

#: Bytes of a code, and the patterns that a byte can name.
CODE_BYTES, PATTERNS = 25, 256

#: About this many vectors, chosen by a hash, teach the codebook; encoding covers all.
SAMPLE_ROWS = 1 << 16
PASSES = 25

#: Candidates for each wanted hit whose full vectors are read.
CANDIDATES_PER_HIT = 20


def _cuts(dimension: int) -> list[int]:
    """Where each part begins, and the end of the last."""
    sizes = [len(p) for p in np.array_split(np.arange(dimension), min(CODE_BYTES, dimension))]
    return [0, *np.cumsum(sizes).tolist()]


def _patterns(x: np.ndarray) -> np.ndarray:
    """At most 256 patterns for the rows of ``x``, by k-means from evenly spaced rows in sorted order."""
    different = np.unique(x, axis=0)
    if len(different) <= PATTERNS:
        return different
    centres = different[np.linspace(0, len(different) - 1, PATTERNS).astype(int)]
    for _ in range(PASSES):
        nearest = _nearest(x, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, x[:, d], len(centres)) for d in range(x.shape[1])], 1)
        used = counts > 0
        centres[used] = sums[used] / counts[used, None]
        gaps = ((x - centres[nearest]) ** 2).sum(1)
        centres[~used] = x[np.argsort(-gaps, kind="stable")[:(~used).sum()]]  # unused patterns go where the fit is worst
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest pattern of each row, ties to the lower one."""
    out = np.empty(len(x), np.int64)
    half = (centres ** 2).sum(1) / 2
    for at in range(0, len(x), 8192):
        out[at:at + 8192] = (half - x[at:at + 8192] @ centres.T).argmin(1)
    return out


def learn_codebook(store: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """``part, patterns``: for each part of a vector its patterns, one after the other.

    ``store`` holds usable vectors. Each part is learnt by a task of its own
    from the same bounded sample.
    """
    ship_package(store.sparkSession)
    share = min(1.0, SAMPLE_ROWS / max(1, store.count()))
    sample = store.select("embedding").where(
        F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    unit = sample.withColumn("norm", norm).select(F.transform("embedding", lambda x: x / F.col("norm")).alias("unit"))
    cuts = _cuts(dimension)
    parts = F.array(*[F.struct(F.lit(i).alias("part"), F.slice("unit", a + 1, b - a).alias("piece"))
                      for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        found = _patterns(np.array(rows["piece"].tolist()))
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "patterns": [found.ravel().tolist()]})

    return unit.select(F.inline(parts)).groupBy("part").applyInPandas(learn, "part int, patterns array<double>")


class Codebook:
    """A saved codebook, small enough for every task: at most 256 patterns for each of 25 parts."""

    def __init__(self, saved: DataFrame, dimension: int = DIMENSION):
        cuts = _cuts(dimension)
        rows = {r.part: np.array(r.patterns) for r in saved.collect()}
        self.spans = list(zip(cuts, cuts[1:])) if rows else []
        self.patterns = [rows[i].reshape(-1, b - a) for i, (a, b) in enumerate(self.spans)]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        units = unit_rows(vectors)
        return np.stack([_nearest(units[:, a:b], p) for (a, b), p in zip(self.spans, self.patterns)], 1).astype(np.uint8)

    def restore(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([p[codes[:, i]] for i, p in enumerate(self.patterns)], 1)

    def scores(self, codes: np.ndarray, questions: np.ndarray) -> np.ndarray:
        """Cosine of each restored vector with each question, by table lookup."""
        tables = [p @ questions[:, a:b].T for (a, b), p in zip(self.spans, self.patterns)]
        squares = [(p ** 2).sum(1) for p in self.patterns]
        total, norm = np.zeros((len(codes), len(questions))), np.zeros(len(codes))
        for i, (table, square) in enumerate(zip(tables, squares)):
            total += table[codes[:, i]]
            norm += square[codes[:, i]]
        return total / np.sqrt(np.maximum(norm, 1e-300))[:, None]


def _codes(column: pa.Array) -> np.ndarray:
    codes = column.to_pylist()
    return np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)


def encode_store(store: DataFrame, codebook: Codebook, dimension: int = DIMENSION) -> DataFrame:
    """Store rows with a ``code`` in place of the vector, and ``row``, a number that finds the vector again."""
    kept = ["doc_id", "source", "chunk_index", "chunk_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = codebook.encode(_vectors(batch.column("embedding"), dimension))
                yield pa.RecordBatch.from_arrays(
                    [*batch.select([*kept, "row"]).columns, pa.array([c.tobytes() for c in codes], pa.binary())],
                    [*kept, "row", "code"])

    return store.select(*kept, "embedding", _row_number().alias("row")).mapInArrow(
        run, "doc_id string, source string, chunk_index long, chunk_text string, row long, code binary")


def restored(coded: DataFrame, codebook: Codebook) -> DataFrame:
    """Coded rows with ``restored``, the direction that the code stands for."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in coded.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = codebook.restore(_codes(batch.column("code")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(vectors), pa.list_(pa.float64()))],
                                                 [*batch.schema.names, "restored"])

    return coded.mapInArrow(run, fields + ", restored array<double>")


def search_codes(coded: DataFrame, codebook: Codebook, store: DataFrame, questions: DataFrame, k: int = 10,
                 dimension: int = DIMENSION) -> DataFrame:
    """The ``k`` best rows for each question among the candidates that the codes suggest.

    Columns and exact scores are those of :func:`docsift.operators.search.top_k`;
    a true hit is missing when its code was not among the best
    ``k * CANDIDATES_PER_HIT``. The first pass reads ``row`` and ``code`` only.
    """
    wanted = k * CANDIDATES_PER_HIT
    questions, askers = asked_once(questions)
    asked = pack(questions.select("query_id", "embedding"), ["query_id"], dimension)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, codes = batch.column("row").to_pylist(), batch.column("code").to_pylist()
            for i in range(batch.num_rows):
                numbers = np.array(rows[i])
                block = np.frombuffer(b"".join(codes[i]), np.uint8).reshape(len(numbers), -1)
                ids = batch.column("query_id")[i].values.to_numpy()
                vectors = unit_rows(matrix(batch.column("embedding")[i], dimension))
                for at in range(0, len(ids), 256):
                    cost = -codebook.scores(block, vectors[at:at + 256])
                    best = _best_rows(cost, wanted)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.tile(ids[at:at + 256], len(best))), pa.array(numbers[best].ravel()),
                         pa.array(np.take_along_axis(cost, best, 0).ravel())], ["query_id", "row", "cost"])

    blocks = _code_blocks(coded)
    found = blocks.crossJoin(asked).mapInArrow(run, "query_id long, row long, cost double")
    by_question = Window.partitionBy("query_id")
    best = (found.withColumn("place", F.row_number().over(by_question.orderBy("cost", "row")))
            .where(F.col("place") <= wanted).select("query_id", "row").distinct())
    full = store.select(*STORE_KEYS, "embedding", _row_number().alias("row")).join(best, "row")
    pairs = full.join(questions.select("query_id", F.col("embedding").alias("asked")), "query_id")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    score = dot("embedding", "asked") / (F.sqrt(dot("embedding", "embedding")) * F.sqrt(dot("asked", "asked")))
    ranked = pairs.withColumn("score", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), score))).withColumn(
        "rank", F.row_number().over(by_question.orderBy(F.desc("score"), *STORE_KEYS)).cast("int"))
    return for_askers(ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "source", "chunk_index", "chunk_text", "score"), askers)


def _code_blocks(coded: DataFrame, block_rows: int = 1 << 15) -> DataFrame:
    """Codes in blocks: arrays of ``row`` and ``code``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            ends = pa.array([0, table.num_rows], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, table.column(c).combine_chunks()) for c in ("row", "code")], ["row", "code"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= block_rows:
                yield block()
        if held:
            yield block()

    return coded.select("row", "code").mapInArrow(run, "row array<long>, code array<binary>")
