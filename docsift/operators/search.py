"""Exact cosine search of a vector store for a whole table of questions.

One plan serves every number of questions:

* Tasks pack store rows and questions into blocks of about two megabytes
  of vectors each, and every store block meets every question block. Questions
  are dealt out over the tasks, and the store too when they are few, so that
  a question's partial results come from few tasks.
* A task compares one pair of blocks at a time by matrix products in single
  precision, each small enough for a core's cache. Only rows that could be among a question's best ``k``, given the
  rounding of that product and the hits found so far, get their exact score.
  These are folded into one running best-``k`` per question. Only keys and
  scores are kept.
* One shuffle on ``query_id`` merges the partial results; Spark's window
  group limit keeps the final ``k``, and their texts are then looked up.
* Questions with the same vector have the same hits, so they are searched once.

Scores are computed in double precision by adding the products of the
components in index order. This makes a score depend only on the two
vectors, never on a row's position in a batch, so identical vectors always
tie exactly and ties break by key, as specified.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions.vectors import DIMENSION, as_double_vector, is_valid_vector
from docsift.session import new_run_dir, ship_package

ORDER_KEYS = ["source", "chunk_index", "doc_id"]
STORE_KEYS = [*ORDER_KEYS, "chunk_text"]
QUESTION_BLOCK = 256

#: Bytes of vectors in a block of store rows or of questions.
BLOCK_BYTES = 2 << 20

#: Partial results that a task holds before it passes them on.
HELD_HITS = 400_000

#: Tasks for each core of the cluster among which paired blocks are dealt.
TASKS_PER_CORE = 3

#: Pairs of a question and a row that are scored exactly at once.
EXACT_PAIRS = 1 << 16

#: Questions and store rows compared at once, so few that their similarities stay in a core's cache.
CACHED_QUESTIONS, CACHED_ROWS = 1024, 256


# ---------------------------------------------------------------- inputs

def searchable_store(vectors: DataFrame, dimension: int = DIMENSION, distinct: bool = True) -> DataFrame:
    """Distinct store rows that search can use, with a double embedding.

    Rows need a source, chunk index and chunk text and a vector of
    ``dimension`` finite components, not all zero. Exact copies appended by
    reruns appear once. Deduplicating costs one shuffle of the store; a
    store already saved deduplicated (``vector_store_roundtrip``) can pass
    ``distinct=False`` and is then searched without any shuffle.
    """
    rows = (vectors.filter(usable_row(dimension))
            .select("doc_id", "source", "chunk_index", "chunk_text",
                    as_double_vector(F.col("embedding")).alias("embedding")))
    return rows.distinct() if distinct else rows


def usable_row(dimension: int = DIMENSION):
    """Predicate: key and text present and a usable vector."""
    return (F.col("source").isNotNull() & F.col("chunk_index").isNotNull()
            & F.col("chunk_text").isNotNull() & is_valid_vector(F.col("embedding"), dimension))


def searchable_questions(questions: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """``query_id, embedding`` of the questions with a usable vector."""
    return (questions.filter(is_valid_vector(F.col("embedding"), dimension))
            .select("query_id", as_double_vector(F.col("embedding")).alias("embedding")))


# ---------------------------------------------------------------- kernel

def row_norms(m: np.ndarray) -> np.ndarray:
    """L2 norm of each row, adding squares in index order."""
    acc = np.zeros(m.shape[0])
    for d in range(m.shape[1]):
        acc += m[:, d] * m[:, d]
    return np.sqrt(acc)


def dot_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` with each entry summed in index order (position independent)."""
    acc = np.zeros((a.shape[0], b.shape[0]))
    tmp = np.empty_like(acc)
    for d in range(a.shape[1]):
        np.multiply(a[:, d:d + 1], b[None, :, d], out=tmp)
        acc += tmp
    return acc


def cosine_matrix(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Cosine similarity: dot product over the product of the norms, rounding kept within [-1, 1]."""
    return np.clip(dot_matrix(a, b) / (na[:, None] * nb[None, :]), -1.0, 1.0)


def _vectors(column: pa.Array, dimension: int) -> np.ndarray:
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64, copy=False).reshape(-1, dimension)


def _best_rows(cost: np.ndarray, k: int) -> np.ndarray:
    """Per column, the row indexes of the ``k`` lowest costs, ties to lower rows.

    Returns a ``(min(k, n), columns)`` array ordered best first.
    """
    n = cost.shape[0]
    if n <= k:
        return np.lexsort((np.broadcast_to(np.arange(n)[:, None], cost.shape), cost), axis=0)
    part = np.argpartition(cost, k - 1, axis=0)[:k]
    vals = np.take_along_axis(cost, part, 0)
    kth = vals.max(axis=0)
    order = np.lexsort((part, vals), axis=0)
    best = np.take_along_axis(part, order, 0)
    tied = np.nonzero((cost <= kth[None, :]).sum(axis=0) > k)[0]
    rows = np.arange(n)
    for c in tied:
        best[:, c] = np.lexsort((rows, cost[:, c]))[:k]
    return best


# ---------------------------------------------------------------- blocks

def pack(df: DataFrame, order: list[str], dimension: int = DIMENSION, leave: tuple[str, ...] = (),
         by: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows as blocks: one row per block, with an array for each column of ``df``.

    Rows stand in ``order`` within a block, and ``embedding`` holds the bytes
    of all their doubles (:func:`matrix`), which Spark copies faster than an array. Columns in ``leave`` only serve the order. With ``by``, a block
    holds rows with one value of that column, which stays a plain column.
    """
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name not in (*leave, by, "embedding")]
    fields = [f"`{f.name}` array<{f.dataType.simpleString()}>" for f in kept] + ["embedding binary"]
    if by:
        fields.append(f"`{by}` {df.schema[by].dataType.simpleString()}")
    size = max(1, block_bytes // (8 * dimension))
    keys = [(c, "ascending") for c in ([by] if by else []) + order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pc.sort_indices(batch, sort_keys=keys, null_placement="at_start"))
            groups = [0, batch.num_rows]
            if by:
                groups[1:1] = (np.flatnonzero(np.diff(batch.column(by).to_numpy())) + 1).tolist()
            starts = [i for a, b in zip(groups, groups[1:]) for i in range(a, b, size)]
            ends = np.array([*starts, batch.num_rows], np.int32)
            vectors = pa.py_buffer(np.ascontiguousarray(_vectors(batch.column("embedding"), dimension)))
            columns = [pa.ListArray.from_arrays(pa.array(ends), batch.column(f.name)) for f in kept]
            places = pa.py_buffer(ends * np.int32(8 * dimension))
            columns.append(pa.Array.from_buffers(pa.binary(), len(starts), [None, places, vectors]))
            if by:
                columns.append(batch.column(by).take(pa.array(starts)))
            yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in kept], "embedding", *([by] if by else [])])

    return df.mapInArrow(run, ", ".join(fields))


def matrix(vectors: pa.BinaryScalar, dimension: int) -> np.ndarray:
    """The vectors of a block, one in each row."""
    return np.frombuffer(vectors.as_buffer(), np.float64).reshape(-1, dimension)


def store_blocks(store: DataFrame, dimension: int = DIMENSION, by: str | None = None,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of store rows, each row with its ``row`` number from :func:`_row_number`, without texts."""
    rows = store.select(*STORE_KEYS, "embedding", _row_number().alias("row"), *([by] if by else []))
    return pack(rows, ORDER_KEYS + ["chunk_text"], dimension, ("chunk_text",), by, block_bytes)


def question_blocks(questions: DataFrame, dimension: int = DIMENSION, by: str | None = None,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of questions: ``query_id`` and ``query_vector`` arrays."""
    rows = questions.select("query_id", "embedding", *([by] if by else []))
    return pack(rows, ["query_id"], dimension, (), by, block_bytes).withColumnRenamed("embedding", "query_vector")


def _row_number():
    """A number that tells a store row from others with the same source and chunk index."""
    return F.xxhash64(*STORE_KEYS, "embedding")


def crossed(rows: DataFrame, questions: DataFrame, packed: Callable[[DataFrame], DataFrame],
            block_rows: int) -> DataFrame:
    """Every block of store rows beside every block of questions.

    ``packed`` makes blocks of ``questions``, of which one task gets about
    ``block_rows``. Both sides are written first, so nothing is computed again
    for each pair of partitions. Row groups are small, as a reader holds many
    rows of one at a time.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "blocks")
    questions.write.parquet(path + "/questions")
    rows.write.option("parquet.block.size", 16 << 20).parquet(path + "/rows")
    asked = spark.read.schema(questions.schema).parquet(path + "/questions")
    parts = max(1, math.ceil(asked.count() / block_rows))
    readers = math.ceil(TASKS_PER_CORE * spark.sparkContext.defaultParallelism / parts)
    stored = spark.read.schema(rows.schema).parquet(path + "/rows")
    stored = stored.coalesce(1) if readers == 1 else stored.repartition(readers)
    return stored.hint("shuffle_replicate_nl").crossJoin(packed(asked.repartition(parts)))


def vector_pairs(store: DataFrame, questions: DataFrame, dimension: int = DIMENSION,
                 block_bytes: int = BLOCK_BYTES, k: int = 10) -> DataFrame:
    """Blocks of all store rows beside blocks of all questions, for :func:`best_pairs` with the same ``k``."""
    return crossed(store_blocks(store, dimension, block_bytes=block_bytes), questions.select("query_id", "embedding"),
                   lambda asked: question_blocks(asked, dimension, block_bytes=2 * block_bytes),
                   task_questions(k, block_bytes // (8 * dimension)))


def task_questions(k: int, most: int) -> int:
    """Questions for one task, at most ``most``, so few that it can hold the ``k`` best hits of all."""
    return max(1, min(most, HELD_HITS // (2 * k)))


def asked_once(questions: DataFrame, column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """One question for each different value of ``column``, with a ``query_id`` of its own, and who asked it.

    The second table has each original ``query_id`` with the new one as
    ``asked``. The questions are written first, so that their vectors are
    computed once.
    """
    path = new_run_dir(questions.sparkSession, "asked")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")

    saved = written(questions.select("query_id", column), "questions")
    different = written(saved.select(column).distinct().withColumn("query_id", F.monotonically_increasing_id()), "different")
    askers = saved.join(different.withColumnRenamed("query_id", "asked"), column).select("query_id", "asked").distinct()
    return different, written(askers, "askers")


def for_askers(hits: DataFrame, askers: DataFrame) -> DataFrame:
    """The hits of questions from :func:`asked_once` for everyone who asked them."""
    return hits.withColumnRenamed("query_id", "asked").join(askers, "asked").select(*hits.columns)


def _blocks(batch: pa.RecordBatch, dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """The store rows, their vectors, question ids and question vectors of every pair of blocks."""
    for i in range(batch.num_rows):
        vecs, qvecs = (matrix(batch.column(c)[i], dimension) for c in ("embedding", "query_vector"))
        block = {c: batch.column(c)[i].values for c in (*ORDER_KEYS, "row")}
        yield (pa.RecordBatch.from_arrays(list(block.values()), list(block)), vecs,
               batch.column("query_id")[i].values.to_numpy(), qvecs)


def _compared(batch: pa.RecordBatch, dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Callable, Callable]]:
    """Store rows, question ids, a function for their similarities in single precision, and one for exact ones."""
    for rows, vecs, qids, qvecs in _blocks(batch, dimension):
        norms, qnorms = row_norms(vecs), row_norms(qvecs)
        units = (vecs / norms[:, None]).astype(np.float32)
        for start in range(0, len(qids), CACHED_QUESTIONS):
            asked, lengths = qvecs[start:start + CACHED_QUESTIONS], qnorms[start:start + CACHED_QUESTIONS]

            def exact(q: np.ndarray, r: np.ndarray, asked=asked, lengths=lengths) -> np.ndarray:
                if len(q) > len(asked) * len(vecs) // 8:  # many copies of one vector
                    return cosine_matrix(asked, lengths, vecs, norms)[q, r]
                return np.concatenate([_cosines(asked[a], lengths[a], vecs[b], norms[b]) for a, b in (
                    (q[i:i + EXACT_PAIRS], r[i:i + EXACT_PAIRS]) for i in range(0, len(q) or 1, EXACT_PAIRS))])

            directions = (asked / lengths[:, None]).astype(np.float32)
            yield (rows, qids[start:start + CACHED_QUESTIONS],
                   lambda part, directions=directions, units=units: directions @ units[part].T, exact)


def _cosines(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Cosine similarity of each row of ``a`` with the same row of ``b``, equal to that of :func:`cosine_matrix`."""
    acc = np.zeros(len(a))
    for d in range(a.shape[1]):
        acc += a[:, d] * b[:, d]
    return np.clip(acc / (na * nb), -1.0, 1.0)


def _true_places(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` of a boolean array, faster where few are true: eight false ones are skipped at once."""
    flat = flags.reshape(-1)
    whole = len(flat) // 8 * 8
    eights = np.flatnonzero(flat[:whole].view(np.uint64))
    which, place = np.nonzero(flat[:whole].reshape(-1, 8)[eights])
    return np.concatenate([8 * eights[which] + place, whole + np.flatnonzero(flat[whole:])])


def _candidates(near: Callable[[slice], np.ndarray], rows: int, floor: np.ndarray, k: int,
                slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Question and row of every pair that can be among a question's ``k`` best, in order.

    ``floor`` is the score of each question's ``k``-th hit so far, and ``near``
    gives scores of a slice of the ``rows`` that differ from exact ones by less
    than ``slack``. Rows at minus infinity are no candidates.
    """
    fresh = np.flatnonzero(np.isneginf(floor))
    if len(fresh) and rows > k:
        floor = floor.copy()
        floor[fresh] = np.partition(near(slice(0, rows))[fresh], rows - k, axis=1)[:, rows - k] - slack
    least = np.maximum(floor - slack, np.finfo(np.float32).min)[:, None]
    asked, found = [], []
    for start in range(0, rows, CACHED_ROWS):
        scores = near(slice(start, start + CACHED_ROWS))
        q, r = np.divmod(_true_places(scores >= least.astype(scores.dtype)), scores.shape[1])
        asked.append(q)
        found.append(r + start)
    q, r = np.concatenate(asked), np.concatenate(found)
    order = np.argsort(q, kind="stable")
    return q[order], r[order]


class _Floors:
    """The score of each question's ``k``-th hit so far in a task, minus infinity while there are fewer."""

    def __init__(self) -> None:
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def of(self, qids: np.ndarray) -> np.ndarray:
        if not len(self.ids):
            return np.full(len(qids), -np.inf)
        at = np.minimum(np.searchsorted(self.ids, qids), len(self.ids) - 1)
        return np.where(self.ids[at] == qids, self.scores[at], -np.inf)

    def raise_to(self, merged: pa.RecordBatch, k: int, metric: str) -> None:
        """Learn from merged hits, which are ordered by question and cost."""
        ids, first, n = np.unique(merged.column("query_id").to_numpy(), return_index=True, return_counts=True)
        full = n >= k
        cost = merged.column("cost").to_numpy()[first[full] + k - 1]
        ids = np.concatenate([self.ids, ids[full]])
        scores = np.concatenate([self.scores, 1.0 - cost if metric == "distance" else -cost])
        order = np.lexsort((-scores, ids))
        self.ids, best = np.unique(ids[order], return_index=True)
        self.scores = scores[order][best]


def _merged(parts: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """The best ``k`` rows per question among partial results, and those that tie with the last on all keys."""
    table = pa.Table.from_batches(parts)
    keys = ["query_id", "cost", *ORDER_KEYS]
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in keys],
                                       null_placement="at_start")).combine_chunks()
    n = table.num_rows
    fresh = np.zeros(n, bool)  # rows that differ from the one before
    fresh[0] = True
    for c in keys:
        codes = table.column(c).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        fresh[1:] |= codes[1:] != codes[:-1]
        if c == "query_id":
            first = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    place = np.maximum.accumulate(np.where(fresh, np.arange(n), 0)) - first
    return table.filter(pa.array(place < k)).combine_chunks().to_batches()[0]


def best_pairs(pairs: DataFrame, k: int, metric: str = "similarity", dimension: int = DIMENSION,
               decimals: int | None = None, scored=None) -> DataFrame:
    """Partial results of paired blocks: every true top-``k`` hit of a question is among them.

    With ``decimals``, similarities are rounded before they are ranked.
    ``scored`` scores a batch of paired blocks, by default the cosines of
    their vectors: it yields store rows, question ids, their scores, which may
    be rounded to single precision, as a matrix or as a function that gives
    its columns for a slice of the rows, and a function that gives the exact
    scores of chosen places.
    """
    ship_package(pairs.sparkSession)
    scored = scored or (lambda batch: _compared(batch, dimension))
    slack = (dimension + 16) * 2.0 ** -24  # single precision: a rounding for each component, each at most half of this

    def partial(rows: pa.RecordBatch, qids: np.ndarray, near: np.ndarray | Callable, exact: Callable,
                floors: _Floors) -> pa.RecordBatch:
        columns = near if callable(near) else lambda part: near[:, part]
        q, r = _candidates(columns, rows.num_rows, floors.of(qids), k, slack)
        sim = exact(q, r)
        sim = sim if decimals is None else np.round(sim, decimals)
        cost = 1.0 - sim if metric == "distance" else 0.0 - sim  # no negative zeros
        order = np.lexsort((r, cost, q))
        best = order[np.arange(len(q)) - np.searchsorted(q, q) < k]  # q is in order already
        taken = rows.take(pa.array(r[best]))
        return pa.RecordBatch.from_arrays(
            [pa.array(qids[q[best]], pa.int64()), *[taken.column(c) for c in (*ORDER_KEYS, "row")],
             pa.array(cost[best])], ["query_id", *ORDER_KEYS, "row", "cost"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        fresh = merged = 0
        floors = _Floors()
        for batch in batches:
            for found in scored(batch):
                hits = partial(*found, floors)
                if not hits.num_rows:
                    continue
                held.append(hits)
                fresh += hits.num_rows
                if fresh > max(merged, HELD_HITS // 20):
                    held = [_merged(held, k)]
                    floors.raise_to(held[0], k, metric)
                    fresh, merged = 0, held[0].num_rows
                    if merged > HELD_HITS:
                        yield held.pop()
                        merged = 0
        if held:
            yield _merged(held, k)

    return pairs.mapInArrow(run, "query_id long, source string, chunk_index long, doc_id string, row long, cost double")


# ---------------------------------------------------------------- plans

def metric_column(metric: str) -> str:
    return "distance" if metric == "distance" else "score"


def ranked_hits(partial: DataFrame, store: DataFrame, k: int, metric: str = "similarity",
                carry: tuple[str, ...] = ()) -> DataFrame:
    """The best ``k`` of the partial results per question, ranked from 1, with texts and ``carry`` columns.

    The winners are written first: their size is then known, and a short
    list is sent to the store's rows instead of moving these.
    """
    spark = store.sparkSession
    by_query = Window.partitionBy("query_id")
    path = new_run_dir(spark, "hits") + "/winners"
    (partial.withColumn("place", F.rank().over(by_query.orderBy("cost", *ORDER_KEYS)))
     .filter(F.col("place") <= k).drop("place", "doc_id").write.parquet(path))
    winners = spark.read.parquet(path)
    key = ["source", "chunk_index", "row"]
    texts = (store.withColumn("row", _row_number()).select(*STORE_KEYS, "row", *carry)
             .join(winners.select(*key), key, "left_semi").distinct())
    value = F.col("cost") if metric == "distance" else F.lit(0.0) - F.col("cost")
    rank = F.row_number().over(by_query.orderBy("cost", *STORE_KEYS))
    return (winners.join(texts, key).withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "source", "chunk_index", "chunk_text", *carry,
                    value.alias(metric_column(metric))))


def top_k(store: DataFrame, questions: DataFrame, k: int = 10, metric: str = "similarity",
          dimension: int = DIMENSION, carry: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES,
          decimals: int | None = None) -> DataFrame:
    """For every question, the ``k`` most similar store rows, ranked from 1.

    ``store`` and ``questions`` are the outputs of :func:`searchable_store`
    and :func:`searchable_questions`. With ``metric="distance"`` the value
    column is ``distance = 1 - similarity`` and ranks run by it ascending.
    ``carry`` names extra store columns copied into the hits. With
    ``decimals``, scores are rounded first, so near-equal ones tie.
    """
    different, askers = asked_once(questions)
    pairs = vector_pairs(store, different, dimension, block_bytes, k)
    return for_askers(ranked_hits(best_pairs(pairs, k, metric, dimension, decimals), store, k, metric, carry), askers)


def all_scores(store: DataFrame, questions: DataFrame, dimension: int = DIMENSION,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every (question, store row) pair with its cosine score, no threshold."""
    pairs = store_blocks(store, dimension, block_bytes=block_bytes).crossJoin(
        question_blocks(questions, dimension, block_bytes=block_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vecs, qids, qvecs in _blocks(batch, dimension):
                norms, qnorms = row_norms(vecs), row_norms(qvecs)
                for start in range(0, len(qids), QUESTION_BLOCK):
                    ids = qids[start:start + QUESTION_BLOCK]
                    sim = cosine_matrix(vecs, norms, qvecs[start:start + QUESTION_BLOCK],
                                        qnorms[start:start + QUESTION_BLOCK])
                    taken = rows.take(pa.array(np.repeat(np.arange(rows.num_rows), len(ids))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.tile(ids, rows.num_rows), pa.int64()),
                         *[taken.column(c) for c in ("doc_id", "source", "chunk_index")], pa.array(sim.ravel())],
                        ["query_id", "doc_id", "source", "chunk_index", "score"])

    return pairs.mapInArrow(run, "query_id long, doc_id string, source string, chunk_index long, score double")
