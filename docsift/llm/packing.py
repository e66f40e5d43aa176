"""Packing documents into training sequences by vector best fit.

A document is encoded whole and cut only where it is longer than a
sequence. Each piece then needs three things of a sequence: tokens, a place
among its documents, and attention cost (the sum of squared lengths). Pieces
are placed longest first into the open sequence that fits under every limit
and that the piece leaves tightest, by a weighted norm of what remains or a
weighted dot product of need and remainder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.common import prepare, slices, stage
from docsift.llm.tokens import WordEncoder

#: Sequences that one task packs; each task leaves at most about one sequence part empty.
SEQUENCES_PER_TASK = 2_000

#: Pieces that one task packs, however short they are.
PIECES_PER_TASK = 100_000


@dataclass(frozen=True)
class Limits:
    """What one sequence holds. By default only the token limit binds: no mix of
    pieces within it can exceed the other two."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def capacity(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 longest: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode whole texts and cut the longer ones: ``key, piece, start, length, ids``.

    ``ids`` are little-endian unsigned 32-bit integers, ``end_id`` last. A
    null or empty text is one piece that holds ``end_id`` alone. Repeated rows
    give repeated pieces; other columns are not read. ``vocabulary`` is a file
    that all workers can open.
    """
    prepare(docs.sparkSession)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text"):
            row, piece, ids = [], [], []
            for i, t in enumerate(batch.column("text").to_pylist()):
                whole = encoder.encode(t) + end
                for j, at in enumerate(range(0, len(whole), 4 * longest)):
                    row.append(i)
                    piece.append(j)
                    ids.append(whole[at:at + 4 * longest])
            number = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(number), pa.array(number.astype(np.int64) * longest),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["key", "piece", "start", "length", "ids"])

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def place(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece, sequences numbered from 0."""
    capacity, weights = limits.capacity(), np.array(limits.weights)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / capacity
    if len(lengths) and need.max() > 1 + 1e-9:
        raise ValueError("a piece exceeds the limits of an empty sequence")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min() / limits.tokens if len(lengths) else 0
    left, names, made = np.empty((1024, 3)), np.empty(1024, np.int64), 0  # open sequences
    n = 0
    for i in order.tolist():
        rest = left[:n] - need[i]
        fits = (rest >= -1e-12).all(1)
        if fits.any():
            tight = (rest * rest) @ weights if limits.rule == "norm" else left[:n] @ (weights * need[i])
            best = int(np.argmin(np.where(fits, tight, np.inf)))
        else:
            if n == len(left):
                left, names = np.concatenate([left, left]), np.concatenate([names, names])
            best, n = n, n + 1
            left[best], names[best], made = 1.0, made, made + 1
        sequence[i] = names[best]
        offset[i] = round((1 - left[best, 0]) * limits.tokens)
        left[best] -= need[i]
        if left[best, 0] < least - 1e-12:  # nothing fits here any more
            n -= 1
            left[best], names[best] = left[n], names[n]
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", limits: Limits = Limits()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Rows are dealt evenly over tasks whatever their keys or repetitions, and
    each task packs its own share of up to ``SEQUENCES_PER_TASK`` sequences.
    Columns named ``sequence_id`` or ``offset`` are replaced. An empty input
    gives an empty result.
    """
    prepare(pieces.sparkSession)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_row", "_share")]
    rows = stage(pieces.select(*kept, F.monotonically_increasing_id().alias("_row")), "pieces")
    total, count = rows.agg(F.sum(length), F.count("*")).first()
    shares = max(1, math.ceil((total or 0) / (limits.tokens * SEQUENCES_PER_TASK)),
                 math.ceil(count / PIECES_PER_TASK))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema]
                       + ["sequence_id bigint", "offset bigint"])

    def run(table: pa.Table) -> pa.Table:
        share = table.column("_share")[0].as_py()
        sequence, offset = place(table.column(length).to_numpy(), limits)
        return (table.select(kept).append_column("sequence_id", pa.array(sequence + (share << 32)))
                .append_column("offset", pa.array(offset)))

    share = F.pmod(F.xxhash64("_row"), F.lit(shares)).alias("_share")
    return rows.select(*kept, "_row", share).groupBy("_share").applyInArrow(run, schema)
