"""Removal of long repeated passages with a logarithmic family of suffix indexes.

A text's suffixes are sampled by content: every window of ``length`` bytes
names the place in it whose next ``PREFIX`` bytes have the smallest hash, so
equal windows name equal places wherever they stand. The suffixes that start
at named places, ordered by the fingerprint of their prefix, are a batch's
sparse suffix array.

Batches enter one after the other. A new batch's array is merge-scanned
against every existing level, which tells the prefixes that both hold, and
levels of equal size are merged into one of twice the size, so an entry is
rewritten only a logarithmic number of times.

Only suffixes with a repeated prefix can lie in a repeated window. Those
whose whole surrounding stretch occurs again are settled at once; for the
others, every single window is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.common import mixed, prepare, slices, stage

#: Bytes of a sampled suffix that its fingerprint covers.
PREFIX = 64

#: Bytes that one vectorised step handles. It takes about a hundred times as much memory.
STEP_BYTES = 1 << 17

#: Batches that a whole table is added in.
BATCHES = 4

#: Bytes of undecided stretches that one task compares, and undecided
#: stretches around one prefix from which their windows are dealt out singly.
TASK_BYTES, HOT_STRETCHES = 6 << 20, 20_000

_BASE = 0x5851F42D4C957F2D
_LOW = np.uint64(0xFFFFFFFF)


class Fingerprints:
    """Fingerprints of any stretch of at least eight bytes of ``raw``."""

    _powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, raw: bytes):
        n = len(raw)
        if len(self._powers[0]) < n + 1:
            made = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                power = np.full(max(n + 1, STEP_BYTES + 4096), np.uint64(base))
                power[0] = 1
                made.append(np.multiply.accumulate(power))
            Fingerprints._powers = tuple(made)
        eights = np.ndarray((n,), "<u8", np.frombuffer(raw + b"\0" * 8, np.uint8), 0, (1,)).copy()
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mixed(eights) * self._powers[0][:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end - 7] - self.sums[start]) * self._powers[1][start])


def sampled_suffixes(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The sampled suffixes of ``texts``.

    Columns: ``row``; ``lo``, the first window that names the suffix;
    ``windows``, how many in a row do; ``prefix``, its fingerprint; and
    ``stretch``, the fingerprint of all bytes that those windows cover.
    """
    size = np.array([len(t) for t in texts], np.int64)
    raw, n = b"".join(texts), int(size.sum())
    if n < length:
        return {k: np.empty(0, np.int64) for k in ("row", "lo", "windows", "prefix", "stretch")}
    end = np.cumsum(size)
    prints = Fingerprints(raw)
    place = np.arange(n - PREFIX + 1)
    prefix = prints.of(place, place + PREFIX)
    # The smallest hash in each window; its place, in the low bits, settles ties.
    span = length - PREFIX + 1
    packed = (prefix & ~_LOW) | place.astype(np.uint64)
    grid = np.concatenate([packed, np.full(-len(packed) % span, ~np.uint64(0))]).reshape(-1, span)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    count = n - length + 1
    named = (np.minimum(behind[:count], ahead[span - 1:span - 1 + count]) & _LOW).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), size)[:count]
    inside = np.arange(count) + length <= end[owner]
    change = np.ones(count, bool)
    change[1:] = (named[1:] != named[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
    lo = np.flatnonzero(change)
    windows = np.diff(np.append(lo, count))
    lo, windows = lo[inside[lo]], windows[inside[lo]]
    at = named[lo]
    shape = mixed(((at - lo) << 32 | windows).astype(np.uint64))
    row = owner[lo]
    return {"row": row, "lo": lo - (end - size)[row], "windows": windows, "prefix": prefix[at].view(np.int64),
            "stretch": mixed(prints.of(lo, lo + windows - 1 + length) ^ shape).view(np.int64)}


def repeated_windows(stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretch, place and fingerprint of every window of ``length`` bytes in the stretches."""
    row, start, found = [], [], []
    for i, raw in enumerate(stretches):
        place = np.arange(len(raw) - length + 1)
        found.append(Fingerprints(raw).of(place, place + length))
        row.append(np.full(len(place), i))
        start.append(place)
    return np.concatenate(row), np.concatenate(start), np.concatenate(found)


class IndexFamily:
    """Levels of sorted prefix fingerprints, each twice as large as the one before."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.shared: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Merge-scan a batch against all levels, then file it as a level of its own."""
        counted = stage(suffixes.groupBy("prefix").agg((F.count("*") > 1).alias("again"))
                        .sortWithinPartitions("prefix"), "level")
        new = counted.select("prefix")
        self.shared += [counted.where("again").select("prefix")]
        self.shared += [new.join(level, "prefix") for _, level in self.levels]
        self.levels.append((1, new))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            merged = stage(a.unionAll(b).distinct().sortWithinPartitions("prefix"), "level")
            self.levels.append((2 * size, merged))

    def repeated(self) -> DataFrame:
        """The prefixes that occur more than once in all that was added."""
        return reduce(DataFrame.unionAll, self.shared).distinct()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400,
                   batches: int = BATCHES) -> DataFrame:
    """Cut every byte that a ``length``-byte string covers which also starts elsewhere.

    One row for each input row: ``key``, ``n_bytes``, ``removed`` (array of start
    and end, in bytes of the UTF-8 text, sorted and apart) and ``kept``, the
    remaining bytes joined. Strings are judged on the input, within and across
    rows, never across the end of a text. Null texts count as empty. Rows with
    the same key should be copies of one another.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("raw"))
    kind = rows.schema["key"].dataType.simpleString()

    def sample(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "raw", STEP_BYTES):
            # Very long texts are read in steps that overlap by one window less a byte.
            cut = [(i, at, t[at:at + STEP_BYTES + length - 1]) for i, t in enumerate(batch.column("raw").to_pylist())
                   for at in range(0, max(1, len(t) - length + 1), STEP_BYTES)]
            found = sampled_suffixes([t for *_, t in cut], length)
            own = np.array([i for i, *_ in cut])[found["row"]]
            base = np.array([at for _, at, _ in cut])[found["row"]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(own)), pa.array(found["lo"] + base),
                 pa.array(found["windows"].astype(np.int32)), pa.array(found["prefix"]), pa.array(found["stretch"])],
                ["key", "lo", "windows", "prefix", "stretch"])

    suffixes = stage(rows.mapInArrow(
        sample, f"key {kind}, lo bigint, windows int, prefix bigint, stretch bigint"), "suffixes")
    family = IndexFamily()
    for b in range(batches):
        family.add(suffixes.where(F.pmod(F.xxhash64("key"), F.lit(batches)) == b))
    found = suffixes.join(family.repeated(), "prefix")

    # One row for each different stretch; those that occur again are settled.
    place = F.struct("key", "lo", "windows")
    kinds = stage(found.groupBy("prefix", "stretch").agg(F.count("*").alias("times"), F.min(place).alias("at")),
                  "stretches")
    settled = found.join(kinds.where("times > 1").select("prefix", "stretch"), ["prefix", "stretch"]).select(
        "key", F.col("lo").alias("start"), (F.col("lo") + F.col("windows") - 1 + length).alias("end"))

    groups = kinds.groupBy("prefix").agg(F.count("*").alias("n"), F.min("times").alias("least"))
    open_ = kinds.join(groups.where("n > 1 and least = 1"), "prefix").select(
        "at.*", "prefix", "times", (F.col("n") > HOT_STRETCHES).alias("hot"))
    wanted = open_.groupBy("key").agg(F.collect_list(F.struct("lo", "windows", "prefix", "times", "hot")).alias("cut"))
    open_bytes = open_.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    shares = max(1, math.ceil(open_bytes / TASK_BYTES))

    def cut_out(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "raw"):
            out = [(i, c["lo"], c["prefix"], c["times"], c["hot"], t[c["lo"]:c["lo"] + c["windows"] - 1 + length])
                   for i, (t, cut) in enumerate(zip(batch.column("raw").to_pylist(), batch.column("cut").to_pylist()))
                   for c in cut]
            own, *columns = zip(*out)
            kinds_ = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(own)), *[pa.array(c, t) for c, t in zip(columns, kinds_)]],
                ["key", "lo", "prefix", "times", "hot", "bytes"])

    stretches = (rows.join(wanted, rows.key.eqNullSafe(wanted.key)).select(rows.key, "raw", "cut")
                 .mapInArrow(cut_out, f"key {kind}, lo bigint, prefix bigint, times bigint, hot boolean, bytes binary"))
    stretches = stage(stretches.dropDuplicates(["key", "lo"]), "open")
    spans = f"key {kind}, start bigint, end bigint"

    def compare(table: pa.Table) -> pa.Table:
        raw = table.column("bytes").to_pylist()
        row, start, prints = repeated_windows(raw, length)
        order = np.argsort(prints, kind="stable")
        same = prints[order[1:]] == prints[order[:-1]]
        again = np.zeros(len(prints), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        again &= (table.column("times").to_numpy() == 1)[row]
        row, start = row[again], start[again]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
        last = np.append(first[1:], True)[:len(row)]
        lo = table.column("lo").to_numpy()
        return pa.table({"key": table.column("key").take(pa.array(row[first])), "start": lo[row[first]] + start[first],
                         "end": lo[row[last]] + start[last] + length})

    def deal_out(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "bytes", STEP_BYTES):
            row, start, prints = repeated_windows(batch.column("bytes").to_pylist(), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(batch.column("lo").to_numpy()[row] + start),
                 pa.array(prints.view(np.int64))], ["key", "start", "print"])

    near = (stretches.where("not hot").withColumn("share", F.pmod(F.xxhash64("prefix"), F.lit(shares)))
            .groupBy("share").applyInArrow(compare, spans))
    single = stretches.where("hot").mapInArrow(deal_out, f"key {kind}, start bigint, print bigint")
    twice = single.groupBy("print").count().where("count > 1").select("print")
    hot = single.join(twice, "print").select("key", "start", (F.col("start") + length).alias("end"))
    removed = (settled.unionAll(near).unionAll(hot).groupBy("key")
               .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut_away(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(parts, "raw"):
            all_spans, kept, size = [], [], []
            for t, found_ in zip(batch.column("raw").to_pylist(), batch.column("spans").to_pylist()):
                spans_: list[dict[str, int]] = []
                for s in sorted(found_ or [], key=lambda s: s["start"]):
                    if spans_ and s["start"] <= spans_[-1]["end"]:
                        spans_[-1]["end"] = max(spans_[-1]["end"], s["end"])
                    else:
                        spans_.append(dict(s))
                edges = [0, *[e for s in spans_ for e in (s["start"], s["end"])], len(t)]
                kept.append(b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2])))
                all_spans.append(spans_)
                size.append(len(t))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(size, pa.int64()),
                                              pa.array(all_spans, span), pa.array(kept, pa.binary())],
                                             ["key", "n_bytes", "removed", "kept"])

    return (rows.join(removed, rows.key.eqNullSafe(removed.key), "left").select(rows.key, "raw", "spans")
            .mapInArrow(cut_away, f"key {kind}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, "
                                  "kept binary").withColumnRenamed("key", key))
