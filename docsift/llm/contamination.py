"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over a stretch of words: it hashes some positions and
ignores others, so a changed word at an ignored position leaves the hash as
it was. The hashes of all test items are joined with those of every document
position. Around each hit, document and item are laid side by side, and every
stretch counts as an overlap that has enough equal words and at most a few
that differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from docsift.llm.common import WordHashes, prepare, slices, window_hashes

#: Offsets that each seed hashes; words at the offsets between may have changed. Wherever the
#: changes are, one of these fits into any stretch of 10 equal words with at most a fifth changed.
SEEDS = ((0, 1, 2, 3, 5, 6), (0, 1, 4, 6, 7, 8), (0, 1, 5, 8, 9, 10))

#: The seeds for items of 5 to 11 words: any 5 words of which one has changed fit one of them.
SHORT_SEEDS = ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4))

#: Words below which an item only overlaps with a text that holds nothing else.
SHORTEST = 5

#: An overlap has this many equal words, or all words of a shorter item ...
LEAST_EQUAL = 13
#: ... and this share of equal words in its stretch.
LEAST_SHARE = 0.8

#: Characters of test items whose hashes are sent to the workers at once.
BLOCK_CHARS = 16_000_000


def matching_stretches(equal: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(begin, end, equal words) of the stretches with ``least`` equal words and the least share of them.

    The one with the most equal words comes first, then those beside it.
    """
    out, left = [], [(0, len(equal))]
    while left:
        a, b = left.pop()
        same = np.concatenate([[0], np.cumsum(equal[a:b])])
        if same[-1] < least:
            continue
        # A stretch has the share when the balance is no lower at its end than at its begin.
        balance = np.round(same - LEAST_SHARE * np.arange(len(same)), 6)
        begins = np.searchsorted(-np.minimum.accumulate(balance), -balance)
        end = int(np.argmax(same - same[begins]))
        begin = int(begins[end])
        if same[end] - same[begin] < least:
            continue
        begin += int(np.argmax(equal[a + begin:b]))
        out.append((a + begin, a + end, int(same[end] - same[begin])))
        left += [(a, a + begin), (a + end, b)]
    return out


class Seeds:
    """The hashes of one block of test items, sorted for lookup."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        self.seeds = SEEDS + SHORT_SEEDS
        self.tables = []
        self.whole: dict[bytes, list[int]] = {}
        for i, w in enumerate(items):
            if 0 < len(w) < SHORTEST:
                self.whole.setdefault(w.tobytes(), []).append(i)
        for number, seed in enumerate(self.seeds):
            own = [i for i, w in enumerate(items) if len(w) >= SHORTEST and (len(w) < 12) == (number >= len(SEEDS))]
            found = [window_hashes(items[i], seed) for i in own]
            hashes = np.concatenate([np.empty(0, np.uint64), *found])
            item = np.repeat(np.array(own, np.int64), [len(f) for f in found])
            place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(f)) for f in found]])
            order = np.argsort(hashes, kind="stable")
            hashes, item, place = hashes[order], item[order], place[order]
            marks = np.zeros(1 << 22, bool)
            marks[hashes >> np.uint64(42)] = True
            self.tables.append((hashes, item, place, marks))

    def diagonals(self, doc: np.ndarray) -> set[tuple[int, int]]:
        """Each (item, document position of the item's first word) with a hit."""
        out = set()
        for seed, (hashes, item, place, marks) in zip(self.seeds, self.tables):
            if not len(hashes):
                continue
            own = window_hashes(doc, seed)
            at = np.flatnonzero(marks[own >> np.uint64(42)])
            if not len(at):
                continue
            first, last = np.searchsorted(hashes, own[at], "left"), np.searchsorted(hashes, own[at], "right")
            many = last - first
            which = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            out.update(zip(item[which].tolist(), (np.repeat(at, many) - place[which]).tolist()))
        return out

    def overlaps(self, doc: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, first word in the document, words, equal words) of each overlap."""
        if len(doc) < SHORTEST:
            return [(i, 0, len(doc), len(doc)) for i in self.whole.get(doc.tobytes(), [])]
        out = []
        for item, start in sorted(self.diagonals(doc)):
            words = self.items[item]
            a, b = max(0, -start), min(len(words), len(doc) - start)
            equal = words[a:b] == doc[start + a:start + b]
            least = min(LEAST_EQUAL, math.ceil(LEAST_SHARE * len(words)))
            out += [(item, start + a + begin, end - begin, same)
                    for begin, end, same in matching_stretches(equal, least)]
        return out


def find_overlaps(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each overlap of a document with a test item.

    Columns: ``key, item_key, start, length, equal``, in words. Words are
    compared in lower case without punctuation. Null and empty texts overlap
    with nothing. Items of fewer than five words are too common to tell within
    a text; they overlap with texts that hold the same words and no others.
    Repeated rows on either side give repeated overlaps. Test items are sent to
    the workers in blocks of at most ``BLOCK_CHARS`` characters (or one longer
    item), and all documents are read once for each block.
    """
    spark = docs.sparkSession
    prepare(spark)
    tests = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    tests = tests.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    return reduce(DataFrame.unionAll, [
        _against(docs, tests.where(F.col("block") == b), key, text, item_key) for b in range(blocks)])


def _against(docs: DataFrame, tests: DataFrame, key: str, text: str, item_key: str) -> DataFrame:
    rows = tests.select("item", "text").collect()
    hashes = WordHashes()
    sent = docs.sparkSession.sparkContext.broadcast(([r.item for r in rows], [hashes.of(r.text) for r in rows]))
    parts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = (f"key {parts.schema['key'].dataType.simpleString()}, "
              f"item {tests.schema['item'].dataType.simpleString()}, start bigint, length bigint, equal bigint")
    item_type = to_arrow_type(tests.schema["item"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, items = sent.value
        seeds, hashes = Seeds(items), WordHashes()
        for batch in slices(batches, "text"):
            found = [(i, *o) for i, t in enumerate(batch.column("text").to_pylist())
                     for o in seeds.overlaps(hashes.of(t))]
            if found:
                row, item, start, length, equal = map(list, zip(*found))
                columns = [batch.column("key").take(pa.array(row)), pa.array([names[i] for i in item], item_type)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(c, pa.int64()) for c in (start, length, equal)],
                                                 ["key", "item", "start", "length", "equal"])

    return parts.mapInArrow(run, schema).withColumnsRenamed({"key": key, "item": item_key})
