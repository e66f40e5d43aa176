"""Near-duplicate join on word n-grams by MinHash banding.

Texts with the same set of n-grams are one node. Each node's MinHash values
are cut into bands, as many as the wanted recall needs, and nodes that share
a band hash are candidates. Candidates are gathered into blocks of bounded
size, and every pair within a block, or across two blocks of a large group, is
verified on its full n-gram sets. Only counts and one link per node leave a
block, so the output grows with the documents and not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from docsift.llm.common import WordHashes, mixed, prepare, slices, stage, window_hashes
from docsift.llm.graphs import components

#: Words in an n-gram, and the similarity from which two texts are linked.
NGRAM, THRESHOLD = 5, 0.8

#: The share of links at exactly the threshold that banding must find, and MinHash values in a band.
RECALL, BAND_ROWS = 0.9999, 5

#: Nodes of one candidate group that are compared at once.
BLOCK_NODES = 256


def band_count(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` values that find a pair at ``threshold`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def ngram_set(text: str | None, hashes: WordHashes, n: int = NGRAM) -> np.ndarray:
    """Sorted hashes of the text's distinct word n-grams.

    A text of fewer than ``n`` words has one n-gram, all its words; a text
    without words has one, the text itself; null and empty texts have none.
    """
    words = hashes.of(text)
    if len(words) >= n:
        return np.unique(window_hashes(words, tuple(range(n))))
    if len(words):
        return window_hashes(words, tuple(range(len(words))))
    return np.array([xxhash.xxh3_64_intdigest(text, 1)] if text else [], np.uint64)


class MinHash:
    def __init__(self, bands: int, rows: int):
        dice = np.random.default_rng(20_240_229)
        self.factor = (dice.integers(0, 1 << 32, (bands * rows, 1), np.uint32) | np.uint32(1))
        self.shift = dice.integers(0, 1 << 32, (bands * rows, 1), np.uint32)
        self.bands, self.rows = bands, rows

    def band_hashes(self, grams: np.ndarray) -> np.ndarray:
        short = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.bands * self.rows, np.uint32(0xFFFFFFFF))
        for at in range(0, len(short), 2048):
            np.minimum(least, (short[at:at + 2048] * self.factor + self.shift).min(1), out=least)
        values = least.reshape(self.bands, self.rows).astype(np.uint64)
        total = np.arange(self.bands, dtype=np.uint64)
        for r in range(self.rows):
            total = mixed(total ^ (values[:, r] * np.uint64(0x9E3779B97F4A7C15)))
        return total.view(np.int64)


def similar_in_block(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of n-gram sets have a Jaccard similarity of ``threshold`` or more."""
    size = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), size.astype(np.int64))
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # other n-grams are in no intersection
    number = np.cumsum(shared) - 1
    owner, gram = owner[shared[gram]], number[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(gram, [at, at + 4096])
        grid = np.zeros((len(sets), min(4096, int(shared.sum()) - at)), np.float32)
        grid[owner[a:b], gram[a:b] - at] = 1
        both += grid @ grid.T
    alike = both >= threshold * (size[:, None] + size[None, :] - both) - 1e-6
    np.fill_diagonal(alike, False)
    return alike


def _least_linked(alike: np.ndarray) -> np.ndarray:
    """For each row, the smallest row of its connected component."""
    label = np.arange(len(alike))
    while True:
        new = np.minimum(label, np.where(alike, label[None, :], len(alike)).min(1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``class_id``, ``n_links``.

    Two documents are linked when the Jaccard similarity of their n-gram sets
    is at least ``threshold``. ``n_links`` counts the other documents that a
    document is linked to, copies included, and ``class_id`` is the smallest
    key that can be reached over links, its own for a document without any.
    Null and empty texts have no links. Rows without a key are left out. Rows
    that repeat a key should be copies; each counts as a document.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).where("key is not null")
    kind = rows.schema["key"].dataType.simpleString()
    bands = band_count(threshold, recall, BAND_ROWS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, minhash = WordHashes(), MinHash(bands, BAND_ROWS)
        for batch in slices(batches, "text"):
            sets = [ngram_set(t, hashes) for t in batch.column("text").to_pylist()]
            names = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            found = [minhash.band_hashes(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                ["key", "grams", "bands"])

    sketches = stage(rows.mapInArrow(sketch, f"key {kind}, grams binary, bands array<bigint>"), "sketches")
    sets = sketches.where("grams is not null").groupBy("grams").agg(F.min("key").alias("node"),
                                                                    F.count("*").alias("copies"))
    sets = stage(sets, "sets")
    nodes = sketches.join(sets, [sketches.key == sets.node, sketches.grams == sets.grams])
    banded = nodes.select("node", F.explode("bands").alias("band")).distinct()
    first = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(first, "band").where("node != first").select("node", "first").distinct()
    groups = components(pairs)

    size = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    members = (groups.join(size, "root").join(sets.select("node", "copies"), "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    texts = rows.join(members, rows.key == members.node).drop("key")
    paired = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node",
        "copies", "text")

    def verify(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        node = table.column("node").to_pylist()
        row = sorted(range(len(node)), key=node.__getitem__)
        row = [r for n, r in enumerate(row) if not n or node[r] != node[row[n - 1]]]  # repeated rows
        text, block = table.column("text"), table.column("block").to_numpy()[row]
        copies = table.column("copies").to_numpy()[row]
        alike = similar_in_block([ngram_set(text[r].as_py(), hashes) for r in row], threshold)
        if block.min() != block.max():  # pairs within a block are compared elsewhere
            alike &= block[:, None] != block[None, :]
        root = _least_linked(alike)
        names = pa.array([node[r] for r in row], key_type)
        return pa.table({"node": names, "links": alike @ copies, "near": names.take(pa.array(root))})

    key_type = to_arrow_type(rows.schema["key"].dataType)
    links = stage(paired.groupBy("root", "i", "j").applyInArrow(verify, f"node {kind}, links bigint, near {kind}"),
                  "near")
    classes = components(links.where("node != near").select("node", "near"))
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    told = sets.join(linked, "node", "left").join(classes, "node", "left").select(
        "grams", F.coalesce("root", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.join(told, "grams", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
