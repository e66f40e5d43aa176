"""Token counts of whole texts from pre-token frequencies, without token ids.

A byte-level BPE vocabulary cuts a text into pre-tokens (roughly words with
their leading space) and splits each one into pieces on its own. So a text's
count is the sum, over its different pre-tokens, of frequency times pieces,
and each pre-token of the corpus has to be split only once.

Tasks turn a stretch of documents into posting lists: for each pre-token, the
documents that hold it and how often. Lists travel by a hash of their
pre-token, packed into one row for each stretch and bucket. Where a bucket
arrives, each pre-token is split once and its size joined to all its
frequencies. The sums then return to their stretch of documents. A bucket that
grows too large for a task is dealt over several.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from docsift.llm.common import prepare, slices

#: Bytes of text, and documents, whose pre-tokens share posting lists.
LISTED_BYTES, LISTED_DOCS = 8 << 20, 1 << 20

#: Hash buckets of pre-tokens.
BUCKETS = 64

#: Characters above which a pre-token is split in the task that meets it.
LONG = 64

#: Pre-tokens whose size a worker remembers; the common ones come first.
REMEMBERED = 500_000

#: Pre-tokens of byte-level BPE: contractions, letters, numbers, other characters, white space.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PreTokens:
    """Cuts texts as the vocabulary file at ``path`` does, special strings included."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        whole = sorted((t.content for t in added), key=len, reverse=True)
        self.sizes: dict[str, int] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, whole)) + ")") if whole else None

    def size(self, piece: str) -> int:
        """The number of tokens of one pre-token."""
        found = self.sizes.get(piece)
        if found is None:
            found = len(self.tokenizer.encode(piece, add_special_tokens=False))
            if len(self.sizes) < REMEMBERED:
                self.sizes[piece] = found
        return found

    def _cut(self, text: str) -> list[str]:
        # Characters newer than this Python's Unicode tables may be letters to one library and not to the other.
        if text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text)):
            return PRE_TOKENS.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def frequencies(self, text: str | None) -> Counter:
        """How often each pre-token occurs in ``text``; a null text has none."""
        if not text:
            return Counter()
        if not self.special or not self.special.search(text):
            return Counter(self._cut(text))
        found: Counter = Counter()
        for i, part in enumerate(self.special.split(text)):
            found.update([part] if i % 2 else self._cut(part))
        return found


@lru_cache(2)
def pre_tokens(path: str) -> PreTokens:
    """The vocabulary at ``path``, read once by each worker."""
    return PreTokens(path)


def packed_lists(names: list[str], counts: list[int], owners: list[int]) -> Iterator[tuple[int, bytes]]:
    """Bucket and compressed posting lists of the pre-tokens ``names``.

    ``counts`` are their frequencies, document after document, and ``owners``
    says how many of them each document has.
    """
    found = pa.array(names, pa.string()).dictionary_encode()
    code = found.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(found.dictionary)))]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v[order].astype(np.uint32)))
             for v in (np.repeat(np.arange(len(owners)), owners), np.array(counts, np.int64))]
    every = pa.RecordBatch.from_arrays([found.dictionary, *lists], ["piece", "docs", "counts"])
    bucket = np.fromiter((crc32(p.encode()) % BUCKETS for p in found.dictionary.to_pylist()), np.int64, every.num_rows)
    for b in np.unique(bucket).tolist():
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, every.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(every.take(pa.array(np.flatnonzero(bucket == b))))
        yield b, sink.getvalue().to_pybytes()


def posting_lists(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``stretch, bucket, lists, docs``: which documents hold a pre-token, and how often.

    A stretch of documents has one row with packed ``lists`` for each bucket,
    and one with its documents in ``docs``: their key, bytes, and the tokens of
    long pre-tokens, which have no lists.
    """
    prepare(docs.sparkSession)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, stretch = pre_tokens(vocabulary), TaskContext.get().partitionId() << 32
        names, counts, owners, known, sizes, keys = [], [], [], [], [], []

        def flushed() -> pa.RecordBatch:
            told = pa.StructArray.from_arrays(
                [pa.concat_arrays(keys), pa.array(sizes, pa.int64()), pa.array(known, pa.int64())],
                ["key", "n_bytes", "known"])
            packed = list(packed_lists(names, counts, owners)) if names else []
            n = len(packed) + 1
            made = pa.RecordBatch.from_arrays(
                [pa.array([stretch] * n, pa.int64()), pa.array([b for b, _ in packed] + [stretch % BUCKETS], pa.int32()),
                 pa.array([p for _, p in packed] + [None], pa.binary()),
                 pa.concat_arrays([pa.nulls(n - 1, pa.list_(told.type)),
                                   pa.ListArray.from_arrays(pa.array([0, len(told)], pa.int32()), told)])],
                ["stretch", "bucket", "lists", "docs"])
            for held in (names, counts, owners, known, sizes, keys):
                held.clear()
            return made

        for batch in slices(batches, "text"):
            keys.append(batch.column("key"))
            for said in batch.column("text").to_pylist():
                found = cutter.frequencies(said)
                long = [p for p in found if len(p) > LONG]
                known.append(sum(cutter.size(p) * found.pop(p) for p in long))
                names.extend(found)
                counts.extend(found.values())
                owners.append(len(found))
                sizes.append(len((said or "").encode()))
            if sum(sizes) > LISTED_BYTES or len(sizes) > LISTED_DOCS:
                yield flushed()
                stretch += 1
        if sizes:
            yield flushed()

    return rows.mapInArrow(run, "stretch bigint, bucket int, lists binary, "
                                f"docs array<struct<key: {kind}, n_bytes: bigint, known: bigint>>")


def counted(lists: DataFrame, vocabulary: str) -> DataFrame:
    """``stretch, tokens, docs``: packed lists replaced by what they add to each document of their stretch."""
    kind = lists.schema["docs"].dataType.simpleString()

    def tokens(packed: bytes | None) -> np.ndarray | None:
        if packed is None:
            return None
        found = pa.ipc.open_stream(packed).read_all().combine_chunks().to_batches()[0]
        size = pre_tokens(vocabulary).size
        each = np.array([size(p) for p in found.column("piece").to_pylist()], np.int64)
        docs, counts = found.column("docs"), found.column("counts").values.to_numpy()
        times = np.repeat(each, docs.value_lengths().to_numpy())
        return np.bincount(docs.values.to_numpy(), counts * times).astype(np.int64)  # exact below 2 ** 53

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [row.column("stretch"), pa.array([tokens(row.column("lists")[0].as_py())], pa.list_(pa.int64())),
                     row.column("docs")], ["stretch", "tokens", "docs"])

    return lists.mapInArrow(run, f"stretch bigint, tokens array<bigint>, docs {kind}")


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_bytes, n_tokens`` for each row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library, which all workers must be able to open. Counts are those of the
    library without added begin or end tokens; special strings inside texts
    count as the library's default does. Null and empty texts have no bytes
    and no tokens. Repeated rows and keys keep a row each.

    Documents are told apart by their place, so ``docs`` must come from a
    stored table, which a repeated task reads in the same order.
    """
    parts = counted(posting_lists(docs, vocabulary, key, text).hint("rebalance", "bucket"), vocabulary)
    kind = parts.schema["docs"].dataType.elementType["key"].dataType.simpleString()

    def total(stretch: pa.Table) -> pa.Table:
        told = stretch.column("docs").combine_chunks().drop_null()[0].values
        tokens = told.field("known").to_numpy().copy()
        for part in stretch.column("tokens").combine_chunks().drop_null():
            tokens[:len(part)] += part.values.to_numpy()
        return pa.table({"key": told.field("key"), "n_bytes": told.field("n_bytes"), "n_tokens": pa.array(tokens)})

    return parts.groupBy("stretch").applyInArrow(total, f"key {kind}, n_bytes bigint, n_tokens bigint") \
        .withColumnRenamed("key", key)
