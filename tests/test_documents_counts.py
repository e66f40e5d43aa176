"""Chunk and gate counts on the shared documents table, raw and with injected noise.

The noise prefixes date codes, digit runs or short hyphenated tokens to some
documents, so that every rule has something to reject.
"""

import os

import pytest
from pyspark.sql import functions as F

from docsift.operators import documents as docs_ops, quality

NOISE = """CASE doc_id % 10
  WHEN 1 THEN '71-rpA 81-beF 10-year '
  WHEN 2 THEN repeat('2024 1234.56 ', 50)
  WHEN 3 THEN repeat('y-o-y growth ', 50)
  ELSE '' END || text"""

# scale: (raw chunks, raw chunks of exactly 50 words, raw under 40, raw under 20, raw kept,
#         noisy chunks, noisy kept, kept failing digits, kept failing hyphens, kept passing the gate,
#         kept passing with no digits allowed)
EXPECTED = {
    "sf0.001": (896, 11, 82, 45, 787, 936, 829, 20, 20, 789, 770),
    "sf0.01": (4395, 23, 372, 179, 3904, 4597, 4104, 100, 100, 3904, 3816),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_counts(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
    raw = docs.select(F.col("doc_id").cast("string").alias("source"), "text", F.lit(1).alias("pages"))
    noisy = docs.select(F.col("doc_id").cast("string").alias("source"), F.expr(NOISE).alias("text"),
                        F.lit(1).alias("pages"))
    raw_chunks = docs_ops.chunk_documents(raw, min_words=None).cache()
    noisy_kept = docs_ops.chunk_documents(noisy).cache()
    labelled = quality.with_reject_reason(noisy_kept, 40)
    strict = quality.with_reject_reason(noisy_kept, 40, max_digit_ratio=0.0)
    got = (
        raw_chunks.count(),
        raw_chunks.filter("chunk_length = 50").count(),
        raw_chunks.filter("chunk_length < 40").count(),
        raw_chunks.filter("chunk_length < 20").count(),
        raw_chunks.filter("chunk_length > 50").count(),
        docs_ops.chunk_documents(noisy, min_words=None).count(),
        noisy_kept.count(),
        labelled.filter("reason = 'digits'").count(),
        labelled.filter("reason = 'hyphens'").count(),
        labelled.filter("reason IS NULL").count(),
        strict.filter("reason IS NULL").count(),
    )
    assert got == EXPECTED[scale]
