"""Backfilling a store through an encoder that fails on purpose."""

import pytest
from pyspark.sql import functions as F
from docsift.plans import store_jobs

SCHEMA = "doc_id string, source string, chunk_index long, chunk_text string"


def test_every_store_row_is_backfilled(spark, sf001):
    got = store_jobs.backfill_embeddings(spark, sf001)
    want = store_jobs.store_rows(spark, sf001)
    columns = ["doc_id", "source", "chunk_index", "chunk_text"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))
    assert got.agg(F.max("run")).first()[0] > 1
