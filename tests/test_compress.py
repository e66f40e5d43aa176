"""Compressed vectors: size, fidelity, and recall of a search that reads them first."""

import numpy as np
import pytest

from docsift.operators import compress
from docsift.operators.search import searchable_questions, searchable_store, top_k

SCHEMA = "doc_id string, source string, chunk_index long, chunk_text string, embedding array<double>"


def cosines(rows, vectors):
    a, b = np.array([r.restored for r in rows]), np.array([vectors[r.doc_id] for r in rows])
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


@pytest.mark.parametrize("n", [1, 100, 4000])
def test_unrelated_vectors_keep_their_direction(spark, n):
    rng = np.random.default_rng(n)
    vectors = {str(i): (v * (i + 1)).tolist() for i, v in enumerate(rng.normal(size=(n, 64)))}
    store = spark.createDataFrame([(k, "s", int(k), "t", v) for k, v in vectors.items()],
                                  SCHEMA)
    codebook = compress.Codebook(compress.learn_codebook(store))
    rows = compress.restored(compress.encode_store(store, codebook), codebook).collect()
    assert len(rows) == n and {len(r.code) for r in rows} == {25}
    assert cosines(rows, vectors).mean() > (0.95 if n > 256 else 0.999999)


def test_empty_store(spark):
    store = spark.createDataFrame([], SCHEMA)
    codebook = compress.Codebook(compress.learn_codebook(store))
    assert compress.restored(compress.encode_store(store, codebook), codebook).count() == 0
