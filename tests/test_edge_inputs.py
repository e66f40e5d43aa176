"""Inputs that jobs must take as they come: torn lines, late notices, empty results."""

import datetime as dt

import numpy as np
from docsift.operators import search
from docsift.sources import chunk_lines as cl
from docsift.sources import query_logs as ql

CHUNK = '{"source": "a.pdf", "pages_count": 1, "chunk_index": 0, "chunk_length": 2, "chunk": "a b"}'
ENTRY = ('{"timestamp": "2025-01-02T03:04:05", "question": "q", "retrieved_chunks": [{"rank": 1, "chunk_index": 2, '
         '"score": 0.5, "chunk": "c"}], "answer": "a"}')
# Made-up endings, as a line torn or joined in transport may have them.
ENDINGS = ["]", "] junk", "],[", "}", "} {", ",{}", " 1", '],["end of line"]']


def test_nothing_may_follow_the_object(spark):
    lines = [CHUNK, "  " + CHUNK + " "] + [CHUNK + e for e in ENDINGS]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")
    assert {r.line_no for r in cl.well_formed_chunks(df).collect()} == {0, 1}
    logs = [ENTRY] + [ENTRY + e for e in ENDINGS]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(logs)], "log_path string, line_no long, line string")
    assert {r.line_no for r in ql.invalid_lines(df).collect()} == set(range(1, len(logs)))


def test_further_hit_fields_are_ignored(spark):
    line = ENTRY.replace('"chunk": "c"', '"chunk": "c", "data_source": 7')
    df = spark.createDataFrame([("f", 1, line)], "log_path string, line_no long, line string")
    assert ql.invalid_lines(df).count() == 0 and ql.log_entries(df).count() == 1


def test_scores_stay_in_range():
    x = np.random.default_rng(5).normal(size=(500, 64))
    n = search.row_norms(x)
    own = np.diag(search.cosine_matrix(x, n, x, n))
    assert own.max() <= 1 and own.min() > 1 - 1e-12
