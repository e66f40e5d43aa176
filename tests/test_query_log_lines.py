"""Validity of query-log lines; the lines are made up for the test."""

import math

from docsift.sources import query_logs as ql

HIT = '{"rank": 1, "chunk_index": 7, "score": NaN, "chunk": "x", "source": "s"}'
GOOD = [
    '{"timestamp": "2024-01-02T03:04:05.000006", "question": "q", "retrieved_chunks": [' + HIT + '], "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q", "retrived_chunks": '
    '[{"rank": 1, "chunk_index": 7, "score": 0.5, "chunk": "x"}], "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q", "retrieved_chunks": [], "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q, NaN, z", "retrieved_chunks": [], "answer": "a"}',
]
BAD = [
    '{"timestamp": "2024-01-02T03:04:05", "question": 5, "retrieved_chunks": [], "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q", "retrieved_chunks": [{"rank": 1.0, "chunk_index": 7, '
    '"score": 0.5, "chunk": "x"}], "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q", "retrieved_chunks": [{"rank": 1, "chunk_index": 7, '
    '"score": "NaN", "chunk": "x"}], "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q", "retrieved_chunks": [{"rank": 1, "chunk_index": 7, '
    '"score": 0.5, "chunk": "x", "source": 3}], "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q", "retrieved_chunks": [], "answer": "a"} extra',
    '{"timestamp": "2024-01-02 03:04:05", "question": "q", "retrieved_chunks": [], "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q", "answer": "a"}',
    '{"timestamp": "2024-01-02T03:04:05", "question": "q", "retrieved_chunks": [{"rank": 1, "chu',
]


def test_valid_and_invalid_lines(spark):
    rows = [("log", i, line) for i, line in enumerate(GOOD + BAD + ["", "  "])]
    logs = spark.createDataFrame(rows, "log_path string, line_no long, line string")
    bad = sorted(r["line_no"] for r in ql.invalid_lines(logs).collect())
    assert bad == list(range(len(GOOD), len(GOOD) + len(BAD)))
    hits = ql.hit_rows(ql.log_entries(logs)).collect()
    assert len(hits) == 4
    nan = [h for h in hits if h["score"] is not None and math.isnan(h["score"])]
    assert len(nan) == 1 and nan[0]["source"] == "s"
    assert sum(1 for h in hits if h["rank"] is None) == 2
