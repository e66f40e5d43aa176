"""What indexing and answering jobs write, and results worked out by hand."""

import datetime

import numpy as np

from docsift.operators.answer import REFUSAL
from docsift.plans import notice_jobs, store_jobs
from docsift.session import new_run_dir
from docsift.sources.tables import read_table

CHUNK = "doc_id string, source string, chunk_index long, chunk_text string"


def test_append_keeps_rejected_rows_and_counts_apart(spark):
    run = new_run_dir(spark, "append-test")
    rows = [("a_0", "a", 0, "one"), ("a_1", "a", 1, None), ("b_0", "b", 0, "two")]
    store_jobs.append_staged(spark.createDataFrame(rows[:1], CHUNK), run + "/store", new_run_dir(spark, "first"))
    written, rejected = store_jobs.append_staged(spark.createDataFrame(rows[1:], CHUNK), run + "/store", run)
    assert [r.doc_id for r in written.collect()] == ["b_0"] and [r.doc_id for r in rejected.collect()] == ["a_1"]
    assert sorted(r.doc_id for r in spark.read.parquet(run + "/store").collect()) == ["a_0", "b_0"]
    assert [tuple(r) for r in spark.read.parquet(run + "/append_counts").collect()] == [(1, 1)]


def test_indexing_keeps_malformed_lines_and_counts(spark, sf001):
    run = new_run_dir(spark, "index-test")
    # The second line is cut short on purpose.
    torn = spark.createDataFrame([("f", 1, ""), ("f", 2, '{"source": "x", "chu')],
                                 "file_path string, line_no long, line string")
    lines = read_table(spark, sf001, "chunk_lines").select("file_path", "line_no", "line").unionAll(torn)
    done = store_jobs.index_chunks_into(spark, lines, run + "/store", run,
                                        store=read_table(spark, sf001, "chunk_vectors"))
    assert '{"source": "x", "chu' in [r.line for r in done.malformed.collect()]
    stats = spark.read.parquet(run + "/stats").first()
    assert stats.malformed == done.malformed.count()
    assert stats.appended == spark.read.parquet(run + "/store").count() > 0


def test_lag_percentiles_are_exact_nearest_ranks(spark):
    day, other = datetime.date(2024, 5, 1), datetime.date(2024, 5, 2)
    lags = [(day, i / 10) for i in range(1, 201)] + [(day, 0.05)] * 100 + [(other, 9000.5), (other, None), (None, 3.0)]
    got = {r.day: tuple(r)[1:] for r in notice_jobs.lag_profile(
        spark.createDataFrame(lags, "day date, lag double")).collect()}
    assert got == {day: (300, 5.0, 19.7, 20.0, 0), other: (2, 9000.5, 9000.5, 9000.5, 1), None: (1, 3.0, 3.0, 3.0, 0)}
