"""Store refresh, catalog loading, and comparisons of encoders and chunk sizes against plain Python."""

import numpy as np
import pytest

from docsift import schemas
from docsift.plans import ingest_jobs, log_jobs
from docsift.session import new_run_dir
from docsift.sources import query_logs as ql


def _text(word: str, n: int) -> str:
    """Made-up report text of ``n`` distinct words."""
    return " ".join(word + chr(97 + i % 26) + chr(97 + i // 26) for i in range(n))


def _files(spark, rows):
    return spark.createDataFrame([(p, None, len(c or b""), c) for p, c in rows], schemas.REPORT_FILES)


def test_invalid_utf8_forms_fail(spark):
    # Deliberately broken byte sequences: overlong, surrogate, cut short, beyond the last code point.
    bad = [b"ab\xc0\xaf", b"\xed\xa0\x80", b"ab\xe2\x82", b"\xf4\x90\x80\x80", b""]
    rows = [(f"{i}.pdf", c) for i, c in enumerate(bad)] + [("ok.pdf", "é€".encode()), ("x.txt", b"\xff")]
    out = ingest_jobs.ingest(_files(spark, rows), new_run_dir(spark, "broken") + "/out")
    assert sorted(r.path for r in ingest_jobs.read_ingest_errors(spark, out).collect()) == [
        f"{i}.pdf" for i in range(len(bad))]


def _log(spark, entries):
    """Made-up log entries: (answer, number of hits)."""
    hit = lambda i: {"rank": i + 1, "source": "s", "chunk_index": i, "score": 0.5, "chunk": "c"}
    rows = [(None, f"q{n}", [hit(i) for i in range(hits)], answer) for n, (answer, hits) in enumerate(entries)]
    hits = "array<struct<rank:int,source:string,chunk_index:bigint,score:double,chunk:string>>"
    return spark.createDataFrame(rows, f"ts timestamp_ntz, question string, hits {hits}, answer string")


def test_citations_by_rank(spark, monkeypatch):
    log = _log(spark, [("Source 1 and Source 1", 3), ("Source 2, Source 1", 2), ("Source 3", 5), ("Source 4", 3),
                       ("none", 9), (ql.REFUSAL, 9), ("Source 0", 2)])
    monkeypatch.setattr(log_jobs, "_entries", lambda *_: log)
    got = [tuple(r) for r in log_jobs.citations_by_rank(spark, "").orderBy("rank").collect()]
    assert got == [(1, 3, 2, 1 / 3), (2, 3, 1, 2 / 3), (3, 2, 1, 1.0), (4, 1, 0, 1.0), (5, 1, 0, 1.0)]
    monkeypatch.setattr(log_jobs, "_entries", lambda *_: log.limit(0))
    assert log_jobs.citations_by_rank(spark, "").count() == 0
