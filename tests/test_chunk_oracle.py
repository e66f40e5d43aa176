"""Chunk-line jobs against their DuckDB reference SQL, on the sample tables."""

import pytest

from docsift.plans import chunk_jobs as cj
from tests.oracle import assert_same, duck

CASES = [
    (cj.read_chunks_jsonl, cj.READ_CHUNKS_JSONL_SQL),
    (cj.quarantine_chunk_lines, cj.QUARANTINE_CHUNK_LINES_SQL),
    (cj.dedupe_chunk_lines, cj.DEDUPE_CHUNK_LINES_SQL),
    (cj.chunk_key_conflicts, cj.CHUNK_KEY_CONFLICTS_SQL),
    (cj.chunk_length_profile, cj.CHUNK_LENGTH_PROFILE_SQL),
    (cj.filter_short_chunks, cj.FILTER_SHORT_CHUNKS_SQL),
    (cj.filter_digit_ratio, cj.FILTER_DIGIT_RATIO_SQL),
    (cj.filter_min_words, cj.FILTER_MIN_WORDS_SQL),
    (cj.filter_hyphen_ratio, cj.FILTER_HYPHEN_RATIO_SQL),
    (cj.quality_gate, cj.QUALITY_GATE_SQL),
    (cj.gate_reject_reasons, cj.GATE_REJECT_REASONS_SQL),
    (cj.gate_summary_by_source, cj.GATE_SUMMARY_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)
