"""Strict parsing of chunk JSON lines; the lines are made up for the test."""

from docsift.sources import chunk_lines as cl

GOOD = '{"source": "s", "pages_count": 3, "chunk_index": 2, "chunk_length": 4, "chunk": "caf\\u00e9 x"}'
LOCAL = '{"source": "s", "pages_count": 3, "chunk_index": 5, "chunk_lenght": 7, "chunk": "y"}'
BAD = [
    "{'source': 's', 'pages_count': 3, 'chunk_index': 2, 'chunk_length': 4, 'chunk': 'x'}",
    '{"source": "s", "pages_count": 3, "chunk_index": 2, "chunk_len',
    '{"source": "s", "pages_count": 3, "chunk_index": "2", "chunk_length": 4, "chunk": "x"}',
    '{"source": "s", "pages_count": 3, "chunk_index": 2.0, "chunk_length": 4, "chunk": "x"}',
    '{"source": 5, "pages_count": 3, "chunk_index": 2, "chunk_length": 4, "chunk": "x"}',
    '{"source": "s", "pages_count": 3, "chunk_index": 2, "chunk": "x"}',
    '{"source": "s", "pages_count": 3, "chunk_index": 2, "chunk_length": 4, "chunk": "x"} tail',
    '[{"source": "s"}]',
]
BLANK = ["", "   ", "\t"]


def _lines(spark):
    rows = [("f", i, line) for i, line in enumerate([GOOD, LOCAL, GOOD] + BAD + BLANK)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_well_formed_and_quarantine_cover_every_line(spark):
    lines = _lines(spark)
    good = cl.well_formed_chunks(lines).orderBy("line_no").collect()
    bad = cl.malformed_lines(lines).collect()
    assert [r["line_no"] for r in good] == [0, 1, 2]
    assert good[0]["chunk"] == "café x" and good[0]["chunk_length"] == 4
    assert good[1]["chunk_length"] == 7
    assert sorted(r["line_no"] for r in bad) == list(range(3, 3 + len(BAD)))
    assert len(good) + len(bad) + len(BLANK) == lines.count()


def test_records_count_copies(spark):
    records = cl.chunk_records(_lines(spark)).orderBy("chunk_index").collect()
    assert [(r["chunk_index"], r["copies"]) for r in records] == [(2, 2), (5, 1)]
