"""Table figures and answer figures against plain Python; texts are made up."""

import re
from datetime import datetime

from docsift import schemas
from docsift.plans import figure_jobs as fj
from docsift.session import new_run_dir
from docsift.sources import query_logs as ql
from docsift.sources.tables import read_table
from tests.oracle import assert_same, duck

FIGURE = re.compile(r"-?N%?|\(N%?\)".replace("N", r"[0-9]+(?:,[0-9]+)*(?:\.[0-9]+(?:,[0-9]+)*)?"), re.A)


def plain_tables(path, content):
    out = []
    for p, page in enumerate(content.decode().split("\f"), 1):
        for n, line in enumerate(page.split("\n"), 1):
            words = line.split()
            known = [bool(FIGURE.fullmatch(w)) for w in words]
            if sum(known) < 2 or 2 * sum(known) <= len(words):
                continue
            label, values, position = [], [], 0
            for word, figure in [*zip(words, known), ("", False)]:
                if figure:
                    values.append((-1 if word[0] in "-(" else 1) * float(re.sub("[-(),%]", "", word)))
                    continue
                if values:
                    position += 1
                    out.append((path, p, n, position, " ".join(label) or None, values))
                    label, values = [], []
                label.append(word)
    return out


def test_table_figures(spark):
    text = ("Capital ratio 12.5% (1,023.4) Tier 1 -7 2.5\n\n1 2 total 3\x0c\nNet income 1,2,3 4 5 (6 7) words\r\n"
            "8,,9 1. -(5) (-5) 5-\x0c9 9\n9 9\nonly 1 2 words here\n0 -0")
    files = spark.createDataFrame([("a.pdf", None, 1, text.encode()), ("b.pdf", None, 1, b"\xff"),
                                   ("c.txt", None, 1, b"1 2"),
                                   ("d.pdf", None, 0, b"")], schemas.REPORT_FILES)
    run = new_run_dir(spark, "figures-test")
    got = sorted(map(tuple, fj.extract_figures(files, run).collect()), key=str)
    assert got == sorted(plain_tables("a.pdf", text.encode()), key=str) and len(got) > 5
    assert sorted(r.path for r in spark.read.parquet(run + "/errors").collect()) == ["b.pdf", "d.pdf"]


def test_tables_of_reports(spark, sf001):
    want = []
    for r in read_table(spark, sf001, "report_files").collect():
        try:
            want += plain_tables(r.path, bytes(r.content)) if r.path.lower().endswith(".pdf") and r.content else []
        except UnicodeDecodeError:
            pass
    assert sorted(map(tuple, fj.extract_table_figures(spark, sf001).collect()), key=str) == sorted(want, key=str)
    assert_same(fj.extract_table_figures(spark, sf001), duck(sf001), fj.EXTRACT_TABLE_FIGURES_SQL)


def figures(text):
    return {f.replace(",", "") for f in re.findall(r"[0-9]+(?:[.,][0-9]+)*", text)}


def plain_answers(entries, vectors):
    stored = {}
    for r in vectors:
        if None not in (r["source"], r["chunk_index"], r["chunk_text"]):
            stored.setdefault((r["source"], r["chunk_index"]), set()).update(figures(r["chunk_text"]))
    out = []
    for ts, question, hits, answer in entries:
        if answer != ql.REFUSAL:
            said = figures(re.sub(r"Source [0-9]+|\(chunk [0-9]+\)", "", answer))
            backed = set().union(*[stored.get((h["source"], h["chunk_index"]), figures(h["chunk"])) for h in hits])
            out.append((ts, question, answer, sorted(said), sorted(said - backed)))
    return sorted(out, key=str)


def test_answer_figures(spark):
    vectors = spark.createDataFrame([("a", 1, "rose 1,234.5 to 7"), ("a", 1, "or 8"), ("a", 1, "or 8"), ("a", 2, None),
                                     ("b", 1, "-")],
                                    "source string, chunk_index long, chunk_text string")
    hit = lambda source, index, chunk: (1, source, index, 0.5, chunk)
    now = datetime(2024, 1, 1)
    entries = [(now, "q", [hit("a", 1, "99")], "Source 12 (chunk 13): 1234.5, 7 and 8 but 99 and 1.50."),
               (now, "q", [hit("a", 2, "5 logged"), hit(None, 1, "6"), hit("b", 1, "4")], "5 6 4 4 10 9"),
               (now, "q", [], "3 of them"), (now, "q", [], "none"), (now, "q", [], ql.REFUSAL)]
    df = spark.createDataFrame(entries, "ts timestamp_ntz, question string, hits array<struct<rank: int, source: string, "
                                        "chunk_index: long, score: double, chunk: string>>, answer string")
    got = sorted(map(tuple, fj.unbacked_figures(df, vectors).collect()), key=str)
    assert got == plain_answers([tuple(r) for r in df.collect()], vectors.collect())
    assert [r[4] for r in got if "99" in r[3]] == [["1.50", "99"]]


def test_answers_of_the_log(spark, sf001):
    entries = [tuple(r) for r in ql.log_entries(read_table(spark, sf001, "query_logs")).collect()]
    vectors = read_table(spark, sf001, "chunk_vectors").select("source", "chunk_index", "chunk_text").collect()
    got = sorted(map(tuple, fj.check_answer_figures(spark, sf001).collect()), key=str)
    assert got == plain_answers(entries, vectors) and got
