"""Extraction, ingest, audit and duplicate files on made-up report files."""

import datetime as dt
import os

import pytest

from docsift.operators import documents as docs_ops
from docsift.plans import ingest_jobs as ij
from docsift.schemas import REPORT_FILES
from docsift.session import new_run_dir

WORDS = " ".join(f"word{i}" for i in range(130))


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up report files for the test: a good report, a corrupt one, an
    # empty one, two copies of the same bytes, a skipped suffix and a .tmp.
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("gs://b/raw/a.pdf", t, 0, ("p1 71-rpA " + WORDS + "\fp2\f").encode()),
        ("gs://b/raw/bad.PDF", t, 0, b"\xff\xfe broken"),
        ("gs://b/raw/empty.pdf", t, 0, b""),
        ("gs://b/raw/copy one.pdf", t, 0, "same bytes café".encode()),
        ("gs://b/raw/copy-two.pdf", t, 0, "same bytes café".encode()),
        ("gs://b/raw/sheet.xlsx", t, 0, b"x"),
        ("gs://b/raw/part.pdf.tmp", t, 0, b"y"),
    ]
    rows = [(p, m, len(c), c) for p, m, _, c in rows]
    path = new_run_dir(spark, "ingest-test")
    spark.createDataFrame(rows, REPORT_FILES).write.parquet(os.path.join(path, "report_files.parquet"))
    return path


def test_extract_documents_and_errors(spark, tables):
    docs = {r["source"]: r for r in ij.extract_documents(spark, tables).collect()}
    errors = {r["path"]: r["error"] for r in ij.extract_errors(spark, tables).collect()}
    assert set(errors) == {"gs://b/raw/bad.PDF", "gs://b/raw/empty.pdf"}
    assert all(errors.values())
    assert docs["gs://b/raw/a.pdf"]["pages"] == 3
    assert docs["gs://b/raw/a.pdf"]["text"].endswith("p2 ")
    assert len(docs) == 3
    scanned = {r["path"] for r in ij.scan_files(spark, tables).collect()}
    assert scanned == set(docs) | set(errors)


def test_two_form_feeds_make_three_pages(spark):
    df = spark.createDataFrame([("x.pdf", None, 2, b"\f\f")], REPORT_FILES)
    doc = docs_ops.documents(docs_ops.extract(df)).first()
    assert doc["pages"] == 3 and doc["text"] == "  "


def test_python_extractor_errors_become_rows(spark):
    df = spark.createDataFrame([("ok.pdf", None, 1, b"a\fb"), ("no.pdf", None, 1, b"zz")], REPORT_FILES)

    def parser(content: bytes) -> list:
        if content == b"zz":
            raise ValueError("not a report")
        return content.decode().split("\f")

    out = {r["source"]: r for r in docs_ops.extract(df, parser).collect()}
    assert out["ok.pdf"]["pages"] == ["a", "b"] and out["ok.pdf"]["error"] is None
    assert out["no.pdf"]["pages"] is None and "not a report" in out["no.pdf"]["error"]


def test_ingest_writes_chunks_and_errors_in_one_pass(spark, tables):
    chunks = ij.ingest_reports(spark, tables).collect()
    assert [(c["chunk_index"], c["chunk_length"]) for c in chunks] == [(0, 100)]
    assert chunks[0]["chunk"].startswith("p1 word0")
    audit = {r["path"]: r for r in ij.ingest_audit(spark, tables).collect()}
    assert audit["gs://b/raw/sheet.xlsx"]["status"] == "skipped"
    assert audit["gs://b/raw/part.pdf.tmp"]["status"] == "skipped"
    assert audit["gs://b/raw/bad.PDF"]["status"] == "failed"
    assert audit["gs://b/raw/a.pdf"]["chunks"] == 2 and audit["gs://b/raw/a.pdf"]["kept"] == 1
    assert sum(r["kept"] or 0 for r in audit.values()) == len(chunks)


def test_ingest_folder_holds_errors(spark, tables):
    out = new_run_dir(spark, "ingest-out") + "/out"
    ij.ingest(spark.read.parquet(tables + "/report_files.parquet"), out)
    errors = {r["path"] for r in ij.read_ingest_errors(spark, out).collect()}
    assert errors == {"gs://b/raw/bad.PDF", "gs://b/raw/empty.pdf"}
    lines = spark.read.text(out + "/kind=chunk").collect()
    assert all('"chunk_length"' in r["value"] for r in lines)


def test_duplicate_files(spark, tables):
    dups = ij.duplicate_files(spark, tables).collect()
    assert len(dups) == 1
    d = dups[0]
    assert d["first_path"] == "gs://b/raw/copy one.pdf"
    assert d["paths"] == ["gs://b/raw/copy one.pdf", "gs://b/raw/copy-two.pdf"]
    assert d["n_paths"] == 2 and d["length"] == len("same bytes café".encode())


def test_page_profile(spark, tables):
    prof = {r["path"]: r for r in ij.page_profile(spark, tables).collect()}
    a = prof["gs://b/raw/a.pdf"]
    assert (a["pages"], a["empty_pages"], a["words"]) == (3, 1, 132)


def test_write_chunks_round_trip_keeps_non_ascii(spark):
    docs = spark.createDataFrame([("s", "é " * 60 + "２０２４ naïve", 2)], "source string, text string, pages int")
    out = new_run_dir(spark, "roundtrip") + "/out"
    ij.write_chunks(docs_ops.chunk_documents(docs), out)
    back = ij.read_chunk_folder(spark, out).collect()
    assert back[0]["chunk"] == " ".join(["é"] * 60 + ["２０２４", "naïve"])


def test_binary_file_listing_feeds_ingest(spark):
    folder = new_run_dir(spark, "files")
    # Made-up report files for the test.
    with open(os.path.join(folder, "one.pdf"), "wb") as f:
        f.write(("x " * 60).encode())
    with open(os.path.join(folder, "two.txt"), "wb") as f:
        f.write(b"skip me")
    os.makedirs(os.path.join(folder, "year", "month"))
    open(os.path.join(folder, "empty.pdf"), "wb").close()
    open(os.path.join(folder, "year", "month", "empty too.pdf"), "wb").close()
    listed = ij.read_file_listing(spark, folder, "*.pdf")
    got = {r.path[len(folder) + 1:]: (r.length, bytes(r.content), r.modification_time) for r in listed.collect()}
    assert {p: g[:2] for p, g in got.items()} == {
        "one.pdf": (120, b"x " * 60), "empty.pdf": (0, b""), "year/month/empty too.pdf": (0, b"")}
    changed = os.path.getmtime(os.path.join(folder, "one.pdf"))
    assert abs(got["one.pdf"][2].timestamp() - changed) < 0.001
    assert ij.read_file_listing(spark, os.path.join(folder, "one.pdf")).count() == 1
    assert ij.read_file_listing(spark, new_run_dir(spark, "none")).count() == 0
    out = new_run_dir(spark, "from-files") + "/out"
    ij.ingest(listed, out)
    failed = {os.path.basename(r.path): r.error for r in ij.read_ingest_errors(spark, out).collect()}
    assert set(failed) == {"empty.pdf", "empty too.pdf"} and all(failed.values())
    chunks = ij.read_chunk_folder(spark, out + "/kind=chunk").collect()
    assert [c["chunk_length"] for c in chunks] == [60]


def test_create_store_table_keeps_existing(spark):
    from docsift.plans import store_jobs
    path = new_run_dir(spark, "store") + "/store"
    assert store_jobs.create_store_table(spark, path).count() == 0
    spark.createDataFrame([("d", "s", 1, "t", [1.0])], REPORT_FILES_STORE).write.mode("append").parquet(path)
    assert store_jobs.create_store_table(spark, path).count() == 1


REPORT_FILES_STORE = "doc_id string, source string, chunk_index long, chunk_text string, embedding array<double>"
