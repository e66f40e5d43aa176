"""Ingestion jobs: report files to extracted documents to chunk JSON lines.

The ingest run makes one pass over the file contents: chunk rows and
extraction-error rows come out of the same plan and are written together,
split into ``kind=chunk`` and ``kind=error`` folders, so file bytes are read
(and a PDF parser called) only once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions.text import (CHUNK_WORDS, DATE_CODE as _DATE_CODE, MIN_CHUNK_WORDS, WHITESPACE as _WS,
                                    chunk_word_arrays, clean_text,
                                    normalize_whitespace, split_clean_words, strip_date_codes)
from docsift.operators import documents as docs_ops
from docsift.session import new_run_dir
from docsift.sources import chunk_lines as cl
from docsift.sources.report_folder import read_folder
from docsift.sources.tables import read_table

CHUNK_COLUMNS = ["source", "pages_count", "chunk_index", "chunk_length", "chunk"]


# ---------------------------------------------------------------- files

def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_files")


def read_file_listing(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """List files under ``path`` as ``path, modification_time, length, content``.

    Only files whose name matches ``glob`` are read. Empty files are listed
    too, so an ingest run reports them as failed.
    """
    return read_folder(spark, path, glob)


def scan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report files an ingest run opens, with size and modification time."""
    return docs_ops.select_files(_files(spark, tables_dir)).select("path", "modification_time", "length")


def extract_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per readable report file: raw text and page count."""
    return docs_ops.documents(docs_ops.extract(docs_ops.select_files(_files(spark, tables_dir))))


def extract_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report files that cannot be extracted, with the reason."""
    return docs_ops.extract_errors(docs_ops.extract(docs_ops.select_files(_files(spark, tables_dir))))


def page_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, empty pages and cleaned word count of each extracted report."""
    extracted = docs_ops.extract(docs_ops.select_files(_files(spark, tables_dir)))
    ok = extracted.filter(F.col("error").isNull())
    text = F.array_join("pages", " ", "")
    return ok.select(
        F.col("source").alias("path"),
        F.size("pages").cast("int").alias("pages"),
        docs_ops.empty_page_count(F.col("pages")).alias("empty_pages"),
        F.size(split_clean_words(clean_text(text))).cast("long").alias("words"))


def ingest_audit(spark: SparkSession, tables_dir: str, suffix: str = ".pdf",
                 size: int = CHUNK_WORDS, min_words: int = MIN_CHUNK_WORDS) -> DataFrame:
    """Every listed file with its status and, when ingested, its chunk counts.

    Chunk counts follow from the cleaned word count, so no chunk is built.
    """
    files = _files(spark, tables_dir)
    extracted = docs_ops.extract(files)
    words = F.size(split_clean_words(clean_text(F.array_join("pages", " ", "")))).cast("long")
    chunks, kept = docs_ops.chunk_counts(words, size, min_words)
    selected = docs_ops.has_suffix(F.col("source"), suffix)
    status = (F.when(~selected, F.lit("skipped"))
              .when(F.col("error").isNotNull(), F.lit("failed"))
              .otherwise(F.lit("ingested")))
    ingested = status == "ingested"
    return extracted.select(
        F.col("source").alias("path"), status.alias("status"),
        F.when(ingested, F.size("pages").cast("int")).alias("pages"),
        F.when(ingested, chunks).alias("chunks"),
        F.when(ingested, kept).alias("kept"))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents held by two or more paths.

    Contents are told apart by their length and SHA-512 digest, so every file
    is read once and only its digest and path are shuffled.
    """
    files = _files(spark, tables_dir).filter(F.col("length") > 0)
    return (files.select("path", "length", F.sha2("content", 512).alias("digest"))
            .filter(F.col("digest").isNotNull()).groupBy("digest", "length")
            .agg(F.min("path").alias("first_path"), F.array_sort(F.collect_list("path")).alias("paths"),
                 F.count(F.lit(1)).cast("int").alias("n_paths"))
            .filter(F.col("n_paths") >= 2)
            .select("first_path", "paths", "n_paths", "length"))


# ---------------------------------------------------------------- ingest

def ingest(files: DataFrame, out_dir: str, extractor=None, suffix: str = ".pdf",
           size: int = CHUNK_WORDS, min_words: int = MIN_CHUNK_WORDS) -> str:
    """Write chunk JSON lines and extraction errors for the listed files.

    Files whose path ends in ``suffix`` (any case) are extracted, cleaned and
    cut into ``size``-word chunks; chunks of more than ``min_words`` words
    are written as one JSON object per line under ``out_dir/kind=chunk``,
    with keys ``source, pages_count, chunk_index, chunk_length, chunk``.
    Failed files go to ``out_dir/kind=error`` as ``path, error``. Returns
    ``out_dir``; the folder must not exist yet.
    """
    extracted = docs_ops.extract(docs_ops.select_files(files, suffix), extractor)
    words = extracted.select(
        "source", "error", F.size("pages").cast("int").alias("pages"),
        split_clean_words(clean_text(F.array_join("pages", " ", ""))).alias("words"))
    no_text = [F.lit(None).cast(t).alias(c) for c, t in
               [("source", "string"), ("pages_count", "int"), ("chunk_index", "long"),
                ("chunk_length", "int"), ("chunk", "string")]]
    chunk_rows = F.filter(
        F.transform(chunk_word_arrays(F.col("words"), size), lambda w, i: F.struct(
            F.lit("chunk").alias("kind"), F.col("source").alias("source"), F.col("pages").alias("pages_count"),
            i.cast("long").alias("chunk_index"), F.size(w).cast("int").alias("chunk_length"),
            F.array_join(w, " ").alias("chunk"), F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("string").alias("error"))),
        lambda r: r["chunk_length"] > min_words)
    error_row = F.array(F.struct(F.lit("error").alias("kind"), *no_text, F.col("source").alias("path"),
                                 F.col("error").alias("error")))
    rows = words.select(F.inline(F.when(F.col("error").isNull(), chunk_rows).otherwise(error_row)))
    rows.write.mode("errorifexists").partitionBy("kind").json(out_dir)
    return out_dir


def read_chunk_folder(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Read chunk JSON lines back with the strict line parser.

    With ``kind``, only that part of an ingest run's output folder is kept;
    a run that wrote no such part gives no rows.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path)
    if kind is not None:
        files = files.where(F.input_file_name().contains(f"/kind={kind}/"))
    lines = (files.select(F.input_file_name().alias("file_path"),
                                          F.lit(0).cast("long").alias("line_no"),
                                          F.col("value").alias("line")))
    return cl.well_formed_chunks(lines).select(*CHUNK_COLUMNS)


def ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every report file and return the chunk rows read back from the output."""
    out = ingest(_files(spark, tables_dir), new_run_dir(spark, "ingest") + "/out")
    return read_chunk_folder(spark, out, "chunk")


def read_ingest_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """The failed files recorded by an ingest run."""
    return (spark.read.schema("path string, error string, kind string").json(out_dir)
            .where("kind = 'error'").drop("kind"))


def ingest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the newly uploaded files; return those that failed, with the reason, as the run recorded them."""
    out = ingest(read_table(spark, tables_dir, "report_inbox"), new_run_dir(spark, "ingest-inbox") + "/out")
    return read_ingest_errors(spark, out).withColumnRenamed("error", "reason")


# ---------------------------------------------------------------- documents

def _doc_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_texts")


def strip_document_date_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extracted document with its date codes deleted."""
    d = _doc_texts(spark, tables_dir)
    return d.select("source", "pages", strip_date_codes(F.col("text")).alias("text"))


def normalize_document_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extracted document with whitespace runs collapsed and ends trimmed."""
    d = _doc_texts(spark, tables_dir)
    return d.select("source", "pages", normalize_whitespace(F.col("text")).alias("text"))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extracted document cleaned: date codes removed, then whitespace normalised."""
    d = _doc_texts(spark, tables_dir)
    return d.select("source", "pages", clean_text(F.col("text")).alias("text"))


def chunk_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 100-word chunks of the distinct documents, short tails included."""
    return docs_ops.chunk_documents(_doc_texts(spark, tables_dir).distinct(), min_words=None)


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of more than 50 words of the distinct documents."""
    return docs_ops.chunk_documents(_doc_texts(spark, tables_dir).distinct())


def write_chunks(chunks: DataFrame, out_dir: str) -> str:
    """Write chunk records as JSON lines (key ``chunk_length``) to a new folder."""
    chunks.select(*CHUNK_COLUMNS).write.mode("errorifexists").json(out_dir)
    return out_dir


def write_chunks_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk the distinct documents, write JSON lines and read them back."""
    out = write_chunks(docs_ops.chunk_documents(_doc_texts(spark, tables_dir).distinct()),
                       new_run_dir(spark, "chunks") + "/out")
    return read_chunk_folder(spark, out)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over views named after the input tables; tests compare the jobs
# above with these statements.

SCAN_FILES_SQL = "SELECT path, modification_time, length FROM report_files WHERE lower(path) LIKE '%.pdf'"

_CLEAN_SQL = f"trim(regexp_replace(regexp_replace(text, '{_DATE_CODE}', '', 'g'), '{_WS}+', ' ', 'g'), ' ')"

STRIP_DATE_CODES_SQL = f"SELECT source, pages, regexp_replace(text, '{_DATE_CODE}', '', 'g') AS text FROM doc_texts"

NORMALIZE_WHITESPACE_SQL = f"SELECT source, pages, trim(regexp_replace(text, '{_WS}+', ' ', 'g'), ' ') AS text FROM doc_texts"

CLEAN_DOCUMENTS_SQL = f"SELECT source, pages, {_CLEAN_SQL} AS text FROM doc_texts"

CHUNK_WORDS_SQL = f"""
WITH d AS (SELECT DISTINCT source, text, pages FROM doc_texts),
w AS (SELECT source, pages, list_filter(string_split({_CLEAN_SQL}, ' '), lambda x: x <> '') AS words FROM d),
c AS (SELECT source, pages, words, unnest(range(0, CAST(ceil(len(words) / 100) AS BIGINT))) AS i FROM w)
SELECT source, pages AS pages_count, i AS chunk_index,
       CAST(len(list_slice(words, i * 100 + 1, i * 100 + 100)) AS INTEGER) AS chunk_length,
       array_to_string(list_slice(words, i * 100 + 1, i * 100 + 100), ' ') AS chunk
FROM c
"""

CHUNK_DOCUMENTS_SQL = f"SELECT * FROM ({CHUNK_WORDS_SQL}) WHERE chunk_length > 50"

WRITE_CHUNKS_JSONL_SQL = CHUNK_DOCUMENTS_SQL

_DECODED_SQL = """
SELECT path, content, CASE WHEN octet_length(content) > 0 THEN try(decode(content)) END AS raw
FROM report_files
"""

EXTRACT_DOCUMENTS_SQL = f"""
SELECT path AS source, replace(raw, chr(12), ' ') AS text, CAST(len(string_split(raw, chr(12))) AS INTEGER) AS pages
FROM ({_DECODED_SQL}) WHERE lower(path) LIKE '%.pdf' AND raw IS NOT NULL
"""

EXTRACT_ERRORS_SQL = f"""
SELECT path FROM ({_DECODED_SQL}) WHERE lower(path) LIKE '%.pdf' AND raw IS NULL
"""

_WORD_COUNT_SQL = (f"len(list_filter(string_split(trim(regexp_replace(regexp_replace(replace(raw, chr(12), ' '), "
                   f"'{_DATE_CODE}', '', 'g'), '{_WS}+', ' ', 'g'), ' '), ' '), lambda x: x <> ''))")

PAGE_PROFILE_SQL = f"""
SELECT path, CAST(len(string_split(raw, chr(12))) AS INTEGER) AS pages,
       CAST(len(list_filter(string_split(raw, chr(12)),
                            lambda p: regexp_replace(p, '{_WS}', '', 'g') = '')) AS INTEGER) AS empty_pages,
       CAST({_WORD_COUNT_SQL} AS BIGINT) AS words
FROM ({_DECODED_SQL}) WHERE lower(path) LIKE '%.pdf' AND raw IS NOT NULL
"""

INGEST_AUDIT_SQL = f"""
WITH d AS (SELECT path, raw, {_WORD_COUNT_SQL} AS w FROM ({_DECODED_SQL})),
s AS (SELECT *, CASE WHEN lower(path) NOT LIKE '%.pdf' THEN 'skipped' WHEN raw IS NULL THEN 'failed'
                     ELSE 'ingested' END AS status FROM d)
SELECT path, status,
       CASE WHEN status = 'ingested' THEN CAST(len(string_split(raw, chr(12))) AS INTEGER) END AS pages,
       CASE WHEN status = 'ingested' THEN CAST(ceil(w / 100) AS BIGINT) END AS chunks,
       CASE WHEN status = 'ingested' THEN CAST(w // 100 + CASE WHEN w % 100 > 50 THEN 1 ELSE 0 END AS BIGINT) END
         AS kept
FROM s
"""

DUPLICATE_FILES_SQL = """
SELECT min(path) AS first_path, list_sort(list(path)) AS paths, CAST(count(*) AS INTEGER) AS n_paths,
       min(length) AS length
FROM report_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2
"""

INGEST_REPORTS_SQL = f"""
WITH d AS (SELECT path AS source, replace(raw, chr(12), ' ') AS text,
                  CAST(len(string_split(raw, chr(12))) AS INTEGER) AS pages
           FROM ({_DECODED_SQL}) WHERE lower(path) LIKE '%.pdf' AND raw IS NOT NULL),
w AS (SELECT source, pages, list_filter(string_split({_CLEAN_SQL}, ' '), lambda x: x <> '') AS words FROM d),
c AS (SELECT source, pages, words, unnest(range(0, CAST(ceil(len(words) / 100) AS BIGINT))) AS i FROM w)
SELECT source, pages AS pages_count, i AS chunk_index,
       CAST(len(list_slice(words, i * 100 + 1, i * 100 + 100)) AS INTEGER) AS chunk_length,
       array_to_string(list_slice(words, i * 100 + 1, i * 100 + 100), ' ') AS chunk
FROM c WHERE len(list_slice(words, i * 100 + 1, i * 100 + 100)) > 50
"""
