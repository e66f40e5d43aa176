"""Report files to documents to chunks.

Extraction turns each file's bytes into a list of page texts. The default
extractor handles text reports whose pages are separated by form feeds
(U+000C) and runs entirely as Spark expressions; a Python callable (for
example a PDF parser) can be supplied instead and runs in Arrow batches on
the executors. A file that cannot be extracted becomes an error row and the
other files go on.

Documents are then cleaned (date codes removed, whitespace normalised) and
cut into consecutive 100-word chunks. No step shuffles: ingestion is a chain
of narrow transformations from the file scan to the writer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions.text import (CHUNK_WORDS, MIN_CHUNK_WORDS, NON_WHITESPACE, chunk_word_arrays,
                                    clean_text, split_clean_words)
from docsift.session import ship_package

FORM_FEED = "\f"
EXTRACTED = "source string, pages array<string>, error string"
Extractor = Callable[[bytes], list]


def has_suffix(path: Column, suffix: str = ".pdf") -> Column:
    """True when the path ends in ``suffix``, in any letter case."""
    return F.lower(path).endswith(suffix.lower())


def select_files(files: DataFrame, suffix: str = ".pdf") -> DataFrame:
    """The listed files an ingest run opens: paths ending in ``suffix``."""
    return files.filter(has_suffix(F.col("path"), suffix))


def _extract_text_pages(files: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    error = (F.when(F.col("content").isNull() | (F.octet_length("content") == 0), F.lit("empty file"))
             .when(~F.is_valid_utf8(text), F.lit("content is not valid UTF-8")))
    return files.select(
        F.col("path").alias("source"),
        F.when(error.isNull(), F.split(text, FORM_FEED, -1)).alias("pages"),
        error.alias("error"))


def _extract_with(files: DataFrame, extractor: Extractor) -> DataFrame:
    ship_package(files.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages, errors = [], []
            for content in batch["content"]:
                try:
                    if content is None or len(content) == 0:
                        raise ValueError("empty file")
                    pages.append([p if p is not None else "" for p in extractor(bytes(content))])
                    errors.append(None)
                except Exception as exc:
                    pages.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"source": batch["path"], "pages": pages, "error": errors})

    return files.select("path", "content").mapInPandas(run, EXTRACTED)


def extract(files: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """One row per file: ``source`` (the path), ``pages`` and ``error``.

    Exactly one of ``pages`` and ``error`` is null. With no ``extractor``,
    content must be non-empty valid UTF-8 and pages are the pieces between
    form feeds, empty pieces included.
    """
    if extractor is None:
        return _extract_text_pages(files)
    return _extract_with(files, extractor)


def documents(extracted: DataFrame) -> DataFrame:
    """Extracted files as documents: pages joined by one space, and a page count."""
    return extracted.filter(F.col("error").isNull()).select(
        "source",
        F.array_join("pages", " ", "").alias("text"),
        F.size("pages").cast("int").alias("pages"))


def extract_errors(extracted: DataFrame) -> DataFrame:
    """Files that failed extraction, with the reason."""
    return extracted.filter(F.col("error").isNotNull()).select(F.col("source").alias("path"), "error")


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column with its cleaned form."""
    return docs.withColumn(text_col, clean_text(F.col(text_col)))


def chunk_documents(docs: DataFrame, size: int = CHUNK_WORDS, min_words: int | None = MIN_CHUNK_WORDS,
                    clean: bool = True) -> DataFrame:
    """Cut documents ``source, text, pages`` into chunk records.

    Chunk ``i`` (from 0) holds words ``size*i+1 .. size*i+size``; the short
    tail is kept. With ``min_words``, only chunks of more than that many
    words stay, and indexes are not renumbered. ``clean=False`` chunks text
    that is already cleaned.
    """
    text = clean_text(F.col("text")) if clean else F.col("text")
    words = docs.select("source", "pages", split_clean_words(text).alias("words"))
    chunks = words.select(
        "source", F.col("pages").alias("pages_count"),
        F.posexplode(chunk_word_arrays(F.col("words"), size)).alias("chunk_index", "chunk_words"))
    out = chunks.select(
        "source", "pages_count", F.col("chunk_index").cast("long").alias("chunk_index"),
        F.size("chunk_words").cast("int").alias("chunk_length"),
        F.array_join("chunk_words", " ").alias("chunk"))
    if min_words is not None:
        out = out.filter(F.col("chunk_length") > min_words)
    return out


def chunk_counts(words: Column, size: int = CHUNK_WORDS, min_words: int = MIN_CHUNK_WORDS):
    """``(chunks, kept)`` for a document of ``words`` words, without cutting it.

    ``kept`` counts the chunks of more than ``min_words`` words.
    """
    chunks = F.ceil(words / F.lit(size)).cast("long")
    full = (words / F.lit(size)).cast("long") if size > min_words else F.lit(0).cast("long")
    tail = F.when(words % size > min_words, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return chunks, full + tail


def empty_page_count(pages: Column) -> Column:
    """Pages holding no non-whitespace character."""
    return F.size(F.filter(pages, lambda p: ~F.coalesce(p.rlike(NON_WHITESPACE), F.lit(False)))).cast("int")
