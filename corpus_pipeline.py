"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm import contamination, jaccard_join, language, packing, secret_scan
from docsift.llm.common import stage
from docsift.llm.queries import vocabulary_path
from docsift.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the identifiers in ``gone``, which is written first: a short list is then sent
    to the documents, and only a long one makes them move."""
    return docs.join(stage(gone.select("doc_id").distinct(), "gone"), "doc_id", "left_anti").select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or in a language that the labels don't name.

    Null and empty texts go. Documents without an identifier stay. Without any
    label there is nothing to judge by, and all documents stay.
    """
    samples = language.labelled_sample(docs)
    if not samples:
        return docs.select(*COLUMNS)
    found = language.identify(docs, samples, "text", declared=F.col("lang"), host=F.col("source"), keep=("doc_id",))
    return _without(docs, found.where(F.col("language") == language.UNKNOWN))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest identifier of each class of near duplicates.

    Documents without an identifier can't be told apart and stay.
    """
    found = stage(jaccard_join.near_duplicates(docs), "classes")
    kept = _without(docs, found.where("doc_id != class_id"))
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(*COLUMNS).unionAll(once.select(*COLUMNS))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    found = contamination.find_overlaps(docs, read_table(spark, tables, "benchmark"))
    return _without(docs, found)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in texts by their kind; no document is dropped."""
    found = secret_scan.redact_secrets(docs.select(*COLUMNS))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences of 4096 tokens: the pieces of all documents with their place."""
    return packing.pack(packing.token_pieces(docs, vocabulary_path()))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret redaction", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = read_table(spark, tables, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables), name.replace(" ", "-"))
    return docs
