"""The corpus operators as queries over a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm import (centroids, contamination, cover_tree, jaccard_join, language, main_text, packing,
                         repeated_bytes, secret_scan, token_counts)
from docsift.llm.common import stage
from docsift.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page: ``page_id, url, text, n_chars``."""
    found = main_text.extract_main_text(read_table(spark, tables, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    samples = language.labelled_sample(read_table(spark, tables, "documents"))
    pages = main_text.extract_main_text(read_table(spark, tables, "pages").withColumn(
        "declared", language.declared_language("html")), keep=("url", "declared"))
    address = language.page_address("url")
    return language.identify(pages, samples, "text", F.col("declared"), keep=("page_id", "url", "declared"), **address)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut into pieces of at most 4096 tokens and packed into as few sequences as possible."""
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), vocabulary_path())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur again are cut.

    ``kept`` is the text that is left. Where a cut went through a character,
    it holds a replacement character; the digest covers the bytes themselves.
    """
    found = repeated_bytes.remove_repeats(read_table(spark, tables, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda a, s: a + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", *[
        m[c].cast("string") for c in ("kind", "start", "end")])), ",")
    base = [r.kind for r in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("found", lambda m: m["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in base],
                        F.sha2(joined(F.filter("found", lambda m: m["kind"].isin(base))), 256).alias("base_sha256"),
                        joined("found").alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return jaccard_join.near_duplicates(read_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector."""
    vectors = cover_tree.quantised(read_table(spark, tables, "embeddings"))
    return cover_tree.top_k(vectors, lambda vec_id: vec_id % 50 == 0)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every stretch that a document shares with a benchmark item."""
    return contamination.find_overlaps(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_token_counts(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    found = token_counts.count_tokens(read_table(spark, tables, "documents"), vocabulary_path(name=BYTE_VOCABULARY))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every vector, with each cluster's spread and a digest of its centroid."""
    found, centres = centroids.cluster(read_table(spark, tables, "embeddings"))
    found = stage(found, "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centres.tolist())],
        "cluster int, centroid_sha256 string")
    per_cluster = F.broadcast(sums.crossJoin(total).join(digests, "cluster"))  # one row for each centroid
    return found.join(per_cluster, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                     "centroid_sha256")
