"""Chunk quality gate as DataFrame operators.

Filters run after chunking has numbered the chunks and never renumber them,
so gaps in ``chunk_index`` are normal. Every rule is a built-in expression;
the word array is computed once per row and shared by the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.functions import gate
from docsift.functions.text import MIN_CHUNK_WORDS, split_words
from docsift.operators.common import computed_once


def with_words(chunks: DataFrame, chunk_col: str = "chunk") -> DataFrame:
    """Add the word array ``_words`` of the chunk."""
    return chunks.withColumn("_words", split_words(F.col(chunk_col)))


def more_than_words(chunks: DataFrame, min_words: int = MIN_CHUNK_WORDS,
                    chunk_col: str = "chunk") -> DataFrame:
    """Chunks with more than ``min_words`` words, counted in the text; adds ``words``."""
    return (computed_once(chunks.withColumn("words", F.size(split_words(F.col(chunk_col))).cast("int")), ["words"])
            .filter(F.col("words") > min_words))


def at_least_words(chunks: DataFrame, min_words: int = gate.LOCAL_MIN_WORDS,
                   chunk_col: str = "chunk") -> DataFrame:
    """Chunks with at least ``min_words`` words; adds ``words``."""
    return (computed_once(chunks.withColumn("words", F.size(split_words(F.col(chunk_col))).cast("int")), ["words"])
            .filter(F.col("words") >= min_words))


def digit_ratio_at_most(chunks: DataFrame, max_ratio: float = gate.MAX_DIGIT_RATIO,
                        chunk_col: str = "chunk") -> DataFrame:
    """Chunks whose digit share is at most ``max_ratio``; adds ``ratio``. Empty chunks go."""
    return (computed_once(chunks.withColumn("ratio", gate.digit_ratio(F.col(chunk_col))), ["ratio"])
            .filter(F.col("ratio") <= max_ratio))


def hyphen_ratio_at_most(chunks: DataFrame, max_ratio: float = gate.MAX_HYPHEN_RATIO,
                         chunk_col: str = "chunk") -> DataFrame:
    """Chunks whose short-hyphen word share is at most ``max_ratio``; adds ``ratio``."""
    return (computed_once(chunks.withColumn("ratio", gate.hyphen_ratio(split_words(F.col(chunk_col)))), ["ratio"])
            .filter(F.col("ratio") <= max_ratio))


def with_reject_reason(chunks: DataFrame, min_words: int = gate.LOCAL_MIN_WORDS,
                       chunk_col: str = "chunk", max_digit_ratio: float = gate.MAX_DIGIT_RATIO,
                       max_hyphen_ratio: float = gate.MAX_HYPHEN_RATIO) -> DataFrame:
    """Add ``reason`` (first failed rule or null) and ``word_count``."""
    words = with_words(chunks, chunk_col)
    reason = gate.reject_reason(F.col(chunk_col), F.col("_words"), min_words=min_words,
                                max_digit_ratio=max_digit_ratio, max_hyphen_ratio=max_hyphen_ratio)
    return computed_once(words.withColumn("reason", reason)
                         .withColumn("word_count", F.size("_words").cast("int"))
                         .drop("_words"), ["reason", "word_count"])


def passing(chunks: DataFrame, min_words: int = gate.LOCAL_MIN_WORDS, chunk_col: str = "chunk",
            max_digit_ratio: float = gate.MAX_DIGIT_RATIO) -> DataFrame:
    """Chunks that pass all three rules; adds ``word_count``."""
    return (with_reject_reason(chunks, min_words, chunk_col, max_digit_ratio)
            .filter(F.col("reason").isNull()).drop("reason"))


def gate_summary(chunks: DataFrame, group_col: str = "source",
                 min_words: int = gate.LOCAL_MIN_WORDS) -> DataFrame:
    """Per group: chunks, passed, and rejects by first failed rule."""
    labelled = with_reject_reason(chunks, min_words)
    r = F.col("reason")
    return labelled.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(r.isNull()).alias("passed"),
        F.count_if(r == "digits").alias("digits"),
        F.count_if(r == "short").alias("short"),
        F.count_if(r == "hyphens").alias("hyphens"))
