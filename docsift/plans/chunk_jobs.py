"""Jobs over the chunk JSON lines written by ingestion runs.

Each function takes a session and the folder holding the input tables and
returns the result DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions import gate
from docsift.functions.text import DIGIT as _DIGIT, NON_WHITESPACE as _NON_WS, WHITESPACE as _WS, split_words
from docsift.operators import quality
from docsift.sources import chunk_lines as cl
from docsift.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chunk_lines")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.chunk_records(_lines(spark, tables_dir))


def read_chunks_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed chunk rows, one per well-formed line (repeats kept)."""
    return cl.well_formed_chunks(_lines(spark, tables_dir))


def quarantine_chunk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that cannot be read, kept as written."""
    return cl.malformed_lines(_lines(spark, tables_dir))


def dedupe_chunk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct chunk record with the number of lines holding it."""
    return _records(spark, tables_dir).select("source", "chunk_index", "chunk", "copies", "pages_count")


def key_conflicts(records: DataFrame) -> DataFrame:
    """Keys ``(source, chunk_index)`` held by two or more distinct chunk texts."""
    return (records.groupBy("source", "chunk_index")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("lines"))
            .filter(F.col("versions") >= 2))


def chunk_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk keys written with different texts by different runs."""
    return key_conflicts(_records(spark, tables_dir)).select("source", "chunk_index", "versions", "lines")


def chunk_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per word count, and how many of them store a different count."""
    records = _records(spark, tables_dir).withColumn("words", F.size(split_words(F.col("chunk"))).cast("int"))
    return records.groupBy("words").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("chunk_length") != F.col("words")).alias("mismatched"))


def filter_short_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose chunk has more than 50 words."""
    return quality.more_than_words(_records(spark, tables_dir)).select("source", "chunk_index", "chunk", "words")


def filter_digit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose digit share is at most 0.2."""
    return quality.digit_ratio_at_most(_records(spark, tables_dir)).select("source", "chunk_index", "chunk", "ratio")


def filter_min_words(spark: SparkSession, tables_dir: str, min_words: int = gate.LOCAL_MIN_WORDS) -> DataFrame:
    """Distinct records with at least ``min_words`` words (40 local, 20 cloud)."""
    return quality.at_least_words(_records(spark, tables_dir), min_words).select(
        "source", "chunk_index", "chunk", "words")


def filter_hyphen_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose short-hyphen word share is at most 0.3."""
    return quality.hyphen_ratio_at_most(_records(spark, tables_dir)).select(
        "source", "chunk_index", "chunk", "ratio")


def quality_gate(spark: SparkSession, tables_dir: str, min_words: int = gate.LOCAL_MIN_WORDS) -> DataFrame:
    """Distinct records passing the gate, with their word count."""
    return (quality.passing(_records(spark, tables_dir), min_words)
            .select("source", "chunk_index", "chunk", F.col("word_count").alias("chunk_length")))


def gate_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record with the first gate rule it fails (null if none)."""
    return quality.with_reject_reason(_records(spark, tables_dir)).select("source", "chunk_index", "chunk", "reason")


def gate_summary_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: records, passed, and rejects by first failed rule."""
    return quality.gate_summary(_records(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over views named after the input tables; tests compare the jobs
# above with these statements. Character classes come from the same
# definitions the jobs use.

WELL_FORMED_CHUNK_LINES_SQL = f"""
WITH parsed AS (
  SELECT file_path, line_no, line,
         NOT regexp_matches(line, '{_NON_WS}') AS blank,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM chunk_lines
), typed AS (
  SELECT file_path, line_no, line, blank,
    CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source,
    CASE WHEN json_type(j, '$.pages_count') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.pages_count') AS INTEGER) END AS pages_count,
    CASE WHEN json_type(j, '$.chunk_index') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.chunk_index') AS BIGINT) END AS chunk_index,
    COALESCE(
      CASE WHEN json_type(j, '$.chunk_length') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.chunk_length') AS INTEGER) END,
      CASE WHEN json_type(j, '$.chunk_lenght') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.chunk_lenght') AS INTEGER) END) AS chunk_length,
    CASE WHEN json_type(j, '$.chunk') = 'VARCHAR' THEN json_extract_string(j, '$.chunk') END AS chunk
  FROM parsed
)
SELECT *, (source IS NOT NULL AND pages_count IS NOT NULL AND chunk_index IS NOT NULL
           AND chunk_length IS NOT NULL AND chunk IS NOT NULL) AS well_formed
FROM typed
"""

CHUNK_RECORDS_SQL = f"""
WITH lines AS ({WELL_FORMED_CHUNK_LINES_SQL})
SELECT source, chunk_index, chunk, count(*) AS copies, min(pages_count) AS pages_count,
       min(chunk_length) AS chunk_length
FROM lines WHERE well_formed GROUP BY source, chunk_index, chunk
"""

GATED_RECORDS_SQL = f"""
WITH r AS ({CHUNK_RECORDS_SQL}),
w AS (
  SELECT *, list_filter(regexp_split_to_array(chunk, '{_WS}+'), lambda x: x <> '') AS words,
         length(chunk) - length(regexp_replace(chunk, '{_DIGIT}', '', 'g')) AS digits
  FROM r
)
SELECT *, len(words) AS n_words,
       CASE WHEN length(chunk) = 0 THEN NULL ELSE digits / length(chunk) END AS digit_ratio,
       CASE WHEN len(words) = 0 THEN NULL
            ELSE len(list_filter(words, lambda x: contains(x, '-') AND length(x) <= 6)) / len(words) END
         AS hyphen_ratio
FROM w
"""


def gate_reason_sql(min_words: int) -> str:
    """Records with the first failed gate rule, in DuckDB SQL."""
    return f"""
WITH g AS ({GATED_RECORDS_SQL})
SELECT *, CASE WHEN digit_ratio > 0.2 THEN 'digits' WHEN n_words < {min_words} THEN 'short'
               WHEN hyphen_ratio > 0.3 THEN 'hyphens' END AS reason
FROM g
"""


READ_CHUNKS_JSONL_SQL = f"""
WITH l AS ({WELL_FORMED_CHUNK_LINES_SQL})
SELECT file_path, line_no, source, pages_count, chunk_index, chunk_length, chunk FROM l WHERE well_formed
"""

QUARANTINE_CHUNK_LINES_SQL = f"""
WITH l AS ({WELL_FORMED_CHUNK_LINES_SQL})
SELECT file_path, line_no, line FROM l WHERE NOT blank AND NOT well_formed
"""

DEDUPE_CHUNK_LINES_SQL = f"""
SELECT source, chunk_index, chunk, copies, pages_count FROM ({CHUNK_RECORDS_SQL})
"""

CHUNK_KEY_CONFLICTS_SQL = f"""
SELECT source, chunk_index, count(*) AS versions, sum(copies) AS lines
FROM ({CHUNK_RECORDS_SQL}) GROUP BY source, chunk_index HAVING count(*) >= 2
"""

CHUNK_LENGTH_PROFILE_SQL = f"""
SELECT n_words AS words, count(*) AS records, count(*) FILTER (WHERE chunk_length <> n_words) AS mismatched
FROM ({GATED_RECORDS_SQL}) GROUP BY n_words
"""

FILTER_SHORT_CHUNKS_SQL = f"""
SELECT source, chunk_index, chunk, n_words AS words FROM ({GATED_RECORDS_SQL}) WHERE n_words > 50
"""

FILTER_DIGIT_RATIO_SQL = f"""
SELECT source, chunk_index, chunk, digit_ratio AS ratio FROM ({GATED_RECORDS_SQL}) WHERE digit_ratio <= 0.2
"""

FILTER_MIN_WORDS_SQL = f"""
SELECT source, chunk_index, chunk, n_words AS words FROM ({GATED_RECORDS_SQL}) WHERE n_words >= 40
"""

FILTER_HYPHEN_RATIO_SQL = f"""
SELECT source, chunk_index, chunk, hyphen_ratio AS ratio FROM ({GATED_RECORDS_SQL}) WHERE hyphen_ratio <= 0.3
"""

QUALITY_GATE_SQL = f"""
SELECT source, chunk_index, chunk, n_words AS chunk_length FROM ({gate_reason_sql(40)}) WHERE reason IS NULL
"""

GATE_REJECT_REASONS_SQL = f"""
SELECT source, chunk_index, chunk, reason FROM ({gate_reason_sql(40)})
"""

GATE_SUMMARY_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS chunks, count(*) FILTER (WHERE reason IS NULL) AS passed,
       count(*) FILTER (WHERE reason = 'digits') AS digits, count(*) FILTER (WHERE reason = 'short') AS short,
       count(*) FILTER (WHERE reason = 'hyphens') AS hyphens
FROM ({gate_reason_sql(40)}) GROUP BY source
"""
