"""Schemas of the input tables and of the records the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

REPORT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

DOC_TEXTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("pages", T.IntegerType()),
])

CHUNK_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CHUNK_VECTORS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("chunk_index", T.LongType()),
    T.StructField("chunk_text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

QUESTIONS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

QUERY_LOGS = T.StructType([
    T.StructField("log_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

OBJECT_NOTICES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("object_size", T.LongType()),
    T.StructField("content_type", T.StringType()),
])

INPUT_TABLES = {
    "report_files": REPORT_FILES,
    "report_inbox": REPORT_FILES,
    "doc_texts": DOC_TEXTS,
    "chunk_lines": CHUNK_LINES,
    "chunk_vectors": CHUNK_VECTORS,
    "questions": QUESTIONS,
    "query_logs": QUERY_LOGS,
    "object_notices": OBJECT_NOTICES,
}

# A chunk record as written to chunk JSON lines, in key order.
CHUNK = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("pages_count", T.IntegerType()),
    T.StructField("chunk_index", T.LongType()),
    T.StructField("chunk_length", T.IntegerType()),
    T.StructField("chunk", T.StringType()),
])

# A vector-store row; the first four columns are required.
VECTOR_ROW = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("chunk_index", T.LongType()),
    T.StructField("chunk_text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])

LOG_HIT = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("chunk_index", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("chunk", T.StringType()),
])

# One query-log entry, as read from the JSON lines of any host. Older hosts
# spell the hit list 'retrived_chunks'; both spellings are read.
QUERY_LOG_ENTRY = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("retrieved_chunks", T.ArrayType(LOG_HIT)),
    T.StructField("retrived_chunks", T.ArrayType(LOG_HIT)),
    T.StructField("answer", T.StringType()),
])
