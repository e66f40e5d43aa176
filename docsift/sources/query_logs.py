"""Query-log JSON lines shipped by the answer hosts.

A host appends one JSON object per answered question::

    {"timestamp": "2024-01-10T23:28:52.609892", "question": ..., "answer": ...,
     "retrieved_chunks": [{"rank", "chunk_index", "score", "chunk", "source"}]}

Older hosts spell the hit list ``retrived_chunks`` and omit ``source``; the
timestamp is naive local time and omits the fraction when it is zero; a
score may be a bare ``NaN``. A line is valid when it is one strict JSON
object (bare NaN allowed as a number) with string timestamp, question and
answer, a hit list under either spelling, and hits with integer rank and
chunk index, a numeric score, a string chunk and an optional string source. Identical lines, such as a log
shipped twice, count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.schemas import QUERY_LOG_ENTRY
from docsift.operators.common import computed_once
from docsift.sources.chunk_lines import is_blank, strict_json

REFUSAL = "I cannot find this in the provided documents."

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true",
                 "mode": "PERMISSIVE"}
_ISO_NAIVE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


# A bare NaN number token (after ':', ',' or '['), for the syntax check only.
_BARE_NAN = r"(?<=[:,\[])\s*-?NaN(?=\s*[,\]}])"
_INTEGER = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _has_field(schema: Column, field: str, type_pattern: str) -> Column:
    return schema.rlike(f"[<,] ?{field}: (?:{type_pattern})[,>]")


def well_typed(line: Column) -> Column:
    """True when the line is one strict JSON object whose fields have the log's types.

    Values are read elsewhere; this check only decides validity. Bare NaN
    numbers are allowed, so lines holding 'NaN' have them replaced by 0
    before the strict parse. The hit list is checked through its merged
    element type: one hit with a wrong type (a string rank, a numeric
    source) changes the merged type of that field, so one schema call per
    line covers every hit.
    """
    cleaned = F.when(F.instr(line, "NaN") > 0, F.regexp_replace(line, F.lit(_BARE_NAN), F.lit("0"))) \
        .otherwise(line)
    v = strict_json(cleaned)
    strings = (_type(v, "$.timestamp") == "STRING") & (_type(v, "$.question") == "STRING") \
        & (_type(v, "$.answer") == "STRING")
    new_type, old_type = _type(v, "$.retrieved_chunks"), _type(v, "$.retrived_chunks")
    hits = F.when(new_type.startswith("ARRAY"), new_type).when(old_type.startswith("ARRAY"), old_type)
    element = (hits.startswith("ARRAY<OBJECT<")
               & _has_field(hits, "rank", "BIGINT") & _has_field(hits, "chunk_index", "BIGINT")
               & _has_field(hits, "score", r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)")
               & _has_field(hits, "chunk", "STRING")
               & (~hits.rlike("[<,] ?source: ") | _has_field(hits, "source", "STRING|VOID")))
    return F.coalesce(strings & ((hits == "ARRAY<VOID>") | element), F.lit(False))


def parse_entry(line: Column) -> Column:
    """A struct ``ts, question, hits, answer, valid`` for one log line."""
    return parse_entry_from(F.from_json(line, QUERY_LOG_ENTRY, _JSON_OPTIONS), well_typed(line))


def _parsed(lines: DataFrame, keep: list[str]) -> DataFrame:
    e = F.from_json(F.col("line"), QUERY_LOG_ENTRY, _JSON_OPTIONS)
    return computed_once(lines.select(*keep, e.alias("e"), well_typed(F.col("line")).alias("typed"))
                         .select(*keep, parse_entry_from(F.col("e"), F.col("typed")).alias("entry")), ["entry"])


def parse_entry_from(e: Column, typed: Column | None = None) -> Column:
    """As :func:`parse_entry`, for a column already parsed with the schema.

    ``typed`` is the result of :func:`well_typed` for the same line.
    """
    hits = F.coalesce(e["retrieved_chunks"], e["retrived_chunks"])
    ts_text = e["timestamp"]
    ts = F.when(ts_text.rlike(_ISO_NAIVE), ts_text.try_cast("timestamp_ntz"))
    complete = F.forall(hits, lambda h: h.isNotNull() & h["rank"].isNotNull() & h["chunk_index"].isNotNull()
                        & h["score"].isNotNull() & h["chunk"].isNotNull())
    valid = (ts.isNotNull() & e["question"].isNotNull() & e["answer"].isNotNull()
             & hits.isNotNull() & F.coalesce(complete, F.lit(False)))
    if typed is not None:
        valid = valid & typed
    return F.struct(ts.alias("ts"), e["question"].alias("question"), hits.alias("hits"),
                    e["answer"].alias("answer"), valid.alias("valid"))


def log_entries(logs: DataFrame) -> DataFrame:
    """Distinct valid entries: ``ts, question, hits, answer``.

    Lines are deduplicated on their exact text before parsing, so a file
    shipped twice is parsed once.
    """
    lines = logs.select("line").filter(~is_blank(F.col("line"))).distinct()
    return (_parsed(lines, ["line"])
            .filter("entry.valid")
            .select("entry.ts", "entry.question", "entry.hits", "entry.answer"))


def invalid_lines(logs: DataFrame) -> DataFrame:
    """Lines that are neither blank nor valid, unchanged."""
    keep = ["log_path", "line_no", "line"]
    return (_parsed(logs.filter(~is_blank(F.col("line"))), keep)
            .filter(~F.col("entry.valid"))
            .select(*keep))


def hit_rows(entries: DataFrame) -> DataFrame:
    """One row per hit; an entry with no hits gives one row of null hit fields."""
    return entries.select(
        "ts", "question", F.inline_outer("hits"), "answer"
    ).select("ts", "question", "rank", "source", "chunk_index", "score", "chunk", "answer")
