"""Chunk JSON lines: parsing, quarantine and distinct chunk records.

Ingestion runs write one JSON object per chunk::

    {"source", "pages_count", "chunk_index", "chunk_length", "chunk"}

and the local writer spells the count ``chunk_lenght``. A line is well
formed only if it is a strict JSON object (double quotes, nothing after the
object) with string ``source`` and ``chunk``, integer ``chunk_index`` and
``pages_count``, and an integer count under either spelling. Numbers given
as strings or fractions make a line malformed. Lines are parsed with Spark's
strict JSON-to-Variant parser, nothing may follow the object, and the type of
each field is checked, so a
torn or foreign line is set aside instead of aborting the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions.text import NON_WHITESPACE
from docsift.operators.common import computed_once

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


#: Closes the array that a line is parsed in.
_LINE_END = "end of line \u2403"


def _field_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _integer(v: Column, key: str, type_name: str) -> Column:
    is_int = _field_type(v, key).isin(_INTEGER_TYPES)
    return F.when(is_int, F.try_variant_get(v, f"$.{key}", type_name))


def _string(v: Column, key: str) -> Column:
    return F.when(_field_type(v, key) == "STRING", F.variant_get(v, f"$.{key}", "string"))


def strict_json(line: Column) -> Column:
    """The line's JSON value as a Variant, or null unless the line holds exactly one value.

    Spark's parser stops after the first complete value, so the line is
    wrapped in an array before a closing mark. Trailing content breaks the
    parse, adds an element, or closes the array before the mark.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_LINE_END}"]')))
    single = F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == _LINE_END, F.lit(False))
    return F.when(single, F.variant_get(wrapped, "$[0]", "variant"))


def is_blank(line: Column) -> Column:
    """True for a line that is empty after trimming whitespace."""
    return ~F.coalesce(line.rlike(NON_WHITESPACE), F.lit(False))


def parse_chunk_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed chunk fields and the flags ``blank`` and ``well_formed``.

    Fields of a malformed line are null. All other input columns are kept.
    """
    parsed = lines.withColumn("_v", strict_json(F.col(line_col)))
    v = F.col("_v")
    length = F.coalesce(_integer(v, "chunk_length", "int"), _integer(v, "chunk_lenght", "int"))
    parsed = parsed.select(
        "*",
        _string(v, "source").alias("_source"),
        _integer(v, "pages_count", "int").alias("_pages_count"),
        _integer(v, "chunk_index", "bigint").alias("_chunk_index"),
        length.alias("_chunk_length"),
        _string(v, "chunk").alias("_chunk"),
    ).drop("_v")
    ok = (F.col("_source").isNotNull() & F.col("_pages_count").isNotNull()
          & F.col("_chunk_index").isNotNull() & F.col("_chunk_length").isNotNull()
          & F.col("_chunk").isNotNull())
    fields = ["source", "pages_count", "chunk_index", "chunk_length", "chunk"]
    return computed_once(parsed.select(
        *[c for c in lines.columns],
        is_blank(F.col(line_col)).alias("blank"),
        ok.alias("well_formed"),
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in fields],
    ), ["blank", "well_formed", *fields])


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line that isn't blank, parsed once: ``kind`` is ``chunk``, with its fields, or ``malformed``, with its text."""
    fields = ["source", "pages_count", "chunk_index", "chunk_length", "chunk"]
    parsed = parse_chunk_lines(lines).filter(~F.col("blank"))
    return parsed.select("file_path", "line_no", *fields, F.when(~F.col("well_formed"), F.col("line")).alias("line"),
                         F.when(F.col("well_formed"), "chunk").otherwise("malformed").alias("kind"))


def well_formed_chunks(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed line, repeats kept."""
    parsed = parse_chunk_lines(lines)
    return parsed.filter("well_formed").select(
        "file_path", "line_no", "source", "pages_count", "chunk_index", "chunk_length", "chunk")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The lines that are neither blank nor well formed, unchanged."""
    parsed = parse_chunk_lines(lines)
    return parsed.filter(~F.col("blank") & ~F.col("well_formed")).select("file_path", "line_no", "line")


def chunk_records(lines: DataFrame, cluster_by_key: bool = False) -> DataFrame:
    """Distinct ``(source, chunk_index, chunk)`` records of well-formed lines.

    ``copies`` counts the well-formed lines holding the record; of the
    stored counts, the smallest ``pages_count`` and ``chunk_length`` are
    kept. The aggregation combines map-side, so a record repeated by many
    reruns costs one row per partition in the shuffle.

    With ``cluster_by_key`` the lines are first hash-partitioned by
    ``(source, chunk_index)``. Later aggregations on that key (conflict
    detection) then reuse the partitioning instead of shuffling the
    records' text a second time.
    """
    return distinct_records(well_formed_chunks(lines), cluster_by_key)


def distinct_records(chunks: DataFrame, cluster_by_key: bool = False) -> DataFrame:
    """As :func:`chunk_records`, from lines that are already parsed."""
    if cluster_by_key:
        chunks = chunks.repartition("source", "chunk_index")
    return (chunks
            .groupBy("source", "chunk_index", "chunk")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("pages_count").alias("pages_count"),
                 F.min("chunk_length").alias("chunk_length")))
