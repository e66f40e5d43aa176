"""Cleaning, chunking and gate rules on hand-made boundary inputs."""

import pytest
from pyspark.sql import functions as F

from docsift.functions import gate
from docsift.functions.text import clean_text, normalize_whitespace, split_words, strip_date_codes
from docsift.operators import documents as docs_ops, quality


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("a 71-rpA b", "a  b"),
    ("10-year", "r"),
    ("31-March-2025", "ch-2025"),
    ("COVID-19-related", "COVID-ated"),
    ("1122-abc-def", "11-def"),
    ("2024-25", "2024-25"),
    ("２０-Apr", ""),
])
def test_strip_date_codes(spark, text, expected):
    assert _one(spark, strip_date_codes, text) == expected


def test_whitespace_is_python_whitespace(spark):
    text = "a \u001cb c　\td\r\ne\u000bf\u0085g​h "
    assert _one(spark, normalize_whitespace, text) == " ".join(text.split())
    assert _one(spark, lambda c: F.to_json(split_words(c)), text) == \
        '[' + ",".join(f'"{w}"' for w in text.split()) + ']'


def test_clean_order(spark):
    assert _one(spark, clean_text, "a 71-rpA b") == "a b"
    assert _one(spark, clean_text, "a \u001cb") == "a b"


@pytest.mark.parametrize("n_words, lengths, kept", [
    (0, [], []), (50, [50], []), (51, [51], [51]), (100, [100], [100]),
    (101, [100, 1], [100]), (250, [100, 100, 50], [100, 100]), (251, [100, 100, 51], [100, 100, 51]),
])
def test_chunk_boundaries(spark, n_words, lengths, kept):
    text = " ".join(f"w{i}" for i in range(n_words))
    docs = spark.createDataFrame([("doc", text, 1)], "source string, text string, pages int")
    all_chunks = docs_ops.chunk_documents(docs, min_words=None).orderBy("chunk_index").collect()
    assert [r["chunk_length"] for r in all_chunks] == lengths
    assert [r["chunk_index"] for r in all_chunks] == list(range(len(lengths)))
    assert " ".join(r["chunk"] for r in all_chunks) == text
    long_chunks = docs_ops.chunk_documents(docs).orderBy("chunk_index").collect()
    assert [r["chunk_length"] for r in long_chunks] == kept


def _reason(spark, chunk, min_words=40):
    df = spark.createDataFrame([(chunk,)], "chunk string")
    return quality.with_reject_reason(df, min_words).first()["reason"]


def test_gate_boundaries(spark):
    assert _reason(spark, " ".join(["abc1"] * 39 + ["abc1x"])) is None  # 40 digits / 200 chars
    assert _reason(spark, " ".join(["abc1"] * 40)) == "digits"          # 40 digits / 199 chars
    assert _reason(spark, " ".join(["word"] * 40)) is None
    assert _reason(spark, " ".join(["word"] * 39)) == "short"
    assert _reason(spark, " ".join(["word"] * 20), 20) is None
    assert _reason(spark, " ".join(["word"] * 19), 20) == "short"
    assert _reason(spark, " ".join(["ab-cde"] * 30 + ["plain"] * 70)) is None
    assert _reason(spark, " ".join(["ab-cde"] * 31 + ["plain"] * 69)) == "hyphens"
    assert _reason(spark, " ".join(["abc-def"] * 100)) is None
    assert _reason(spark, "") == "short"


def test_gate_digit_classes(spark):
    df = spark.createDataFrame([("a²२２3",)], "chunk string")
    ratio = df.select(gate.digit_ratio(F.col("chunk")).alias("r")).first()["r"]
    assert ratio == 4 / 5


def test_short_hyphen_words(spark):
    df = spark.createDataFrame([("y-o-y year-on-year ex-ante Q1-FY",)], "chunk string")
    n = df.select(gate.short_hyphen_words(split_words(F.col("chunk"))).alias("n")).first()["n"]
    assert n == 2


def test_supplementary_digits_and_date_codes(spark):
    df = spark.createDataFrame([("𝟎𝟏-abc x 𝟐",)], "chunk string")
    r = df.select(gate.digit_ratio(F.col("chunk")).alias("r"), strip_date_codes(F.col("chunk")).alias("s")).first()
    assert r["r"] == 3 / len("𝟎𝟏-abc x 𝟐")
    assert r["s"] == " x 𝟐"
