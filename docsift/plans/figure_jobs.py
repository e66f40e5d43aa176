"""Figures: those in report tables with their labels, and those in answers that no passage backs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions.text import WHITESPACE, split_words
from docsift.operators import documents as docs_ops
from docsift.plans.log_jobs import LOG_ENTRIES_SQL
from docsift.session import new_run_dir
from docsift.sources import query_logs as ql
from docsift.sources.tables import read_table

_NUMBER = r"[0-9]+(?:,[0-9]+)*(?:\.[0-9]+(?:,[0-9]+)*)?%?"
#: A word that is a figure of a table; a minus sign or parentheses make it negative.
TABLE_FIGURE = rf"^(?:-?{_NUMBER}|\({_NUMBER}\))$"

#: A figure anywhere in a text, and what an answer writes to name its sources.
TEXT_FIGURE = r"[0-9]+(?:[.,][0-9]+)*"
SOURCE_NUMBERS = r"Source [0-9]+|\(chunk [0-9]+\)"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- tables in reports

def table_figures(pages: DataFrame) -> DataFrame:
    """The runs of figures in table rows: ``source, page, line, position, label, values``.

    ``pages`` has ``source, page, text``. A line is a table row if it has at
    least two figures and more figures than other words. ``label`` holds the
    words before a run, back to the run before it, or null. Lines, and runs
    within a line, are numbered from 1.
    """
    lines = pages.select("source", "page", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    words = lines.select("source", "page", (F.col("line") + 1).alias("line"), split_words(F.col("text")).alias("words"))
    known = words.withColumn("figure", F.transform("words", lambda w: w.rlike(TABLE_FIGURE)))
    count = F.size(F.filter("figure", lambda f: f))
    rows = known.where((count >= 2) & (2 * count > F.size("words")))
    # A run starts, or ends, at a figure whose neighbour on that side is none.
    place = F.sequence(F.lit(1), F.size("words"))
    at = lambda i: F.coalesce(F.get("figure", i - 1), F.lit(False))
    rows = rows.select("*", F.filter(place, lambda i: at(i) & ~at(i - 1)).alias("starts"),
                       F.filter(place, lambda i: at(i) & ~at(i + 1)).alias("ends"))
    runs = rows.select("*", F.posexplode("starts").alias("run", "start"))
    before = F.coalesce(F.get("ends", F.col("run") - 1), F.lit(0))  # where the run before this one ends
    label = F.slice("words", before + 1, F.col("start") - before - 1)
    figures = F.slice("words", "start", F.get("ends", F.col("run")) - F.col("start") + 1)
    return runs.select("source", "page", "line", (F.col("run") + 1).alias("position"),
                       F.when(F.size(label) > 0, F.array_join(label, " ")).alias("label"),
                       F.transform(figures, _value).alias("values"))


def _value(figure: Column) -> Column:
    size = F.translate(figure, "-(),%", "").cast("double")
    return F.when(figure.rlike(r"^[-(]"), -size).otherwise(size)


def extract_figures(files: DataFrame, run_dir: str, extractor=None) -> DataFrame:
    """Write the table figures of all report files to ``run_dir/figures``.

    Files that can't be read are listed, with the reason, in
    ``run_dir/errors``. Each file is read once.
    """
    found = docs_ops.extract(docs_ops.select_files(files), extractor)
    pages = _written(found.select("source", "error", F.posexplode_outer("pages").alias("page", "text")), run_dir + "/pages")
    _written(pages.where("error is not null").select(F.col("source").alias("path"), "error"), run_dir + "/errors")
    good = pages.where("error is null and page is not null")
    return _written(table_figures(good.select("source", (F.col("page") + 1).alias("page"), "text")), run_dir + "/figures")


def extract_table_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures in the tables of all report files, with their labels."""
    return extract_figures(read_table(spark, tables_dir, "report_files"), new_run_dir(spark, "table-figures"))


# ---------------------------------------------------------------- figures in answers

def figures_in(text: Column) -> Column:
    """The different figures of a text, without commas."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TEXT_FIGURE), F.lit(0)),
                                        lambda f: F.translate(f, ",", "")))


def unbacked_figures(entries: DataFrame, vectors: DataFrame) -> DataFrame:
    """For each answer its ``figures``, and the ``missing`` ones that stand in no passage of its hits.

    ``ts, question, answer, figures, missing``, refusals left out. A hit's
    passages are all stored texts of its source and chunk index; where there
    are none, the logged chunk stands in. Figures compare as text, so ``1.50``
    isn't ``1.5``.
    """
    run_dir = new_run_dir(entries.sparkSession, "answer-figures")
    said = figures_in(F.regexp_replace("answer", SOURCE_NUMBERS, ""))
    answers = _written(entries.where(F.col("answer") != ql.REFUSAL).select(
        F.monotonically_increasing_id().alias("entry"), "ts", "question", "answer", "hits",
        F.array_sort(said).alias("figures")), run_dir + "/answers")  # written, so that the numbers hold
    key = ["source", "chunk_index"]
    texts = vectors.select(*key, "chunk_text").dropna().distinct()
    stored = (texts.select(*key, F.explode_outer(figures_in(F.col("chunk_text"))).alias("figure"))
              .groupBy(*key).agg(F.collect_set("figure").alias("stored")))
    hits = answers.where(F.size("figures") > 0).select("entry", F.inline("hits")).select(
        "entry", *key, figures_in(F.col("chunk")).alias("logged"))
    backed = (hits.join(stored, key, "left").groupBy("entry")
              .agg(F.flatten(F.collect_list(F.coalesce("stored", "logged"))).alias("backed")))
    none = F.array().cast("array<string>")
    return answers.join(backed, "entry", "left").select(
        "ts", "question", "answer", "figures", F.array_except("figures", F.coalesce("backed", none)).alias("missing"))


def check_answer_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures in the logged answers that none of the retrieved passages holds."""
    return unbacked_figures(ql.log_entries(read_table(spark, tables_dir, "query_logs")),
                            read_table(spark, tables_dir, "chunk_vectors"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over views named after the input tables; tests compare the jobs above with these statements.

EXTRACT_TABLE_FIGURES_SQL = f"""
WITH f AS (SELECT path AS source, string_split(try(decode(content)), chr(12)) AS pages FROM report_files
           WHERE lower(path) LIKE '%.pdf' AND octet_length(content) > 0),
p AS (SELECT source, unnest(range(1, len(pages) + 1)) AS page, string_split(unnest(pages), chr(10)) AS lines FROM f),
l AS (SELECT source, page, unnest(range(1, len(lines) + 1)) AS line,
             list_filter(regexp_split_to_array(unnest(lines), '{WHITESPACE}+'), lambda w: w <> '') AS words FROM p),
w AS (SELECT source, page, line, unnest(range(1, len(words) + 1)) AS i, unnest(words) AS word FROM l),
k AS (SELECT *, regexp_matches(word, '{TABLE_FIGURE}') AS figure FROM w),
s AS (SELECT *, figure AND NOT lag(figure, 1, false) OVER (PARTITION BY source, page, line ORDER BY i) AS starts,
             avg(figure::INT) OVER (PARTITION BY source, page, line) AS share,
             count(*) FILTER (figure) OVER (PARTITION BY source, page, line) AS figures FROM k),
r AS (SELECT *, sum(starts::INT) OVER (PARTITION BY source, page, line ORDER BY i) + (NOT figure)::INT AS run
      FROM s WHERE share > 0.5 AND figures >= 2)
SELECT source, page::INT AS page, line::INT AS line, run::INT AS position,
       string_agg(word, ' ' ORDER BY i) FILTER (NOT figure) AS label,
       list(CASE WHEN word[1] IN ('-', '(') THEN -1 ELSE 1 END * TRY_CAST(translate(word, '-(),%', '') AS DOUBLE)
            ORDER BY i)
         FILTER (figure) AS "values"
FROM r GROUP BY source, page, line, run HAVING bool_or(figure)
"""

_FIGURES_SQL = (f"list_distinct(list_transform(regexp_extract_all({{}}, '{TEXT_FIGURE}'), "
                "lambda f: replace(f, ',', '')))")

CHECK_ANSWER_FIGURES_SQL = f"""
WITH e AS ({LOG_ENTRIES_SQL}),
a AS MATERIALIZED (
  SELECT row_number() OVER () AS entry, ts, question, answer, hits,
         list_sort({_FIGURES_SQL.format(f"regexp_replace(answer, '{SOURCE_NUMBERS}', '', 'g')")}) AS figures
  FROM e WHERE answer <> '{ql.REFUSAL}'),
s AS (SELECT source, chunk_index, flatten(list({_FIGURES_SQL.format("chunk_text")})) AS stored FROM chunk_vectors
      WHERE source IS NOT NULL AND chunk_index IS NOT NULL AND chunk_text IS NOT NULL GROUP BY source, chunk_index),
h AS (SELECT entry, unnest(hits) AS hit FROM a),
b AS (SELECT entry, flatten(list(COALESCE(s.stored, {_FIGURES_SQL.format("h.hit.chunk")}))) AS backed
      FROM h LEFT JOIN s ON s.source = h.hit.source AND s.chunk_index = h.hit.chunk_index GROUP BY entry)
SELECT ts, question, answer, figures,
       list_filter(figures, lambda f: NOT list_contains(COALESCE(b.backed, []), f)) AS missing
FROM a LEFT JOIN b USING (entry)
"""
