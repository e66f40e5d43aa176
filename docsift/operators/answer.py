"""Context blocks, prompts, answers and query-log entries for ranked hits.

A language model is any callable ``list[str] -> list[str]`` mapping prompts
to answers. It runs on the executors in Arrow batches, once per question;
its output is written before it is used twice (answers and log), so a
question is never sent to the model again by a later action.

:class:`FirstPassageGenerator` is an offline stand-in that answers with the
first context passage, or the refusal sentence when there is no context. It
exercises the dataflow and says nothing about answer quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.session import ship_package

REFUSAL = "I cannot find this in the provided documents."

# Default instructions placed before the context: the assistant's role,
# answering only from the context, citing the source, and the refusal.
DEFAULT_PREAMBLE = "\n".join([
    "You are an assistant to a financial analyst.",
    "Answer only from the numbered context below.",
    "Name the source you used, for example Source 2.",
    f"If the context does not hold the answer, reply exactly: {REFUSAL}",
])

LOG_CHUNK_CHARS = 200


def passage(rank: Column, chunk_index: Column, text: Column) -> Column:
    """One context block: ``Source <rank> (chunk <index>):`` LF text LF LF."""
    return F.concat(F.lit("Source "), rank.cast("string"), F.lit(" (chunk "), chunk_index.cast("string"),
                    F.lit("):\n"), text, F.lit("\n\n"))


def contexts(hits: DataFrame, text_col: str = "chunk_text") -> DataFrame:
    """``query_id, context``: each question's hits concatenated in rank order.

    The group per question holds at most k hits, so collecting it is bounded.
    """
    blocks = F.array_sort(F.collect_list(F.struct("rank", "chunk_index", text_col)))
    return hits.groupBy("query_id").agg(
        F.array_join(F.transform(blocks, lambda h: passage(h["rank"], h["chunk_index"], h[text_col])), "")
        .alias("context"))


def with_context(questions: DataFrame, hits: DataFrame, text_col: str = "chunk_text") -> DataFrame:
    """Questions with their context; a question without hits gets ''."""
    return (questions.join(contexts(hits, text_col), "query_id", "left")
            .withColumn("context", F.coalesce(F.col("context"), F.lit(""))))


def prompt(context: Column, question: Column, preamble: str = DEFAULT_PREAMBLE) -> Column:
    """The answer prompt: preamble, numbered context, then the question."""
    return F.concat(F.lit(preamble + "\n\nContext:\n"), context, F.lit("\n\nQuestion: "), question,
                    F.lit("\n\nAnswer:"))


def hit_arrays(hits: DataFrame, fields: list[str]) -> DataFrame:
    """``query_id, hits``: the chosen hit fields in rank order."""
    return hits.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("hits"))


class FirstPassageGenerator:
    """Answers with the first passage of the context, or the refusal.

    The passage is taken from the ordered passages where they are given, since
    a passage may itself hold text that looks like the start of the next one.
    """

    takes_passages = True

    def __call__(self, prompts: list[str], passages: list[list[str]] | None = None) -> list[str]:
        if passages is None:
            return [self._answer(p) for p in prompts]
        return [p[0].removesuffix("\n\n") if len(p) else REFUSAL for p in passages]

    @staticmethod
    def _answer(p: str) -> str:
        marker = "\nContext:\n"
        start = p.find(marker)
        if start < 0:
            return REFUSAL
        body = p[start + len(marker):]
        if not body.startswith("Source 1 (chunk "):
            return REFUSAL
        ends = [i for i in (body.find("\n\nSource 2 (chunk "), body.find("\n\n\n\nQuestion: ")) if i >= 0]
        return body[:min(ends)] if ends else body


def generate(df: DataFrame, prompt_col: str, generator, out_col: str = "answer",
             passages_col: str | None = None) -> DataFrame:
    """Add ``out_col`` with the generator's answer to each prompt (one call per row).

    A generator whose ``takes_passages`` is true is also given the ordered
    passages in ``passages_col``.
    """
    both = passages_col is not None and getattr(generator, "takes_passages", False)
    ship_package(df.sparkSession)
    fields = [f for f in df.schema.fields]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"`{out_col}` string"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if hasattr(generator, "setup"):
            generator.setup()
        for batch in batches:
            given = [batch[c].tolist() for c in ([prompt_col, passages_col] if both else [prompt_col])]
            batch[out_col] = list(generator(*given)) if len(batch) else []
            yield batch

    return df.mapInPandas(run, schema)


def log_entries(answers: DataFrame, started_at: str, text_col: str = "chunk_text") -> DataFrame:
    """Query-log entries for answered questions.

    ``answers`` holds ``question, answer`` and ``log_hits`` (rank, source,
    chunk_index, score and the chunk text) in rank order. ``started_at`` is
    the run's start as naive ISO text with microseconds, shared by all
    entries. Chunks are cut to their first 200 code points.
    """
    retrieved = F.transform("log_hits", lambda h: F.struct(
        h["rank"].alias("rank"), h["source"].alias("source"), h["chunk_index"].alias("chunk_index"),
        h["score"].alias("score"), F.substring(h[text_col], 1, LOG_CHUNK_CHARS).alias("chunk")))
    return answers.select(F.lit(started_at).alias("timestamp"), "question",
                          retrieved.alias("retrieved_chunks"), "answer")
