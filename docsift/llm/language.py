"""Language identification by Bayesian evidence fusion.

Four kinds of evidence are combined for each row: how likely each language
makes the text (letter trigrams), the language that the markup declares, the
suffix of the address, and what the host usually serves. How far a
declaration or a suffix can be trusted is counted from the rows themselves.
A host's habit is smoothed towards that of its domain, and the domain's
towards that of all rows, so a host with few rows takes its domain's word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.common import prepare, slices, stage

#: Labelled texts for each language that the trigram model is fitted on, at most.
TRAINING_TEXTS = 400

#: The share of a text's log likelihood that counts: trigrams overlap, so they are no independent witnesses.
TEXT_WEIGHT = 0.3

#: What a host's or domain's own rows are weighed against, in rows.
PRIOR_ROWS = 20.0

#: How likely a text is to be in none of the known languages, before it is read.
UNKNOWN_PRIOR = 1e-6

UNKNOWN = "und"
_BUCKETS = 1 << 15
_HASHES = 1 << 62  # hash values that rows are sampled by; a share of one in billions still picks some
_EVEN = 0.2  # share of every language's trigram odds that is dealt evenly


def _trigrams(text: str | None) -> np.ndarray:
    """Trigram buckets of the text's letters, in lower case, words parted by one space."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode(), np.uint8)
    letter = ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    kept = np.where(letter, raw, np.uint8(32))[letter | np.concatenate([[True], letter[:-1]])].astype(np.uint32)
    return (kept[:-2] * 9973 + kept[1:-1] * 131 + kept[2:]) % _BUCKETS if len(kept) > 4 else np.empty(0, np.uint32)


def fit_trigrams(samples: list[tuple[str, str]]) -> tuple[list[str], np.ndarray]:
    """Languages and their log odds against an even spread of trigrams, one row for each bucket."""
    names = sorted({language for language, _ in samples})
    counts = np.zeros((_BUCKETS, len(names)))
    for language, text in samples:
        counts[:, names.index(language)] += np.bincount(_trigrams(text), minlength=_BUCKETS)
    share = counts / np.maximum(counts.sum(0), 1)
    return names, np.log(_EVEN + (1 - _EVEN) * share * _BUCKETS).astype(np.float32)


def labelled_sample(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                    each: int = TRAINING_TEXTS) -> list[tuple[str, str]]:
    """Whole texts of about ``each`` rows per label, or all if it has fewer, picked by a hash of the key.

    Rows without a text don't count. Raises ``ValueError`` when a label's rows
    give no text, as happens when they share a few keys: its documents would
    be taken for another language.
    """
    named = docs.where(F.col(label).isNotNull() & F.col(key).isNotNull() & (F.col(text) != ""))
    count = named.groupBy(label).count().collect()
    if not count:
        return []
    picked = F.lit(False)
    for row in count:
        below = min(each, row["count"]) * _HASHES // row["count"]
        picked |= (F.col(label) == row[label]) & (F.pmod(F.xxhash64(key), F.lit(_HASHES)) < F.lit(below))
    found = [(r[0], r[1]) for r in named.where(picked).select(label, text).limit(2 * each * len(count)).collect()]
    if missing := {row[label] for row in count} - {name for name, _ in found}:
        raise ValueError(f"no training text for the labels {sorted(missing)}")
    return found


def _evidence(column: str, languages: list[str], rows: DataFrame) -> DataFrame:
    """For each value of ``column``, the log odds of seeing it under each language."""
    n = [F.count_if(F.col("said") == i).cast("double").alias(f"n{i}") for i in range(len(languages))]
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(*n)
    total = counts.agg(*[F.sum(f"n{i}").alias(f"t{i}") for i in range(len(languages))], F.count("*").alias("kinds"))
    odds = [F.log((F.col(f"n{i}") + 0.5) / (F.col(f"t{i}") + 0.5 * F.col("kinds"))) for i in range(len(languages))]
    return counts.join(F.broadcast(total)).select(column, F.array(*odds).alias(f"{column}_odds"))


def _habit(column: str, languages: list[str], rows: DataFrame, above: DataFrame | None) -> DataFrame:
    """For each value of ``column``, the share of each language, smoothed towards ``above``."""
    keys = [column] if above is None else [column, above.columns[0]]
    n = [F.count_if(F.col("said") == i).cast("double").alias(f"n{i}") for i in range(len(languages))]
    counts = rows.where(F.col(column).isNotNull()).groupBy(*keys).agg(*n, F.count("*").alias("rows"))
    if above is None:
        everything = rows.agg(*[F.count_if(F.col("said") == i).alias(f"a{i}") for i in range(len(languages))]).first()
        total = sum(everything) + len(languages)
        prior = F.array(*[F.lit((n + 1) / total) for n in everything])
        joined = counts.withColumn("prior", prior)
    else:
        joined = counts.join(above.withColumnRenamed(f"{above.columns[0]}_share", "prior"), above.columns[0])
    share = [(F.col(f"n{i}") + PRIOR_ROWS * F.col("prior")[i]) / (F.col("rows") + PRIOR_ROWS)
             for i in range(len(languages))]
    return joined.select(column, F.array(*share).alias(f"{column}_share"))


def identify(rows: DataFrame, samples: list[tuple[str, str]], text: str, declared: Column | None = None,
             suffix: Column | None = None, host: Column | None = None, domain: Column | None = None,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns of each row with ``language``, ``confidence`` and ``text_language``.

    ``language`` is ``und`` where the text has no letters (null and empty texts
    too) or reads like none of the sampled languages. Evidence that is missing or
    null says nothing. Repeated rows are judged alike. ``samples`` must name at
    least one language unless ``rows`` is empty.
    """
    prepare(rows.sparkSession)
    languages, odds = fit_trigrams(samples)
    if not languages:
        languages, odds = [UNKNOWN], np.zeros((_BUCKETS, 1), np.float32)
    none = F.lit(None).cast("string")
    asked = rows.select(*keep, *[(none if c is None else c.cast("string")).alias(n) for n, c in (
        ("_declared", declared), ("_suffix", suffix), ("_host", host),
        ("_domain", domain if domain is not None else host))], F.col(text).alias("_text"))
    sent = rows.sparkSession.sparkContext.broadcast(odds)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema[:-1]]
                       + ["likelihood array<double>", "said int", "letters bigint"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in slices(batches, "_text"):
            grams = [_trigrams(t) for t in batch.column("_text").to_pylist()]
            sums = np.array([table[g].sum(0, dtype=np.float64) for g in grams])
            size = np.array([len(g) for g in grams], np.int64)
            said = np.where((size > 0) & (sums.max(1) > 2 * math.log(UNKNOWN_PRIOR)), sums.argmax(1), -1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(list(sums), pa.list_(pa.float64())), pa.array(said, pa.int32()),
                 pa.array(size)], [*batch.schema.names[:-1], "likelihood", "said", "letters"])

    read = stage(asked.mapInArrow(run, schema), "languages")
    even = F.array(*[F.lit(0.0)] * len(languages))
    domains = _habit("_domain", languages, read, None)
    hosts = _habit("_host", languages, read, domains)
    fused = (read.join(_evidence("_declared", languages, read), "_declared", "left")
             .join(_evidence("_suffix", languages, read), "_suffix", "left").join(hosts, "_host", "left"))
    each = lambda i: (TEXT_WEIGHT * F.col("likelihood")[i] + F.coalesce(F.col("_declared_odds"), even)[i]
                      + F.coalesce(F.col("_suffix_odds"), even)[i]
                      + F.coalesce(F.log(F.col("_host_share")[i]), F.lit(-math.log(len(languages)))))
    fused = fused.withColumn("_log", F.array(*[each(i) for i in range(len(languages))]))
    top = F.array_max("_log")
    share = 1 / F.aggregate(F.transform("_log", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, b: a + b)
    known = (F.col("letters") > 0) & (TEXT_WEIGHT * F.array_max("likelihood") > math.log(UNKNOWN_PRIOR))
    names = F.array(*map(F.lit, languages))
    return fused.select(*keep, F.when(known, names[F.array_position("_log", top).cast("int") - 1])
                        .otherwise(UNKNOWN).alias("language"),
                        F.when(known, share).otherwise(F.lit(0.0)).alias("confidence"),
                        F.when(F.col("said") >= 0, names[F.col("said")]).otherwise(UNKNOWN).alias("text_language"))


def page_address(url: str) -> dict[str, Column]:
    """Host, registered domain and suffix of the address in column ``url``."""
    host = F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    parts = F.split(host, r"\.")
    return {"host": host, "domain": F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), "."),
            "suffix": F.element_at(parts, -1)}


def declared_language(page: str) -> Column:
    """The primary language that the markup in column ``page`` declares."""
    found = F.regexp_extract(page, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    return F.nullif(F.lower(found), F.lit(""))
