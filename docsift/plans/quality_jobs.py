"""Retrieval quality over time: figures of any period from daily summaries, and alarms on lasting changes.

A day's summary holds its number of entries, a HyperLogLog sketch of its
questions and a KLL sketch of its best scores. Sketches merge, so the figures
of a week or a quarter come from its days' summaries and no log line is read
again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions.text import normalize_question
from docsift.plans.log_jobs import daily_quality
from docsift.session import new_run_dir
from docsift.sources import query_logs as ql
from docsift.sources.tables import read_table

#: Days that a period covers, up to and including its last one.
PERIODS = (7, 28, 91)

#: Sketch sizes: about 0.8% standard error of distinct questions, 0.3% of rank.
QUESTION_LG_K, SCORE_K = 14, 1000

#: Days that set a series' normal level, the drift that is let pass, and the sum that raises an alarm
#: (both in standard deviations), and the smallest standard deviation assumed.
BASELINE_DAYS, DRIFT, THRESHOLD, LEAST_DEVIATION = 30, 0.5, 5.0, 0.001


# ---------------------------------------------------------------- periods

def summarise_days(entries: DataFrame) -> DataFrame:
    """One mergeable summary for each day with entries: ``day, entries, questions, n_scores, scores``.

    ``questions`` sketches the different non-empty questions and ``scores``
    the rank-1 scores that are numbers; it is null on days without any.
    """
    asked = normalize_question(F.col("question"))
    per_entry = entries.select(
        F.to_date("ts").alias("day"), F.when(asked != "", asked).alias("question"),
        F.transform(F.filter("hits", lambda h: (h["rank"] == 1) & ~F.isnan(h["score"])), lambda h: h["score"])
        .alias("best"))
    counts = per_entry.groupBy("day").agg(
        F.count("*").alias("entries"), F.hll_sketch_agg("question", QUESTION_LG_K).alias("questions"))
    scores = per_entry.select("day", F.explode("best").alias("score")).groupBy("day").agg(
        F.count("*").alias("n_scores"), F.kll_sketch_agg_double("score", SCORE_K).alias("scores"))
    return counts.join(scores, "day", "left").select(
        "day", "entries", "questions", F.coalesce("n_scores", F.lit(0)).alias("n_scores"), "scores")


def save_summaries(summaries: DataFrame, path: str) -> DataFrame:
    """Add daily summaries to the table at ``path``; each takes the place of the day's earlier one."""
    summaries.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)
    return read_summaries(summaries.sparkSession, path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest saved summary of every day."""
    columns = ["entries", "questions", "n_scores", "scores"]
    saved = spark.read.parquet(path)
    newest = saved.groupBy("day").agg(F.max_by(F.struct(*columns), "saved_at").alias("s"))
    return newest.select("day", "s.*")


def merged_periods(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Figures for each period length ending on every day from the first to the last summary.

    ``day, days, entries, questions, scores, p50, p90``. A question asked on
    several days of a period counts once. Periods without entries have zeros,
    and those without scores null quantiles.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"), "last")
    calendar = days.select("day", F.explode(F.array(*map(F.lit, periods))).alias("days"))
    ends = F.explode(F.sequence("day", F.least(F.date_add("day", F.col("days") - 1), F.col("last"))))
    covered = (summaries.crossJoin(F.broadcast(span.select("last")))  # one row
               .withColumn("days", F.explode(F.array(*map(F.lit, periods)))).withColumn("end", ends))
    merged = covered.groupBy(F.col("end").alias("day"), "days").agg(
        F.sum("entries").alias("entries"), F.hll_sketch_estimate(F.hll_union_agg("questions")).alias("questions"),
        F.sum("n_scores").alias("scores"), F.kll_merge_agg_double("scores").alias("sketch"))
    quantile = lambda q: F.when(F.col("scores") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return calendar.join(merged, ["day", "days"], "left").select(
        "day", "days", count("entries"), count("questions"), count("scores"),
        quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def rolling_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the last week, four weeks and quarter of every day, from summaries saved once a day."""
    entries = ql.log_entries(read_table(spark, tables_dir, "query_logs"))
    return merged_periods(save_summaries(summarise_days(entries), new_run_dir(spark, "daily-summaries") + "/days"))


# ---------------------------------------------------------------- alarms

def _alarms(days: list, values: np.ndarray) -> Iterator[tuple]:
    """``started, raised, expected, observed`` of each lasting rise of ``values``."""
    start = 0
    while start + BASELINE_DAYS < len(values):
        base = values[start:start + BASELINE_DAYS]
        mean, deviation = base.mean(), max(base.std(ddof=1), LEAST_DEVIATION)
        total, began, raised = 0.0, None, None
        for i in range(start + BASELINE_DAYS, len(values)):
            total = max(0.0, total + (values[i] - mean) / deviation - DRIFT)
            began = None if total == 0 else i if began is None else began
            if total > THRESHOLD:
                raised = i
                break
        if raised is None:
            return
        yield days[began], days[raised], mean, values[began:raised + 1].mean()
        start = raised + 1


def series_alarms(series: DataFrame) -> DataFrame:
    """Days on which a daily figure had changed for good: ``series, started, raised, expected, observed``.

    ``series`` has ``series, day, value, watch``, where ``watch`` is ``fall``
    or ``rise``; null values are left out. The first 30 days set what is
    expected. From then on, deviations beyond half a standard deviation add
    up while they last, and an alarm is raised when their sum exceeds 5. The
    series then starts over with a new level. One task reads one series, which
    has a row for each day.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        sign = -1.0 if rows["watch"].iloc[0] == "fall" else 1.0
        found = [(rows["series"].iloc[0], a, b, sign * m, sign * o)
                 for a, b, m, o in _alarms(rows["day"].tolist(), sign * rows["value"].to_numpy(float))]
        return pd.DataFrame(found, columns=["series", "started", "raised", "expected", "observed"])

    return series.where(F.col("value").isNotNull()).groupBy("series").applyInPandas(
        run, "series string, started date, raised date, expected double, observed double")


def quality_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms for best scores that fell and refusals that rose for good, from the query log."""
    daily = daily_quality(ql.log_entries(read_table(spark, tables_dir, "query_logs")))
    watched = [("top1", "mean_top1", "fall"), ("refusals", "refusal_share", "rise")]
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("series"), F.col(c).alias("value"), F.lit(way).alias("watch"))
                              for name, c, way in watched]))
    return series_alarms(daily.select("day", rows))
