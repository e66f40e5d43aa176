"""Jobs over the submitted question table: repeats and analyst sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.functions.text import WHITESPACE as _WS, normalize_question
from docsift.sources.tables import read_table

SESSION_GAP_SECONDS = 30 * 60


def repeated_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised questions asked in two or more rows, for caching answers."""
    q = read_table(spark, tables_dir, "questions").select(
        normalize_question(F.col("question")).alias("question"), "analyst", "asked_at")
    q = q.filter(F.col("question").isNotNull() & (F.col("question") != ""))
    return (q.groupBy("question")
            .agg(F.count(F.lit(1)).alias("asks"), F.count_distinct("analyst").alias("analysts"),
                 F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked"))
            .filter(F.col("asks") >= 2))


def session_pieces(events: DataFrame, user_col: str = "analyst", ts_col: str = "asked_at",
                   gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions cut within ``(user, time bucket)`` groups: ``user, start, end, n`` (microseconds).

    Each group is bounded by the bucket length, so a user with a large share
    of all rows is spread over many small groups.
    """
    gap = gap_seconds * 1_000_000
    e = events.select(F.col(user_col).alias("user"), F.unix_micros(F.col(ts_col)).alias("t"))
    e = e.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy("user", "bucket").orderBy("t")
    starts = F.when(F.lag("t").over(w).isNull() | (F.col("t") - F.lag("t").over(w) > gap), 1).otherwise(0)
    e = e.withColumn("piece", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return e.groupBy("user", "bucket", "piece").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n")
    ).select("user", "start", "end", "n")


def merge_pieces(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge session pieces per user: a piece joins the session before it when it
    starts at most ``gap_seconds`` after the latest end so far.

    Pieces may overlap (a late row inside a known session), so the test uses
    the running maximum of earlier ends. A user has at most a few pieces per
    bucket, so this window is bounded by the time span, not by row volume.
    """
    gap = gap_seconds * 1_000_000
    w = Window.partitionBy("user").orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col("start") - prev_end > gap), 1).otherwise(0)
    numbered = pieces.withColumn("session", F.sum(new).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").cast("long").alias("n")
    ).select("user", "start", "end", "n")


def session_view(sessions_df: DataFrame, user_col: str = "analyst") -> DataFrame:
    return sessions_df.select(
        F.col("user").alias(user_col), F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"), F.col("n").alias("questions"))


def sessions(events: DataFrame, user_col: str = "analyst", ts_col: str = "asked_at",
             gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Split each user's events into sessions separated by more than ``gap_seconds``.

    Two phases keep a busy user (say, a service account with a third of all
    rows) from landing in one task: events are sessionised within bounded
    ``(user, hour)`` groups, then the pieces are merged across bucket
    borders per user. A gap of exactly ``gap_seconds`` stays in the session.
    """
    pieces = session_pieces(events, user_col, ts_col, gap_seconds, bucket_seconds)
    return session_view(merge_pieces(pieces, gap_seconds), user_col)


def analyst_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each analyst's questions grouped into sessions split by 30 minutes of silence."""
    return sessions(read_table(spark, tables_dir, "questions"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over a view named ``questions``; tests compare the jobs above
# with these statements.

REPEATED_QUESTIONS_SQL = f"""
WITH q AS (SELECT trim(regexp_replace(lower(question), '{_WS}+', ' ', 'g'), ' ') AS question, analyst, asked_at
           FROM questions)
SELECT question, count(*) AS asks, count(DISTINCT analyst) AS analysts, min(asked_at) AS first_asked,
       max(asked_at) AS last_asked
FROM q WHERE question IS NOT NULL AND question <> '' GROUP BY question HAVING count(*) >= 2
"""

ANALYST_SESSIONS_SQL = """
WITH o AS (
  SELECT analyst, asked_at,
         CASE WHEN lag(asked_at) OVER w IS NULL
                OR epoch_us(asked_at) - epoch_us(lag(asked_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
  FROM questions WINDOW w AS (PARTITION BY analyst ORDER BY asked_at)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY analyst ORDER BY asked_at ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT analyst, min(asked_at) AS session_start, max(asked_at) AS session_end, count(*) AS questions
FROM s GROUP BY analyst, sid
"""
