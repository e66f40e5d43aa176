"""Query-log analytics: loading hits, retrieval quality over time, usage.

Every job starts from the distinct valid log entries (identical lines count
once). Days are calendar days of the naive timestamp text, with no time
zone shift. Aggregations combine map-side, so a popular question or a busy
day costs one shuffle row per partition, not one per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.functions.text import NON_WHITESPACE as _NON_WS, WHITESPACE as _WS, normalize_question
from docsift.session import new_run_dir
from docsift.sources import query_logs as ql
from docsift.sources.tables import read_table

REFUSAL = ql.REFUSAL
TOP_QUESTIONS = 10


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ql.log_entries(read_table(spark, tables_dir, "query_logs"))


def _top1(hits):
    """Score of the rank-1 hit of an entry, or null."""
    return F.try_element_at(F.filter(hits, lambda h: h["rank"] == 1), F.lit(1))["score"]


def _finite(x):
    return F.when(~F.isnan(x), x)


def load_log(logs: DataFrame, hits_path: str, quarantine_path: str) -> DataFrame:
    """Load log lines into a hit table at ``hits_path``, setting invalid lines aside.

    Returns the hit table read back.
    """
    ql.invalid_lines(logs).write.mode("append").parquet(quarantine_path)
    return write_hit_table(ql.hit_rows(ql.log_entries(logs)), hits_path)


def load_query_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hit of each distinct valid entry (NaN scores kept), written as a table."""
    run = new_run_dir(spark, "hits")
    return load_log(read_table(spark, tables_dir, "query_logs"), run + "/hits", run + "/quarantine")


def write_hit_table(hits: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write the hit rows as a Parquet table and read it back."""
    hits.write.mode(mode).parquet(path)
    return hits.sparkSession.read.parquet(path)


def quarantine_query_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank log lines that cannot be loaded, unchanged."""
    return ql.invalid_lines(read_table(spark, tables_dir, "query_logs"))


def daily_quality(entries: DataFrame) -> DataFrame:
    """Per day: entries, mean top-1 score, mean hit score and refusal share."""
    per_entry = entries.select(
        F.to_date("ts").alias("day"),
        _finite(_top1(F.col("hits"))).alias("top1"),
        F.aggregate(F.filter("hits", lambda h: ~F.isnan(h["score"])), F.lit(0.0),
                    lambda acc, h: acc + h["score"]).alias("score_sum"),
        F.size(F.filter("hits", lambda h: ~F.isnan(h["score"]))).alias("score_n"),
        (F.col("answer") == REFUSAL).alias("refused"))
    return (per_entry.groupBy("day")
            .agg(F.count(F.lit(1)).alias("queries"), F.avg("top1").alias("mean_top1"),
                 F.sum("score_sum").alias("_s"), F.sum("score_n").alias("_n"),
                 F.avg(F.col("refused").cast("double")).alias("refusal_share"))
            .select("day", "queries", "mean_top1",
                    F.try_divide(F.col("_s"), F.col("_n").cast("double")).alias("mean_score"),
                    "refusal_share"))


def retrieval_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily query volume, mean top-1 and mean scores, and refusal share."""
    return daily_quality(_entries(spark, tables_dir))


def score_quantiles_daily(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Daily median and 90th percentile of top-1 scores (rank error within 1/accuracy)."""
    e = _entries(spark, tables_dir).select(F.to_date("ts").alias("day"), _finite(_top1(F.col("hits"))).alias("s"))
    return (e.filter(F.col("s").isNotNull()).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("s", [0.5, 0.9], accuracy).alias("q"))
            .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def distinct_questions_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Entries per day and an estimate of the distinct normalised questions."""
    e = _entries(spark, tables_dir).select(F.to_date("ts").alias("day"),
                                           normalize_question(F.col("question")).alias("q"))
    return e.groupBy("day").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct(F.when(F.col("q") != "", F.col("q")), rsd).alias("questions"))


def chunk_retrieval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored chunk: times retrieved, best rank and mean score."""
    h = ql.hit_rows(_entries(spark, tables_dir)).filter(F.col("source").isNotNull() & F.col("rank").isNotNull())
    return (h.groupBy("source", "chunk_index")
            .agg(F.count(F.lit(1)).alias("retrievals"), F.min("rank").alias("best_rank"),
                 F.avg(_finite(F.col("score"))).alias("mean_score")))


def never_retrieved_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored chunk keys that no logged hit has retrieved."""
    v = read_table(spark, tables_dir, "chunk_vectors")
    keys = v.filter(F.col("source").isNotNull() & F.col("chunk_index").isNotNull()) \
        .select("source", "chunk_index").distinct()
    hits = ql.hit_rows(_entries(spark, tables_dir)).filter(F.col("source").isNotNull()) \
        .select("source", "chunk_index").distinct()
    return keys.join(hits, ["source", "chunk_index"], "left_anti")


def cited_sources(entries: DataFrame) -> DataFrame:
    """Each answer that is no refusal with the numbers it cites, ascending, and its number of hits.

    ``valid`` is true when it cites a source and only numbers of its own hits.
    """
    nums = F.regexp_extract_all(F.col("answer"), F.lit("Source ([0-9]+)"), 1)
    cited = F.array_sort(F.array_distinct(F.transform(nums, lambda n: n.try_cast("int"))))
    valid = (F.size("cited") > 0) & F.forall("cited", lambda n: n.isNotNull() & (n >= 1) & (n <= F.col("n_hits")))
    return (entries.filter(F.col("answer") != REFUSAL)
            .select("ts", "question", cited.alias("cited"), F.size("hits").alias("n_hits"))
            .withColumn("valid", F.coalesce(valid, F.lit(False))))


def answer_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources cited by each non-refusal answer, and whether they exist among its hits."""
    return cited_sources(_entries(spark, tables_dir)).drop("n_hits")


def citations_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rank, how many answers were shown a passage there, cited it, or needed none below it.

    Every answer counts once at each of its ranks, and the counts are
    combined before the shuffle. The window then runs over one row per rank.
    """
    e = cited_sources(_entries(spark, tables_dir)).filter("valid")
    ranks = e.select("cited", F.explode(F.sequence(F.lit(1), F.col("n_hits"))).alias("rank"))
    counts = ranks.groupBy("rank").agg(
        F.count(F.lit(1)).alias("shown"),
        F.count_if(F.array_contains("cited", F.col("rank"))).alias("cited"),
        F.count_if(F.array_max("cited") == F.col("rank")).alias("last"))
    every = Window.orderBy("rank")
    so_far = F.sum("last").over(every.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("last").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select("rank", "shown", "cited", (so_far / total).alias("enough"))


def top_questions_daily(spark: SparkSession, tables_dir: str, n: int = TOP_QUESTIONS) -> DataFrame:
    """Each day's ``n`` most asked normalised questions."""
    e = (_entries(spark, tables_dir)
         .select(F.to_date("ts").alias("day"), normalize_question(F.col("question")).alias("question"))
         .filter(F.col("question") != ""))
    counts = e.groupBy("day", "question").agg(F.count(F.lit(1)).alias("asks"))
    w = Window.partitionBy("day").orderBy(F.col("asks").desc(), F.col("question").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n).select("day", "rank", "question", "asks"))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised questions refused at least once, with asks and the best refused top-1 score."""
    e = _entries(spark, tables_dir).select(
        normalize_question(F.col("question")).alias("question"),
        (F.col("answer") == REFUSAL).alias("refused"),
        _finite(_top1(F.col("hits"))).alias("top1"))
    return (e.groupBy("question")
            .agg(F.count(F.lit(1)).alias("asks"), F.count_if("refused").alias("refusals"),
                 F.max(F.when(F.col("refused"), F.col("top1"))).alias("best_top1"))
            .filter(F.col("refusals") > 0))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over a view named ``query_logs``; tests compare the jobs above
# with these statements.

LOG_ENTRIES_SQL = f"""
WITH l AS (SELECT DISTINCT line FROM query_logs WHERE regexp_matches(line, '{_NON_WS}')),
p AS (SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM l),
e AS (
  SELECT
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) END AS ts,
    CASE WHEN json_type(j, '$.question') = 'VARCHAR' THEN json_extract_string(j, '$.question') END AS question,
    CASE WHEN json_type(j, '$.answer') = 'VARCHAR' THEN json_extract_string(j, '$.answer') END AS answer,
    from_json(COALESCE(
      CASE WHEN json_type(j, '$.retrieved_chunks') = 'ARRAY' THEN json_extract(j, '$.retrieved_chunks') END,
      CASE WHEN json_type(j, '$.retrived_chunks') = 'ARRAY' THEN json_extract(j, '$.retrived_chunks') END),
      '[{{"rank": "INTEGER", "source": "VARCHAR", "chunk_index": "BIGINT", "score": "DOUBLE",
         "chunk": "VARCHAR"}}]') AS hits,
    j
  FROM p
)
SELECT ts, question, hits, answer FROM e
WHERE ts IS NOT NULL AND question IS NOT NULL AND answer IS NOT NULL AND hits IS NOT NULL
  AND len(list_filter(CAST(COALESCE(
        CASE WHEN json_type(j, '$.retrieved_chunks') = 'ARRAY' THEN json_extract(j, '$.retrieved_chunks') END,
        CASE WHEN json_type(j, '$.retrived_chunks') = 'ARRAY' THEN json_extract(j, '$.retrived_chunks') END)
        AS JSON[]), lambda h: json_type(h, '$.rank') NOT IN ('UBIGINT', 'BIGINT')
                             OR json_type(h, '$.chunk_index') NOT IN ('UBIGINT', 'BIGINT')
                             OR json_type(h, '$.score') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                             OR json_type(h, '$.chunk') <> 'VARCHAR'
                             OR COALESCE(json_type(h, '$.source'), 'NULL') NOT IN ('NULL', 'VARCHAR'))) = 0
  AND len(list_filter(hits, lambda h: h IS NULL OR h.rank IS NULL OR h.chunk_index IS NULL
                                    OR h.score IS NULL OR h.chunk IS NULL)) = 0
"""

_TOP1_SQL = "list_filter(hits, lambda h: h.rank = 1)[1].score"

LOAD_QUERY_LOG_SQL = f"""
WITH e AS ({LOG_ENTRIES_SQL}),
u AS (SELECT ts, question, answer, unnest(CASE WHEN len(hits) = 0 THEN [NULL] ELSE hits END) AS h FROM e)
SELECT ts, question, h.rank AS rank, h.source AS source, h.chunk_index AS chunk_index, h.score AS score,
       h.chunk AS chunk, answer
FROM u
"""

RETRIEVAL_QUALITY_SQL = f"""
WITH e AS ({LOG_ENTRIES_SQL}),
d AS (
  SELECT CAST(ts AS DATE) AS day, {_TOP1_SQL} AS top1, hits, answer = '{REFUSAL}' AS refused FROM e
),
s AS (SELECT day, unnest(hits).score AS score FROM d)
SELECT d.day, count(*) AS queries, avg(CASE WHEN NOT isnan(top1) THEN top1 END) AS mean_top1,
       (SELECT avg(score) FROM s WHERE s.day = d.day AND NOT isnan(score)) AS mean_score,
       avg(CASE WHEN refused THEN 1.0 ELSE 0.0 END) AS refusal_share
FROM d GROUP BY d.day
"""

CHUNK_RETRIEVAL_COUNTS_SQL = f"""
WITH h AS (SELECT * FROM ({LOAD_QUERY_LOG_SQL}) WHERE source IS NOT NULL AND rank IS NOT NULL)
SELECT source, chunk_index, count(*) AS retrievals, min(rank) AS best_rank,
       avg(CASE WHEN NOT isnan(score) THEN score END) AS mean_score
FROM h GROUP BY source, chunk_index
"""

NEVER_RETRIEVED_CHUNKS_SQL = f"""
SELECT DISTINCT source, chunk_index FROM chunk_vectors v
WHERE source IS NOT NULL AND chunk_index IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({LOAD_QUERY_LOG_SQL}) h
                  WHERE h.source = v.source AND h.chunk_index = v.chunk_index)
"""

ANSWER_CITATIONS_SQL = f"""
WITH e AS ({LOG_ENTRIES_SQL} AND answer <> '{REFUSAL}'),
c AS (
  SELECT ts, question, len(hits) AS n_hits,
         list_sort(list_distinct(list_transform(regexp_extract_all(answer, 'Source ([0-9]+)', 1),
                                                lambda n: TRY_CAST(n AS INTEGER)))) AS cited
  FROM e
)
SELECT ts, question, cited,
       len(cited) > 0 AND len(list_filter(cited, lambda n: n IS NULL OR n < 1 OR n > n_hits)) = 0 AS valid
FROM c
"""

_NORMALISED_QUESTION_SQL = f"trim(regexp_replace(lower(question), '{_WS}+', ' ', 'g'), ' ')"

TOP_QUESTIONS_DAILY_SQL = f"""
WITH e AS ({LOG_ENTRIES_SQL}),
q AS (SELECT CAST(ts AS DATE) AS day, {_NORMALISED_QUESTION_SQL} AS question FROM e),
c AS (SELECT day, question, count(*) AS asks FROM q WHERE question <> '' GROUP BY day, question),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY asks DESC, question ASC) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, question, asks FROM r WHERE rank <= 10
"""

UNANSWERED_QUESTIONS_SQL = f"""
WITH e AS ({LOG_ENTRIES_SQL}),
q AS (SELECT {_NORMALISED_QUESTION_SQL} AS question, answer = '{REFUSAL}' AS refused,
             {_TOP1_SQL} AS top1 FROM e)
SELECT question, count(*) AS asks, count(*) FILTER (WHERE refused) AS refusals,
       max(CASE WHEN refused AND NOT isnan(top1) THEN top1 END) AS best_top1
FROM q GROUP BY question HAVING count(*) FILTER (WHERE refused) > 0
"""

DISTINCT_QUESTIONS_DAILY_SQL = f"""
WITH e AS ({LOG_ENTRIES_SQL}),
q AS (SELECT CAST(ts AS DATE) AS day, {_NORMALISED_QUESTION_SQL} AS question FROM e)
SELECT day, count(*) AS entries, count(DISTINCT CASE WHEN question <> '' THEN question END) AS questions
FROM q GROUP BY day
"""

QUARANTINE_QUERY_LOG_SQL = f"""
WITH l AS (SELECT log_path, line_no, line FROM query_logs WHERE regexp_matches(line, '{_NON_WS}'))
SELECT log_path, line_no, line FROM l
WHERE line NOT IN (SELECT j FROM ({LOG_ENTRIES_SQL.replace("SELECT ts, question, hits, answer FROM e",
                                                          "SELECT j FROM e")}))
"""
