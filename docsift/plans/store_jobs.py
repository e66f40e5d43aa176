"""Indexing jobs: gated chunks to embedded vector-store rows, and store checks.

Two indexing variants share one plan and differ by parameters:

* cloud: gate minimum 20 words, new rows appended to the store;
* local: gate minimum 40 words, the whole store rewritten.

Model output is written once and read back before it is split into
appended rows and counts, so no chunk is embedded twice even when several
results are taken from one run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docsift import schemas
from docsift.functions import gate
from docsift.functions.vectors import as_double_vector
from docsift.operators import quality, store as store_ops
from docsift.operators.backfill import UnreliableEncoder, backfill
from docsift.operators.embed import HashingEncoder, embed, embed_with_retry as embed_retrying, spread
from docsift.operators.search import searchable_store, usable_row
from docsift.plans.chunk_jobs import gate_reason_sql
from docsift.session import new_run_dir
from docsift.sources import chunk_lines as cl
from docsift.sources.tables import read_table

STORE_COLUMNS = ["doc_id", "source", "chunk_index", "chunk_text", "embedding"]


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "chunk_lines")


def _vectors(spark, tables_dir):
    return read_table(spark, tables_dir, "chunk_vectors")


def gated_records(lines: DataFrame, min_words: int) -> DataFrame:
    """Distinct chunk records of well-formed lines that pass the gate."""
    return quality.passing(cl.chunk_records(lines, cluster_by_key=True), min_words) \
        .select("source", "chunk_index", "chunk")


def indexable_rows(lines: DataFrame, min_words: int, prefix=None) -> DataFrame:
    """Store rows (without vectors) of gated, non-conflicting records."""
    return store_ops.to_store_rows(store_ops.non_conflicting(gated_records(lines, min_words)), prefix)


# ---------------------------------------------------------------- queries

def store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated chunks (cloud minimum) shaped into store rows with a chunk identifier."""
    return indexable_rows(_lines(spark, tables_dir), gate.CLOUD_MIN_WORDS)


def embed_text(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """One vector per distinct record passing the local gate."""
    encoder = encoder or HashingEncoder()
    records = gated_records(_lines(spark, tables_dir), gate.LOCAL_MIN_WORDS)
    return embed(records, "chunk", encoder, batch_size=32)


def embed_with_retry(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Embed gated records (cloud minimum) through the paced, retrying path.

    With the offline stand-in encoder no quota error occurs and no pause is
    needed; a remote encoder raises ``QuotaExceeded`` to trigger retries.
    """
    encoder = encoder or HashingEncoder()
    records = gated_records(_lines(spark, tables_dir), gate.CLOUD_MIN_WORDS)
    return embed_retrying(records, "chunk", encoder, batch_size=5, pause_seconds=0.0,
                          retry_wait_seconds=0.0)


def backfill_embeddings(spark: SparkSession, tables_dir: str,
                        encoder_for_run=lambda run: UnreliableEncoder(3 * (run - 1))) -> DataFrame:
    """Fill a new store through an unreliable encoder, run after run until nothing is left open.

    The offline stand-in fails some batches up to seven times. ``run`` and
    ``calls`` tell when each row was stored and how many calls its batch took.
    """
    work_dir = new_run_dir(spark, "backfill")
    return backfill(store_rows(spark, tables_dir), work_dir, encoder_for_run)[0]


def append_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the gated, non-conflicting chunks whose key the store does not hold yet; return them.

    The input store is only read: the new rows go to a folder of their own,
    with the rejected rows and the counts of both beside it.
    """
    run_dir = new_run_dir(spark, "append")
    rows = store_ops.new_rows(indexable_rows(_lines(spark, tables_dir), gate.CLOUD_MIN_WORDS),
                              _vectors(spark, tables_dir))
    rows.select(*store_ops.REQUIRED).write.mode("errorifexists").parquet(run_dir + "/staged")
    return append_staged(spark.read.parquet(run_dir + "/staged"), run_dir + "/store", run_dir)[0]


def append_staged(staged: DataFrame, store_path: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append staged rows to the store at ``store_path``; returns the written and the rejected rows.

    Rows without a required column are kept in ``run_dir/rejected`` instead.
    ``run_dir/append_counts`` holds one row with the number ``written`` and
    ``rejected``.
    """
    valid, rejected = store_ops.split_required(staged)
    valid.write.mode("append").parquet(store_path)
    rejected.write.mode("errorifexists").parquet(run_dir + "/rejected")
    complete = F.lit(True)
    for c in store_ops.REQUIRED:
        complete = complete & F.col(c).isNotNull()
    staged.agg(F.count_if(complete).alias("written"), F.count_if(~complete).alias("rejected")) \
        .write.mode("errorifexists").parquet(run_dir + "/append_counts")
    return valid, rejected


def index_coverage(spark: SparkSession, tables_dir: str, min_words: int = gate.CLOUD_MIN_WORDS) -> DataFrame:
    """Per document: indexable chunk keys, stored keys, and the keys missing on either side.

    Indexable keys are the gated, non-conflicting chunk records of the chunk
    lines; stored keys are the store's (source, chunk_index) pairs. One
    full outer join on the key, then one aggregation per document.
    """
    indexable = store_ops.non_conflicting(gated_records(_lines(spark, tables_dir), min_words)) \
        .select("source", "chunk_index", F.lit(True).alias("_indexable"))
    stored = store_ops.existing_keys(_vectors(spark, tables_dir)).withColumn("_stored", F.lit(True))
    both = indexable.join(stored, ["source", "chunk_index"], "full_outer")
    i, s = F.coalesce(F.col("_indexable"), F.lit(False)), F.coalesce(F.col("_stored"), F.lit(False))
    return both.groupBy("source").agg(
        F.count_if(i).alias("indexable"), F.count_if(s).alias("stored"),
        F.count_if(i & ~s).alias("not_stored"), F.count_if(s & ~i).alias("not_indexable"))


# ---------------------------------------------------------------- indexing runs

@dataclass
class IndexRun:
    """Outputs of one indexing run."""
    appended: DataFrame
    rejected: DataFrame
    malformed: DataFrame
    stats: DataFrame
    store_path: str


def create_store_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the five-column vector table at ``path`` if it does not exist; return it.

    An existing table is left as it is.
    """
    try:
        return spark.read.schema(schemas.VECTOR_ROW).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    spark.createDataFrame([], schemas.VECTOR_ROW).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.VECTOR_ROW).parquet(path)


def copy_store(vectors: DataFrame, path: str) -> str:
    """Write a store table (double vectors) to a new folder ``path``."""
    vectors.select("doc_id", "source", "chunk_index", "chunk_text",
                   as_double_vector(F.col("embedding")).alias("embedding")) \
        .write.mode("errorifexists").parquet(path)
    return path


def index_chunks_into(spark: SparkSession, lines: DataFrame, store_path: str, staging_dir: str,
                      encoder=None, min_words: int = gate.CLOUD_MIN_WORDS, batch_size: int = 5,
                      store: DataFrame | None = None) -> IndexRun:
    """Cloud indexing run: gate, embed and append new chunks to ``store_path``.

    Conflicts and keys that ``store`` already holds are skipped; by default
    that is the table at ``store_path``. Under ``staging_dir``, the run
    leaves the parsed and the malformed lines in ``lines``, rows without a
    required column in ``rejected`` and its counts in ``stats``. Rerunning on
    the same lines appends nothing.

    Lines, records and embedded rows are counted while they are written.
    """
    encoder = encoder or HashingEncoder()
    store = spark.read.parquet(store_path) if store is None else store

    def written(df: DataFrame, name: str, by: list[str], **counts: Column) -> tuple[DataFrame, dict]:
        # Counted in the task that writes a row, so a step that is run again after a lost executor counts once.
        seen = Observation(name)
        df.observe(seen, *[c.alias(n) for n, c in counts.items()]) \
            .write.mode("errorifexists").partitionBy(*by).parquet(f"{staging_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{staging_dir}/{name}"), seen.get

    is_malformed = F.col("kind") == "malformed"
    parsed, line_counts = written(cl.split_lines(lines), "lines", ["kind"], lines=F.count(F.lit(1)),
                                  malformed=F.count_if(is_malformed))
    malformed = parsed.filter(is_malformed).select("file_path", "line_no", "line")
    labelled = quality.with_reject_reason(cl.distinct_records(parsed.filter(~is_malformed), cluster_by_key=True), min_words)
    records, record_counts = written(labelled.select("source", "chunk_index", "chunk", "reason"), "records", [],
                                     records=F.count(F.lit(1)), passed=F.count_if(F.col("reason").isNull()))
    passed = records.filter(F.col("reason").isNull()).select("source", "chunk_index", "chunk")
    new = store_ops.new_rows(store_ops.to_store_rows(store_ops.non_conflicting(passed)), store)
    required = F.lit(True)
    for c in store_ops.REQUIRED:
        required = required & F.col(c).isNotNull()
    staged, staged_counts = written(
        embed(spread(new), "chunk_text", encoder, batch_size).select(*STORE_COLUMNS), "embedded", [],
        staged=F.count(F.lit(1)), appended=F.count_if(required),
        dimension=F.max(F.when(required, F.size("embedding"))))
    appended, rejected = append_staged(staged, store_path, staging_dir)

    keys = passed.groupBy("source", "chunk_index").count().agg(
        F.count_if(F.col("count") > 1).alias("conflicts"), F.count_if(F.col("count") == 1).alias("candidates")).first()
    row = (line_counts["lines"], line_counts["malformed"], record_counts["records"], record_counts["passed"],
           keys.conflicts, keys.candidates - staged_counts["staged"], staged_counts["appended"],
           staged_counts["dimension"] or encoder.dimension)
    stats = spark.createDataFrame([row], "lines long, malformed long, records long, passed long, conflicts long, "
                                         "existing long, appended long, dimension int")
    stats.write.mode("errorifexists").parquet(staging_dir + "/stats")
    return IndexRun(appended, rejected, malformed, spark.read.parquet(staging_dir + "/stats"), store_path)


def _cloud_run(spark: SparkSession, tables_dir: str) -> IndexRun:
    run_dir = new_run_dir(spark, "index")
    return index_chunks_into(spark, _lines(spark, tables_dir), run_dir + "/store", run_dir,
                             store=_vectors(spark, tables_dir))


def index_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cloud indexing job, appending to a folder beside the input store; return the appended rows."""
    return _cloud_run(spark, tables_dir).appended


def index_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one cloud indexing run, from lines read to rows appended."""
    return _cloud_run(spark, tables_dir).stats


def rebuild_store(spark: SparkSession, lines: DataFrame, store_path: str, staging_dir: str,
                  encoder=None, min_words: int = gate.LOCAL_MIN_WORDS, batch_size: int = 32) -> DataFrame:
    """Local indexing run: gate, embed and overwrite the store with vectors and metadata."""
    encoder = encoder or HashingEncoder()
    rows = indexable_rows(lines, min_words)
    staged_path = staging_dir + "/embedded"
    embed(spread(rows), "chunk_text", encoder, batch_size).select(*STORE_COLUMNS) \
        .write.mode("errorifexists").parquet(staged_path)
    spark.read.parquet(staged_path).write.mode("overwrite").parquet(store_path)
    return spark.read.parquet(store_path)


def index_chunks_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the local indexing job into a fresh store and return the whole new store."""
    run_dir = new_run_dir(spark, "index-local")
    return rebuild_store(spark, _lines(spark, tables_dir), run_dir + "/store", run_dir)


# ---------------------------------------------------------------- store checks

def validate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct store rows that search cannot use, with the first failed check."""
    checked = store_ops.with_vector_problem(_vectors(spark, tables_dir).distinct())
    return checked.filter(F.col("reason").isNotNull()).select("doc_id", "source", "chunk_index", "reason")


def vector_dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows per embedding length, repeats included."""
    return store_ops.dimension_profile(_vectors(spark, tables_dir))


def dedupe_vector_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable distinct store rows with the number of identical copies."""
    v = _vectors(spark, tables_dir).filter(usable_row())
    return (v.groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("embedding", as_double_vector(F.col("embedding")))
            .select(*STORE_COLUMNS, "copies"))


def doc_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk identifiers shared by two or more distinct chunk keys."""
    v = _vectors(spark, tables_dir).filter(F.col("source").isNotNull() & F.col("chunk_index").isNotNull())
    keys = v.select("doc_id", "source", "chunk_index").distinct()
    return (keys.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("keys"), F.count_distinct("source").alias("sources"))
            .filter(F.col("keys") >= 2))


def store_source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: rows, distinct chunks, index range and missing indexes."""
    v = _vectors(spark, tables_dir).filter(F.col("source").isNotNull() & F.col("chunk_index").isNotNull())
    return (v.groupBy("source")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("chunk_index").alias("chunks"),
                 F.min("chunk_index").alias("min_index"), F.max("chunk_index").alias("max_index"))
            .withColumn("missing", F.col("max_index") - F.col("min_index") + 1 - F.col("chunks")))


def save_store(store: DataFrame, path: str) -> DataFrame:
    """Overwrite the store table at ``path`` and read it back for search."""
    store.select(*STORE_COLUMNS).write.mode("overwrite").parquet(path)
    return store.sparkSession.read.parquet(path)


def vector_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the validated store as one table (overwriting) and load it back."""
    path = new_run_dir(spark, "store") + "/store"
    return save_store(searchable_store(_vectors(spark, tables_dir)), path)


def reembed_store(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Re-embed every distinct stored chunk text with the current encoder."""
    encoder = encoder or HashingEncoder()
    v = _vectors(spark, tables_dir)
    texts = (v.filter(F.col("source").isNotNull() & F.col("chunk_index").isNotNull()
                      & F.col("chunk_text").isNotNull())
             .select("source", "chunk_index", "chunk_text").distinct())
    return embed(texts, "chunk_text", encoder, batch_size=32)



# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over views named after the input tables; tests compare the jobs
# above with these statements.

_VALID_VECTOR_SQL = ("embedding IS NOT NULL AND len(embedding) = 64 "
                     "AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 "
                     "AND len(list_filter(embedding, lambda x: x <> 0)) > 0")

VALIDATE_VECTORS_SQL = """
WITH d AS (SELECT DISTINCT * FROM chunk_vectors),
r AS (
  SELECT doc_id, source, chunk_index,
    CASE WHEN source IS NULL OR chunk_index IS NULL OR chunk_text IS NULL THEN 'missing_column'
         WHEN embedding IS NULL OR len(embedding) = 0 THEN 'no_vector'
         WHEN len(embedding) <> 64 THEN 'wrong_dimension'
         WHEN len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
         WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero_vector' END AS reason
  FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

VECTOR_DIMENSION_PROFILE_SQL = """
SELECT CAST(len(embedding) AS INTEGER) AS dimension, count(*) AS rows,
       count(*) FILTER (WHERE len(list_filter(embedding, lambda x: x <> 0)) = 0
                           OR len(list_filter(embedding, lambda x: isnan(x))) > 0) AS zero_or_nan
FROM chunk_vectors GROUP BY 1
"""

DOC_ID_COLLISIONS_SQL = """
WITH k AS (SELECT DISTINCT doc_id, source, chunk_index FROM chunk_vectors
           WHERE source IS NOT NULL AND chunk_index IS NOT NULL)
SELECT doc_id, count(*) AS keys, count(DISTINCT source) AS sources FROM k GROUP BY doc_id HAVING count(*) >= 2
"""

STORE_SOURCE_SUMMARY_SQL = """
SELECT source, count(*) AS rows, count(DISTINCT chunk_index) AS chunks, min(chunk_index) AS min_index,
       max(chunk_index) AS max_index, max(chunk_index) - min(chunk_index) + 1 - count(DISTINCT chunk_index) AS missing
FROM chunk_vectors WHERE source IS NOT NULL AND chunk_index IS NOT NULL GROUP BY source
"""

SEARCHABLE_STORE_SQL = f"""
SELECT DISTINCT doc_id, source, chunk_index, chunk_text, CAST(embedding AS DOUBLE[]) AS embedding
FROM chunk_vectors
WHERE source IS NOT NULL AND chunk_index IS NOT NULL AND chunk_text IS NOT NULL AND {_VALID_VECTOR_SQL}
"""

DEDUPE_VECTOR_STORE_SQL = f"""
SELECT doc_id, source, chunk_index, chunk_text, CAST(embedding AS DOUBLE[]) AS embedding, count(*) AS copies
FROM chunk_vectors
WHERE source IS NOT NULL AND chunk_index IS NOT NULL AND chunk_text IS NOT NULL AND {_VALID_VECTOR_SQL}
GROUP BY ALL
"""

VECTOR_STORE_ROUNDTRIP_SQL = SEARCHABLE_STORE_SQL


def _candidates_sql(min_words: int) -> str:
    return f"""
WITH g AS ({gate_reason_sql(min_words)} ),
p AS (SELECT source, chunk_index, chunk FROM g WHERE reason IS NULL),
k AS (SELECT source, chunk_index FROM p GROUP BY source, chunk_index HAVING count(*) = 1)
SELECT source || '_' || CAST(chunk_index AS VARCHAR) AS doc_id, source, chunk_index, chunk AS chunk_text
FROM p SEMI JOIN k USING (source, chunk_index)
"""


STORE_ROWS_SQL = _candidates_sql(20)

INDEX_COVERAGE_SQL = f"""
WITH i AS (SELECT source, chunk_index FROM ({_candidates_sql(20)})),
s AS (SELECT DISTINCT source, chunk_index FROM chunk_vectors WHERE source IS NOT NULL AND chunk_index IS NOT NULL),
b AS (SELECT COALESCE(i.source, s.source) AS source, i.source IS NOT NULL AS ii, s.source IS NOT NULL AS ss
      FROM i FULL OUTER JOIN s ON i.source = s.source AND i.chunk_index = s.chunk_index)
SELECT source, count(*) FILTER (WHERE ii) AS indexable, count(*) FILTER (WHERE ss) AS stored,
       count(*) FILTER (WHERE ii AND NOT ss) AS not_stored, count(*) FILTER (WHERE ss AND NOT ii) AS not_indexable
FROM b GROUP BY source
"""

APPEND_VECTORS_SQL = f"""
SELECT * FROM ({_candidates_sql(20)}) c
WHERE NOT EXISTS (SELECT 1 FROM chunk_vectors v WHERE v.source = c.source AND v.chunk_index = c.chunk_index)
"""
