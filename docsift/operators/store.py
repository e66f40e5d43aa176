"""Vector-store operators: shaping rows, deciding appends, checks and profiles.

The store is a table of ``doc_id, source, chunk_index, chunk_text,
embedding``; its natural key is ``(source, chunk_index)``. Appends are made
safe for reruns by an anti-join on that key, so a restarted job never writes
a key twice. Required columns are checked before writing, because a Parquet
table does not enforce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift import schemas
from docsift.functions.vectors import DIMENSION, vector_problem

KEY = ["source", "chunk_index"]

#: Folders over which a bucketed store deals its reports.
BUCKETS = 64
REQUIRED = ["doc_id", "source", "chunk_index", "chunk_text"]


def chunk_id(prefix: Column, chunk_index: Column) -> Column:
    """``prefix + '_' + chunk_index``; the prefix defaults to the source path."""
    return F.concat_ws("_", prefix, chunk_index.cast("string"))


def non_conflicting(candidates: DataFrame, text_col: str = "chunk") -> DataFrame:
    """Keep the keys held by exactly one distinct candidate text.

    Candidates must already be distinct records. One aggregation decides
    it: for a key with a single record, ``min`` of the text is that record,
    so no join back to the candidates is needed. The count combines
    map-side, so a key repeated across many rows costs one shuffle row per
    partition.
    """
    return (candidates.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("_versions"), F.min(text_col).alias(text_col))
            .filter(F.col("_versions") == 1)
            .select(*KEY, text_col))


def conflicting_keys(candidates: DataFrame) -> DataFrame:
    """Keys held by more than one distinct candidate text."""
    return (candidates.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_versions"))
            .filter(F.col("_versions") > 1).select(*KEY))


def to_store_rows(chunks: DataFrame, prefix: Column | None = None) -> DataFrame:
    """Shape chunk records into store rows ``doc_id, source, chunk_index, chunk_text``."""
    prefix = F.col("source") if prefix is None else prefix
    return chunks.select(chunk_id(prefix, F.col("chunk_index")).alias("doc_id"),
                         "source", "chunk_index", F.col("chunk").alias("chunk_text"))


def existing_keys(store: DataFrame) -> DataFrame:
    """Keys of store rows where both key columns are present."""
    return store.filter(F.col("source").isNotNull() & F.col("chunk_index").isNotNull()).select(*KEY).distinct()


def new_rows(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Rows whose key is not in the store yet."""
    return rows.join(existing_keys(store), KEY, "left_anti")


def bucket(source: Column) -> Column:
    """The folder of a bucketed store that holds a report's rows."""
    return F.pmod(F.xxhash64(source), F.lit(BUCKETS)).cast("int")


def create_bucketed(spark: SparkSession, path: str) -> None:
    """Create an empty bucketed store at ``path`` unless there is one."""
    empty = spark.createDataFrame([], schemas.VECTOR_ROW).withColumn("bucket", bucket(F.col("source")))
    empty.write.mode("ignore").partitionBy("bucket").parquet(path)


def append_to_buckets(rows: DataFrame, path: str) -> None:
    """Append embedded rows to the bucketed store at ``path``."""
    placed = rows.select(*schemas.VECTOR_ROW.names, bucket(F.col("source")).alias("bucket"))
    placed.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(path)


def read_buckets(spark: SparkSession, path: str, reports: DataFrame | None = None) -> DataFrame:
    """The rows of a bucketed store, or of those buckets only that hold the sources of ``reports``.

    At most ``BUCKETS`` numbers reach the driver, and Spark doesn't open the
    folders of other buckets.
    """
    table = spark.read.schema(T.StructType([*schemas.VECTOR_ROW.fields, T.StructField("bucket", T.IntegerType())])) \
        .parquet(path)
    if reports is not None:
        numbers = reports.select(bucket(F.col("source")).alias("bucket")).distinct().collect()
        table = table.filter(F.col("bucket").isin([r.bucket for r in numbers]))
    return table.select(*schemas.VECTOR_ROW.names)


def new_to_buckets(rows: DataFrame, path: str) -> DataFrame:
    """The ``rows`` whose key the bucketed store at ``path`` lacks.

    ``rows`` should be a written table: Spark then knows its size, sends a
    batch of new keys to the store's rows, and doesn't move these.
    """
    near = read_buckets(rows.sparkSession, path, rows).select(*KEY)
    held = near.join(rows.select(*KEY), KEY, "left_semi")
    return rows.join(held, KEY, "left_anti")


def split_required(rows: DataFrame, required: list[str] = REQUIRED) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rows with every required column set, and the rest."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return rows.filter(ok), rows.filter(~ok)


def with_vector_problem(store: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Add ``reason``: the first check a store row fails, or null."""
    missing = F.col("source").isNull() | F.col("chunk_index").isNull() | F.col("chunk_text").isNull()
    reason = F.when(missing, F.lit("missing_column")).otherwise(vector_problem(F.col("embedding"), dimension))
    return store.withColumn("reason", reason)


def dimension_profile(store: DataFrame) -> DataFrame:
    """Rows per embedding length, and how many of them are all zeros or hold a NaN."""
    d = F.col("embedding").cast("array<double>")
    bad = F.forall(d, lambda x: x == 0.0) | F.exists(d, lambda x: F.isnan(x))
    dim = F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int")
    return (store.select(dim.alias("dimension"), F.coalesce(bad, F.lit(False)).alias("_bad"))
            .groupBy("dimension")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("zero_or_nan")))
