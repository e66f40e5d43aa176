"""Jobs over object-store change notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.operators import notices as n
from docsift.session import new_run_dir
from docsift.sources.tables import read_table

HOT_OBJECTS = 10


def _notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return n.dedupe(read_table(spark, tables_dir, "object_notices"))


def dedupe_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id with all its columns."""
    return _notices(spark, tables_dir)


def latest_object_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every object, merged into a state table keyed by bucket and object name."""
    state = upsert_state(spark, read_table(spark, tables_dir, "object_notices"), None,
                         new_run_dir(spark, "object-state") + "/state")
    return n.state_view(state)


def upsert_state(spark: SparkSession, notices: DataFrame, state_path: str | None, out_path: str) -> DataFrame:
    """Merge a batch of notices into the state table at ``state_path``, writing ``out_path``.

    The state table keeps the mergeable structs; :func:`state_view` reads it.
    Redelivered notices need no deduplication first: the merge keeps the
    greatest struct per object, so a second copy of a notice changes nothing,
    and the shuffle on ``message_id`` is saved.
    """
    batch = n.reduce_state(n.state_terms(notices))
    merged = batch if state_path is None else n.merge_state(spark.read.parquet(state_path), batch)
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def window_counts(notices: DataFrame, width: str = "1 hour") -> DataFrame:
    """Changes per event-time window and type, on-time notices only."""
    return (notices.filter(n.on_time())
            .groupBy(F.window("event_time", width).alias("w"), "event_type")
            .agg(F.count(F.lit(1)).alias("notices"))
            .select(F.col("w.start").alias("window_start"), "event_type", "notices"))


def notice_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly changes per event type, leaving out notices delivered over 2 hours late."""
    return window_counts(_notices(spark, tables_dir))


def notice_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish day: notices, median and 99th-percentile lag (nearest rank), worst lag, late count."""
    return lag_profile(_notices(spark, tables_dir).select(n.utc_date(F.col("publish_time")).alias("day"),
                                                          n.lag_seconds().alias("lag")))


def lag_profile(lags: DataFrame) -> DataFrame:
    """Counts and exact nearest-rank percentiles of ``lag`` per ``day``.

    Lags are counted per whole second first. The second that holds the wanted
    rank is known from these counts, and only its lags are then ordered, so no
    task sees all lags of a day. Null lags count as notices only.
    """
    lags = lags.withColumn("second", F.floor("lag"))
    seconds = lags.groupBy("day", "second").agg(
        F.count(F.lit(1)).alias("notices"), F.count("lag").alias("timed"), F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > n.LATE_SECONDS).alias("late"))
    day = Window.partitionBy("day")
    upto = F.sum("timed").over(day.orderBy("second"))
    placed = seconds.select("*", (upto - F.col("timed")).alias("before"), F.sum("timed").over(day).alias("all"))
    ranks = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), F.expr(f"({p} * all + 99) div 100").alias("rank"))
                                for p in (50, 99)]))
    wanted = (placed.select("day", "second", "before", "timed", ranks.alias("r"))
              .filter("r.rank > before and r.rank <= before + timed")
              .select(F.col("day").alias("its_day"), F.col("second").alias("its_second"), "r.percent",
                      (F.col("r.rank") - F.col("before")).alias("place")))
    counted = lags.groupBy("day", "second", "lag").agg(F.count(F.lit(1)).alias("copies"))
    inside = counted.join(wanted, (F.col("second") == F.col("its_second")) & F.col("day").eqNullSafe(F.col("its_day")))
    reached = F.sum("copies").over(Window.partitionBy("day", "second", "percent").orderBy("lag"))
    found = (inside.withColumn("reached", reached).filter("reached >= place").groupBy("day")
             .agg(*[F.min(F.when(F.col("percent") == p, F.col("lag"))).alias(f"p{p}") for p in (50, 99)])
             .withColumnRenamed("day", "found_day"))
    totals = seconds.groupBy("day").agg(F.sum("notices").alias("notices"), F.max("max_lag").alias("max_lag"),
                                        F.sum("late").alias("late"))
    return (totals.join(found, F.col("day").eqNullSafe(F.col("found_day")), "left")
            .select("day", "notices", "p50", "p99", "max_lag", "late"))


def hot_objects(spark: SparkSession, tables_dir: str, top: int = HOT_OBJECTS) -> DataFrame:
    """The objects with the most notices, their versions and share of all notices."""
    d = _notices(spark, tables_dir)
    counts = d.groupBy(*n.OBJECT_KEY).agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct(F.when(F.col("event_type") == n.FINALIZE, F.col("generation"))).alias("versions"))
    order = [F.col("notices").desc(), F.col("bucket").asc(), F.col("object_name").asc()]
    best = counts.orderBy(*order).limit(top)
    # All distinct notices: a distinct count that reads and shuffles only the message ids.
    total = read_table(spark, tables_dir, "object_notices").select(F.count_distinct("message_id")).scalar()
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "bucket", "object_name", "notices", "versions",
                         (F.col("notices") / total).alias("share"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over a view named ``object_notices``; tests compare the jobs
# above with these statements.

DEDUPED_NOTICES_SQL = """
SELECT * FROM object_notices QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_time) = 1
"""

DEDUPE_NOTICES_SQL = f"SELECT * FROM ({DEDUPED_NOTICES_SQL})"

LATEST_OBJECT_STATE_SQL = f"""
WITH d AS ({DEDUPED_NOTICES_SQL}),
o AS (
  SELECT *, CASE event_type WHEN 'OBJECT_FINALIZE' THEN 0 WHEN 'OBJECT_METADATA_UPDATE' THEN 1
                            WHEN 'OBJECT_ARCHIVE' THEN 2 WHEN 'OBJECT_DELETE' THEN 3 ELSE 4 END AS t
  FROM d
),
last AS (
  SELECT bucket, object_name, event_type, event_time FROM o
  QUALIFY row_number() OVER (PARTITION BY bucket, object_name
                             ORDER BY event_time DESC, generation DESC, t DESC) = 1
),
fin AS (
  SELECT bucket, object_name, generation, object_size, content_type FROM o WHERE event_type = 'OBJECT_FINALIZE'
  QUALIFY row_number() OVER (PARTITION BY bucket, object_name
                             ORDER BY generation DESC, event_time DESC, object_size DESC, content_type DESC) = 1
)
SELECT last.bucket, last.object_name,
       CASE WHEN last.event_type IN ('OBJECT_FINALIZE', 'OBJECT_METADATA_UPDATE') THEN 'live'
            WHEN last.event_type = 'OBJECT_ARCHIVE' THEN 'archived'
            WHEN last.event_type = 'OBJECT_DELETE' THEN 'deleted' END AS state,
       fin.generation, fin.object_size, fin.content_type, last.event_time AS updated_at
FROM last LEFT JOIN fin USING (bucket, object_name)
"""

NOTICE_WINDOW_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS notices
FROM ({DEDUPED_NOTICES_SQL})
WHERE epoch_us(publish_time) - epoch_us(event_time) <= 7200000000
GROUP BY 1, 2
"""

NOTICE_DELIVERY_LAG_SQL = f"""
WITH d AS (SELECT CAST(publish_time AS DATE) AS day,
                  (epoch_us(publish_time) - epoch_us(event_time)) / 1e6 AS lag
           FROM ({DEDUPED_NOTICES_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY lag) AS k, count(*) OVER (PARTITION BY day) AS n
      FROM d)
SELECT day, max(n) AS notices,
       min(lag) FILTER (WHERE k >= ceil(0.5 * n)) AS p50,
       min(lag) FILTER (WHERE k >= ceil(0.99 * n)) AS p99,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 7200) AS late
FROM r GROUP BY day
"""

HOT_OBJECTS_SQL = f"""
WITH d AS ({DEDUPED_NOTICES_SQL}),
c AS (SELECT bucket, object_name, count(*) AS notices,
             count(DISTINCT CASE WHEN event_type = 'OBJECT_FINALIZE' THEN generation END) AS versions
      FROM d GROUP BY bucket, object_name),
r AS (SELECT *, row_number() OVER (ORDER BY notices DESC, bucket, object_name) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, bucket, object_name, notices, versions,
       notices / (SELECT count(*) FROM d) AS share
FROM r WHERE rank <= 10
"""

INGEST_TRIGGERS_SQL = f"""
SELECT 'gs://' || bucket || '/' || object_name AS path, generation, min(event_time) AS event_time,
       min(publish_time) AS first_published
FROM ({DEDUPED_NOTICES_SQL})
WHERE event_type = 'OBJECT_FINALIZE' AND bucket = 'acme-findocs-x9' AND lower(object_name) LIKE '%.pdf'
GROUP BY bucket, object_name, generation
"""
