"""Embedding through an unreliable encoder over several runs.

Rows are dealt into small batches that stay the same in every run: up to
``BATCH_ROWS`` neighbouring chunks of a report. A run gives each open batch a
few calls. What was embedded is appended to the store, and what still failed
is saved with its number of calls, so the next run takes up only that. Each
run writes folders of its own, and a run that broke off is simply repeated.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.operators.embed import HashingEncoder, QuotaExceeded, spread
from docsift.session import ship_package

BATCH_ROWS = 5

_BATCH = ("source string, batch long, rows array<struct<chunk_index: long, doc_id: string, chunk_text: string>>, "
          "calls int")


class UnreliableEncoder(HashingEncoder):
    """A stand-in for a rate-limited service: some batches fail up to seven times before they succeed.

    How often depends on the batch's texts alone. ``failed_before`` is the
    number of calls that each batch made in earlier runs.
    """

    def __init__(self, failed_before: int = 0, dimension: int = 64):
        super().__init__(dimension)
        self.failed_before, self.calls = failed_before, {}

    def __call__(self, texts: list[str]) -> np.ndarray:
        key = "\n".join(texts)
        self.calls[key] = self.calls.get(key, self.failed_before) + 1
        if self.calls[key] <= self._word(key)[0] % 16 - 8:
            raise QuotaExceeded("rate limit")
        self.calls.pop(key)
        return super().__call__(texts)


def open_batches(rows: DataFrame) -> DataFrame:
    """Store rows without vectors as batches that no encoder has seen yet: ``source, batch, rows, calls``.

    Keys ``(source, chunk_index)`` must be unique, so a batch stays small
    however many chunks a report has.
    """
    grouped = rows.groupBy("source", F.floor(F.col("chunk_index") / BATCH_ROWS).alias("batch")).agg(
        F.sort_array(F.collect_list(F.struct("chunk_index", "doc_id", "chunk_text"))).alias("rows"))
    return grouped.withColumn("calls", F.lit(0))


def try_batches(batches: DataFrame, encoder, attempts: int = 3, pause_seconds: float = 0.0,
                retry_wait_seconds: float = 0.0, retry_on: tuple[type[BaseException], ...] = (QuotaExceeded,),
                sleep=time.sleep) -> DataFrame:
    """Give each batch up to ``attempts`` calls; adds ``vectors``, null where all of them failed.

    ``calls`` counts on. Errors other than ``retry_on`` fail the task.
    """
    ship_package(batches.sparkSession)

    def embedded(texts: list[str]) -> tuple[list | None, int]:
        for call in range(1, attempts + 1):
            try:
                vectors = np.asarray(encoder(texts), dtype=np.float64).tolist()
                sleep(pause_seconds)
                return vectors, call
            except retry_on:
                if call < attempts:
                    sleep(retry_wait_seconds)
        return None, attempts

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if hasattr(encoder, "setup"):
            encoder.setup()
        for part in parts:
            found = [embedded([r["chunk_text"] for r in rows]) for rows in part.column("rows").to_pylist()]
            calls = [a + b for a, (_, b) in zip(part.column("calls").to_pylist(), found)]
            yield pa.RecordBatch.from_arrays(
                [*part.select(["source", "batch", "rows"]).columns, pa.array(calls, pa.int32()),
                 pa.array([v for v, _ in found], pa.list_(pa.list_(pa.float64())))],
                ["source", "batch", "rows", "calls", "vectors"])

    return batches.select("source", "batch", "rows", "calls").mapInArrow(run, _BATCH + ", vectors array<array<double>>")


def backfill(rows: DataFrame, work_dir: str, encoder_for_run: Callable[[int], object], attempts: int = 3,
             max_runs: int | None = None, **waits) -> tuple[DataFrame, DataFrame]:
    """Embed ``rows`` in as many runs as it takes, or ``max_runs`` in this call; returns the store and its report.

    The store under ``work_dir`` has ``doc_id, source, chunk_index,
    chunk_text, embedding, run, calls``, and the report ``run, stored, open``
    in rows. Called again on the same folder, the work goes on where it
    stopped: ``rows`` are read in the first run only, and once no batch is
    open nothing is done. ``encoder_for_run`` makes the encoder of each run.
    """
    spark = rows.sparkSession

    def written(df: DataFrame, name: str, run: int) -> DataFrame:
        """One run's part of a table; a run that is repeated replaces its own part only."""
        (df.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(f"{work_dir}/{name}"))
        return table(name).where(F.col("run") == run)

    def table(name: str) -> DataFrame:
        return spark.read.schema(tables[name] + ", run int").parquet(f"{work_dir}/{name}")

    tables = {"open": _BATCH, "runs": "stored long, open long",
              "store": "doc_id string, source string, chunk_index long, chunk_text string, embedding array<double>, "
                       "calls int"}
    begun = spark.createDataFrame([], "stored long, open long")
    written(begun, "runs", 0)
    last = table("runs").orderBy(F.desc("run")).first()
    run = last.run if last else 0
    waiting = last.open if last else None
    done = 0
    while waiting != 0 and done != max_runs:
        run, done = run + 1, done + 1
        batches = open_batches(rows) if run == 1 else table("open").where(F.col("run") == run - 1)
        tried = try_batches(spread(batches), encoder_for_run(run), attempts, **waits)
        tried.write.mode("overwrite").parquet(f"{work_dir}/tried-{run}")
        tried = spark.read.schema(tried.schema).parquet(f"{work_dir}/tried-{run}")
        pairs = tried.where("vectors is not null").select(
            "source", "calls", F.inline(F.arrays_zip("rows", "vectors")))
        stored = written(pairs.select("rows.doc_id", "source", "rows.chunk_index", "rows.chunk_text",
                                      F.col("vectors").alias("embedding"), "calls"), "store", run)
        left = written(tried.where("vectors is null").drop("vectors"), "open", run)
        waiting = left.agg(F.coalesce(F.sum(F.size("rows")), F.lit(0)).cast("bigint")).first()[0]
        written(spark.createDataFrame([(stored.count(), waiting)], "stored long, open long"), "runs", run)
    store = table("store").select("doc_id", "source", "chunk_index", "chunk_text", "embedding", "run", "calls")
    return store, table("runs").select("run", "stored", "open")
