"""Session helpers: building a session and finding the shared work folder.

Jobs that must cut lineage or materialise model output write to the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only a local-mode session without it gets a fresh private
folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "docsift",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and
    the session runs in local mode, a private folder is created and set, so
    later calls in the same session agree. A cluster session without the
    setting is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder before running jobs on {master}")
        path = tempfile.mkdtemp(prefix="docsift-")
        spark.conf.set(CHECKPOINT_KEY, path)
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared work folder."""
    base = work_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``'s cluster.

    The package is zipped once per Spark application and added with
    ``addPyFile``, so executors import the same code as the process that
    submits the job, whatever its working directory or path.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="docsift-code-"), "docsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.join("docsift", os.path.relpath(path, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
