"""Spark session settings and the shared working folder.

Every job in this package writes its intermediate and published tables under one
working folder.  On a cluster that folder is the shared checkpoint directory the
cluster names in ``spark.checkpoint.dir``; only a local session without that
setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: UTC calendar arithmetic, adaptive execution with
# skew splitting (one movie may hold a third of all ratings) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ratingscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``RECOMMENDED_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new private folder is made and registered as
    the checkpoint directory; a cluster session without it is an error, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ratingscope-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession) -> str:
    """A folder unique to this Spark application under the checkpoint root."""
    key = "ratingscope.run.folder"
    existing = spark.conf.get(key, None)
    if existing:
        return existing
    folder = f"{checkpoint_root(spark)}/run-{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    if "://" not in folder:
        os.makedirs(folder, exist_ok=True)
    spark.conf.set(key, folder)
    return folder


def store(df: DataFrame) -> DataFrame:
    """The frame written to the run's folder and read back.

    For per-key tables that are joined to large ones.  Their size is then known,
    so Spark broadcasts them only while they are small; beyond that, both sides
    of the join come straight from a shuffle, and a key with very many rows can
    be split over tasks.
    """
    path = f"{run_folder(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SHARED_ROWS = 2_000_000


def store_shared(df: DataFrame) -> DataFrame:
    """Like ``store``, for tables with a few numbers per movie: up to ``SHARED_ROWS`` rows, some 100 MB, are sent whole to
    every executor when they are joined, also where Spark's own limit is lower.

    Ratings then stay where they lie, dealt by user, and sums per user shrink them
    before anything is shuffled.
    """
    stored = store(df)
    return F.broadcast(stored) if stored.count() <= SHARED_ROWS else stored


def in_few_parts(df: DataFrame) -> DataFrame:
    """``df`` in no more than two parts per core, to be summed per movie.

    Nearly every movie occurs in every part of the ratings, so each part sends on a row for
    each.  With a part for every million ratings, what is shuffled would grow with the ratings
    times the movies; this way it grows with the movies alone.
    """
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


ROWS_PER_TASK = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Over how many tasks so many rows are dealt."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each gets about ``ROWS_PER_TASK`` rows.

    For grouping rows of which few share a key.  Summing such rows before they
    are dealt joins almost none, yet holds a whole file's groups in memory or
    spills them; here a task's memory stays the same however large the table.
    ``rows`` saves counting them; an upper bound will do.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(tasks_for(df.sparkSession, rows), *keys)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Python steps (``mapInPandas``, ``applyInPandas``) refer to functions of
    this package, which each worker must import.  The package is zipped once
    per application on the driver and added with ``addPyFile``, which sends it
    to every executor, as ``spark-submit --py-files`` would.
    """
    key = "ratingscope.package.shipped"
    if spark.conf.get(key, None) == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="ratingscope-"), "ratingscope-package.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for here, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(here, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(key, "true")
