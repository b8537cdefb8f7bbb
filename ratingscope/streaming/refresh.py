"""Keeping the bias model current as feed batches arrive.

A ``foreachBatch`` stream lands each micro-batch of feed rows, resolves every
change seen so far to one per (user, movie), and publishes the model of the
current ratings with those changes applied.  The model is not refitted: the
statistics of the current ratings (per-movie and per-user sums) are written once
per application, and each batch moves them by the changed pairs, reading only the
current rows of the movies the changes touch.  The result equals a full fit on
the changed table.

A batch writes into a new folder and is committed last, by one row in the
``commits`` table.  Only committed folders are read.  So a batch that broke off
half-way is done anew from its start, and one that is replayed after its commit is
skipped.  Because changes resolve by (event_time, event_id), batch boundaries and
arrival order do not matter.
"""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from ..operators.bias_model import BiasModel
from ..operators.bias_stats import BiasStatistics, base_statistics, model_of, updated_statistics
from ..session import store
from ..sources.tables import SCHEMAS
from .feed import FEED_COLUMNS, dedup_events, latest_changes

COMMITS = "batch_id long, folder string, mu double"


def committed_batches(spark: SparkSession, root: str) -> list[Row]:
    """``batch_id, folder, mu`` of the committed batches in order, one small row each."""
    try:
        return spark.read.schema(COMMITS).parquet(f"{root}/commits").orderBy("batch_id").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def landed_events(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """The feed rows of some batches."""
    return spark.read.schema(SCHEMAS["rating_feed"]).parquet(*[f"{root}/{f}/events" for f in folders])


def refresh_after_batch(current: DataFrame, root: str, lam: float):
    """The ``foreachBatch`` function: land the batch, move the statistics, publish, commit."""
    @cache
    def base() -> BiasStatistics:
        stats = base_statistics(current, lam)
        return BiasStatistics(lam, stats.movies, store(stats.users))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = committed_batches(spark, root)
        if any(c["batch_id"] == batch_id for c in done):
            return
        folder = f"batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.select(*FEED_COLUMNS).write.parquet(f"{root}/{folder}/events")
        events = landed_events(spark, root, [c["folder"] for c in done] + [folder])
        stats = updated_statistics(base(), current, store(latest_changes(dedup_events(events))))
        model = model_of(stats)
        model.movie_effects.write.parquet(f"{root}/{folder}/movies")
        model.user_effects.write.parquet(f"{root}/{folder}/users")
        commit = spark.createDataFrame([(batch_id, folder, model.mu)], COMMITS)
        commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return handle


def start_model_refresh(stream: DataFrame, current: DataFrame, root: str, checkpoint: str,
                        lam: float = 3.0, available_now: bool = True):
    """Start the refresh stream; returns the query."""
    writer = (stream.writeStream.foreachBatch(refresh_after_batch(current, root, lam))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_model(spark: SparkSession, root: str, lam: float) -> BiasModel | None:
    """The model published by the latest batch, or None before the first batch."""
    done = committed_batches(spark, root)
    if not done:
        return None
    folder = f"{root}/{done[-1]['folder']}"
    return BiasModel(done[-1]["mu"], lam, spark.read.parquet(f"{folder}/movies"), spark.read.parquet(f"{folder}/users"))
