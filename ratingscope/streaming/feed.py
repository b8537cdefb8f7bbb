"""The live rating feed: landing it exactly once, and what is derived from it.

The feed is read with Structured Streaming and landed by the Parquet file
sink, which commits each micro-batch to its metadata log; with a checkpoint,
a stopped and restarted query neither loses nor repeats a batch.  Every copy
of every event is kept.

All results are then resolved with reductions that do not care about order
(earliest copy per event_id, latest valid change per (user, movie)), so they
are independent of arrival order and of batch boundaries, and late events
count however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import (RATING_LEVELS, date_of_timestamp, epoch_seconds_of_timestamp, hour_of_timestamp,
                                 is_rating_level, normalized_op)

FEED_COLUMNS = ["event_id", "user_id", "movie_id", "rating", "op", "event_time", "arrived_at"]


def land_feed(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append every feed row to the Parquet table at ``path``, exactly once.

    Returns the started query; with ``available_now`` it stops by itself
    after consuming what has arrived.  Read the table with ``spark.read``.
    """
    writer = (stream.select(*FEED_COLUMNS).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def run_to_end(query) -> None:
    """Wait for a finite (available-now) streaming query and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest arrived_at, unchanged."""
    first = F.min(F.struct("arrived_at", "user_id", "movie_id", "rating", "op", "event_time")).alias("e")
    return (events.groupBy("event_id").agg(first)
            .select("event_id", "e.user_id", "e.movie_id", "e.rating", "e.op", "e.event_time", "e.arrived_at"))


def _reason() -> F.Column:
    op = normalized_op("op")
    return (F.when(~op.isin("upsert", "delete") | op.isNull(), F.lit("bad_op"))
            .when((op == "upsert") & ~is_rating_level("rating"), F.lit("bad_rating")))


def quarantine_events(events: DataFrame) -> DataFrame:
    """Events that cannot be applied: ``event_id, reason, op`` (op as stored)."""
    return events.withColumn("reason", _reason()).filter(F.col("reason").isNotNull()).select("event_id", "reason", "op")


def valid_events(events: DataFrame) -> DataFrame:
    """Deletes and upserts with a rating on the scale, with the op normalised."""
    return events.filter(_reason().isNull()).withColumn("op", normalized_op("op"))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Per UTC hour of event_time: ``window_start, n_upserts, n_deletes,
    n_other, n_users`` (distinct users among all the hour's events)."""
    op = normalized_op("op")
    return (events.groupBy(hour_of_timestamp("event_time").alias("window_start")).agg(
        F.count_if(op == "upsert").cast("long").alias("n_upserts"),
        F.count_if(op == "delete").cast("long").alias("n_deletes"),
        F.count_if(~op.isin("upsert", "delete") | op.isNull()).cast("long").alias("n_other"),
        F.count_distinct("user_id").alias("n_users")))


def late_events(events: DataFrame, limit_seconds: float = 600.0) -> DataFrame:
    """Events that landed more than ``limit_seconds`` after they happened."""
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1e6)
    return (events.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > F.lit(float(limit_seconds)))
            .select("event_id", "movie_id", "event_time", "arrived_at", "lateness_seconds"))


def trending_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC date, the ``k`` movies with most valid upserts: ``date, rank, movie_id, n``.

    Counts are per (date, movie) first, so the ranking window holds at most
    one row per movie and day, however hot a movie is.
    """
    upserts = valid_events(events).filter(F.col("op") == "upsert")
    counts = upserts.groupBy(date_of_timestamp("event_time").alias("date"), "movie_id").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("date").orderBy(F.desc("n"), F.asc("movie_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("date", "rank", "movie_id", "n"))


def latest_changes(events: DataFrame) -> DataFrame:
    """Per (user_id, movie_id), the deciding valid event: latest event_time,
    then largest event_id.  ``user_id, movie_id, op, rating, ts``."""
    last = F.max(F.struct("event_time", "event_id", "op", "rating")).alias("e")
    return (valid_events(events).groupBy("user_id", "movie_id").agg(last)
            .select("user_id", "movie_id", F.col("e.op").alias("op"), F.col("e.rating").alias("rating"),
                    epoch_seconds_of_timestamp(F.col("e.event_time")).alias("ts")))


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The ratings after the changes: an upsert sets rating and ts, a delete
    removes the pair, pairs without changes keep their row.

    Written as ``current`` without the changed pairs, plus the upserts.  The
    anti join lets Spark broadcast the changes (a month of feed against years
    of ratings) so the current table is filtered where it lies instead of
    being shuffled; large changes fall back to a shuffled join.
    """
    keys = changes.select("user_id", "movie_id")
    kept = current.select("user_id", "movie_id", "rating", "ts").join(keys, ["user_id", "movie_id"], "left_anti")
    upserts = changes.filter(F.col("op") == "upsert").select("user_id", "movie_id", "rating", "ts")
    return kept.unionByName(upserts)


def approx_top_movies(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` movies with most feed events (every copy counted): ``movie_id, n_approx``.

    The counts are exact grouped counts, well inside any approximation
    budget; map-side partial aggregation keeps the hot movie cheap.
    """
    return (events.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_approx"))
            .orderBy(F.desc("n_approx"), F.asc("movie_id")).limit(k))


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date, the HyperLogLog++ estimate of distinct active users."""
    return events.groupBy(date_of_timestamp("event_time").alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users_approx"))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed feed rows committed so far."""
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def drift_daily(events: DataFrame, fitted: DataFrame) -> DataFrame:
    """``date, n, mean_rating, psi``: how far each day's valid upserts have moved from the ratings a model was fitted on.

    ``psi`` is the population stability index over the ten rating levels, with half
    a rating added to each level.  Late events count on their own day.
    """
    known = {r["rating"]: r["count"] for r in fitted.groupBy("rating").count().collect()}   # at most ten rows
    total = sum(known.values())
    upserts = valid_events(events).filter(F.col("op") == "upsert")
    n = F.count(F.lit(1))
    psi = F.lit(0.0)
    for level in RATING_LEVELS:
        p, q = (F.count_if(F.col("rating") == level) + 0.5) / (n + 5), (known.get(level, 0) + 0.5) / (total + 5)
        psi = psi + (p - q) * F.log(p / q)
    return upserts.groupBy(date_of_timestamp("event_time").alias("date")).agg(
        n.alias("n"), F.avg("rating").alias("mean_rating"), F.greatest(psi, F.lit(0.0)).alias("psi"))
