"""Profiling the ratings: counts, spans, shares and histograms.

Everything here is a grouped or global aggregate with map-side partial
aggregation; histograms bin against a one-row min/max table and emit every
bin, empty ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_of_epoch_seconds


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """``df`` plus the UTC ``date`` and ``year`` of its epoch-seconds column."""
    date = date_of_epoch_seconds(ts)
    return df.withColumn("date", date).withColumn("year", F.year(date))


def time_span(df: DataFrame) -> DataFrame:
    """``first_date, last_date, period_seconds`` of the ratings' ts."""
    span = df.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return span.select(date_of_epoch_seconds("lo").alias("first_date"), date_of_epoch_seconds("hi").alias("last_date"),
                       (F.col("hi") - F.col("lo")).cast("long").alias("period_seconds"))


def ratings_per_year(df: DataFrame) -> DataFrame:
    """``year, n``: ratings per UTC calendar year."""
    return with_calendar(df).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def yearly_rating_stats(df: DataFrame) -> DataFrame:
    """Per UTC year: ``n, mean_rating, half_share, n_users, n_movies``."""
    half = (F.col("rating") != F.floor("rating")).cast("double")
    return (with_calendar(df).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.avg(half).alias("half_share"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies")))


def rating_distribution(df: DataFrame) -> DataFrame:
    """``rating, n, log10_n``: rows per rating value."""
    return (df.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("log10_n", F.log10(F.col("n").cast("double"))))


def distinct_counts(df: DataFrame) -> DataFrame:
    """``n_movies, n_users``: exact distinct counts."""
    return df.agg(F.count_distinct("movie_id").alias("n_movies"), F.count_distinct("user_id").alias("n_users"))


def movie_activity(df: DataFrame) -> DataFrame:
    """``movie_id, n``: rows per movie."""
    return df.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def user_activity(df: DataFrame) -> DataFrame:
    """``user_id, n``: rows per user."""
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def sparse_share(activity: DataFrame, below: int) -> DataFrame:
    """``pct``: percent of keys whose count ``n`` is below the threshold, unrounded."""
    return activity.agg((F.lit(100.0) * F.avg((F.col("n") < below).cast("double"))).alias("pct"))


def sparse_movie_share(df: DataFrame, below: int = 10) -> DataFrame:
    """Percent of rated movies with fewer than ``below`` ratings, unrounded."""
    return sparse_share(movie_activity(df), below)


def sparse_user_share(df: DataFrame, below: int = 20) -> DataFrame:
    """Percent of users with fewer than ``below`` ratings, two decimals, halves to even."""
    return sparse_share(user_activity(df), below).select(F.bround("pct", 2).alias("pct"))


def user_mean_rating(df: DataFrame, min_ratings: int = 1) -> DataFrame:
    """``user_id, mean_rating`` for users with at least ``min_ratings`` rows."""
    return (df.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_ratings).drop("_n"))


def distinct_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, title``: the distinct pairs among rated movies."""
    rated = ratings.select("movie_id").distinct()
    return rated.join(movies.select("movie_id", "title"), "movie_id", "left").distinct()


def histogram(df: DataFrame, column: str, bins: int, log10: bool = False) -> DataFrame:
    """Equal-width histogram of a column: ``bin, lo, hi, n``.

    Bins cover [min, max]; a value equal to the maximum falls in the last bin;
    empty bins are emitted; a constant column gives one bin 0 of width 0; no
    rows give no bins.  With ``log10`` the column is binned on a log scale and
    the edges are in log10 units.
    """
    spark = df.sparkSession
    x = F.log10(F.col(column).cast("double")) if log10 else F.col(column).cast("double")
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"), F.count(F.lit(1)).alias("total"))
    width = F.col("hi0") - F.col("lo0")
    bin_of = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("x") - F.col("lo0")) / width * bins + 1e-9))).cast("int")
    counts = (values.crossJoin(F.broadcast(stats)).select(bin_of.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(stats.filter(F.col("total") > 0)))
            .filter((F.col("hi0") > F.col("lo0")) | (F.col("bin") == 0)))
    w = F.when(F.col("hi0") > F.col("lo0"), (F.col("hi0") - F.col("lo0")) / bins).otherwise(F.lit(0.0))
    lo = F.col("lo0") + F.col("bin") * w
    return (grid.join(counts, "bin", "left")
            .select("bin", lo.alias("lo"), (lo + w).alias("hi"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def require_min_rows(df: DataFrame, n: int) -> DataFrame:
    """The whole table if it has at least ``n`` rows, otherwise no rows."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return df.crossJoin(F.broadcast(total)).filter(F.col("_total") >= n).drop("_total")
