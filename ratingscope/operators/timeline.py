"""Ratings over time: what was known at a moment, what held at a moment, and how
a model fitted at a moment would have done.

All jobs here look only backwards: later ratings never change an earlier result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import SECONDS_PER_DAY, date_of_epoch_seconds, is_rating_level, is_usable_ts
from ..session import spread, store
from ..streaming.feed import valid_events
from .bias_model import check_lambda


def usable_ratings(ratings: DataFrame, once: bool = True) -> DataFrame:
    """Every rating on the scale and inside the snapshot's span, re-ratings included; identical ones ``once`` or as they are."""
    usable = ratings.select("user_id", "movie_id", "rating", "ts").filter(is_rating_level("rating") & is_usable_ts("ts"))
    return usable.distinct() if once else usable


# ---------------------------------------------------------------- features

# A movie with more ratings than this is summed day by day.
WHOLE_MOVIE = 1_000_000


def _before(*keys: str) -> list[Column]:
    """Number and sum of a key's ratings before each row's second."""
    window = Window.partitionBy(*keys).orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    return [F.coalesce(F.sum(c).over(window), F.lit(0)) for c in (F.lit(1), F.col("rating"))]


def point_in_time_features(current: DataFrame, record: DataFrame, whole_movie: int = WHOLE_MOVIE) -> DataFrame:
    """``current`` with number and mean of the user's and of the movie's ratings before each row's second.

    ``record``: usable ratings, which hold every row of ``current``; identical rows count once.

    All rows are dealt by user once, for the user's record, and by movie once.  A
    user has at most the catalogue to rate.  A movie may hold much of the table, so
    movies with more than ``whole_movie`` ratings are dealt by day as well, and the
    sums of their earlier days, few rows in all, are added afterwards.
    """
    columns = ["user_id", "movie_id", "rating", "ts"]
    both = record.select(*columns, F.lit(False).alias("asked")).union(current.select(*columns, F.lit(True)))
    n_rows = record.count()
    rows = spread(both, "user_id", rows=2 * n_rows).groupBy(*columns).agg(F.max("asked").alias("asked"))
    user_n, user_total = _before("user_id")
    rows = rows.select(*columns, "asked", user_n.alias("user_n"), user_total.alias("user_total"))

    def by_day(ratings: DataFrame) -> DataFrame:
        day = F.when(F.col("large"), F.floor(F.col("ts") / SECONDS_PER_DAY))
        return ratings.join(F.broadcast(large), "movie_id", "left").withColumn("day", day).drop("large")

    large = record.groupBy("movie_id").agg(F.count("*").alias("n")).filter(F.col("n") > whole_movie)
    large = store(large.select("movie_id", F.lit(True).alias("large")))
    earlier = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day(record).filter("day IS NOT NULL").distinct().groupBy("movie_id", "day").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    days = store(days.select("movie_id", "day", F.sum("n").over(earlier).alias("day_n"), F.sum("total").over(earlier).alias("day_total")))

    movie_n, movie_total = _before("movie_id", "day")
    known = spread(by_day(rows), "movie_id", "day", rows=n_rows).select(*columns, "asked", "user_n", "user_total", "day", movie_n.alias("movie_n"),
                                                   movie_total.alias("movie_total")).filter("asked")
    known = known.join(days, ["movie_id", "day"], "left")
    movie_n, movie_total = (F.col(f"movie_{c}") + F.coalesce(F.col(f"day_{c}"), F.lit(0)) for c in ("n", "total"))
    return known.select(*columns, "user_n", F.when(F.col("user_n") > 0, F.col("user_total") / F.col("user_n")).alias("user_mean"),
                        movie_n.alias("movie_n"), F.when(movie_n > 0, movie_total / movie_n).alias("movie_mean"))


# ---------------------------------------------------------------- history

def rating_history(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, valid_from, valid_to``: each unbroken period in which a pair had one rating.

    ``events``: feed events, one row each.  A period ends (exclusively) when the
    rating changes or is deleted; the end is null while it holds.  At one moment an
    event beats the snapshot, then the largest event_id and the larger rating count.
    """
    snapshot = usable_ratings(ratings).select(
        "user_id", "movie_id", F.timestamp_seconds("ts").alias("moment"), F.lit(-1).cast("long").alias("event_id"),
        F.lit(False).alias("live"), "rating")
    live = valid_events(events).select(
        "user_id", "movie_id", F.col("event_time").alias("moment"), "event_id", F.lit(True).alias("live"),
        F.when(F.col("op") == "upsert", F.col("rating")).alias("rating"))
    changes = snapshot.union(live).groupBy("user_id", "movie_id", "moment").agg(
        F.max(F.struct("live", "event_id", "rating"))["rating"].alias("rating"))
    pair = Window.partitionBy("user_id", "movie_id").orderBy("moment")
    turns = changes.withColumn("earlier", F.lag("rating").over(pair)).filter(~F.col("rating").eqNullSafe(F.col("earlier")))
    return turns.withColumn("valid_to", F.lead("moment").over(pair)).filter("rating IS NOT NULL").select(
        "user_id", "movie_id", "rating", F.col("moment").alias("valid_from"), "valid_to")


def ratings_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ratings that held at a moment: ``user_id, movie_id, rating``."""
    at = F.lit(moment)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "user_id", "movie_id", "rating")


# ---------------------------------------------------------------- backtest

def yearly_backtest(ratings: DataFrame, lam: float = 3.0) -> DataFrame:
    """The bias model's errors in each year, fitted on the years before.

    ``year, n_train, n_test, n_new_user, n_new_movie, rmse_mean, rmse``; pairs rated
    in an earlier year are not tested, and a missing effect counts as 0.

    A pair's latest rating of a year is training data for the following years up to
    the next year in which the pair is rated.  All years' models are fitted side by
    side, with one sum per year: the ratings are joined to the movies once, however
    many years there are (the snapshot's span holds 14).
    """
    lam = check_lambda(lam)
    year = F.year(date_of_epoch_seconds("ts"))
    last = F.max(F.struct("ts", "rating"))["rating"]
    pair = Window.partitionBy("user_id", "movie_id").orderBy("year")
    rows = store(usable_ratings(ratings).groupBy("user_id", "movie_id", year.alias("year")).agg(last.alias("rating")).select(
        "user_id", "movie_id", "year", "rating", F.lead("year").over(pair).alias("next"), (F.row_number().over(pair) == 1).alias("first")))
    years = [r["year"] for r in rows.select("year").distinct().orderBy("year").collect()][1:]
    if not years:
        return rows.limit(0).selectExpr("year", "0L AS n_train", "0L AS n_test", "0L AS n_new_user", "0L AS n_new_movie",
                                        "0D AS rmse_mean", "0D AS rmse")

    def trained(y: int, value: Column) -> Column:
        return F.when((F.col("year") < y) & (F.col("next").isNull() | (F.col("next") >= y)), value)

    sums = [c for y in years for c in (F.count(trained(y, F.lit(1))).alias(f"n_{y}"), F.sum(trained(y, F.col("rating"))).alias(f"s_{y}"))]
    movies = store(rows.groupBy("movie_id").agg(*sums))
    totals = movies.agg(*(F.sum(c).alias(c) for y in years for c in (f"n_{y}", f"s_{y}"))).first()
    mean = {y: totals[f"s_{y}"] / totals[f"n_{y}"] for y in years}
    effects = store(movies.select("movie_id", *(
        F.when(F.col(f"n_{y}") > 0, (F.col(f"s_{y}") - F.col(f"n_{y}") * mean[y]) / (F.col(f"n_{y}") + lam)).alias(f"b_{y}") for y in years)))
    users = store(rows.join(effects, "movie_id").groupBy("user_id").agg(*(
        (F.sum(trained(y, F.col("rating") - mean[y] - F.col(f"b_{y}"))) / (F.count(trained(y, F.lit(1))) + lam)).alias(f"b_{y}") for y in years)))

    def by_year(frame: DataFrame, key: str, name: str) -> DataFrame:
        return frame.select(key, F.create_map(*(x for y in years for x in (F.lit(y), F.col(f"b_{y}")))).alias(name))

    tested = rows.filter(F.col("first") & F.col("year").isin(years)).join(by_year(effects, "movie_id", "movie"), "movie_id").join(
        by_year(users, "user_id", "user"), "user_id")
    mu = F.create_map(*(F.lit(x) for y in years for x in (y, float(mean[y]))))[F.col("year")]
    b_i, b_u = F.col("movie")[F.col("year")], F.col("user")[F.col("year")]
    off = F.col("rating") - mu
    found = tested.groupBy("year").agg(
        F.count("*").alias("n_test"), F.count_if(b_u.isNull()).alias("n_new_user"), F.count_if(b_i.isNull()).alias("n_new_movie"),
        F.sqrt(F.avg(off * off)).alias("rmse_mean"),
        F.sqrt(F.avg(F.pow(off - F.coalesce(b_i, F.lit(0.0)) - F.coalesce(b_u, F.lit(0.0)), 2))).alias("rmse"))
    n_train = F.create_map(*(x for y in years for x in (F.lit(y), F.lit(totals[f"n_{y}"]).cast("long"))))[F.col("year")]
    return found.select("year", n_train.alias("n_train"), "n_test", "n_new_user", "n_new_movie", "rmse_mean", "rmse")


# ---------------------------------------------------------------- archives

def backfill(ratings: DataFrame, archived: DataFrame) -> DataFrame:
    """The current ratings of snapshot and archives together: ``user_id, movie_id, rating, ts, source``.

    The source is ``snapshot`` where the snapshot holds the same row.  Time, rating
    and source are packed into one number, so one maximum per pair decides.
    """
    both = ratings.select("user_id", "movie_id", "rating", "ts", F.lit(1).alias("own")).union(
        archived.select("user_id", "movie_id", "rating", "ts", F.lit(0)))
    packed = F.col("ts") * 32 + (F.col("rating") * 2).cast("long") * 2 + F.col("own")
    newest = both.filter(is_rating_level("rating") & is_usable_ts("ts")).groupBy("user_id", "movie_id").agg(F.max(packed).alias("newest"))
    return newest.select(
        "user_id", "movie_id", (F.shiftright("newest", 1).bitwiseAND(15) / 2).alias("rating"), F.shiftright("newest", 5).alias("ts"),
        F.when(F.col("newest") % 2 == 1, "snapshot").otherwise("archive").alias("source"))
