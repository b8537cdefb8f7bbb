"""Data-quality checks on the raw rating snapshot and its clean current form.

The raw snapshot carries exact repeats, re-ratings of a pair, null, NaN and
off-scale ratings, and timestamps that are null, zero or in milliseconds.  The
clean table ("current ratings") keeps one usable rating per (user, movie): the
latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import RATING_LEVELS, TS_FIRST, TS_LAST, is_rating_level, is_usable_ts

from ..session import spread, store
# Timestamps above this many seconds are taken to be milliseconds.
MILLIS_THRESHOLD = 100_000_000_000

RULES = ["rating_null", "rating_nan", "rating_out_of_scale", "ts_null", "ts_millis",
         "ts_out_of_span", "unknown_movie", "exact_repeat", "rerated_pair"]

_LEVELS_SQL = ", ".join(str(v) for v in RATING_LEVELS)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One usable rating per (user_id, movie_id): the one with the largest ts,
    then the larger rating.

    Usable means a rating on the half-star scale and a ts inside the snapshot
    span; both tests are plain comparisons, so Parquet row groups can be
    skipped on their statistics.  ``(ts, rating)`` is packed into one long,
    ``ts * 16 + 2 * rating`` (twice a rating is 1 to 10), whose maximum is the
    latest ts and then the larger rating: a single fixed-width ``max``, so the
    reduction is a hash aggregate.  Rows are dealt by user first, so that written
    files hold whole users and later sums per user have little to shuffle.
    """
    usable = F.col("rating").isin(RATING_LEVELS) & F.col("ts").between(TS_FIRST, TS_LAST)
    packed = F.col("ts") * 16 + (F.col("rating") * 2).cast("long")
    packed_rows = ratings.filter(usable).select("user_id", "movie_id", packed.alias("_latest"))
    return (spread(packed_rows, "user_id", rows=ratings.count())
            .groupBy("user_id", "movie_id")
            .agg(F.max("_latest").alias("_latest"))
            .select("user_id", "movie_id",
                    (F.col("_latest").bitwiseAND(15).cast("double") / 2).alias("rating"),
                    F.shiftright("_latest", 4).alias("ts")))


CURRENT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts FROM (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
  FROM ratings
  WHERE rating IN ({_LEVELS_SQL}) AND ts BETWEEN {TS_FIRST} AND {TS_LAST}
) WHERE rn = 1
"""


def validate_ratings_snapshot(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows breaking each data-quality rule: ``rule, n_rows, ok``.

    One pass over the snapshot: each row is flagged as listed or not against
    the distinct catalogue keys (a broadcast when the catalogue is small, a
    skew-split join otherwise), identical rows are counted as copies, then pairs
    are summarised and summed into one row.  Rows are dealt by pair once, over
    tasks of equal size, and both counts are taken where they then lie.
    """
    r, ts = F.col("rating"), F.col("ts")
    listed = store(movies.select("movie_id").distinct().withColumn("_listed", F.lit(True)))
    flagged = spread(ratings.join(listed, "movie_id", "left"), "user_id", "movie_id", rows=ratings.count())
    copies = (flagged.groupBy("user_id", "movie_id", "rating", "ts")
              .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("_listed").isNotNull()).alias("listed")))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(0))

    pairs = (copies.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        weighted(r.isNull()).alias("rating_null"),
        weighted(F.isnan(r)).alias("rating_nan"),
        weighted(r.isNotNull() & ~F.isnan(r) & ~r.isin(RATING_LEVELS)).alias("rating_out_of_scale"),
        weighted(ts.isNull()).alias("ts_null"),
        weighted(ts > MILLIS_THRESHOLD).alias("ts_millis"),
        weighted((ts <= MILLIS_THRESHOLD) & ((ts < TS_FIRST) | (ts > TS_LAST))).alias("ts_out_of_span"),
        weighted(~F.col("listed")).alias("unknown_movie"),
    ))
    wide = pairs.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in
          ["rating_null", "rating_nan", "rating_out_of_scale", "ts_null", "ts_millis", "ts_out_of_span",
           "unknown_movie"]],
        F.coalesce(F.sum("repeats"), F.lit(0)).cast("long").alias("exact_repeat"),
        F.count_if(F.col("versions") >= 2).cast("long").alias("rerated_pair"),
    )
    stacked = ", ".join(f"'{name}', {name}" for name in RULES)
    return (wide.selectExpr(f"stack({len(RULES)}, {stacked}) AS (rule, n_rows)")
            .withColumn("ok", F.col("n_rows") == 0))


VALIDATE_RATINGS_SNAPSHOT_SQL = f"""
WITH flags AS (
  SELECT
    count_if(rating IS NULL) AS rating_null,
    count_if(isnan(rating)) AS rating_nan,
    count_if(rating IS NOT NULL AND NOT isnan(rating) AND rating NOT IN ({_LEVELS_SQL})) AS rating_out_of_scale,
    count_if(ts IS NULL) AS ts_null,
    count_if(ts > {MILLIS_THRESHOLD}) AS ts_millis,
    count_if(ts <= {MILLIS_THRESHOLD} AND (ts < {TS_FIRST} OR ts > {TS_LAST})) AS ts_out_of_span,
    count_if(movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)) AS exact_repeat,
    (SELECT count(*) FROM (SELECT user_id, movie_id FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)
                           GROUP BY user_id, movie_id HAVING count(*) >= 2)) AS rerated_pair
  FROM ratings
)
SELECT rule, CAST(n_rows AS BIGINT) AS n_rows, n_rows = 0 AS ok
FROM flags UNPIVOT (n_rows FOR rule IN ({", ".join(RULES)}))
"""


def table_shape(ratings: DataFrame) -> DataFrame:
    """Row and column count of a table as stored: ``n_rows, n_cols``."""
    return ratings.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(ratings.columns)).cast("long").alias("n_cols"))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(4 AS BIGINT) AS n_cols FROM ratings"


def rating_levels(ratings: DataFrame) -> DataFrame:
    """Distinct non-null, non-NaN rating values in ascending order."""
    r = F.col("rating")
    return ratings.select("rating").filter(r.isNotNull() & ~F.isnan(r)).distinct().orderBy("rating")


RATING_LEVELS_SQL = "SELECT DISTINCT rating FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) ORDER BY rating"


def missing_check(ratings: DataFrame) -> DataFrame:
    """Missing cells over all columns plus NaN ratings: ``n_missing, ok``."""
    parts = [F.count_if(F.col(c).isNull()) for c in ratings.columns]
    parts.append(F.count_if(F.isnan("rating")))
    total = sum(parts[1:], parts[0]).cast("long")
    return ratings.agg(total.alias("n_missing")).withColumn("ok", F.col("n_missing") == 0)


MISSING_CHECK_SQL = """
SELECT CAST(n AS BIGINT) AS n_missing, n = 0 AS ok FROM (
  SELECT count_if(user_id IS NULL) + count_if(movie_id IS NULL) + count_if(rating IS NULL)
         + count_if(ts IS NULL) + count_if(isnan(rating)) AS n
  FROM ratings)
"""
