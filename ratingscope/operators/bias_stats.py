"""The bias model from sufficient statistics, updated by changed pairs.

With ``f_i = S_i / (n_i + lam)`` and ``g_i = n_i / (n_i + lam)`` for a movie
with rating sum ``S_i`` over ``n_i`` rows, the model fitted on a table is

* ``mu = sum of S_i / sum of n_i``,
* ``b_i = f_i - mu * g_i``,
* ``b_u = (R_u - n_u * mu - (P_u - mu * Q_u)) / (n_u + lam)`` where ``R_u``
  and ``n_u`` are the user's rating sum and count, ``P_u`` the sum of
  ``f_i`` and ``Q_u`` the sum of ``g_i`` over the user's movies,

exactly as the sequential fit defines it.  The statistics of a base table
are computed once.  A set of changed pairs (deletes and upserts, one per
pair) then moves them without refitting: movie and user sums move by the
changed rows, and ``P_u``, ``Q_u`` move by the change of ``f_i`` and ``g_i``
of every touched movie over the base rows of those movies.  One update reads
the base rows of the touched movies (a filter of one scan) and otherwise
works on tables the size of the changes, the catalogue and the users; the
whole base table is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import in_few_parts, store, store_shared
from .bias_model import BiasModel, check_lambda


@dataclass
class BiasStatistics:
    """``movies``: ``movie_id, S, n``; ``users``: ``user_id, R, n, P, Q``."""

    lam: float
    movies: DataFrame
    users: DataFrame


def _fg(movies: DataFrame, lam: float) -> DataFrame:
    n = F.col("n").cast("double")
    return movies.select("movie_id", (F.col("S") / (n + F.lit(lam))).alias("f"), (n / (n + F.lit(lam))).alias("g"))


def base_statistics(ratings: DataFrame, lam: float) -> BiasStatistics:
    """Statistics of a table with one ``rating`` per (user_id, movie_id)."""
    lam = check_lambda(lam)
    # Written before the users' sums read it, so that the ratings are not summed per movie twice.
    movies = store_shared(in_few_parts(ratings).groupBy("movie_id").agg(F.sum("rating").alias("S"), F.count(F.lit(1)).alias("n")))
    users = (ratings.join(_fg(movies, lam), "movie_id").groupBy("user_id")
             .agg(F.sum("rating").alias("R"), F.count(F.lit(1)).alias("n"), F.sum("f").alias("P"),
                  F.sum("g").alias("Q")))
    return BiasStatistics(lam, movies, users)


def updated_statistics(stats: BiasStatistics, base: DataFrame, changes: DataFrame) -> BiasStatistics:
    """The statistics of ``base`` with ``changes`` applied: ``changes`` has one
    row per changed pair, ``user_id, movie_id, op, rating`` with op ``upsert``
    (set the rating) or ``delete`` (remove the pair)."""
    lam = stats.lam
    keys = changes.select("user_id", "movie_id")
    removed = (base.select("user_id", "movie_id", "rating").join(keys, ["user_id", "movie_id"])
               .withColumn("s", F.lit(-1)))
    added = (changes.filter(F.col("op") == "upsert").select("user_id", "movie_id", "rating")
             .withColumn("s", F.lit(1)))
    # Found once and written: the movies' and the users' sums both read it.
    delta = store(removed.unionByName(added))

    moved = delta.groupBy("movie_id").agg(F.sum(F.col("s") * F.col("rating")).alias("dS"), F.sum("s").alias("dn"))
    movies = store(stats.movies.join(moved, "movie_id", "full_outer")
                   .select("movie_id", (F.coalesce("S", F.lit(0.0)) + F.coalesce("dS", F.lit(0.0))).alias("S"),
                           (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).alias("n"))
                   .filter(F.col("n") > 0))

    before = _fg(stats.movies, lam)
    after = _fg(movies, lam)
    touched = (moved.select("movie_id")
               .join(before.select("movie_id", F.col("f").alias("f0"), F.col("g").alias("g0")), "movie_id", "left")
               .join(after.select("movie_id", F.col("f").alias("f1"), F.col("g").alias("g1")), "movie_id", "left")
               .select("movie_id", (F.coalesce("f1", F.lit(0.0)) - F.coalesce("f0", F.lit(0.0))).alias("df"),
                       (F.coalesce("g1", F.lit(0.0)) - F.coalesce("g0", F.lit(0.0))).alias("dg")))
    # Every base row of a touched movie sees that movie's f and g move.
    shifted = (base.select("user_id", "movie_id").join(touched, "movie_id").groupBy("user_id")
               .agg(F.sum("df").alias("dP1"), F.sum("dg").alias("dQ1")))
    # Removed pairs leave the user's sums and added pairs join them, at the new f and g.
    own = (delta.join(after, "movie_id", "left").groupBy("user_id")
           .agg(F.sum(F.col("s") * F.col("rating")).alias("dR"), F.sum("s").alias("dn"),
                F.sum(F.col("s") * F.coalesce("f", F.lit(0.0))).alias("dP2"),
                F.sum(F.col("s") * F.coalesce("g", F.lit(0.0))).alias("dQ2")))

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    users = (stats.users.join(shifted, "user_id", "full_outer").join(own, "user_id", "full_outer")
             .select("user_id", (z("R") + z("dR")).alias("R"),
                     (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).alias("n"),
                     (z("P") + z("dP1") + z("dP2")).alias("P"), (z("Q") + z("dQ1") + z("dQ2")).alias("Q"))
             .filter(F.col("n") > 0))
    return BiasStatistics(lam, movies, users)


def model_of(stats: BiasStatistics) -> BiasModel:
    """The bias model the statistics describe."""
    lam = stats.lam
    row = stats.movies.agg(F.sum("S").alias("S"), F.sum("n").alias("n")).first()
    mu = None if row is None or not row["n"] else row["S"] / row["n"]
    m = F.lit(mu).cast("double")
    n_i = F.col("n").cast("double")
    movie_effects = stats.movies.select("movie_id", ((F.col("S") - n_i * m) / (n_i + F.lit(lam))).alias("b_i"))
    n_u = F.col("n").cast("double")
    user_effects = stats.users.select(
        "user_id", ((F.col("R") - n_u * m - (F.col("P") - m * F.col("Q"))) / (n_u + F.lit(lam))).alias("b_u"))
    return BiasModel(mu, lam, movie_effects, user_effects)
