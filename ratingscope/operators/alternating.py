"""Joint fit of regularized movie and user effects.

With ``mu`` fixed, the effects minimise ``sum (rating - mu - b_i - b_u)^2 +
lam (sum b_i^2 + sum b_u^2)``.  Given the movie effects, each user's best effect is

    b_u = (sum of (rating - mu) - sum of b_i over the user's rows) / (n_u + lam)

and likewise for movies.  Alternating the two updates converges to the minimiser, but
slowly when a few movies or users hold much of the data.  So the user effects are
put into the movies' equations, and these are solved by conjugate gradients
preconditioned with ``n_i + lam``: the preconditioned residual is exactly the change
that the next alternating update would make to each movie effect.  No user effect
would then change by more, so the fit stops when none of them exceeds ``tol``.

The ratings are dealt by user once and written as one list of movies per user.  A
step reads the lists where they lie: it takes each user's sum of movie effects and
adds the user's answer to each of these movies.  Only sums per movie are shuffled,
and one number per movie is shared with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, spread, store
from .bias_model import check_lambda, global_mean
from .numbering import number_rows


class _Lists:
    """Training ratings as one row per user: ``user_id, s`` (sum of ``rating - mu``) and ``movies`` (their places)."""

    def __init__(self, train: DataFrame, places: DataFrame, n_movies: int, mu: float, lam: float):
        placed = spread(train.select("user_id", "movie_id", "rating").join(places, "movie_id"), "user_id", rows=train.count())
        self.rows = store(placed.groupBy("user_id").agg(
            F.sum(F.col("rating") - F.lit(mu)).alias("s"), F.collect_list("place").alias("movies")))
        self.n_movies, self.lam = n_movies, lam

    def _answers(self, effects: np.ndarray, own: bool):
        """For a batch of lists: places of all movies, ratings per user, and each user's effect given the movies'.
        Without ``own`` the users' own ratings count as zero."""
        sent, lam = self.rows.sparkSession.sparkContext.broadcast(effects), self.lam

        def run(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            lists = batch.column("movies")
            at, n = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
            known = np.add.reduceat(sent.value[at], np.cumsum(n) - n)
            return at, n, ((batch.column("s").to_numpy(zero_copy_only=False) if own else 0.0) - known) / (n + lam)

        return run

    def movie_sums(self, effects: np.ndarray, own: bool) -> np.ndarray:
        """Per movie, the sum of its users' effects given the movie effects."""
        answers, n_movies = self._answers(effects, own), self.n_movies

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n_movies)
            for batch in batches:
                if batch.num_rows:
                    at, n, b_u = answers(batch)
                    total += np.bincount(at, np.repeat(b_u, n), n_movies)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["place", "total"])

        sums = self.rows.select("s", "movies").mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        out = np.zeros(n_movies)
        out[sums["place"].to_numpy()] = sums["total"].to_numpy()
        return out

    def user_effects(self, effects: np.ndarray) -> DataFrame:
        """``user_id, b_u`` given the movie effects."""
        answers = self._answers(effects, True)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(answers(batch)[2])], ["user_id", "b_u"])

        return self.rows.mapInArrow(run, "user_id long, b_u double")


def alternating_bias_fit(train: DataFrame, lam: float = 3.0, tol: float = 1e-9,
                         max_rounds: int = 200) -> tuple[float | None, DataFrame, DataFrame, int]:
    """Returns ``(mu, movie_effects, user_effects, rounds)`` with columns
    ``movie_id, b_i`` and ``user_id, b_u``."""
    lam = check_lambda(lam)
    if lam <= 0:
        raise ValueError("the joint fit needs lam > 0 for a unique minimiser")
    spark = train.sparkSession
    ship_package(spark)
    mu = global_mean(train)
    if mu is None:
        return mu, *(train.select(key, F.lit(0.0).alias(name)).limit(0) for key, name in (("movie_id", "b_i"), ("user_id", "b_u"))), 0
    sums = train.groupBy("movie_id").agg(F.sum(F.col("rating") - F.lit(mu)).alias("s"), F.count("*").alias("n"))
    movies = store(number_rows(sums, [F.asc("movie_id")], "place").withColumn("place", (F.col("place") - 1).cast("int")))
    known = movies.orderBy("place").toArrow()
    s, diag = known["s"].to_numpy(), known["n"].to_numpy() + lam
    lists = _Lists(train, movies.select("movie_id", "place"), len(s), mu, lam)

    b_i = s / diag
    left = s - lists.movie_sums(b_i, True) - diag * b_i
    z = left / diag
    step, rho, rounds = z, left @ z, 0
    while np.abs(z).max() > tol and rounds < max_rounds:
        rounds += 1
        q = diag * step + lists.movie_sums(step, False)
        alpha = rho / (step @ q)
        b_i, left = b_i + alpha * step, left - alpha * q
        z = left / diag
        before, rho = rho, left @ z
        step = z + rho / before * step
    effects = spark.createDataFrame(pa.table({"movie_id": known["movie_id"], "b_i": b_i}))
    return mu, store(effects), store(lists.user_effects(b_i)), rounds
