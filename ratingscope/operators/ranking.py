"""Top-k lists: best and worst movies and predictions, latest ratings, and
the sampled user x movie presence grid.

Scores are compared after rounding to nine decimals, so summation noise does
not decide ties; ties go to the smaller keys.  Every list is a distributed
top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import tie_safe
from .splitting import sample_keys


def _ordered(score: str, best: bool):
    key = tie_safe(score)
    return key.desc_nulls_last() if best else key.asc_nulls_last()


def extreme_movies(effects: DataFrame, titles: DataFrame, k: int = 10, best: bool = True) -> DataFrame:
    """The ``k`` movies with the largest (or smallest) ``b_i``: ``movie_id, title, b_i``."""
    named = effects.join(titles.select("movie_id", "title"), "movie_id", "left")
    return named.orderBy(_ordered("b_i", best), F.asc("movie_id")).limit(k).select("movie_id", "title", "b_i")


def extreme_movies_support(train: DataFrame, effects: DataFrame, titles: DataFrame, k: int = 10,
                           best: bool = True) -> DataFrame:
    """As ``extreme_movies`` plus ``n``, the movie's training rows."""
    counts = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(effects, "movie_id", "left").join(titles.select("movie_id", "title"), "movie_id", "left")
    return named.orderBy(_ordered("b_i", best), F.asc("movie_id")).limit(k).select("movie_id", "title", "b_i", "n")


def extreme_predictions(scored: DataFrame, titles: DataFrame, k: int = 10, best: bool = True) -> DataFrame:
    """The ``k`` scored rows with the largest (or smallest) ``pred``:
    ``user_id, movie_id, title, pred``.  Not per-user lists: titles may repeat."""
    top = scored.orderBy(_ordered("pred", best), F.asc("user_id"), F.asc("movie_id")).limit(k)
    return (top.join(titles.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "movie_id", "title", "pred"))


def preview_latest(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent rows by ts; ties by user_id, then movie_id."""
    return df.orderBy(F.desc("ts"), F.asc("user_id"), F.asc("movie_id")).limit(k)


def presence_matrix(df: DataFrame, n_users: int = 100, n_movies: int = 100, seed: int = 1) -> DataFrame:
    """``user_id, movie_id, rated`` for a seeded sample of users and a sample
    of the movies they rated; rated is 1 for a rated pair, else null.

    The grid is bounded by ``n_users x n_movies``; the sampled movie ids (at
    most ``n_movies``) become a literal list that every sampled user expands.
    """
    users = sample_keys(df, "user_id", n_users, seed)
    rated_by_sample = df.join(F.broadcast(users), "user_id", "left_semi")
    movie_ids = [r["movie_id"] for r in sample_keys(rated_by_sample, "movie_id", n_movies, seed).collect()]
    pairs = rated_by_sample.select("user_id", "movie_id").distinct().withColumn("rated", F.lit(1))
    if not movie_ids:
        return users.select("user_id", F.lit(None).cast("long").alias("movie_id"), F.lit(None).cast("int").alias("rated")).limit(0)
    grid = users.select("user_id", F.explode(F.array(*[F.lit(m).cast("long") for m in movie_ids])).alias("movie_id"))
    return grid.join(pairs, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", F.col("rated").cast("int").alias("rated"))
