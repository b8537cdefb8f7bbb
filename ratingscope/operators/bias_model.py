"""The mean-plus-effects rating model.

With ``mu`` the mean training rating, ``n_i`` and ``n_u`` the training rows of a
movie and a user:

* ``b_i(lam) = sum(rating - mu) / (n_i + lam)`` over the movie's rows;
* ``b_u(lam) = sum(rating - mu - b_i(lam)) / (n_u + lam)`` over the user's rows;
* ``pred = mu + b_i + b_u``, neither clipped nor rounded.

Movies first, then users on the residuals, computed once with one shared
``lam``.  At ``lam = 0`` the effects are plain means.  Sums of half-star
ratings are exact in double precision, so ``b_i`` is computed from the rating
sum and count; that makes it independent of summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import in_few_parts, store, store_shared


@dataclass
class BiasModel:
    """A fitted model: the global mean and the two effect tables."""

    mu: float | None
    lam: float
    movie_effects: DataFrame  # movie_id, b_i
    user_effects: DataFrame  # user_id, b_u

    def terms(self) -> DataFrame:
        """All terms as one table: ``kind, id, value`` with kinds mean, movie, user."""
        spark = self.movie_effects.sparkSession
        mean = spark.range(1).select(F.lit("mean").alias("kind"), F.lit(None).cast("long").alias("id"),
                                     F.lit(self.mu).cast("double").alias("value"))
        movies = self.movie_effects.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"),
                                           F.col("b_i").alias("value"))
        users = self.user_effects.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                                         F.col("b_u").alias("value"))
        return mean.unionByName(movies).unionByName(users)


def check_lambda(lam: float) -> float:
    lam = float(lam)
    if not lam >= 0:
        raise ValueError(f"lambda must be a non-negative number, got {lam}")
    return lam


def global_mean(train: DataFrame) -> float | None:
    """The mean training rating, as a driver-side scalar."""
    return train.agg(F.avg("rating").alias("mu")).first()["mu"]


def movie_stats(train: DataFrame, mu: float | None) -> DataFrame:
    """Per movie: ``s_i = sum(rating) - n_i * mu`` and ``n_i``."""
    return (in_few_parts(train).groupBy("movie_id")
            .agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("n_i"))
            .select("movie_id", (F.col("_sum") - F.col("n_i") * F.lit(mu)).alias("s_i"), "n_i"))


def regularized_movie_effects(train: DataFrame, lam: float = 0.0, mu: float | None = None) -> DataFrame:
    """``movie_id, b_i`` with ``b_i = sum(rating - mu) / (n_i + lam)``."""
    lam = check_lambda(lam)
    mu = global_mean(train) if mu is None else mu
    stats = movie_stats(train, mu)
    return stats.select("movie_id", (F.col("s_i") / (F.col("n_i") + F.lit(lam))).alias("b_i"))


def regularized_user_effects(train: DataFrame, movie_effects: DataFrame, mu: float | None,
                             lam: float = 0.0) -> DataFrame:
    """``user_id, b_u`` with ``b_u = sum(rating - mu - b_i) / (n_u + lam)``."""
    lam = check_lambda(lam)
    resid = F.col("rating") - F.lit(mu) - F.col("b_i")
    return (train.join(movie_effects, "movie_id")
            .groupBy("user_id")
            .agg((F.sum(resid) / (F.count(F.lit(1)) + F.lit(lam))).alias("b_u")))


def fit(train: DataFrame, lam: float = 0.0) -> BiasModel:
    """Fit ``mu``, ``b_i(lam)`` and ``b_u(lam)`` on rows with user_id, movie_id, rating."""
    lam = check_lambda(lam)
    mu = global_mean(train)
    b_i = store_shared(regularized_movie_effects(train, lam, mu))
    b_u = store(regularized_user_effects(train, b_i, mu, lam))
    return BiasModel(mu, lam, b_i, b_u)


def attach_effects(df: DataFrame, model: BiasModel) -> DataFrame:
    """``df`` plus ``b_i`` and ``b_u`` of its movie and user; null where unseen."""
    return df.join(model.movie_effects, "movie_id", "left").join(model.user_effects, "user_id", "left")


def predict(model: BiasModel, df: DataFrame, cold: str = "null", use_user: bool = True) -> DataFrame:
    """``df`` plus ``pred = mu + b_i (+ b_u)``.

    A user or movie without training rows gives a null prediction
    (``cold='null'``) or removes the row (``cold='drop'``).
    """
    if cold not in ("null", "drop"):
        raise ValueError("cold must be 'null' or 'drop'")
    how = "inner" if cold == "drop" else "left"
    scored = df.join(model.movie_effects, "movie_id", how)
    pred = F.lit(model.mu) + F.col("b_i")
    if use_user:
        scored = scored.join(model.user_effects, "user_id", how)
        pred = pred + F.col("b_u")
    return scored.select(*df.columns, pred.alias("pred"))


def predict_mean(train: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` plus ``pred = mu`` for every row."""
    mu = global_mean(train)
    return df.withColumn("pred", F.lit(mu).cast("double"))
