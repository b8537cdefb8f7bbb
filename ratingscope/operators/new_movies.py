"""Predictions for movies that nobody has rated yet, from their genres and release year.

A movie's effect is regressed on what the catalogue says about it; with the mean
and the user's own effect this predicts its ratings.  The regression needs only
sums of products of features, which Spark adds up over all movies.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import hex_md5
from ..session import store
from . import bias_model
from .catalogue import movie_genres, title_year_parse
from .numbering import number_rows

MOST_GENRES = 200   # genres with an effect of their own, the most frequent ones
FOLDS = 5
RIDGE = 10.0        # shrinks all feature effects towards 0
NOISE = 5.0         # ratings after which a movie's mean is as certain as the regression


def held_out_movies(ratings: DataFrame, share: float = 0.1, seed: int = 3) -> DataFrame:
    """``movie_id`` of a reproducible share of the rated movies."""
    movies = store(ratings.select("movie_id").distinct())
    order = hex_md5(F.lit(str(seed)), F.col("movie_id").cast("string"))
    numbered = number_rows(movies.withColumn("order", order), [F.asc("order"), F.asc("movie_id")], "number")
    return store(numbered.filter(F.col("number") <= int(np.ceil(share * movies.count() - 1e-9))).select("movie_id"))


def movie_features(wanted: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, feature, value``: sparse features of each wanted movie, also of unlisted ones.

    Release years count as decades from 1990, plain and squared, and end at five decades.
    """
    genres = store(movie_genres(movies))
    common = genres.groupBy("genre").count().orderBy(F.desc("count"), "genre").limit(MOST_GENRES).select("genre")
    genres = genres.join(F.broadcast(common), "genre").groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))
    known = wanted.join(title_year_parse(movies).select("movie_id", "year"), "movie_id", "left").join(genres, "movie_id", "left")
    decades = F.greatest(F.lit(-5.0), F.least(F.lit(5.0), (F.col("year") - 1990) / 10))

    def feature(name: str, value) -> F.Column:
        return F.struct(F.lit(name).alias("feature"), value.cast("double").alias("value"))

    fixed = F.array(feature("any", F.lit(1)), feature("no genre", F.col("genres").isNull()), feature("no year", F.col("year").isNull()),
                    feature("decade", F.coalesce(decades, F.lit(0))), feature("decade squared", F.coalesce(decades * decades, F.lit(0))))
    named = F.transform(F.coalesce("genres", F.array().cast("array<string>")), lambda g: F.struct(
        F.concat(F.lit("genre "), g).alias("feature"), F.lit(1.0).alias("value")))
    return known.select("movie_id", F.inline(F.concat(fixed, named))).filter("value != 0")


def feature_effects(features: DataFrame, stats: DataFrame) -> DataFrame:
    """``feature, effect``: a ridge regression of the movies' mean deviation, surer means weighing more.

    ``stats``: movie_id, s_i (sum of deviations) and n_i.  The regression is also
    fitted without each of ``FOLDS`` parts of the movies and tried on that part.  All
    effects are then shrunk to the size at which they predict unseen movies best, so
    features that tell nothing about ratings add nothing.
    """
    fold = F.pmod(F.xxhash64("movie_id"), F.lit(FOLDS)).cast("int")
    rows = store(features.join(stats, "movie_id").select(
        "movie_id", fold.alias("fold"), "feature", "value", "n_i", (F.col("s_i") / F.col("n_i")).alias("mean"),
        (F.col("n_i") / (F.col("n_i") + NOISE)).alias("weight")))
    others = rows.groupBy("movie_id").agg(F.collect_list(F.struct(F.col("feature").alias("other"), F.col("value").alias("other_value"))).alias("x"))
    products = rows.join(others, "movie_id").select("*", F.inline("x")).groupBy("fold", "feature", "other").agg(
        F.sum(F.col("weight") * F.col("value") * F.col("other_value")).alias("sum")).collect()  # at most FOLDS times the squared number of features
    targets = rows.groupBy("fold", "feature").agg(F.sum(F.col("weight") * F.col("value") * F.col("mean")).alias("sum")).collect()
    names = sorted({r["feature"] for r in targets})
    at = {name: i for i, name in enumerate(names)}
    a, b = np.zeros((FOLDS, len(names), len(names))), np.zeros((FOLDS, len(names)))
    for row in products:
        a[row["fold"], at[row["feature"]], at[row["other"]]] = row["sum"]
    for row in targets:
        b[row["fold"], at[row["feature"]]] = row["sum"]

    def fitted(a: np.ndarray, b: np.ndarray) -> list[float]:
        return np.linalg.solve(a + RIDGE * np.eye(len(b)), b).tolist() if len(b) else []

    spark = features.sparkSession
    tried = [(i, name, effect) for i in range(FOLDS) for name, effect in zip(names, fitted(a.sum(axis=0) - a[i], b.sum(axis=0) - b[i]))]
    tried = F.broadcast(spark.createDataFrame(tried, "fold int, feature string, effect double"))
    guessed = rows.join(tried, ["fold", "feature"]).groupBy("movie_id", "n_i", "mean").agg(F.sum(F.col("value") * F.col("effect")).alias("guess"))
    fit = guessed.agg(F.sum(F.expr("n_i * guess * mean")), F.sum(F.expr("n_i * guess * guess"))).first()
    share = min(1.0, max(0.0, fit[0] / fit[1])) if fit[1] else 0.0
    return spark.createDataFrame([(name, share * effect) for name, effect in zip(names, fitted(a.sum(axis=0), b.sum(axis=0)))], "feature string, effect double")


def predict_new_movies(known: DataFrame, asked: DataFrame, movies: DataFrame, lam: float = 3.0) -> DataFrame:
    """``asked`` (user_id, movie_id, ...) plus ``pred``, learnt from the ratings ``known``.

    Always finite: users without ratings have no effect of their own, and features
    never seen add nothing.
    """
    model = bias_model.fit(known, lam)
    mu = model.mu or 0.0
    effects = feature_effects(store(movie_features(known.select("movie_id").distinct(), movies)), bias_model.movie_stats(known, mu))
    features = movie_features(asked.select("movie_id").distinct(), movies)
    by_movie = store(features.join(F.broadcast(effects), "feature").groupBy("movie_id").agg(F.sum(F.col("value") * F.col("effect")).alias("b_new")))
    scored = asked.join(by_movie, "movie_id", "left").join(model.user_effects, "user_id", "left")
    return scored.select(*asked.columns, (F.lit(mu) + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_new", F.lit(0.0))).alias("pred"))
