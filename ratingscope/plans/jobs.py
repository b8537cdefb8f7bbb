"""Jobs over a folder of the rating service's tables.

Each job takes a Spark session and the folder holding ``ratings``, ``movies``,
``dat_lines``, ``rating_feed`` and ``score_requests`` (Parquet), runs one
question end to end and returns its result.  Shared inputs (clean ratings,
splits, the lambda sweep, model tables) are published once per run through a
``Workspace``.  Doubles are published unrounded.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import mae, rmse, rmse_col
from ..operators import (alternating, bias_model, bootstrap, catalogue, cleaning, evaluation, factorization,
                         profiling, ranking, recommend, residual_effects, scoring, similarity, splitting)
from ..sources import dat
from ..sources.tables import read_table_stream
from ..streaming import feed, refresh
from ..functions.columns import RATING_LEVELS as _LEVELS
from ..functions.columns import date_of_epoch_seconds
from ..functions.sqltext import with_views
from ..operators.cleaning import (CURRENT_RATINGS_SQL, MISSING_CHECK_SQL, RATING_LEVELS_SQL,
                                  TABLE_SHAPE_SQL, VALIDATE_RATINGS_SNAPSHOT_SQL)
from ..operators.splitting import (HOLDOUT_UNSEEN_ROWS_SQL, SAMPLE_USERS_SQL, STRATIFIED_HOLDOUT_SQL,
                                   WARM_SPLIT_SQL, split_views)
from ..sources.dat import (INGEST_MOVIE_LINES_SQL, INGEST_RATING_LINES_SQL, PATTERN_CHECK_SQL,
                           QUARANTINE_RATING_LINES_SQL)
from .workspace import Workspace


def _ws(spark: SparkSession, tables_dir: str) -> Workspace:
    return Workspace.of(spark, tables_dir)


def _named(values: object) -> str:
    """A table-name suffix for parameters given by the caller; none for the defaults."""
    return "" if values is None else "_" + hashlib.sha1(repr(values).encode()).hexdigest()[:12]


# ---------------------------------------------------------------- shared tables

def clean_ratings_table(ws: Workspace) -> DataFrame:
    return ws.table("current_ratings", lambda: cleaning.current_ratings(ws.source("ratings")), by_user=True)


def holdout_table(ws: Workspace) -> DataFrame:
    return ws.table("stratified_holdout", lambda: splitting.stratified_holdout(clean_ratings_table(ws)))


# The two parts of a warm split.
_SIDES = {"split": ["train", "validation"]}


def split_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        # All ratings are written once less where nothing else has asked for the plain holdout.
        labelled = holdout_table(ws) if ws.has("stratified_holdout") else splitting.stratified_holdout(clean_ratings_table(ws))
        return splitting.warm_split_from_holdout(labelled, ws.user_buckets())
    return ws.table("warm_split", build, parts=_SIDES, by_user=True)


def train_table(ws: Workspace) -> DataFrame:
    split_table(ws)
    return ws.part("warm_split", "split", "train").drop("split")


def validation_table(ws: Workspace) -> DataFrame:
    split_table(ws)
    return ws.part("warm_split", "split", "validation").drop("split")


def sweep_table(ws: Workspace, lambdas: list[float] | None = None) -> DataFrame:
    name = "lambda_sweep" + _named(lambdas)
    return ws.table(name, lambda: evaluation.lambda_sweep(train_table(ws), validation_table(ws), lambdas))


def tuned_lambda(ws: Workspace) -> float | None:
    """The best lambda of the published sweep (a driver-side scalar)."""
    row = evaluation.best_lambda(sweep_table(ws)).first()
    return None if row is None else float(row["lam"])


def shares_table(ws: Workspace, replicates: int = 1000, size: int = 100, seed: int = 4321) -> DataFrame:
    return ws.table(f"rating_shares_{replicates}_{size}_{seed}",
                    lambda: bootstrap.rating_shares(train_table(ws), replicates, size, seed))


def random_predictions_table(ws: Workspace) -> DataFrame:
    return ws.table("random_predictions",
                    lambda: bootstrap.predict_random(validation_table(ws).select("user_id", "movie_id", "rating"),
                                                     shares_table(ws)))


# ---------------------------------------------------------------- cleaning

def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid current rating per (user, movie); writes the clean table."""
    return clean_ratings_table(_ws(spark, tables_dir))


def validate_ratings_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of the raw snapshot; writes the rule table."""
    ws = _ws(spark, tables_dir)
    return (ws.table("snapshot_rules",
                         lambda: cleaning.validate_ratings_snapshot(ws.source("ratings"), ws.source("movies"))))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the raw snapshot."""
    return cleaning.table_shape(_ws(spark, tables_dir).source("ratings"))


def rating_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rating values of the raw snapshot, ascending."""
    return cleaning.rating_levels(_ws(spark, tables_dir).source("ratings"))


def missing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells of the raw snapshot."""
    return cleaning.missing_check(_ws(spark, tables_dir).source("ratings"))


# ---------------------------------------------------------------- splitting

def stratified_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain stratified 10% holdout of the current ratings."""
    return holdout_table(_ws(spark, tables_dir))


def warm_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90/10 warm split; writes the train and validation tables."""
    return split_table(_ws(spark, tables_dir))


def holdout_unseen_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with a user or movie missing from the plain training part."""
    return splitting.unseen_holdout_rows(holdout_table(_ws(spark, tables_dir)))


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, users, movies and mean rating per side of the warm split."""
    split = split_table(_ws(spark, tables_dir))
    return (split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating")))


# ---------------------------------------------------------------- models

def _scoring_columns(df: DataFrame) -> DataFrame:
    return df.select("user_id", "movie_id", "rating", "pred")


def predict_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation rating predicted by the training mean."""
    ws = _ws(spark, tables_dir)
    return _scoring_columns(bias_model.predict_mean(train_table(ws), validation_table(ws)))


def movie_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularized movie effects on the training part."""
    return bias_model.regularized_movie_effects(train_table(_ws(spark, tables_dir)), 0.0)


def user_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularized user effects on the training part."""
    return bias_model.fit(train_table(_ws(spark, tables_dir)), 0.0).user_effects


def predict_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation predicted by mean plus movie effect."""
    ws = _ws(spark, tables_dir)
    model = bias_model.fit(train_table(ws), 0.0)
    return _scoring_columns(bias_model.predict(model, validation_table(ws), use_user=False))


def predict_movie_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation predicted by mean plus unregularized movie and user effects."""
    ws = _ws(spark, tables_dir)
    model = bias_model.fit(train_table(ws), 0.0)
    return _scoring_columns(bias_model.predict(model, validation_table(ws)))


def regularized_movie_effects(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Movie effects shrunk by ``lam`` on the training part."""
    return bias_model.regularized_movie_effects(train_table(_ws(spark, tables_dir)), lam)


def regularized_user_effects(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """User effects on the residuals of regularized movie effects."""
    return bias_model.fit(train_table(_ws(spark, tables_dir)), lam).user_effects


def predict_regularized(spark: SparkSession, tables_dir: str, lam: float = 3.0, cold: str = "null") -> DataFrame:
    """Validation predicted by the regularized model."""
    ws = _ws(spark, tables_dir)
    model = bias_model.fit(train_table(ws), lam)
    return _scoring_columns(bias_model.predict(model, validation_table(ws), cold=cold))


def attach_effects(spark: SparkSession, tables_dir: str, lam: float = 0.0) -> DataFrame:
    """Holdout rows with effects fitted on the plain training part; null where unseen."""
    holdout = holdout_table(_ws(spark, tables_dir))
    train = holdout.filter(F.col("split") == "train")
    held = holdout.filter(F.col("split") == "holdout").select("user_id", "movie_id", "rating")
    model = bias_model.fit(train, lam)
    return bias_model.attach_effects(held, model).select("user_id", "movie_id", "rating", "b_i", "b_u")


def fit_bias_model(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """The regularized model fitted on all current ratings; writes the model tables."""
    ws = _ws(spark, tables_dir)
    model = bias_model.fit(clean_ratings_table(ws), lam)
    return model_terms_table(ws, f"model_current_lam{lam!r}", model)


def model_terms_table(ws: Workspace, name: str, model: bias_model.BiasModel) -> DataFrame:
    """Publish a model as its mean, movie-effect and user-effect tables."""
    ws.table(f"{name}/mean", lambda: ws.spark.range(1).select(F.lit(model.mu).cast("double").alias("mu")))
    movies = ws.table(f"{name}/movie_effects", lambda: model.movie_effects)
    users = ws.table(f"{name}/user_effects", lambda: model.user_effects)
    return bias_model.BiasModel(model.mu, model.lam, movies, users).terms()


# ---------------------------------------------------------------- evaluation

def rmse_error(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """RMSE of the regularized predictions on validation."""
    ws = _ws(spark, tables_dir)
    model = bias_model.fit(train_table(ws), lam)
    return rmse(bias_model.predict(model, validation_table(ws)))


def mae_error(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """MAE of the regularized predictions on validation."""
    ws = _ws(spark, tables_dir)
    model = bias_model.fit(train_table(ws), lam)
    return mae(bias_model.predict(model, validation_table(ws)))


def evaluate_lambda(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Validation RMSE of the model fitted at one lambda."""
    ws = _ws(spark, tables_dir)
    return evaluation.evaluate_lambda(train_table(ws), validation_table(ws), lam)


def lambda_sweep(spark: SparkSession, tables_dir: str, lambdas: list[float] | None = None) -> DataFrame:
    """Validation RMSE over the lambda grid; writes the sweep table."""
    return sweep_table(_ws(spark, tables_dir), lambdas)


def best_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lambda with the lowest validation RMSE."""
    return evaluation.best_lambda(sweep_table(_ws(spark, tables_dir)))


def final_validation(spark: SparkSession, tables_dir: str, lambdas: list[float] | None = None,
                     target: float = evaluation.TARGET_RMSE, tune_on: DataFrame | None = None) -> DataFrame:
    """Refit at the best lambda and compare validation RMSE with the target."""
    ws = _ws(spark, tables_dir)
    sweep = sweep_table(ws, lambdas) if tune_on is None else None
    return evaluation.final_validation(train_table(ws), validation_table(ws), lambdas, target, tune_on, sweep)


def rating_shares(spark: SparkSession, tables_dir: str, replicates: int = 1000, size: int = 100,
                  seed: int = 4321) -> DataFrame:
    """Bootstrap estimate of each rating level's share in training."""
    return shares_table(_ws(spark, tables_dir), replicates, size, seed)


def predict_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random baseline predictions for validation."""
    return random_predictions_table(_ws(spark, tables_dir))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target and all five predictors by validation RMSE; writes the table."""
    ws = _ws(spark, tables_dir)
    return (ws.table("leaderboard", lambda: evaluation.leaderboard(
        train_table(ws), validation_table(ws), rmse(random_predictions_table(ws)), sweep=sweep_table(ws))))


def snapshot_to_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: validate and clean the snapshot, split, tune lambda,
    publish the model at the best lambda and the model comparison."""
    ws = _ws(spark, tables_dir)
    validate_ratings_snapshot(spark, tables_dir)
    lam = tuned_lambda(ws)
    if lam is not None:
        model_terms_table(ws, "model_tuned", bias_model.fit(train_table(ws), lam))
    return leaderboard(spark, tables_dir)


# ---------------------------------------------------------------- profiling

def enriched_table(ws: Workspace) -> DataFrame:
    return catalogue.enrich_ratings(clean_ratings_table(ws), ws.source("movies"))


def enrich_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings with title and genres; unlisted movies kept."""
    return enriched_table(_ws(spark, tables_dir))


def distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (movie, title) pairs among rated movies."""
    ws = _ws(spark, tables_dir)
    return profiling.distinct_titles(clean_ratings_table(ws), ws.source("movies"))


def time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last rating dates and the seconds between them."""
    return profiling.time_span(clean_ratings_table(_ws(spark, tables_dir)))


def ratings_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings per UTC year."""
    return profiling.ratings_per_year(clean_ratings_table(_ws(spark, tables_dir)))


def yearly_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, mean, half-star share, users and movies per UTC year."""
    return profiling.yearly_rating_stats(clean_ratings_table(_ws(spark, tables_dir)))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings per rating value, with log10 of the count."""
    return profiling.rating_distribution(clean_ratings_table(_ws(spark, tables_dir)))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movies and users among current ratings."""
    return profiling.distinct_counts(clean_ratings_table(_ws(spark, tables_dir)))


def movie_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings per movie."""
    return profiling.movie_activity(clean_ratings_table(_ws(spark, tables_dir)))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings per user."""
    return profiling.user_activity(clean_ratings_table(_ws(spark, tables_dir)))


def sparse_movie_share(spark: SparkSession, tables_dir: str, below: int = 10) -> DataFrame:
    """Percent of rated movies with fewer than ``below`` ratings."""
    return profiling.sparse_movie_share(clean_ratings_table(_ws(spark, tables_dir)), below)


def sparse_user_share(spark: SparkSession, tables_dir: str, below: int = 20) -> DataFrame:
    """Percent of users with fewer than ``below`` ratings, two decimals."""
    return profiling.sparse_user_share(clean_ratings_table(_ws(spark, tables_dir)), below)


def user_mean_rating(spark: SparkSession, tables_dir: str, min_ratings: int = 1) -> DataFrame:
    """Mean rating per user with at least ``min_ratings`` ratings."""
    return profiling.user_mean_rating(clean_ratings_table(_ws(spark, tables_dir)), min_ratings)


def movie_activity_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Movies by log10 rating count."""
    activity = profiling.movie_activity(clean_ratings_table(_ws(spark, tables_dir)))
    return profiling.histogram(activity, "n", bins, log10=True)


def user_activity_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Users by log10 rating count."""
    activity = profiling.user_activity(clean_ratings_table(_ws(spark, tables_dir)))
    return profiling.histogram(activity, "n", bins, log10=True)


def movie_effect_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Unregularized movie effects in equal-width bins."""
    effects = bias_model.regularized_movie_effects(train_table(_ws(spark, tables_dir)), 0.0)
    return profiling.histogram(effects, "b_i", bins)


def user_mean_histogram(spark: SparkSession, tables_dir: str, bins: int = 30, min_users: int = 100) -> DataFrame:
    """Users' mean training ratings in equal-width bins, if enough users qualify."""
    means = profiling.require_min_rows(profiling.user_mean_rating(train_table(_ws(spark, tables_dir)), 1), min_users)
    return profiling.histogram(means, "mean_rating", bins)


def snapshot_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline figures on the training ratings."""
    ws = _ws(spark, tables_dir)
    train = train_table(ws)
    genres = (train.select("movie_id").distinct().join(ws.source("movies"), "movie_id")
              .agg(F.count_distinct("genres").alias("n_genres")))
    base = train.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                     F.count_distinct("movie_id").alias("n_movies"), F.min("ts").alias("lo"),
                     F.max("ts").alias("hi"), F.avg("rating").alias("mean_rating"))
    movies_pct = profiling.sparse_movie_share(train, 10).select(F.col("pct").alias("pct_sparse_movies"))
    users_pct = profiling.sparse_user_share(train, 20).select(F.col("pct").alias("pct_sparse_users"))
    row = base.crossJoin(genres).crossJoin(movies_pct).crossJoin(users_pct)
    return (row.select("n_rows", "n_users", "n_movies", "n_genres",
                           date_of_epoch_seconds("lo").alias("first_date"), date_of_epoch_seconds("hi").alias("last_date"),
                           "mean_rating", "pct_sparse_movies", "pct_sparse_users"))


def presence_matrix(spark: SparkSession, tables_dir: str, n_users: int = 100, n_movies: int = 100,
                    seed: int = 1) -> DataFrame:
    """Which sampled users rated which sampled movies."""
    return ranking.presence_matrix(clean_ratings_table(_ws(spark, tables_dir)), n_users, n_movies, seed)


def sample_users(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 1) -> DataFrame:
    """A reproducible uniform sample of distinct users."""
    return splitting.sample_keys(clean_ratings_table(_ws(spark, tables_dir)), "user_id", k, seed)


def preview_latest(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most recent current ratings."""
    return ranking.preview_latest(clean_ratings_table(_ws(spark, tables_dir)), k)


def top_genres(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Most-rated whole genre strings."""
    ws = _ws(spark, tables_dir)
    return catalogue.top_genres(clean_ratings_table(ws), ws.source("movies"), k)


def top_title_days(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Busiest (day, title) pairs."""
    ws = _ws(spark, tables_dir)
    return catalogue.top_title_days(clean_ratings_table(ws), ws.source("movies"), k)


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings count and mean per single genre."""
    ws = _ws(spark, tables_dir)
    return catalogue.genre_rating_stats(clean_ratings_table(ws), ws.source("movies"))


def title_year_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles split into name and release year."""
    return catalogue.title_year_parse(_ws(spark, tables_dir).source("movies"))


# ---------------------------------------------------------------- rankings

def _train_titles(ws: Workspace) -> DataFrame:
    return ws.source("movies").select("movie_id", "title")


def best_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Movies with the highest unregularized effect."""
    ws = _ws(spark, tables_dir)
    effects = bias_model.regularized_movie_effects(train_table(ws), 0.0)
    return ranking.extreme_movies(effects, _train_titles(ws), k, best=True)


def worst_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Movies with the lowest unregularized effect."""
    ws = _ws(spark, tables_dir)
    effects = bias_model.regularized_movie_effects(train_table(ws), 0.0)
    return ranking.extreme_movies(effects, _train_titles(ws), k, best=False)


def best_movies_support(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Training counts of the movies with the highest effect."""
    ws = _ws(spark, tables_dir)
    train = train_table(ws)
    effects = bias_model.regularized_movie_effects(train, 0.0)
    return ranking.extreme_movies_support(train, effects, _train_titles(ws), k, best=True)


def worst_movies_support(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Training counts of the movies with the lowest effect."""
    ws = _ws(spark, tables_dir)
    train = train_table(ws)
    effects = bias_model.regularized_movie_effects(train, 0.0)
    return ranking.extreme_movies_support(train, effects, _train_titles(ws), k, best=False)


def _tuned_predictions(ws: Workspace) -> DataFrame:
    lam = tuned_lambda(ws)
    model = bias_model.fit(train_table(ws), 0.0 if lam is None else lam)
    return bias_model.predict(model, validation_table(ws))


def rmse_by_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of the tuned model by users' training activity.

    The project's exploration finds many users with few ratings, the case
    regularization is for; this shows how the tuned model's error falls as a
    user's training ratings grow.
    """
    ws = _ws(spark, tables_dir)
    return evaluation.error_by_activity(train_table(ws), _tuned_predictions(ws))


def _tuned_genre_model(ws: Workspace):
    lam = tuned_lambda(ws)
    lam = 0.0 if lam is None else lam
    model = bias_model.fit(train_table(ws), lam)
    effects = ws.table("genre_effects", lambda: residual_effects.genre_effects(train_table(ws), ws.source("movies"), model, lam))
    return lam, model, effects


def genre_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre-combination effects on the tuned model's training residuals; writes the table."""
    _, _, effects = _tuned_genre_model(_ws(spark, tables_dir))
    return effects


def genre_effect_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the tuned model without and with the genre effect."""
    ws = _ws(spark, tables_dir)
    lam, model, effects = _tuned_genre_model(ws)
    scored = residual_effects.predict_with_genre(model, effects, ws.source("movies"),
                                            validation_table(ws).select("user_id", "movie_id", "rating"))
    return scored.agg(F.lit(float(lam)).alias("lam"), rmse_col("rating", "pred").alias("rmse_movie_user"),
                      rmse_col("rating", "pred_genre").alias("rmse_movie_user_genre"))


def _tuned_week_model(ws: Workspace):
    lam = tuned_lambda(ws)
    lam = 0.0 if lam is None else lam
    model = bias_model.fit(train_table(ws), lam)
    effects = ws.table("week_effects", lambda: residual_effects.week_effects(train_table(ws), model, lam))
    return lam, model, effects


def week_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-week effects on the tuned model's training residuals; writes the table."""
    _, _, effects = _tuned_week_model(_ws(spark, tables_dir))
    return effects


def week_effect_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the tuned model without and with the week effect."""
    ws = _ws(spark, tables_dir)
    lam, model, effects = _tuned_week_model(ws)
    scored = residual_effects.predict_with_week(model, effects,
                                                validation_table(ws).select("user_id", "movie_id", "rating", "ts"))
    return scored.agg(F.lit(float(lam)).alias("lam"), rmse_col("rating", "pred").alias("rmse_movie_user"),
                      rmse_col("rating", "pred_week").alias("rmse_movie_user_week"))


def best_predictions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Validation rows with the highest tuned prediction."""
    ws = _ws(spark, tables_dir)
    return ranking.extreme_predictions(_tuned_predictions(ws), _train_titles(ws), k, best=True)


def worst_predictions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Validation rows with the lowest tuned prediction."""
    ws = _ws(spark, tables_dir)
    return ranking.extreme_predictions(_tuned_predictions(ws), _train_titles(ws), k, best=False)


# ---------------------------------------------------------------- archive lines

def parsed_rating_lines_table(ws: Workspace) -> DataFrame:
    return ws.table("parsed_rating_lines",
                    lambda: dat.parse_rating_lines(ws.source("dat_lines"))
                    .withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("bad")),
                    partition_by=["status"])


def ingest_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from raw ratings.dat lines; writes typed and quarantine tables."""
    ws = _ws(spark, tables_dir)
    parsed_rating_lines_table(ws)
    return dat.good_rating_lines(ws.part("parsed_rating_lines", "status", "good"))


def quarantine_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ratings.dat lines that cannot become a rating, with the first reason."""
    ws = _ws(spark, tables_dir)
    parsed_rating_lines_table(ws)
    return dat.bad_rating_lines(ws.part("parsed_rating_lines", "status", "bad"))


def parsed_movie_lines_table(ws: Workspace) -> DataFrame:
    return ws.table("parsed_movie_lines", lambda: dat.parse_movie_lines(ws.source("dat_lines")),
                    partition_by=["id_ok"])


def ingest_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows from raw movies.dat lines; writes parsed lines and sets bad ids aside."""
    ws = _ws(spark, tables_dir)
    parsed_movie_lines_table(ws)
    return ws.part("parsed_movie_lines", "id_ok", "true").select("line_id", "movie_id", "title", "genres")


def catalogue_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with parsed movies.dat lines upserted; writes the merged catalogue."""
    ws = _ws(spark, tables_dir)
    lines = ingest_movie_lines(spark, tables_dir)
    return ws.table("merged_catalogue", lambda: catalogue.catalogue_merge(ws.source("movies"), lines))


def pattern_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating fields that do not start with a digit."""
    return dat.pattern_check(_ws(spark, tables_dir).source("dat_lines"))


# ---------------------------------------------------------------- live feed

def land_new_events(ws: Workspace) -> int:
    """Land what has arrived since the last call, in this application or an
    earlier one; returns how many feed rows have landed so far."""
    path = f"{ws.lasting}/landed"
    feed.run_to_end(feed.land_feed(read_table_stream(ws.spark, ws.tables_dir, "rating_feed"), path,
                                   f"{ws.lasting}/_checkpoints/landed"))
    return feed.read_landed(ws.spark, path).count()


def landed_feed_table(ws: Workspace) -> DataFrame:
    """Every feed row that has arrived, landed once."""
    land_new_events(ws)
    return feed.read_landed(ws.spark, f"{ws.lasting}/landed")


def dedup_feed_table(ws: Workspace, landed: int | None = None) -> DataFrame:
    """The feed's events at a number of landed rows, by default all that have arrived."""
    return ws.table("feed_events", lambda: feed.dedup_events(feed.read_landed(ws.spark, f"{ws.lasting}/landed")),
                    version=land_new_events(ws) if landed is None else landed)


def feed_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed event, the earliest copy."""
    return dedup_feed_table(_ws(spark, tables_dir))


def quarantined_feed_table(ws: Workspace, landed: int) -> DataFrame:
    return ws.table("feed_quarantine", lambda: feed.quarantine_events(dedup_feed_table(ws, landed)), version=landed)


def feed_quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events that cannot be applied; writes the quarantine table."""
    ws = _ws(spark, tables_dir)
    return quarantined_feed_table(ws, land_new_events(ws))


def feed_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events per UTC hour of event time, by operation."""
    return feed.hourly_counts(dedup_feed_table(_ws(spark, tables_dir)))


def feed_late_events(spark: SparkSession, tables_dir: str, limit_seconds: float = 600.0) -> DataFrame:
    """Feed events that arrived more than ten minutes late."""
    return feed.late_events(dedup_feed_table(_ws(spark, tables_dir)), limit_seconds)


def trending_movies_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the movies with the most valid upserts."""
    return feed.trending_daily(dedup_feed_table(_ws(spark, tables_dir)), k)


def after_feed_table(ws: Workspace, landed: int) -> DataFrame:
    return ws.table("ratings_after_feed", lambda: feed.apply_changes(
        clean_ratings_table(ws), feed.latest_changes(dedup_feed_table(ws, landed))), version=landed)


def feed_upsert_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings with the feed's upserts and deletes applied; writes the table."""
    ws = _ws(spark, tables_dir)
    landed = land_new_events(ws)
    quarantined_feed_table(ws, landed)
    return after_feed_table(ws, landed)


def refreshed_model(ws: Workspace, lam: float = 3.0) -> tuple[bias_model.BiasModel, int]:
    """The model kept current by the refresh stream, and how many batches it has seen.

    The stream goes on where it stopped, in this application or an earlier one,
    as long as the ratings that the feed changes are the same.
    """
    current = clean_ratings_table(ws)
    stamp = current.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*current.columns)).alias("rows")).first()
    name = f"model_{lam!r}_{stamp['n']}_{stamp['rows'] or 0}"
    root = f"{ws.lasting}/{name}"
    feed.run_to_end(refresh.start_model_refresh(read_table_stream(ws.spark, ws.tables_dir, "rating_feed"),
                                                current, root, f"{ws.lasting}/_checkpoints/{name}", lam))
    model = refresh.latest_model(ws.spark, root, lam)
    return (model if model is not None else bias_model.fit(current, lam),
            len(refresh.committed_batches(ws.spark, root)))


def incremental_effects_refresh(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """The bias model after the whole feed, kept current batch by batch."""
    return refreshed_model(_ws(spark, tables_dir), lam)[0].terms()


def score_requests_batch(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Every scoring request scored by the model after the feed; writes the scores."""
    ws = _ws(spark, tables_dir)
    model, batches = refreshed_model(ws, lam)
    return ws.table(f"scored_requests_lam{lam!r}", lambda: scoring.score_requests(ws.source("score_requests"), model),
                    version=batches)


def approx_top_movies_feed(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most active movies of the feed, every copy counted."""
    return feed.approx_top_movies(landed_feed_table(_ws(spark, tables_dir)), k)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active users per day of the feed."""
    return feed.approx_daily_active_users(landed_feed_table(_ws(spark, tables_dir)))


# ---------------------------------------------------------------- further models

def recommend_top_movies(spark: SparkSession, tables_dir: str, lam: float = 3.0, k: int = 10) -> DataFrame:
    """Per user, the top unrated movies under the model fitted on all current ratings."""
    ws = _ws(spark, tables_dir)
    current = clean_ratings_table(ws)
    model = bias_model.fit(current, lam)
    return ws.table(f"recommendations_{k}_lam{lam!r}", lambda: recommend.recommend_top_movies(model, current, k))


def approx_movie_median_rating(spark: SparkSession, tables_dir: str, min_ratings: int = 20) -> DataFrame:
    """Approximate median rating of movies with enough ratings."""
    current = clean_ratings_table(_ws(spark, tables_dir))
    return (current.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("rating", 0.5, 10000).alias("median_approx"))
            .filter(F.col("n") >= min_ratings))


def alternating_bias_fit(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Movie and user effects fitted jointly by alternating updates."""
    mu, b_i, b_u, _ = alternating.alternating_bias_fit(train_table(_ws(spark, tables_dir)), lam)
    return bias_model.BiasModel(mu, lam, b_i, b_u).terms().filter(F.col("kind") != "mean")


def inner_split_tables(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """A warm split of the training part (its own seed): tuning data that
    never touches validation."""
    ws.table("inner_split", lambda: splitting.warm_split(train_table(ws).drop("ts"), seed=2, tasks=ws.user_buckets()),
             parts=_SIDES, by_user=True)
    return (ws.part("inner_split", "split", "train").drop("split"),
            ws.part("inner_split", "split", "validation").drop("split"))


# Penalties of the factors tried on the inner split; the one with the lowest inner RMSE is used.
FACTOR_PENALTIES = [0.1, 0.3, 1.0]



def factor_penalty(ws: Workspace, rank: int = 10) -> float:
    """The penalty with the lowest RMSE on the inner split, ties to the
    smaller; chosen once per run and published as a one-row table."""
    def choose() -> DataFrame:
        inner_train, inner_val = inner_split_tables(ws)
        lam = evaluation.best_lambda(evaluation.lambda_sweep(inner_train, inner_val)).first()
        left = factorization.residuals(inner_train, bias_model.fit(inner_train, 0.0 if lam is None else lam["lam"]))
        scored = []
        for reg in FACTOR_PENALTIES:
            model = factorization.fit_factors(left, rank=rank, reg=reg)
            value = rmse(factorization.predict_factors(model, inner_val.select("user_id", "movie_id", "rating"))).first()
            if value is not None and value["rmse"] is not None:
                scored.append((round(value["rmse"], 9), reg))
        best = min(scored)[1] if scored else FACTOR_PENALTIES[0]
        return ws.spark.range(1).select(F.lit(float(best)).alias("reg"))
    return float(ws.table(f"factor_penalty_r{rank}", choose).first()["reg"])


def factor_predictions_table(ws: Workspace, rank: int = 10, reg: float | None = None) -> DataFrame:
    """Validation predictions of the tuned bias model plus low-rank factors,
    fitted once per run; the factor tables are written beside them.  Without
    ``reg`` the penalty is chosen on the inner split of the training part."""
    def build() -> DataFrame:
        train = train_table(ws)
        lam = tuned_lambda(ws)
        bias = bias_model.fit(train, 0.0 if lam is None else lam)
        penalty = factor_penalty(ws, rank) if reg is None else reg
        model = factorization.fit_factors(factorization.residuals(train, bias), rank=rank, reg=penalty)
        ws.table(f"factors_r{rank}_reg{penalty!r}/users", model.user_factors)
        ws.table(f"factors_r{rank}_reg{penalty!r}/movies", model.movie_factors)
        return factorization.predict_factors(model, validation_table(ws).select("user_id", "movie_id", "rating"))
    name = f"factor_predictions_r{rank}" + ("" if reg is None else f"_reg{reg!r}")
    return ws.table(name, build)


def matrix_factorization(spark: SparkSession, tables_dir: str, rank: int = 10, reg: float | None = None) -> DataFrame:
    """Validation predicted by the tuned bias model plus rank-``rank`` factors; writes the factor tables.
    The penalty is chosen on a split of the training part unless given."""
    return factor_predictions_table(_ws(spark, tables_dir), rank, reg)


def extended_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model comparison extended by the genre effect, the week effect and
    the rank-10 factors, each on top of the tuned bias model and scored on the
    same validation rows: ``step, method, rmse``."""
    ws = _ws(spark, tables_dir)
    genre = genre_effect_rmse(spark, tables_dir).select(F.col("rmse_movie_user_genre").alias("rmse"))
    week = week_effect_rmse(spark, tables_dir).select(F.col("rmse_movie_user_week").alias("rmse"))
    factors = rmse(factor_predictions_table(ws))
    extra = [("Regularized bi and bu + genre", genre), ("Regularized bi and bu + week", week),
             ("Regularized bi and bu + rank-10 factors", factors)]
    board = leaderboard(spark, tables_dir)
    first = len(evaluation.LEADERBOARD_METHODS) + 1
    for offset, (method, row) in enumerate(extra):
        board = board.unionByName(row.select(F.lit(first + offset).alias("step"), F.lit(method).alias("method"),
                                             F.col("rmse").cast("double").alias("rmse")))
    return board


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10, rank: int = 10, lam: float = 3.0,
                   reg: float | None = None) -> DataFrame:
    """Per rated movie, the ``k`` movies most alike in who rated them and how.

    Factors of the bias model's residuals on all current ratings describe
    each movie by the users who rated it above or below what the mean and the
    two effects predict; movies are compared by the cosine of those factors
    with the movies of the nearest cells (with all, in a catalogue of up to
    some 24,000), and the table is written.  The penalty is the one chosen
    on the inner split of the training part unless given.
    """
    ws = _ws(spark, tables_dir)
    current = clean_ratings_table(ws)
    penalty = factor_penalty(ws, rank) if reg is None else reg
    model = factorization.fit_factors(factorization.residuals(current, bias_model.fit(current, lam)), rank=rank, reg=penalty)
    chosen = f"r{rank}_lam{lam!r}_reg{penalty!r}"
    vectors = ws.table(f"movie_factors_{chosen}", model.movie_factors)
    return ws.table(f"similar_movies_{k}_{chosen}", lambda: similarity.most_similar(vectors, k))


def lambda_tuning_inner_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune lambda on a split of training only, then test once on validation."""
    ws = _ws(spark, tables_dir)
    train = train_table(ws)
    inner_train, inner_val = inner_split_tables(ws)
    best = evaluation.best_lambda(evaluation.lambda_sweep(inner_train, inner_val)).first()
    if best is None:
        return spark.createDataFrame([], "lam double, tune_rmse double, rmse double")
    final = evaluation.evaluate_lambda(train, validation_table(ws), best["lam"])
    return final.select("lam", F.lit(best["rmse"]).cast("double").alias("tune_rmse"), "rmse")


# ---------------------------------------------------------------- reference SQL
#
# Plain-SQL definitions of the jobs over the same tables (registered as views
# under their names), written for DuckDB.  They state what each job returns;
# the tests compare every job with its text.  Parameters are the jobs'
# defaults.

_LEVEL_LIST = ", ".join(str(v) for v in _LEVELS)
_CLEAN = (("current_ratings", CURRENT_RATINGS_SQL),)
_SPLIT = split_views()


def _date_of_seconds(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({expr}) / 86400) AS INTEGER))"


def _date_of_timestamp(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({expr}) / 86400000000) AS INTEGER))"


def _bias_views(source: str, lam: float, prefix: str = "") -> tuple[tuple[str, str], ...]:
    """mu, b_i(lam) and b_u(lam) fitted on the view ``source``."""
    return (
        (f"{prefix}mu", f"SELECT avg(rating) AS mu FROM {source}"),
        (f"{prefix}bi", f"SELECT movie_id, sum(rating - mu) / (count(*) + {lam}) AS b_i "
                        f"FROM {source}, {prefix}mu GROUP BY movie_id"),
        (f"{prefix}bu", f"SELECT t.user_id, sum(t.rating - mu - b_i) / (count(*) + {lam}) AS b_u "
                        f"FROM {source} t JOIN {prefix}bi USING (movie_id), {prefix}mu GROUP BY t.user_id"),
    )


CURRENT_RATINGS_REFERENCE_SQL = CURRENT_RATINGS_SQL
STRATIFIED_HOLDOUT_REFERENCE_SQL = with_views(STRATIFIED_HOLDOUT_SQL, *_CLEAN)
WARM_SPLIT_REFERENCE_SQL = with_views(WARM_SPLIT_SQL, *_SPLIT[:2])
HOLDOUT_UNSEEN_ROWS_REFERENCE_SQL = with_views(HOLDOUT_UNSEEN_ROWS_SQL, *_SPLIT[:2])
SAMPLE_USERS_REFERENCE_SQL = with_views(SAMPLE_USERS_SQL, *_CLEAN)

SPLIT_SUMMARY_SQL = with_views("""
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating
FROM warm_split GROUP BY split
""", *_SPLIT[:3])

PREDICT_MEAN_SQL = with_views(
    "SELECT user_id, movie_id, rating, (SELECT avg(rating) FROM train) AS pred FROM validation", *_SPLIT)

MOVIE_EFFECTS_SQL = with_views("SELECT movie_id, b_i FROM bi", *_SPLIT, *_bias_views("train", 0.0))
USER_EFFECTS_SQL = with_views("SELECT user_id, b_u FROM bu", *_SPLIT, *_bias_views("train", 0.0))
REGULARIZED_MOVIE_EFFECTS_SQL = with_views("SELECT movie_id, b_i FROM bi", *_SPLIT, *_bias_views("train", 3.0))
REGULARIZED_USER_EFFECTS_SQL = with_views("SELECT user_id, b_u FROM bu", *_SPLIT, *_bias_views("train", 3.0))

PREDICT_MOVIE_SQL = with_views("""
SELECT v.user_id, v.movie_id, v.rating, mu + b_i AS pred
FROM validation v LEFT JOIN bi USING (movie_id), mu
""", *_SPLIT, *_bias_views("train", 0.0))

_PREDICT_ALL = """
SELECT v.user_id, v.movie_id, v.rating, mu + b_i + b_u AS pred
FROM validation v LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu
"""
PREDICT_MOVIE_USER_SQL = with_views(_PREDICT_ALL, *_SPLIT, *_bias_views("train", 0.0))
PREDICT_REGULARIZED_SQL = with_views(_PREDICT_ALL, *_SPLIT, *_bias_views("train", 3.0))

ATTACH_EFFECTS_SQL = with_views("""
SELECT h.user_id, h.movie_id, h.rating, b_i, b_u
FROM (SELECT * FROM stratified_holdout WHERE split = 'holdout') h
LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id)
""", *_SPLIT[:2], ("plain_train", "SELECT * FROM stratified_holdout WHERE split = 'train'"),
    *_bias_views("plain_train", 0.0))

_TERMS = """
SELECT 'mean' AS kind, CAST(NULL AS BIGINT) AS id, mu AS value FROM mu
UNION ALL SELECT 'movie', movie_id, b_i FROM bi
UNION ALL SELECT 'user', user_id, b_u FROM bu
"""
FIT_BIAS_MODEL_SQL = with_views(_TERMS, *_CLEAN, *_bias_views("current_ratings", 3.0))

_ERRORS = f"""
SELECT CASE WHEN count(*) = 0 OR count_if(rating IS NULL OR pred IS NULL) > 0 THEN NULL
            ELSE {{expr}} END AS {{name}}
FROM ({_PREDICT_ALL})
"""
RMSE_ERROR_SQL = with_views(_ERRORS.format(expr="sqrt(avg((rating - pred) ^ 2))", name="rmse"),
                            *_SPLIT, *_bias_views("train", 3.0))
MAE_ERROR_SQL = with_views(_ERRORS.format(expr="avg(abs(rating - pred))", name="mae"),
                           *_SPLIT, *_bias_views("train", 3.0))

# The sweep in one text: the effects for every grid value side by side.
_GRID = "SELECT CAST(g AS DOUBLE) / 4 AS lam FROM range(0, 41) t(g)"
LAMBDA_SWEEP_SQL = with_views("""
SELECT gbi.lam AS lam, sqrt(avg((v.rating - (mu + b_i + b_u)) ^ 2)) AS rmse
FROM validation v
JOIN gbi USING (movie_id)
JOIN gbu ON gbu.user_id = v.user_id AND gbu.lam = gbi.lam, mu
GROUP BY gbi.lam
""", *_SPLIT,
    ("grid", _GRID),
    ("mu", "SELECT avg(rating) AS mu FROM train"),
    ("gbi", "SELECT lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b_i FROM train, mu, grid GROUP BY lam, movie_id"),
    ("gbu", "SELECT gbi.lam, t.user_id, sum(t.rating - mu - b_i) / (count(*) + gbi.lam) AS b_u "
            "FROM train t JOIN gbi USING (movie_id), mu GROUP BY gbi.lam, t.user_id"))

EVALUATE_LAMBDA_SQL = with_views("""
SELECT CAST(3.0 AS DOUBLE) AS lam, sqrt(avg((v.rating - (mu + b_i + b_u)) ^ 2)) AS rmse
FROM validation v JOIN bi USING (movie_id) JOIN bu USING (user_id), mu
""", *_SPLIT, *_bias_views("train", 3.0))

_BEST = "SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY round(rmse, 9), lam LIMIT 1"
BEST_LAMBDA_SQL = with_views(_BEST, ("sweep", LAMBDA_SWEEP_SQL))
FINAL_VALIDATION_SQL = with_views("""
SELECT lam, rmse, CAST(0.8649 AS DOUBLE) AS target, rmse < 0.8649 AS goal_met FROM best
""", ("sweep", LAMBDA_SWEEP_SQL), ("best", _BEST))

ENRICH_RATINGS_SQL = with_views("""
SELECT c.user_id, c.movie_id, c.rating, c.ts, m.title, m.genres
FROM current_ratings c LEFT JOIN movies m USING (movie_id)
""", *_CLEAN)
_ENRICHED = _CLEAN + (("enriched", ENRICH_RATINGS_SQL),)

DISTINCT_TITLES_SQL = with_views("SELECT DISTINCT movie_id, title FROM enriched", *_ENRICHED)

TIME_SPAN_SQL = with_views(f"""
SELECT {_date_of_seconds('min(ts)')} AS first_date, {_date_of_seconds('max(ts)')} AS last_date,
       max(ts) - min(ts) AS period_seconds
FROM current_ratings
""", *_CLEAN)

RATINGS_PER_YEAR_SQL = with_views(f"""
SELECT CAST(year({_date_of_seconds('ts')}) AS INTEGER) AS year, count(*) AS n FROM current_ratings GROUP BY 1
""", *_CLEAN)

YEARLY_RATING_STATS_SQL = with_views(f"""
SELECT CAST(year({_date_of_seconds('ts')}) AS INTEGER) AS year, count(*) AS n, avg(rating) AS mean_rating,
       avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_share,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM current_ratings GROUP BY 1
""", *_CLEAN)

RATING_DISTRIBUTION_SQL = with_views(
    "SELECT rating, count(*) AS n, log10(count(*)) AS log10_n FROM current_ratings GROUP BY rating", *_CLEAN)

DISTINCT_COUNTS_SQL = with_views(
    "SELECT count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users FROM current_ratings", *_CLEAN)

MOVIE_ACTIVITY_SQL = with_views("SELECT movie_id, count(*) AS n FROM current_ratings GROUP BY movie_id", *_CLEAN)
USER_ACTIVITY_SQL = with_views("SELECT user_id, count(*) AS n FROM current_ratings GROUP BY user_id", *_CLEAN)

SPARSE_MOVIE_SHARE_SQL = with_views("""
SELECT 100.0 * avg(CASE WHEN n < 10 THEN 1.0 ELSE 0.0 END) AS pct
FROM (SELECT movie_id, count(*) AS n FROM current_ratings GROUP BY movie_id)
""", *_CLEAN)

# Two decimals with halves to even: shift, round to even, shift back.
SPARSE_USER_SHARE_SQL = with_views("""
SELECT round_even(100.0 * avg(CASE WHEN n < 20 THEN 1.0 ELSE 0.0 END), 2) AS pct
FROM (SELECT user_id, count(*) AS n FROM current_ratings GROUP BY user_id)
""", *_CLEAN)

USER_MEAN_RATING_SQL = with_views(
    "SELECT user_id, avg(rating) AS mean_rating FROM current_ratings GROUP BY user_id HAVING count(*) >= 1", *_CLEAN)


def _histogram_sql(values: str, bins: int, min_rows: int = 0) -> str:
    """Equal-width bins over ``values`` (a query with column x), empty bins kept."""
    return f"""
WITH vals AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x IS NOT NULL),
st AS (SELECT min(x) AS lo0, max(x) AS hi0, count(*) AS total FROM vals),
binned AS (
  SELECT CASE WHEN hi0 = lo0 THEN 0
              ELSE CAST(least({bins - 1}, floor((x - lo0) / (hi0 - lo0) * {bins} + 1e-9)) AS INTEGER) END AS bin
  FROM vals, st
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (
  SELECT CAST(b AS INTEGER) AS bin, lo0, hi0,
         CASE WHEN hi0 > lo0 THEN (hi0 - lo0) / {bins} ELSE 0.0 END AS w
  FROM range(0, {bins}) t(b), st
  WHERE total > 0 AND total >= {min_rows} AND (hi0 > lo0 OR b = 0)
)
SELECT grid.bin, lo0 + grid.bin * w AS lo, lo0 + grid.bin * w + w AS hi, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN counts USING (bin)
"""


MOVIE_ACTIVITY_HISTOGRAM_SQL = with_views(_histogram_sql(
    "SELECT log10(count(*)) AS x FROM current_ratings GROUP BY movie_id", 30), *_CLEAN)
USER_ACTIVITY_HISTOGRAM_SQL = with_views(_histogram_sql(
    "SELECT log10(count(*)) AS x FROM current_ratings GROUP BY user_id", 30), *_CLEAN)
MOVIE_EFFECT_HISTOGRAM_SQL = with_views(_histogram_sql("SELECT b_i AS x FROM bi", 10),
                                        *_SPLIT, *_bias_views("train", 0.0))
USER_MEAN_HISTOGRAM_SQL = with_views(_histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY user_id", 30, min_rows=100), *_SPLIT)

SNAPSHOT_PROFILE_REPORT_SQL = with_views(f"""
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       (SELECT count(DISTINCT genres) FROM movies WHERE movie_id IN (SELECT movie_id FROM train)) AS n_genres,
       {_date_of_seconds('min(ts)')} AS first_date, {_date_of_seconds('max(ts)')} AS last_date,
       avg(rating) AS mean_rating,
       (SELECT 100.0 * avg(CASE WHEN n < 10 THEN 1.0 ELSE 0.0 END)
          FROM (SELECT count(*) AS n FROM train GROUP BY movie_id)) AS pct_sparse_movies,
       (SELECT round_even(100.0 * avg(CASE WHEN n < 20 THEN 1.0 ELSE 0.0 END), 2)
          FROM (SELECT count(*) AS n FROM train GROUP BY user_id)) AS pct_sparse_users
FROM train
""", *_SPLIT)

PRESENCE_MATRIX_SQL = with_views("""
WITH users AS (
  SELECT user_id FROM (SELECT DISTINCT user_id FROM current_ratings)
  ORDER BY md5(concat_ws(':', 'sample_keys', '1', user_id)), user_id LIMIT 100
), movies_rated AS (
  SELECT DISTINCT movie_id FROM current_ratings WHERE user_id IN (SELECT user_id FROM users)
), sampled AS (
  SELECT movie_id FROM movies_rated
  ORDER BY md5(concat_ws(':', 'sample_keys', '1', movie_id)), movie_id LIMIT 100
)
SELECT u.user_id, s.movie_id, CASE WHEN c.user_id IS NOT NULL THEN 1 END AS rated
FROM users u CROSS JOIN sampled s
LEFT JOIN current_ratings c ON c.user_id = u.user_id AND c.movie_id = s.movie_id
""", *_CLEAN)

PREVIEW_LATEST_SQL = with_views(
    "SELECT * FROM current_ratings ORDER BY ts DESC, user_id, movie_id LIMIT 10", *_CLEAN)

TOP_GENRES_SQL = with_views("""
SELECT genres, count(*) AS n FROM enriched GROUP BY genres ORDER BY n DESC, genres ASC NULLS FIRST LIMIT 20
""", *_ENRICHED)

TOP_TITLE_DAYS_SQL = with_views(f"""
SELECT {_date_of_seconds('ts')} AS date, title, count(*) AS n FROM enriched GROUP BY 1, 2
ORDER BY n DESC, date, title ASC NULLS FIRST LIMIT 10
""", *_ENRICHED)

GENRE_RATING_STATS_SQL = with_views("""
WITH tokens AS (
  SELECT movie_id, trim(tok) AS token
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS tok FROM movies WHERE genres IS NOT NULL)
), kept AS (
  SELECT movie_id, token, lower(token) AS key FROM tokens
  WHERE token <> '' AND lower(token) <> '(no genres listed)'
), spelling AS (
  SELECT key, token AS genre FROM (
    SELECT key, token, row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, token) AS rk
    FROM kept GROUP BY key, token) WHERE rk = 1
), movie_genre AS (SELECT DISTINCT movie_id, key FROM kept)
SELECT genre, count(*) AS n, avg(c.rating) AS mean_rating
FROM current_ratings c JOIN movie_genre USING (movie_id) JOIN spelling USING (key)
GROUP BY genre
""", *_CLEAN)

TITLE_YEAR_PARSE_SQL = r"""
WITH t AS (
  SELECT movie_id, regexp_replace(title, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS tt FROM movies
)
SELECT movie_id,
       CASE WHEN regexp_matches(tt, '^(.*)\(([0-9]{4})\)$', 's')
            THEN regexp_replace(regexp_extract(tt, '^(.*)\(([0-9]{4})\)$', 1, 's'), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
            ELSE tt END AS name,
       CASE WHEN regexp_matches(tt, '^(.*)\(([0-9]{4})\)$', 's')
            THEN CAST(regexp_extract(tt, '^(.*)\(([0-9]{4})\)$', 2, 's') AS INTEGER) END AS year
FROM t
"""


def _extreme_movies_sql(best: bool, support: bool) -> str:
    order = "round(b_i, 9) DESC NULLS LAST" if best else "round(b_i, 9) ASC NULLS LAST"
    extra = ", n" if support else ""
    return with_views(f"""
SELECT bi.movie_id, m.title, bi.b_i{extra}
FROM bi LEFT JOIN movies m USING (movie_id)
JOIN (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id) USING (movie_id)
ORDER BY {order}, movie_id LIMIT 10
""", *_SPLIT, *_bias_views("train", 0.0))


BEST_MOVIES_SQL = _extreme_movies_sql(True, False)
WORST_MOVIES_SQL = _extreme_movies_sql(False, False)
BEST_MOVIES_SUPPORT_SQL = _extreme_movies_sql(True, True)
WORST_MOVIES_SUPPORT_SQL = _extreme_movies_sql(False, True)


def _extreme_predictions_sql(best: bool) -> str:
    order = "round(pred, 9) DESC NULLS LAST" if best else "round(pred, 9) ASC NULLS LAST"
    return with_views(f"""
SELECT p.user_id, p.movie_id, m.title, p.pred
FROM (
  SELECT v.user_id, v.movie_id, mu + b_i + b_u AS pred
  FROM validation v LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu
  ORDER BY {order}, user_id, movie_id LIMIT 10
) p LEFT JOIN movies m USING (movie_id)
""", *_SPLIT, ("sweep", LAMBDA_SWEEP_SQL), ("best", _BEST),
        ("mu", "SELECT avg(rating) AS mu FROM train"),
        ("bi", "SELECT movie_id, sum(rating - mu) / (count(*) + (SELECT lam FROM best)) AS b_i "
               "FROM train, mu GROUP BY movie_id"),
        ("bu", "SELECT t.user_id, sum(t.rating - mu - b_i) / (count(*) + (SELECT lam FROM best)) AS b_u "
               "FROM train t JOIN bi USING (movie_id), mu GROUP BY t.user_id"))


BEST_PREDICTIONS_SQL = _extreme_predictions_sql(True)
WORST_PREDICTIONS_SQL = _extreme_predictions_sql(False)

CATALOGUE_MERGE_SQL = with_views("""
SELECT coalesce(l.movie_id, m.movie_id) AS movie_id,
       CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE m.title END AS title,
       CASE WHEN l.movie_id IS NOT NULL THEN l.genres ELSE m.genres END AS genres,
       CASE WHEN l.movie_id IS NOT NULL THEN 'lines' ELSE 'catalogue' END AS source
FROM movies m
FULL OUTER JOIN (SELECT movie_id, arg_max(title, line_id) AS title, arg_max(genres, line_id) AS genres
                 FROM ingested GROUP BY movie_id) l USING (movie_id)
""", ("ingested", INGEST_MOVIE_LINES_SQL))

# The live feed, one copy per event: the earliest arrival.
_DEDUP = """
SELECT event_id, user_id, movie_id, rating, op, event_time, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, user_id, movie_id, rating, op,
                                                              event_time) AS rn
  FROM rating_feed) WHERE rn = 1
"""
FEED_DEDUP_EVENTS_SQL = _DEDUP
_FEED = (("events", _DEDUP),)

_REASON = f"""
CASE WHEN lower(trim(op)) NOT IN ('upsert', 'delete') OR op IS NULL THEN 'bad_op'
     WHEN lower(trim(op)) = 'upsert' AND NOT coalesce(rating IN ({_LEVEL_LIST}), false) THEN 'bad_rating' END
"""
FEED_QUARANTINE_EVENTS_SQL = with_views(
    f"SELECT event_id, reason, op FROM (SELECT *, {_REASON} AS reason FROM events) WHERE reason IS NOT NULL", *_FEED)

FEED_HOURLY_COUNTS_SQL = with_views("""
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 3600000000) * 3600000000 AS BIGINT)) AS window_start,
       count_if(lower(trim(op)) = 'upsert') AS n_upserts,
       count_if(lower(trim(op)) = 'delete') AS n_deletes,
       count_if(op IS NULL OR lower(trim(op)) NOT IN ('upsert', 'delete')) AS n_other,
       count(DISTINCT user_id) AS n_users
FROM events GROUP BY 1
""", *_FEED)

FEED_LATE_EVENTS_SQL = with_views("""
SELECT event_id, movie_id, event_time, arrived_at, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM events WHERE (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 > 600
""", *_FEED)

_VALID = f"SELECT *, lower(trim(op)) AS nop FROM events WHERE ({_REASON}) IS NULL"

TRENDING_MOVIES_DAILY_SQL = with_views(f"""
SELECT date, CAST(rk AS INTEGER) AS rank, movie_id, n FROM (
  SELECT date, movie_id, n, row_number() OVER (PARTITION BY date ORDER BY n DESC, movie_id) AS rk
  FROM (SELECT {_date_of_timestamp('event_time')} AS date, movie_id, count(*) AS n
        FROM valid WHERE nop = 'upsert' GROUP BY 1, 2))
WHERE rk <= 10
""", *_FEED, ("valid", _VALID))

FEED_UPSERT_RATINGS_SQL = with_views("""
WITH last AS (
  SELECT user_id, movie_id, nop, rating, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT c.user_id, c.movie_id, c.rating, c.ts FROM current_ratings c
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.user_id = c.user_id AND l.movie_id = c.movie_id)
UNION ALL
SELECT user_id, movie_id, rating, ts FROM last WHERE nop = 'upsert'
""", *_CLEAN, *_FEED, ("valid", _VALID))

_AFTER_FEED = _CLEAN + (("after_feed", FEED_UPSERT_RATINGS_SQL),)
INCREMENTAL_EFFECTS_REFRESH_SQL = with_views(_TERMS, *_AFTER_FEED, *_bias_views("after_feed", 3.0))

SCORE_REQUESTS_BATCH_SQL = with_views("""
SELECT request_id, user_id, movie_id,
       CASE WHEN movie_id IS NULL THEN 'no_movie'
            WHEN b_i IS NULL AND b_u IS NULL THEN 'unknown_both'
            WHEN b_u IS NULL THEN 'unknown_user'
            WHEN b_i IS NULL THEN 'unknown_movie' ELSE 'ok' END AS status,
       CASE WHEN movie_id IS NOT NULL AND b_i IS NOT NULL AND b_u IS NOT NULL THEN mu + b_i + b_u END AS pred
FROM score_requests LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu
""", *_AFTER_FEED, *_bias_views("after_feed", 3.0))

RECOMMEND_TOP_MOVIES_SQL = with_views("""
SELECT user_id, CAST(rk AS INTEGER) AS rank, movie_id, pred FROM (
  SELECT u.user_id, bi.movie_id, mu + b_i + b_u AS pred,
         row_number() OVER (PARTITION BY u.user_id ORDER BY round(mu + b_i + b_u, 9) DESC, bi.movie_id) AS rk
  FROM bu u CROSS JOIN bi, mu
  WHERE NOT EXISTS (SELECT 1 FROM current_ratings c WHERE c.user_id = u.user_id AND c.movie_id = bi.movie_id))
WHERE rk <= 10
""", *_CLEAN, *_bias_views("current_ratings", 3.0))

INGEST_RATING_LINES_REFERENCE_SQL = INGEST_RATING_LINES_SQL
QUARANTINE_RATING_LINES_REFERENCE_SQL = QUARANTINE_RATING_LINES_SQL
INGEST_MOVIE_LINES_REFERENCE_SQL = INGEST_MOVIE_LINES_SQL
PATTERN_CHECK_REFERENCE_SQL = PATTERN_CHECK_SQL
VALIDATE_RATINGS_SNAPSHOT_REFERENCE_SQL = VALIDATE_RATINGS_SNAPSHOT_SQL
TABLE_SHAPE_REFERENCE_SQL = TABLE_SHAPE_SQL
RATING_LEVELS_REFERENCE_SQL = RATING_LEVELS_SQL
MISSING_CHECK_REFERENCE_SQL = MISSING_CHECK_SQL

_TUNED = (*_SPLIT, ("sweep", LAMBDA_SWEEP_SQL), ("best", _BEST),
          ("mu", "SELECT avg(rating) AS mu FROM train"),
          ("bi", "SELECT movie_id, sum(rating - mu) / (count(*) + (SELECT lam FROM best)) AS b_i "
                 "FROM train, mu GROUP BY movie_id"),
          ("bu", "SELECT t.user_id, sum(t.rating - mu - b_i) / (count(*) + (SELECT lam FROM best)) AS b_u "
                 "FROM train t JOIN bi USING (movie_id), mu GROUP BY t.user_id"))

_EDGES = evaluation.ACTIVITY_EDGES
_BUCKET = " ".join(f"WHEN n_train >= {lo} THEN {len(_EDGES) - 1 - j}"
                   for j, lo in enumerate(reversed(_EDGES)))
RMSE_BY_USER_ACTIVITY_SQL = with_views(f"""
WITH per_user AS (
  SELECT user_id, CASE {_BUCKET} END AS bucket FROM (SELECT user_id, count(*) AS n_train FROM train GROUP BY user_id)
), scored AS (
  SELECT v.user_id, v.rating, mu + b_i + b_u AS pred
  FROM validation v LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu
)
SELECT CAST(bucket AS INTEGER) AS bucket,
       CAST(list_extract([{", ".join(str(e) for e in _EDGES)}], bucket + 1) AS BIGINT) AS min_ratings,
       CAST(list_extract([{", ".join(str(e) for e in _EDGES[1:])}, NULL], bucket + 1) AS BIGINT) AS below,
       count(DISTINCT s.user_id) AS n_users, count(*) AS n_rows,
       sqrt(avg((rating - pred) ^ 2)) AS rmse, avg(abs(rating - pred)) AS mae
FROM scored s JOIN per_user USING (user_id)
WHERE pred IS NOT NULL AND rating IS NOT NULL AND bucket IS NOT NULL
GROUP BY bucket
""", *_TUNED)

GENRE_EFFECTS_SQL = with_views("""
SELECT m.genres, count(*) AS n, sum(t.rating - (mu + b_i + b_u)) / (count(*) + (SELECT lam FROM best)) AS b_g
FROM train t JOIN bi USING (movie_id) JOIN bu USING (user_id) JOIN movies m USING (movie_id), mu
WHERE m.genres IS NOT NULL
GROUP BY m.genres
""", *_TUNED)

GENRE_EFFECT_RMSE_SQL = with_views("""
WITH scored AS (
  SELECT v.rating, mu + b_i + b_u AS pred, mu + b_i + b_u + coalesce(g.b_g, 0) AS pred_genre
  FROM validation v LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id)
  LEFT JOIN movies m USING (movie_id) LEFT JOIN genre_effects g ON g.genres = m.genres, mu
)
SELECT (SELECT lam FROM best) AS lam,
       CASE WHEN count(*) = 0 OR count_if(rating IS NULL OR pred IS NULL) > 0 THEN NULL
            ELSE sqrt(avg((rating - pred) ^ 2)) END AS rmse_movie_user,
       CASE WHEN count(*) = 0 OR count_if(rating IS NULL OR pred_genre IS NULL) > 0 THEN NULL
            ELSE sqrt(avg((rating - pred_genre) ^ 2)) END AS rmse_movie_user_genre
FROM scored
""", *_TUNED, ("genre_effects", GENRE_EFFECTS_SQL))

WEEK_EFFECTS_SQL = with_views("""
SELECT CAST(floor(t.ts / 604800) AS BIGINT) AS week, count(*) AS n,
       sum(t.rating - (mu + b_i + b_u)) / (count(*) + (SELECT lam FROM best)) AS b_t
FROM train t JOIN bi USING (movie_id) JOIN bu USING (user_id), mu
GROUP BY 1
""", *_TUNED)

WEEK_EFFECT_RMSE_SQL = with_views("""
WITH scored AS (
  SELECT v.rating, mu + b_i + b_u AS pred, mu + b_i + b_u + coalesce(w.b_t, 0) AS pred_week
  FROM validation v LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id)
  LEFT JOIN week_effects w ON w.week = CAST(floor(v.ts / 604800) AS BIGINT), mu
)
SELECT (SELECT lam FROM best) AS lam,
       CASE WHEN count(*) = 0 OR count_if(rating IS NULL OR pred IS NULL) > 0 THEN NULL
            ELSE sqrt(avg((rating - pred) ^ 2)) END AS rmse_movie_user,
       CASE WHEN count(*) = 0 OR count_if(rating IS NULL OR pred_week IS NULL) > 0 THEN NULL
            ELSE sqrt(avg((rating - pred_week) ^ 2)) END AS rmse_movie_user_week
FROM scored
""", *_TUNED, ("week_effects", WEEK_EFFECTS_SQL))
