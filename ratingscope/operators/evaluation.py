"""Scoring the bias model: one plan for a whole lambda grid, the choice of
lambda, the final validation and the model comparison table.

``lam`` appears only in denominators, so the grid shares all of the work:

1. per movie, once: ``s_i = sum(rating) - n_i * mu`` and ``n_i``;
2. per user, once: ``sum(rating - mu)``, ``n_u`` and one column
   ``sum(s_i / (n_i + lam))`` per grid value;
3. one pass over the test rows, one squared-error average per grid value.

The number of scans and shuffles does not depend on the grid size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import tie_safe
from ..functions.metrics import rmse_col
from ..session import store_shared
from .bias_model import check_lambda, global_mean, movie_stats

# The project's penalty grid: 0, 0.25, ..., 10.
DEFAULT_LAMBDAS = [i * 0.25 for i in range(41)]

# The accuracy the project aims for on validation.
TARGET_RMSE = 0.8649

# Method labels of the comparison table, in step order.
LEADERBOARD_METHODS = [
    "Project Goal",
    "Random prediction",
    "Just the average",
    "just the average + bi",
    "just the average + bi + bu",
    "Regularized bi and bu",
    "Final Regularization (edx vs validation)",
]


def _grid_stats(train: DataFrame, lambdas: list[float]):
    mu = global_mean(train)
    m_stats = store_shared(movie_stats(train, mu))
    joined = train.join(m_stats, "movie_id")
    u_aggs = [F.sum(F.col("rating") - F.lit(mu)).alias("r_u"), F.count(F.lit(1)).alias("n_u")]
    u_aggs += [F.sum(F.col("s_i") / (F.col("n_i") + F.lit(lam))).alias(f"t_{j}") for j, lam in enumerate(lambdas)]
    u_stats = joined.groupBy("user_id").agg(*u_aggs)
    return mu, m_stats, u_stats


def _pred(mu: float, lam: float, j: int):
    b_i = F.col("s_i") / (F.col("n_i") + F.lit(lam))
    b_u = (F.col("r_u") - F.col(f"t_{j}")) / (F.col("n_u") + F.lit(lam))
    return F.lit(mu) + b_i + b_u


def _sweep_rows(scored_row: DataFrame, lambdas: list[float]) -> DataFrame:
    entries = [F.struct(F.lit(float(lam)).alias("lam"), F.sqrt(F.col(f"mse_{j}")).alias("rmse"))
               for j, lam in enumerate(lambdas)]
    return scored_row.select(F.explode(F.array(*entries)).alias("e")).select("e.lam", "e.rmse")


# Grid values scored in one plan: two buffer fields per value keep the
# aggregates under whole-stage codegen's 100-field limit.
SWEEP_BATCH = 45


def lambda_sweep(train: DataFrame, test: DataFrame, lambdas: list[float] | None = None) -> DataFrame:
    """Test RMSE of the regularized model at every grid value: ``lam, rmse``.

    Test rows whose user or movie has no training row are dropped (truth and
    prediction together).  A grid value with no remaining rows has null rmse.
    Grids longer than ``SWEEP_BATCH`` are scored in batches of that size.
    """
    lambdas = [check_lambda(x) for x in (DEFAULT_LAMBDAS if lambdas is None else lambdas)]
    parts = [_sweep_batch(train, test, lambdas[i:i + SWEEP_BATCH]) for i in range(0, len(lambdas), SWEEP_BATCH)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _sweep_batch(train: DataFrame, test: DataFrame, lambdas: list[float]) -> DataFrame:
    mu, m_stats, u_stats = _grid_stats(train, lambdas)
    scored = test.select("user_id", "movie_id", "rating").join(m_stats, "movie_id").join(u_stats, "user_id")
    mses = [F.avg(F.pow(F.col("rating") - _pred(mu, lam, j), 2)).alias(f"mse_{j}") for j, lam in enumerate(lambdas)]
    return _sweep_rows(scored.agg(*mses), lambdas)


def evaluate_lambda(train: DataFrame, test: DataFrame, lam: float) -> DataFrame:
    """Fit at one ``lam`` on ``train`` and score ``test``: one row ``lam, rmse``."""
    return lambda_sweep(train, test, [lam])


def best_lambda(sweep: DataFrame) -> DataFrame:
    """The grid row with the smallest rmse (ties: smallest lam); nulls ignored."""
    return sweep.filter(F.col("rmse").isNotNull()).orderBy(tie_safe("rmse"), "lam").limit(1)


def final_validation(train: DataFrame, validation: DataFrame, lambdas: list[float] | None = None,
                     target: float = TARGET_RMSE, tune_on: DataFrame | None = None,
                     sweep: DataFrame | None = None) -> DataFrame:
    """Tune lambda on ``tune_on`` (validation by default, as the project does),
    refit at it and score validation: ``lam, rmse, target, goal_met``.

    With the default the tuning and the test use the same rows, so the result
    equals the best sweep row; pass ``tune_on`` for an independent test.
    """
    if sweep is None:
        sweep = lambda_sweep(train, validation if tune_on is None else tune_on, lambdas)
    best = best_lambda(sweep)
    if tune_on is None:
        result = best
    else:
        row = best.first()
        if row is None:
            result = best
        else:
            result = evaluate_lambda(train, validation, row["lam"])
    return result.select("lam", "rmse", F.lit(float(target)).alias("target"),
                         F.coalesce(F.col("rmse") < F.lit(float(target)), F.lit(False)).alias("goal_met"))


def baseline_rmses(train: DataFrame, validation: DataFrame) -> DataFrame:
    """RMSE of the three unregularized predictors in one pass over validation:
    ``rmse_mean, rmse_movie, rmse_movie_user``.  Unscored rows make a null."""
    mu, m_stats, u_stats = _grid_stats(train, [0.0])
    scored = (validation.select("user_id", "movie_id", "rating")
              .join(m_stats, "movie_id", "left").join(u_stats, "user_id", "left"))
    b_i = F.col("s_i") / F.col("n_i")
    return scored.agg(
        rmse_col("rating", F.lit(mu)).alias("rmse_mean"),
        rmse_col("rating", F.lit(mu) + b_i).alias("rmse_movie"),
        rmse_col("rating", _pred(mu, 0.0, 0)).alias("rmse_movie_user"),
    )


def leaderboard(train: DataFrame, validation: DataFrame, random_rmse: DataFrame,
                sweep: DataFrame | None = None, lambdas: list[float] | None = None,
                target: float = TARGET_RMSE) -> DataFrame:
    """The model comparison: ``step, method, rmse`` for the target and the five
    predictors.  ``random_rmse`` is the one-row rmse of the random baseline."""
    if sweep is None:
        sweep = lambda_sweep(train, validation, lambdas)
    best = best_lambda(sweep).select(F.col("rmse").alias("rmse_best"))
    wide = (baseline_rmses(train, validation)
            .crossJoin(random_rmse.select(F.col("rmse").alias("rmse_random")))
            .join(best, F.lit(True), "left"))
    cols = [F.lit(float(target)), F.col("rmse_random"), F.col("rmse_mean"), F.col("rmse_movie"),
            F.col("rmse_movie_user"), F.col("rmse_best"), F.col("rmse_best")]
    entries = [F.struct(F.lit(step + 1).alias("step"), F.lit(name).alias("method"), c.cast("double").alias("rmse"))
               for step, (name, c) in enumerate(zip(LEADERBOARD_METHODS, cols))]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.step", "e.method", "e.rmse")


# Lower edges of the user-activity buckets: training ratings per user.
ACTIVITY_EDGES = [1, 10, 20, 50, 100, 200, 500, 1000]


def error_by_activity(train: DataFrame, scored: DataFrame, edges: list[int] | None = None) -> DataFrame:
    """Error of scored rows by how many training ratings their user has:
    ``bucket, min_ratings, below, n_users, n_rows, rmse, mae``.

    Bucket ``i`` holds users with ``edges[i] <= n < edges[i + 1]`` training
    ratings (``below`` is null for the last); only buckets with scored rows
    appear.  Users are counted once per pass over the training rows, and
    the scored rows are summed per bucket after a keyed join.
    """
    edges = sorted(set(ACTIVITY_EDGES if edges is None else edges))
    n = F.col("n_train")
    bucket = F.lit(-1)
    for i, lo in enumerate(edges):
        bucket = F.when(n >= lo, F.lit(i)).otherwise(bucket)
    per_user = (train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
                .withColumn("bucket", bucket).filter(F.col("bucket") >= 0).select("user_id", "bucket"))
    rows = scored.filter(F.col("pred").isNotNull() & F.col("rating").isNotNull()).join(per_user, "user_id")
    lo = F.element_at(F.array(*[F.lit(e).cast("long") for e in edges]), F.col("bucket") + 1)
    hi = F.element_at(F.array(*[F.lit(e).cast("long") for e in edges[1:]] + [F.lit(None).cast("long")]),
                      F.col("bucket") + 1)
    return (rows.groupBy("bucket").agg(
                F.count_distinct("user_id").alias("n_users"),
                F.count(F.lit(1)).alias("n_rows"),
                F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2))).alias("rmse"),
                F.avg(F.abs(F.col("rating") - F.col("pred"))).alias("mae"))
            .select(F.col("bucket").cast("int"), lo.alias("min_ratings"), hi.alias("below"),
                    "n_users", "n_rows", "rmse", "mae"))
