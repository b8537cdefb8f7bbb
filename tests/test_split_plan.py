"""How the holdout is labelled: most rows need no hash."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratingscope.operators import bias_model, splitting
from ratingscope.session import in_few_parts


def test_holdout_labels_most_rows_without_hashing_them_again(spark):
    ratings = spark.range(2000).select("id", (F.col("id") % 50).alias("user_id"), F.col("id").alias("movie_id"), (F.col("id") % 5 + 0.5).alias("rating"))
    plan = splitting.stratified_holdout(ratings)._jdf.queryExecution().optimizedPlan().toString()
    # A hash that stands several times in one expression is taken for every row.
    assert plan.count("md5(") == 1 and "WHEN (_b#" in plan


def test_sums_per_movie_are_taken_in_few_parts(spark):
    """With a sum per movie from every part of the ratings, more ratings would send more sums for each movie."""
    cores = spark.sparkContext.defaultParallelism
    ratings = spark.range(0, 5000, 1, 10 * cores).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("movie_id"), F.lit(3.0).alias("rating"))
    assert in_few_parts(ratings).rdd.getNumPartitions() == 2 * cores
    found = bias_model.movie_stats(ratings, 3.0)
    assert f"Coalesce {2 * cores}" in found._jdf.queryExecution().executedPlan().toString()
    assert sum(r["n_i"] for r in found.collect()) == 5000
