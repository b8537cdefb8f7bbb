"""Moving the bias model's statistics by changed pairs equals refitting."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from ratingscope.operators import bias_model, bias_stats
from ratingscope.streaming import feed

BASE = [(1, 10, 4.0), (1, 11, 3.0), (2, 10, 5.0), (2, 12, 1.0), (3, 12, 2.5), (4, 13, 4.5), (5, 10, 0.5)]

CASES = {
    "rating changed": [(1, 10, "upsert", 2.0)],
    "same rating again": [(1, 11, "upsert", 3.0)],
    "movie loses its only rating": [(4, 13, "delete", None)],
    "user loses every rating": [(3, 12, "delete", None)],
    "new user and new movie": [(9, 99, "upsert", 3.5), (9, 10, "upsert", 4.0)],
    "delete of a pair never rated": [(2, 11, "delete", None)],
    "mixed": [(1, 10, "delete", None), (2, 12, "upsert", 4.5), (6, 12, "upsert", 1.5), (5, 10, "delete", None)],
}


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("lam", [0.0, 3.0])
def test_updated_statistics_equal_a_refit(spark, case, lam):
    base = spark.createDataFrame(BASE, "user_id long, movie_id long, rating double")
    changes = spark.createDataFrame(CASES[case], "user_id long, movie_id long, op string, rating double")
    got = bias_stats.model_of(bias_stats.updated_statistics(bias_stats.base_statistics(base, lam), base, changes))
    want = bias_model.fit(feed.apply_changes(base.withColumn("ts", base["user_id"] * 0),
                                             changes.withColumn("ts", changes["user_id"] * 0)), lam)
    assert got.mu == pytest.approx(want.mu, rel=1e-12)
    assert_same_rows(got.terms().toPandas(), want.terms().toPandas())


def test_base_statistics_alone_equal_a_fit(spark):
    base = spark.createDataFrame(BASE, "user_id long, movie_id long, rating double")
    got = bias_stats.model_of(bias_stats.base_statistics(base, 3.0))
    assert_same_rows(got.terms().toPandas(), bias_model.fit(base, 3.0).terms().toPandas())


def test_ratings_are_summed_per_movie_once(spark):
    base = spark.createDataFrame([(1, 1, 4.0), (1, 2, 3.0), (2, 1, 5.0)], "user_id long, movie_id long, rating double")
    users = bias_stats.base_statistics(base, 3.0).users
    assert users._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
