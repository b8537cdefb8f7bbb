"""Jobs called twice in one session with different parameters, and rounding ties in recommendations."""

from __future__ import annotations

import pytest

from ratingscope.operators import recommend
from ratingscope.operators.bias_model import BiasModel
from ratingscope.plans import jobs


@pytest.mark.parametrize("job", [jobs.fit_bias_model, jobs.recommend_top_movies, jobs.score_requests_batch])
def test_another_lambda_gives_another_result(spark, small_dir, job):
    first, second = job(spark, small_dir, lam=3.0), job(spark, small_dir, lam=50.0)
    assert first.exceptAll(second).count() > 0
    assert first.exceptAll(job(spark, small_dir, lam=3.0)).count() == 0


def test_movies_that_tie_after_rounding_come_by_id(spark):
    # Movies 101 to 130 lie just above movies 1 to 30, too little to show after rounding.
    effects = [(100 + i, 0.5 + 1e-10 + i * 1e-13) for i in range(1, 31)] + [(i, 0.5 + i * 1e-13) for i in range(1, 31)]
    model = BiasModel(3.5, 3.0, spark.createDataFrame([*effects, (500, 0.1)], "movie_id long, b_i double"),
                      spark.createDataFrame([(7, 0.25)], "user_id long, b_u double"))
    rated = spark.createDataFrame([(7, 500), (7, 2)], "user_id long, movie_id long")
    got = recommend.recommend_top_movies(model, rated, 10).orderBy("rank").collect()
    assert [r["movie_id"] for r in got] == [1, 3, 4, 5, 6, 7, 8, 9, 10, 11]
