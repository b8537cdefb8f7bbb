"""Jobs that publish tables leave them, readable, under the run's shared folder."""

from __future__ import annotations

import os

import pytest

from ratingscope.plans import jobs

PUBLISHES = {
    "snapshot_to_leaderboard": ["snapshot_rules", "current_ratings", "warm_split", "lambda_sweep",
                                "model_tuned/mean", "model_tuned/movie_effects", "model_tuned/user_effects",
                                "leaderboard"],
    "fit_bias_model": ["model_current_lam3.0/mean", "model_current_lam3.0/movie_effects", "model_current_lam3.0/user_effects"],
    "ingest_rating_lines": ["parsed_rating_lines"],
    "ingest_movie_lines": ["parsed_movie_lines"],
    "catalogue_merge": ["merged_catalogue"],
    "feed_quarantine_events": ["feed_quarantine"],
    "feed_upsert_ratings": ["ratings_after_feed", "feed_quarantine"],
    "score_requests_batch": ["scored_requests_lam3.0"],
    "recommend_top_movies": ["recommendations_10_lam3.0"],
}


@pytest.mark.parametrize("job", sorted(PUBLISHES))
def test_job_publishes_its_tables(spark, small_dir, job):
    getattr(jobs, job)(spark, small_dir).count()
    ws = jobs._ws(spark, small_dir)
    for name in PUBLISHES[job]:
        assert ws.has(name), name
        assert os.path.isdir(ws.path(name)), name
        assert spark.read.parquet(ws.path(name)).columns, name


def test_factor_tables_are_published_by_rank_and_penalty(spark, small_dir):
    jobs.matrix_factorization(spark, small_dir, reg=0.3).count()
    ws = jobs._ws(spark, small_dir)
    for side in ("users", "movies"):
        assert spark.read.parquet(ws.path(f"factors_r10_reg0.3/{side}")).columns
