"""Every job with a plain-SQL definition returns the same rows as DuckDB
running that definition over the same tables, on the small tables and on the
odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_over
from ratingscope.plans import jobs

PAIRS = [
    ("attach_effects", jobs.ATTACH_EFFECTS_SQL),
    ("best_lambda", jobs.BEST_LAMBDA_SQL),
    ("best_movies", jobs.BEST_MOVIES_SQL),
    ("best_movies_support", jobs.BEST_MOVIES_SUPPORT_SQL),
    ("best_predictions", jobs.BEST_PREDICTIONS_SQL),
    ("catalogue_merge", jobs.CATALOGUE_MERGE_SQL),
    ("current_ratings", jobs.CURRENT_RATINGS_REFERENCE_SQL),
    ("distinct_counts", jobs.DISTINCT_COUNTS_SQL),
    ("distinct_titles", jobs.DISTINCT_TITLES_SQL),
    ("enrich_ratings", jobs.ENRICH_RATINGS_SQL),
    ("evaluate_lambda", jobs.EVALUATE_LAMBDA_SQL),
    ("feed_dedup_events", jobs.FEED_DEDUP_EVENTS_SQL),
    ("feed_hourly_counts", jobs.FEED_HOURLY_COUNTS_SQL),
    ("feed_late_events", jobs.FEED_LATE_EVENTS_SQL),
    ("feed_quarantine_events", jobs.FEED_QUARANTINE_EVENTS_SQL),
    ("feed_upsert_ratings", jobs.FEED_UPSERT_RATINGS_SQL),
    ("final_validation", jobs.FINAL_VALIDATION_SQL),
    ("fit_bias_model", jobs.FIT_BIAS_MODEL_SQL),
    ("genre_rating_stats", jobs.GENRE_RATING_STATS_SQL),
    ("holdout_unseen_rows", jobs.HOLDOUT_UNSEEN_ROWS_REFERENCE_SQL),
    ("incremental_effects_refresh", jobs.INCREMENTAL_EFFECTS_REFRESH_SQL),
    ("ingest_movie_lines", jobs.INGEST_MOVIE_LINES_REFERENCE_SQL),
    ("ingest_rating_lines", jobs.INGEST_RATING_LINES_REFERENCE_SQL),
    ("lambda_sweep", jobs.LAMBDA_SWEEP_SQL),
    ("mae_error", jobs.MAE_ERROR_SQL),
    ("missing_check", jobs.MISSING_CHECK_REFERENCE_SQL),
    ("movie_activity_histogram", jobs.MOVIE_ACTIVITY_HISTOGRAM_SQL),
    ("movie_activity", jobs.MOVIE_ACTIVITY_SQL),
    ("movie_effects", jobs.MOVIE_EFFECTS_SQL),
    ("movie_effect_histogram", jobs.MOVIE_EFFECT_HISTOGRAM_SQL),
    ("pattern_check", jobs.PATTERN_CHECK_REFERENCE_SQL),
    ("predict_mean", jobs.PREDICT_MEAN_SQL),
    ("predict_movie", jobs.PREDICT_MOVIE_SQL),
    ("predict_movie_user", jobs.PREDICT_MOVIE_USER_SQL),
    ("predict_regularized", jobs.PREDICT_REGULARIZED_SQL),
    ("presence_matrix", jobs.PRESENCE_MATRIX_SQL),
    ("preview_latest", jobs.PREVIEW_LATEST_SQL),
    ("quarantine_rating_lines", jobs.QUARANTINE_RATING_LINES_REFERENCE_SQL),
    ("ratings_per_year", jobs.RATINGS_PER_YEAR_SQL),
    ("rating_distribution", jobs.RATING_DISTRIBUTION_SQL),
    ("rating_levels", jobs.RATING_LEVELS_REFERENCE_SQL),
    ("recommend_top_movies", jobs.RECOMMEND_TOP_MOVIES_SQL),
    ("rmse_by_user_activity", jobs.RMSE_BY_USER_ACTIVITY_SQL),
    ("genre_effects", jobs.GENRE_EFFECTS_SQL),
    ("genre_effect_rmse", jobs.GENRE_EFFECT_RMSE_SQL),
    ("week_effects", jobs.WEEK_EFFECTS_SQL),
    ("week_effect_rmse", jobs.WEEK_EFFECT_RMSE_SQL),
    ("regularized_movie_effects", jobs.REGULARIZED_MOVIE_EFFECTS_SQL),
    ("regularized_user_effects", jobs.REGULARIZED_USER_EFFECTS_SQL),
    ("rmse_error", jobs.RMSE_ERROR_SQL),
    ("sample_users", jobs.SAMPLE_USERS_REFERENCE_SQL),
    ("score_requests_batch", jobs.SCORE_REQUESTS_BATCH_SQL),
    ("snapshot_profile_report", jobs.SNAPSHOT_PROFILE_REPORT_SQL),
    ("sparse_movie_share", jobs.SPARSE_MOVIE_SHARE_SQL),
    ("sparse_user_share", jobs.SPARSE_USER_SHARE_SQL),
    ("split_summary", jobs.SPLIT_SUMMARY_SQL),
    ("stratified_holdout", jobs.STRATIFIED_HOLDOUT_REFERENCE_SQL),
    ("table_shape", jobs.TABLE_SHAPE_REFERENCE_SQL),
    ("time_span", jobs.TIME_SPAN_SQL),
    ("title_year_parse", jobs.TITLE_YEAR_PARSE_SQL),
    ("top_genres", jobs.TOP_GENRES_SQL),
    ("top_title_days", jobs.TOP_TITLE_DAYS_SQL),
    ("trending_movies_daily", jobs.TRENDING_MOVIES_DAILY_SQL),
    ("user_activity_histogram", jobs.USER_ACTIVITY_HISTOGRAM_SQL),
    ("user_activity", jobs.USER_ACTIVITY_SQL),
    ("user_effects", jobs.USER_EFFECTS_SQL),
    ("user_mean_histogram", jobs.USER_MEAN_HISTOGRAM_SQL),
    ("user_mean_rating", jobs.USER_MEAN_RATING_SQL),
    ("validate_ratings_snapshot", jobs.VALIDATE_RATINGS_SNAPSHOT_REFERENCE_SQL),
    ("warm_split", jobs.WARM_SPLIT_REFERENCE_SQL),
    ("worst_movies", jobs.WORST_MOVIES_SQL),
    ("worst_movies_support", jobs.WORST_MOVIES_SUPPORT_SQL),
    ("worst_predictions", jobs.WORST_PREDICTIONS_SQL),
    ("yearly_rating_stats", jobs.YEARLY_RATING_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, tables).toPandas()
    want = duckdb_over(tables).execute(sql).df()
    assert_same_rows(got, want)
