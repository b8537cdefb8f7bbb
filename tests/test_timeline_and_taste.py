"""Jobs about time and taste against their SQL definitions, and the laws they promise."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
import pytest

from compare import assert_same_rows, duckdb_over
from ratingscope.operators import intervals, taste, timeline
from ratingscope.plans import jobs, taste_jobs, timeline_jobs

PAIRS = [(module, name) for module, names in (
    (timeline_jobs, ["point_in_time_features", "rating_history", "yearly_backtest", "archive_backfill"]),
    (taste_jobs, ["user_genre_effects", "ranking_leaderboard", "merge_duplicate_movies", "feed_drift_daily"])) for name in names]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[name for _, name in PAIRS])
def test_job_matches_its_sql(spark, data_root, folder, module, name):
    tables = f"{data_root}/{folder}"
    got = getattr(module, name)(spark, tables).toPandas()
    assert_same_rows(got, duckdb_over(tables).execute(getattr(module, f"{name.upper()}_SQL")).df())


def test_later_ratings_change_no_earlier_feature_or_year(spark, small_dir):
    ratings = jobs._ws(spark, small_dir).source("ratings")
    before = ratings.filter("ts < 1136073600")      # 2006-01-01
    features = [{tuple(r) for r in timeline.point_in_time_features(frame, timeline.usable_ratings(frame)).filter("ts < 1136073600").collect()}
                for frame in (timeline.usable_ratings(ratings), timeline.usable_ratings(before))]
    assert features[0] == features[1] and features[0]
    years = [{tuple(r)[:5] for r in timeline.yearly_backtest(frame).filter("year < 2006").collect()} for frame in (ratings, before)]
    assert years[0] == years[1] and years[0]


def test_features_of_movies_summed_by_day_equal_counting(spark):
    rng = np.random.default_rng(5)
    day = 86400
    rows = sorted({(int(rng.integers(8)), int(rng.integers(3)), float(rng.integers(1, 6)), 10**9 + int(rng.integers(4)) * day + int(rng.integers(3)))
                   for _ in range(90)})
    frame = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    got = timeline.point_in_time_features(frame, frame.union(frame), whole_movie=50)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 3

    def before(at, row):
        known = [r[2] for r in rows if r[at] == row[at] and r[3] < row[3]]
        return len(known), sum(known) / len(known) if known else None

    assert sorted(map(tuple, got.collect())) == [(*row, *before(0, row), *before(1, row)) for row in rows]


def test_history_restores_the_ratings_after_the_feed(spark, small_dir):
    history = timeline_jobs.rating_history(spark, small_dir)
    now = timeline.ratings_at(history, dt.datetime(2011, 1, 1)).collect()
    after = jobs.feed_upsert_ratings(spark, small_dir).select("user_id", "movie_id", "rating").collect()
    assert sorted(map(tuple, now)) == sorted(map(tuple, after))


def test_taste_lists_equal_scoring_every_pair(spark, monkeypatch):
    """Small heads and few combinations at a time take every path."""
    monkeypatch.setattr(taste, "HEAD", 3)
    monkeypatch.setattr(taste, "SETS_AT_ONCE", 4)
    rng = np.random.default_rng(3)
    genres = ["|".join(sorted(rng.choice(list("ABCD"), rng.integers(0, 4), replace=False))) for _ in range(80)]
    b = np.round(rng.normal(size=80), 1)
    effect = {(u, g): float(rng.normal()) for u in range(20) for g in "ABCD" if rng.random() < 0.8}
    rated = {(u, m) for u in range(20) for m in range(80) if rng.random() < u / 20}
    found = taste.best_by_taste(
        spark.createDataFrame([(u, g, e) for (u, g), e in effect.items()], "user_id long, genre string, effect double"),
        spark.createDataFrame([(i, float(x)) for i, x in enumerate(b)], "movie_id long, b_i double"),
        spark.createDataFrame([(i, g) for i, g in enumerate(genres)], "movie_id long, genres string"),
        spark.createDataFrame([(u,) for u in range(20)], "user_id long"), spark.createDataFrame(sorted(rated), "user_id long, movie_id long"), 5)
    want = set()
    for u in range(20):
        score = {m: round(b[m] + (np.mean([effect.get((u, g), 0) for g in genres[m].split("|")]) if genres[m] else 0), 9)
                 for m in range(80) if (u, m) not in rated}
        want |= {(u, m, rank) for rank, m in enumerate(sorted(score, key=lambda m: (-score[m], m))[:5], 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_taste_lists_are_the_same_for_any_number_of_users_at_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    effects = spark.createDataFrame([(u, g, float(rng.normal())) for u in range(30) for g in "ABCDE"], "user_id long, genre string, effect double")
    best = spark.createDataFrame([(m, float(rng.normal())) for m in range(60)], "movie_id long, b_i double")
    movies = spark.createDataFrame([(m, "|".join("ABCDE"[i] for i in range(5) if m >> i & 1)) for m in range(60)], "movie_id long, genres string")
    users = spark.range(30).withColumnRenamed("id", "user_id").coalesce(1)
    rated = spark.createDataFrame([(u, m) for u in range(30) for m in range(u % 7, 60, 7)], "user_id long, movie_id long")
    lists = []
    for scores in (1, 100, 2**19):
        monkeypatch.setattr(taste, "SCORES_AT_ONCE", scores)
        lists.append(sorted(map(tuple, taste.best_by_taste(effects, best, movies, users, rated, 4).collect())))
    assert len(lists[0]) == 120 and lists[0] == lists[1] == lists[2]


def test_interval_holds_the_rmse_and_widens_with_alike_errors(spark, small_dir):
    row = taste_jobs.rmse_interval(spark, small_dir).first()
    assert row["lo"] <= row["rmse"] <= row["hi"] and 0 <= row["share_below"] <= 1
    # Made-up errors: each of 400 users is always off by the same amount.
    off = np.abs(np.random.default_rng(1).normal(1, 0.3, 400))
    rows = spark.createDataFrame([(u, float(e), 0.0) for u, e in enumerate(off) for _ in range(10)], "user_id long, rating double, pred double")
    spread = 1.96 * (off ** 2).std() / math.sqrt(400) / (2 * math.sqrt((off ** 2).mean()))
    for block in (500_000, 50):
        row = intervals.rmse_interval(rows, 1.0, block_users=block).first()
        assert abs((row["hi"] - row["lo"]) / (2 * spread) - 1) < 0.15 and row["n_users"] == 400


def test_combined_ratings_lose_no_user_of_a_film(spark, odd_dir):
    ws = jobs._ws(spark, odd_dir)
    films = taste_jobs.merge_duplicate_movies(spark, odd_dir)
    kept = {r["movie_id"]: r["kept_id"] for r in films.collect()}
    combined = {(r["user_id"], r["movie_id"]) for r in spark.read.parquet(ws.path("combined_ratings")).collect()}
    assert combined == {(r["user_id"], kept.get(r["movie_id"], r["movie_id"])) for r in jobs.clean_ratings_table(ws).collect()}
