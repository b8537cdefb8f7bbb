"""Checks of the jobs that have no exact SQL form: sampled, approximate,
iterative and learned results are held to their laws or to a brute-force
computation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_over
from ratingscope.functions.columns import RATING_LEVELS
from ratingscope.operators import alternating, bias_model, evaluation, recommend
from ratingscope.plans import jobs


@pytest.fixture(scope="module")
def mid_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def _dense_joint_fit(pdf, lam):
    """The exact minimiser by solving the normal equations with numpy."""
    movies = sorted(pdf.movie_id.unique())
    users = sorted(pdf.user_id.unique())
    mi = {m: k for k, m in enumerate(movies)}
    ui = {u: k + len(movies) for k, u in enumerate(users)}
    size = len(movies) + len(users)
    q = np.eye(size) * lam
    s = np.zeros(size)
    mu = pdf.rating.mean()
    for u, m, r in pdf[["user_id", "movie_id", "rating"]].itertuples(index=False):
        a, b = mi[m], ui[u]
        q[a, a] += 1
        q[b, b] += 1
        q[a, b] += 1
        q[b, a] += 1
        s[a] += r - mu
        s[b] += r - mu
    x = np.linalg.solve(q, s)
    return {m: x[mi[m]] for m in movies}, {u: x[ui[u]] for u in users}


def test_joint_fit_equals_dense_solution_on_built_rows(spark):
    # Made up for the test: a hot movie, a heavy user and single-rating keys.
    rows = [(1, 10, 5.0), (1, 11, 4.0), (1, 12, 0.5), (2, 10, 4.5), (3, 10, 1.0), (4, 10, 3.0),
            (4, 13, 2.5), (5, 10, 5.0), (5, 11, 5.0), (6, 14, 3.5), (7, 10, 2.0), (1, 13, 4.0)]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    mu, b_i, b_u, rounds = alternating.alternating_bias_fit(train, lam=3.0)
    want_i, want_u = _dense_joint_fit(train.toPandas(), 3.0)
    got_i = dict(b_i.toPandas().values.tolist())
    got_u = dict(b_u.toPandas().values.tolist())
    assert set(got_i) == set(want_i) and set(got_u) == set(want_u)
    assert max(abs(got_i[k] - v) for k, v in want_i.items()) < 1e-8
    assert max(abs(got_u[k] - v) for k, v in want_u.items()) < 1e-8
    assert rounds <= 200


def test_joint_fit_steps_do_not_shuffle_the_ratings(spark):
    train = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(6) for m in range(5)], "user_id long, movie_id long, rating double")
    places = spark.createDataFrame([(m, m) for m in range(5)], "movie_id long, place int")
    lists = alternating._Lists(train, places, 5, 3.0, 3.0)
    assert lists.rows.count() == 6
    assert "Exchange" not in lists.user_effects(np.zeros(5))._jdf.queryExecution().executedPlan().toString()


def test_alternating_bias_fit_job_equals_dense_solution(spark, small_dir):
    terms = jobs.alternating_bias_fit(spark, small_dir).toPandas()
    train = jobs.train_table(jobs._ws(spark, small_dir)).toPandas()
    want_i, want_u = _dense_joint_fit(train, 3.0)
    movies = terms[terms.kind == "movie"].set_index("id").value.to_dict()
    users = terms[terms.kind == "user"].set_index("id").value.to_dict()
    assert len(movies) == len(want_i) and len(users) == len(want_u)
    assert max(abs(movies[k] - v) for k, v in want_i.items()) < 1e-7
    assert max(abs(users[k] - v) for k, v in want_u.items()) < 1e-7


def test_joint_fit_rejects_zero_lambda(spark):
    train = spark.createDataFrame([(1, 1, 4.0)], "user_id long, movie_id long, rating double")
    with pytest.raises(ValueError):
        alternating.alternating_bias_fit(train, lam=0.0)


def test_negative_lambda_is_rejected(spark):
    train = spark.createDataFrame([(1, 1, 4.0)], "user_id long, movie_id long, rating double")
    with pytest.raises(ValueError):
        bias_model.regularized_movie_effects(train, -1.0)


def test_rating_shares_close_to_exact_shares(spark, mid_dir):
    shares = jobs.rating_shares(spark, mid_dir).toPandas()
    train = jobs.train_table(jobs._ws(spark, mid_dir)).toPandas()
    exact = train.rating.value_counts(normalize=True).to_dict()
    assert sorted(shares.rating.tolist()) == RATING_LEVELS
    assert math.isclose(shares.prob.sum(), 1.0, abs_tol=1e-9)
    for level, prob in zip(shares.rating, shares.prob):
        assert abs(prob - exact.get(level, 0.0)) <= 0.005


def test_predict_random_draws_levels_by_share(spark, mid_dir):
    preds = jobs.predict_random(spark, mid_dir).toPandas()
    shares = jobs.rating_shares(spark, mid_dir).toPandas().set_index("rating").prob.to_dict()
    n = len(preds)
    assert n == jobs.validation_table(jobs._ws(spark, mid_dir)).count()
    assert set(preds.pred.unique()) <= {lvl for lvl, p in shares.items() if p > 0}
    for level, prob in shares.items():
        observed = (preds.pred == level).mean()
        # Four standard deviations of a binomial share at this many rows.
        assert abs(observed - prob) <= max(0.01, 4 * math.sqrt(prob * (1 - prob) / n))
    expected = math.sqrt(sum(p * ((preds.rating - lvl) ** 2).mean() for lvl, p in shares.items()))
    got = math.sqrt(((preds.rating - preds.pred) ** 2).mean())
    assert abs(got - expected) <= max(0.02, 4 * expected / math.sqrt(2 * n))


def test_leaderboard_exact_steps(spark, small_dir):
    board = jobs.leaderboard(spark, small_dir).toPandas().set_index("step")
    assert board.index.tolist() == [1, 2, 3, 4, 5, 6, 7]
    assert board.loc[1, "method"] == "Project Goal" and board.loc[1, "rmse"] == 0.8649
    con = duckdb_over(small_dir)
    mean_rmse = con.execute(f"SELECT sqrt(avg((rating - pred) ^ 2)) FROM ({jobs.PREDICT_MEAN_SQL})").fetchone()[0]
    movie_rmse = con.execute(f"SELECT sqrt(avg((rating - pred) ^ 2)) FROM ({jobs.PREDICT_MOVIE_SQL})").fetchone()[0]
    both_rmse = con.execute(
        f"SELECT sqrt(avg((rating - pred) ^ 2)) FROM ({jobs.PREDICT_MOVIE_USER_SQL})").fetchone()[0]
    best = con.execute(jobs.BEST_LAMBDA_SQL).fetchone()[1]
    assert math.isclose(board.loc[3, "rmse"], mean_rmse, rel_tol=1e-9)
    assert math.isclose(board.loc[4, "rmse"], movie_rmse, rel_tol=1e-9)
    assert math.isclose(board.loc[5, "rmse"], both_rmse, rel_tol=1e-9)
    assert math.isclose(board.loc[6, "rmse"], best, rel_tol=1e-9)
    assert math.isclose(board.loc[7, "rmse"], best, rel_tol=1e-9)


def test_sweep_row_equals_single_evaluation(spark, small_dir):
    ws = jobs._ws(spark, small_dir)
    train, validation = jobs.train_table(ws), jobs.validation_table(ws)
    sweep = evaluation.lambda_sweep(train, validation, [0.0, 2.5, 7.25]).toPandas().set_index("lam")
    for lam in (0.0, 2.5, 7.25):
        alone = evaluation.evaluate_lambda(train, validation, lam).first()["rmse"]
        assert math.isclose(sweep.loc[lam, "rmse"], alone, rel_tol=1e-12)


def test_matrix_factorization_quality(spark, mid_dir):
    preds = jobs.matrix_factorization(spark, mid_dir).toPandas()
    assert len(preds) == jobs.validation_table(jobs._ws(spark, mid_dir)).count()
    assert np.isfinite(preds.pred).all()
    rmse = math.sqrt(((preds.rating - preds.pred) ** 2).mean())
    best = jobs.best_lambda(spark, mid_dir).first()["rmse"]
    assert rmse <= 1.05 * best


def test_lambda_tuning_inner_split(spark, small_dir):
    row = jobs.lambda_tuning_inner_split(spark, small_dir).first()
    grid = [g / 4 for g in range(41)]
    assert row["lam"] in grid
    ws = jobs._ws(spark, small_dir)
    alone = evaluation.evaluate_lambda(jobs.train_table(ws), jobs.validation_table(ws), row["lam"]).first()["rmse"]
    assert math.isclose(row["rmse"], alone, rel_tol=1e-12)


def test_approx_daily_active_users(spark, small_dir):
    got = jobs.approx_daily_active_users(spark, small_dir).toPandas()
    exact = duckdb_over(small_dir).execute("""
        SELECT DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS date,
               count(DISTINCT user_id) AS n FROM rating_feed GROUP BY 1""").df()
    merged = got.assign(date=got.date.astype(str)).merge(exact.assign(date=exact.date.astype(str).str[:10]), on="date")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.n_users_approx - merged.n).abs() <= 0.05 * merged.n).all()


def test_approx_movie_median_rating(spark, small_dir):
    got = jobs.approx_movie_median_rating(spark, small_dir).toPandas()
    current = jobs.clean_ratings_table(jobs._ws(spark, small_dir)).toPandas()
    counts = current.groupby("movie_id").size()
    assert set(got.movie_id) == set(counts[counts >= 20].index)
    for movie_id, median in zip(got.movie_id, got.median_approx):
        ratings = current[current.movie_id == movie_id].rating
        assert median in set(ratings)
        assert (ratings < median).mean() <= 0.51 and (ratings > median).mean() <= 0.51


def test_approx_top_movies_feed(spark, small_dir):
    got = jobs.approx_top_movies_feed(spark, small_dir).toPandas()
    feed = duckdb_over(small_dir).execute("SELECT movie_id, count(*) AS n FROM rating_feed GROUP BY 1").df()
    total = feed.n.sum()
    true = feed.set_index("movie_id").n.to_dict()
    assert len(got) <= 20
    for movie_id, n in zip(got.movie_id, got.n_approx):
        assert abs(n - true[movie_id]) <= 0.001 * total
    heavy = set(feed[feed.n > 0.01 * total].movie_id)
    assert heavy <= set(got.movie_id) or len(heavy) > 20
    assert got.movie_id.iloc[0] == feed.sort_values("n", ascending=False).movie_id.iloc[0]


def test_recommendations_exclude_rated_movies(spark, small_dir):
    recs = jobs.recommend_top_movies(spark, small_dir)
    rated = jobs.clean_ratings_table(jobs._ws(spark, small_dir))
    assert recs.join(rated, ["user_id", "movie_id"]).count() == 0
    assert recs.groupBy("user_id").agg(F.max("rank").alias("r")).filter(F.col("r") > 10).count() == 0


def test_extended_leaderboard_agrees_with_its_parts(spark, small_dir):
    board = {r["step"]: r for r in jobs.extended_leaderboard(spark, small_dir).collect()}
    base = {r["step"]: r for r in jobs.leaderboard(spark, small_dir).collect()}
    assert sorted(board) == list(range(1, 11))
    for step, row in base.items():
        assert board[step]["method"] == row["method"] and board[step]["rmse"] == row["rmse"]
    genre = jobs.genre_effect_rmse(spark, small_dir).first()
    week = jobs.week_effect_rmse(spark, small_dir).first()
    factors = jobs.matrix_factorization(spark, small_dir)
    factor_rmse = factors.selectExpr("sqrt(avg(pow(rating - pred, 2))) AS r").first()["r"]
    assert abs(board[8]["rmse"] - genre["rmse_movie_user_genre"]) < 1e-12
    assert abs(board[9]["rmse"] - week["rmse_movie_user_week"]) < 1e-12
    assert abs(board[10]["rmse"] - factor_rmse) < 1e-12


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recommendations_split_head_tail_and_salted_top_k(spark, data_root, folder, monkeypatch):
    # A head of 3 ranks and 2 salts send most candidates through the tail join and both top-k steps.
    monkeypatch.setattr(recommend, "HEAD_RANKS", 3)
    monkeypatch.setattr(recommend, "SALTS", 2)
    tables = f"{data_root}/{folder}"
    current = jobs.clean_ratings_table(jobs._ws(spark, tables))
    got = recommend.recommend_top_movies(bias_model.fit(current, 3.0), current, 10).toPandas()
    want = duckdb_over(tables).execute(jobs.RECOMMEND_TOP_MOVIES_SQL).df()
    assert_same_rows(got, want)


def test_recommendations_among_very_many_equal_movies(spark):
    # Ratings made up for the test: 3,000 movies share one effect, and each user has rated some of them.
    movies = spark.range(3000).select(F.col("id").alias("movie_id"), F.lit(0.5).alias("b_i"))
    movies = movies.union(spark.createDataFrame([(5000, 0.9), (5001, 0.5 - 1e-12), (1 << 40, -1.0)], movies.schema))
    users = spark.createDataFrame([(1, 0.0), (2, 0.1)], "user_id long, b_u double")
    rated = spark.createDataFrame([(1, 0), (1, 2), (2, 5000)], "user_id long, movie_id long")
    model = bias_model.BiasModel(3.0, 1.0, movies, users)
    found = recommend.recommend_top_movies(model, rated, 4).orderBy("user_id", "rank").collect()
    assert [r["movie_id"] for r in found] == [5000, 1, 3, 4, 0, 1, 2, 3]
    ranks, ties = recommend.global_ranks(movies)
    assert {(r["low"], r["high"]) for r in ties.filter("first_g = 2").collect()} == {(2, 3001), (3002, 3002)}


def test_long_grid_in_batches_equals_single_evaluations(spark, small_dir):
    ws = jobs._ws(spark, small_dir)
    train, validation = jobs.train_table(ws), jobs.validation_table(ws)
    grid = [i * 0.5 for i in range(evaluation.SWEEP_BATCH + 5)]
    swept = {r["lam"]: r["rmse"] for r in evaluation.lambda_sweep(train, validation, grid).collect()}
    assert sorted(swept) == grid
    for lam in (grid[0], grid[evaluation.SWEEP_BATCH - 1], grid[evaluation.SWEEP_BATCH], grid[-1]):
        single = evaluation.evaluate_lambda(train, validation, lam).first()["rmse"]
        assert math.isclose(swept[lam], single, rel_tol=1e-12)
