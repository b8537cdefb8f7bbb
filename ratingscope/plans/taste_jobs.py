"""Jobs about users' taste, the catalogue's films and the model's standing, each with its definition in SQL (for DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.sqltext import with_views
from ..operators import bias_model, catalogue, evaluation, intervals, new_movies, taste
from ..operators.cleaning import CURRENT_RATINGS_SQL
from ..operators.splitting import split_views
from ..streaming import feed
from . import jobs
from .workspace import Workspace


def user_genre_effects(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Which genres each user rates higher or lower than the bias model expects."""
    ws = Workspace.of(spark, tables_dir)
    return taste.user_genre_effects(jobs.train_table(ws), ws.source("movies"), bias_model.fit(jobs.train_table(ws), lam), lam)


def ranking_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10, lam: float = 3.0, liked: float = 4.0) -> DataFrame:
    """How well each recommender's top ten finds the movies that users liked in validation."""
    ws = Workspace.of(spark, tables_dir)
    return taste.ranking_leaderboard(jobs.train_table(ws), jobs.validation_table(ws), ws.source("movies"), k, lam, liked)


def rmse_interval(spark: SparkSession, tables_dir: str, replicates: int = 1000, target: float = evaluation.TARGET_RMSE, seed: int = 4321) -> DataFrame:
    """Whether the tuned model's RMSE differs from the target by more than chance."""
    return intervals.rmse_interval(jobs._tuned_predictions(Workspace.of(spark, tables_dir)), target, replicates, seed)


def merge_duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id that each listed movie's film keeps; writes the ratings combined under these ids."""
    ws = Workspace.of(spark, tables_dir)
    films = ws.table("same_films", lambda: catalogue.same_films(ws.source("movies"), jobs.clean_ratings_table(ws)))
    ws.table("combined_ratings", lambda: catalogue.combine_ratings(jobs.clean_ratings_table(ws), films))
    return films


def feed_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's live ratings have moved from those the model was fitted on."""
    ws = Workspace.of(spark, tables_dir)
    return feed.drift_daily(jobs.dedup_feed_table(ws), jobs.clean_ratings_table(ws))


def new_movie_predictions(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Predicted ratings of a tenth of the movies, as if nobody had rated these yet."""
    ws = Workspace.of(spark, tables_dir)
    ratings = jobs.clean_ratings_table(ws)
    held_out = new_movies.held_out_movies(ratings)
    asked = ratings.join(held_out, "movie_id", "left_semi").select("user_id", "movie_id", "rating")
    return new_movies.predict_new_movies(ratings.join(held_out, "movie_id", "left_anti"), asked, ws.source("movies"), lam)


_SPLIT = split_views()
_MOVIE_GENRES = (("kept", """
SELECT movie_id, trim(token) AS token, lower(trim(token)) AS key
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS token FROM movies WHERE genres IS NOT NULL)
WHERE trim(token) <> '' AND lower(trim(token)) <> '(no genres listed)'"""), ("movie_genre", """
SELECT DISTINCT movie_id, genre FROM kept JOIN (
  SELECT key, token AS genre FROM (
    SELECT key, token, row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, token) AS rk FROM kept GROUP BY key, token)
  WHERE rk = 1) USING (key)"""))

USER_GENRE_EFFECTS_SQL = with_views("""
SELECT t.user_id, genre, count(*) AS n, sum(rating - mu - b_i - b_u) / (count(*) + 3.0) AS effect
FROM train t JOIN bi USING (movie_id) JOIN bu USING (user_id) JOIN movie_genre USING (movie_id), mu
GROUP BY t.user_id, genre
""", *_SPLIT, *jobs._bias_views("train", 3.0), *_MOVIE_GENRES)

RANKING_LEADERBOARD_SQL = with_views("""
SELECT method, count(*) AS n_users, avg(hits / 10) AS precision, avg(hits / n_liked) AS recall, avg(gain / best) AS ndcg,
       any_value((SELECT count(DISTINCT movie_id) FROM lists l WHERE l.method = q.method)) AS n_movies
FROM (
  SELECT m.method, j.user_id, j.n_liked, count(v.movie_id) AS hits, coalesce(sum(1 / log2(1 + rk)) FILTER (v.movie_id IS NOT NULL), 0) AS gain,
         any_value(list_sum(list_transform(range(1, least(10, j.n_liked) + 1), lambda r: 1 / log2(1 + r)))) AS best
  FROM judged j CROSS JOIN (SELECT DISTINCT method FROM lists) m
  LEFT JOIN lists l ON l.user_id = j.user_id AND l.method = m.method
  LEFT JOIN liked v ON v.user_id = l.user_id AND v.movie_id = l.movie_id
  GROUP BY m.method, j.user_id, j.n_liked) q
GROUP BY method
""", *_SPLIT, *jobs._bias_views("train", 3.0), *jobs._bias_views("train", 0.0, "plain_"), *_MOVIE_GENRES,
    ("effects", USER_GENRE_EFFECTS_SQL),
    ("liked", "SELECT user_id, movie_id FROM validation WHERE rating >= 4"),
    ("judged", "SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id"),
    ("pairs", """
SELECT j.user_id, b.movie_id, b.b_i, p.b_i AS plain, n FROM judged j CROSS JOIN bi b JOIN plain_bi p USING (movie_id)
JOIN (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id) USING (movie_id)
WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = j.user_id AND t.movie_id = b.movie_id)"""),
    ("liking", """
SELECT p.user_id, p.movie_id, avg(coalesce(effect, 0)) AS t FROM pairs p JOIN movie_genre g USING (movie_id)
LEFT JOIN effects e ON e.user_id = p.user_id AND e.genre = g.genre GROUP BY p.user_id, p.movie_id"""),
    ("scores", """
SELECT 'popular' AS method, user_id, movie_id, n AS score FROM pairs
UNION ALL SELECT 'movie effect', user_id, movie_id, plain FROM pairs
UNION ALL SELECT 'regularized movie effect', user_id, movie_id, b_i FROM pairs
UNION ALL SELECT 'genre taste', user_id, movie_id, b_i + coalesce(t, 0) FROM pairs LEFT JOIN liking USING (user_id, movie_id)"""),
    ("lists", """
SELECT * FROM (SELECT method, user_id, movie_id, row_number() OVER (PARTITION BY method, user_id ORDER BY round(score, 9) DESC, movie_id) AS rk FROM scores)
WHERE rk <= 10"""))

MERGE_DUPLICATE_MOVIES_SQL = with_views(r"""
SELECT movie_id, CASE WHEN year IS NULL OR name = '' OR name IS NULL THEN movie_id
                      ELSE first_value(movie_id) OVER (PARTITION BY name, year ORDER BY n_ratings DESC, movie_id) END AS kept_id, n_ratings
FROM (SELECT movie_id, lower(regexp_replace(name, '[ \t\n\r\f\v]+', ' ', 'g')) AS name, year, coalesce(n, 0) AS n_ratings
      FROM parsed LEFT JOIN (SELECT movie_id, count(*) AS n FROM current_ratings GROUP BY movie_id) USING (movie_id))
""", ("current_ratings", CURRENT_RATINGS_SQL), ("parsed", jobs.TITLE_YEAR_PARSE_SQL))

FEED_DRIFT_DAILY_SQL = with_views(f"""
SELECT date, any_value(n) AS n, any_value(mean) AS mean_rating, sum((p - q) * ln(p / q)) AS psi FROM (
  SELECT d.date, d.n, d.mean,
         ((SELECT count(*) FROM ups u WHERE u.date = d.date AND u.rating = level) + 0.5) / (d.n + 5) AS p,
         ((SELECT count(*) FROM current_ratings WHERE rating = level) + 0.5) / ((SELECT count(*) FROM current_ratings) + 5) AS q
  FROM (SELECT date, count(*) AS n, avg(rating) AS mean FROM ups GROUP BY date) d CROSS JOIN (SELECT unnest([{jobs._LEVEL_LIST}]) AS level))
GROUP BY date
""", ("current_ratings", CURRENT_RATINGS_SQL), ("events", jobs.FEED_DEDUP_EVENTS_SQL), ("valid", jobs._VALID),
    ("ups", f"SELECT {jobs._date_of_timestamp('event_time')} AS date, rating FROM valid WHERE nop = 'upsert'"))
