"""Jobs about ratings over time, each with its definition in SQL (for DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sqltext import with_views
from ..operators import timeline
from ..operators.cleaning import CURRENT_RATINGS_SQL
from ..sources.dat import INGEST_RATING_LINES_SQL
from . import jobs
from .workspace import Workspace


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current rating with its user's and movie's record before it, to train models
    on what was known at the time; writes the feature table."""
    ws = Workspace.of(spark, tables_dir)
    return ws.table("point_in_time_features", lambda: timeline.point_in_time_features(
        jobs.clean_ratings_table(ws), timeline.usable_ratings(ws.source("ratings"), once=False)))


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All periods in which a user's rating of a movie held, snapshot and feed together; writes the history table."""
    ws = Workspace.of(spark, tables_dir)
    landed = jobs.land_new_events(ws)
    return ws.table("rating_history", lambda: timeline.rating_history(ws.source("ratings"), jobs.dedup_feed_table(ws, landed)), version=landed)


def yearly_backtest(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """How the bias model would have done in each year, knowing only the years before."""
    return timeline.yearly_backtest(Workspace.of(spark, tables_dir).source("ratings"), lam)


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ratings with those of the raw archives merged in; writes the merged table."""
    ws = Workspace.of(spark, tables_dir)
    return ws.table("ratings_with_archives", lambda: timeline.backfill(
        ws.source("ratings"), jobs.parsed_rating_lines_table(ws).filter(F.col("reason").isNull())))


_USABLE = ("usable", f"SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings WHERE rating IN ({jobs._LEVEL_LIST}) AND ts BETWEEN 820454400 AND 1262303999")

POINT_IN_TIME_FEATURES_SQL = with_views("""
SELECT c.user_id, c.movie_id, c.rating, c.ts, u.n AS user_n, u.mean AS user_mean, m.n AS movie_n, m.mean AS movie_mean
FROM current_ratings c JOIN by_user u USING (user_id, ts) JOIN by_movie m USING (movie_id, ts)
""", ("current_ratings", CURRENT_RATINGS_SQL), _USABLE, *(
    (f"by_{key}", f"""
SELECT DISTINCT {key}_id, ts, count(*) OVER before AS n, avg(rating) OVER before AS mean FROM usable
WINDOW before AS (PARTITION BY {key}_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""") for key in ("user", "movie")))

RATING_HISTORY_SQL = with_views("""
SELECT user_id, movie_id, rating, moment AS valid_from, valid_to FROM (
  SELECT *, lead(moment) OVER (PARTITION BY user_id, movie_id ORDER BY moment) AS valid_to FROM (
    SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY moment) AS earlier FROM changes)
  WHERE rating IS DISTINCT FROM earlier)
WHERE rating IS NOT NULL
""", _USABLE, ("events", jobs.FEED_DEDUP_EVENTS_SQL), ("valid", jobs._VALID), ("changes", """
SELECT user_id, movie_id, moment, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, moment ORDER BY live DESC, event_id DESC, rating DESC) AS rn FROM (
    SELECT user_id, movie_id, make_timestamp(ts * 1000000) AS moment, -1 AS event_id, 0 AS live, rating FROM usable
    UNION ALL SELECT user_id, movie_id, make_timestamp(epoch_us(event_time)), event_id, 1, CASE WHEN nop = 'upsert' THEN rating END FROM valid))
WHERE rn = 1"""))

YEARLY_BACKTEST_SQL = with_views("""
SELECT t.year, any_value(n_train) AS n_train, count(*) AS n_test, count_if(b_u IS NULL) AS n_new_user, count_if(b_i IS NULL) AS n_new_movie,
       sqrt(avg((rating - mu) ^ 2)) AS rmse_mean, sqrt(avg((rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ^ 2)) AS rmse
FROM (SELECT * FROM yearly y WHERE NOT EXISTS (
        SELECT 1 FROM yearly e WHERE e.user_id = y.user_id AND e.movie_id = y.movie_id AND e.year < y.year)) t
JOIN means ON means.cut = t.year
LEFT JOIN movie_effects m ON m.cut = t.year AND m.movie_id = t.movie_id
LEFT JOIN user_effects u ON u.cut = t.year AND u.user_id = t.user_id
GROUP BY t.year
""", _USABLE, ("yearly", """
SELECT user_id, movie_id, rating, year FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, year ORDER BY ts DESC, rating DESC) AS rn
  FROM (SELECT *, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year FROM usable)) WHERE rn = 1"""),
    ("trained", """
SELECT cut, user_id, movie_id, rating FROM (
  SELECT c.cut, y.*, row_number() OVER (PARTITION BY c.cut, user_id, movie_id ORDER BY year DESC) AS rn
  FROM yearly y JOIN (SELECT DISTINCT year AS cut FROM yearly) c ON y.year < c.cut) WHERE rn = 1"""),
    ("means", "SELECT cut, avg(rating) AS mu, count(*) AS n_train FROM trained GROUP BY cut"),
    ("movie_effects", "SELECT cut, movie_id, sum(rating - mu) / (count(*) + 3.0) AS b_i FROM trained JOIN means USING (cut) GROUP BY cut, movie_id"),
    ("user_effects", """
SELECT cut, user_id, sum(rating - mu - b_i) / (count(*) + 3.0) AS b_u
FROM trained JOIN means USING (cut) JOIN movie_effects USING (cut, movie_id) GROUP BY cut, user_id"""))

ARCHIVE_BACKFILL_SQL = with_views(f"""
SELECT user_id, movie_id, rating, ts, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, source DESC) AS rn FROM (
    SELECT user_id, movie_id, rating, ts, 'snapshot' AS source FROM usable
    UNION ALL SELECT user_id, movie_id, rating, ts, 'archive' FROM archived
    WHERE rating IN ({jobs._LEVEL_LIST}) AND ts BETWEEN 820454400 AND 1262303999)) WHERE rn = 1
""", _USABLE, ("archived", INGEST_RATING_LINES_SQL))
