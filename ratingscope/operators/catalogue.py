"""The movie catalogue: attaching titles, genres, parsed titles and merging
new catalogue lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_of_epoch_seconds
from ..session import spread, store

# ASCII white space trimmed around titles.
_WS = "[ \\t\\n\\r\\f\\x0B]"

# Genre placeholder of a movie with no genres.
NO_GENRES = "(no genres listed)"


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating plus ``title, genres`` of its movie; null for unlisted movies."""
    return ratings.join(movies.select("movie_id", "title", "genres"), "movie_id", "left").select(
        *ratings.columns, "title", "genres")


def title_year_parse(movies: DataFrame) -> DataFrame:
    """``movie_id, name, year``: the trimmed title split from a trailing
    ``(YYYY)``; year null (and name the trimmed title) when there is none."""
    trimmed = F.regexp_replace(F.col("title"), f"^{_WS}+|{_WS}+$", "")
    pattern = "(?s)^(.*)\\(([0-9]{4})\\)\\z"
    has_year = trimmed.rlike(pattern)
    name = F.when(has_year, F.regexp_replace(F.regexp_extract(trimmed, pattern, 1), f"^{_WS}+|{_WS}+$", "")
                  ).otherwise(trimmed)
    year = F.when(has_year, F.regexp_extract(trimmed, pattern, 2).cast("int"))
    return movies.select("movie_id", name.alias("name"), year.alias("year"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per distinct genre of a movie.

    Genre lists are split on '|', tokens trimmed, empty tokens and the
    no-genres placeholder dropped; tokens equal ignoring case are one genre,
    spelled as its most frequent catalogue spelling (ties: smaller string).
    """
    tokens = (movies.select("movie_id", F.explode(F.split(F.col("genres"), "\\|")).alias("token"))
              .select("movie_id", F.trim("token").alias("token"))
              .filter((F.col("token") != "") & (F.lower("token") != NO_GENRES))
              .withColumn("key", F.lower("token")))
    spelling = (tokens.groupBy("key", "token").agg(F.count(F.lit(1)).alias("uses"))
                .groupBy("key").agg(F.min_by("token", F.struct(-F.col("uses"), F.col("token"))).alias("genre")))
    return tokens.select("movie_id", "key").distinct().join(spelling, "key").select("movie_id", "genre")


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, n, mean_rating``: a rating counts once for each genre of its movie.

    Ratings are reduced to per-movie sums before meeting the genre table, so a
    hot movie costs one row, not a skewed join.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return (per_movie.join(movie_genres(movies), "movie_id")
            .groupBy("genre").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating")))


def top_genres(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-rated whole genre strings: ``genres, n`` (null is a group).

    Ratings are counted per movie before they meet the catalogue."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(movies.select("movie_id", "genres"), "movie_id", "left").groupBy("genres").agg(F.sum("_n").alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first("genres")).limit(k))


def top_title_days(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (UTC date, title) pairs: ``date, title, n``.

    Ratings are counted per day and movie before they meet the catalogue."""
    days = spread(ratings.select(date_of_epoch_seconds("ts").alias("date"), "movie_id"), "date", "movie_id", rows=ratings.count())
    counts = days.groupBy("date", "movie_id").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(movies.select("movie_id", "title"), "movie_id", "left").groupBy("date", "title").agg(F.sum("_n").alias("n"))
            .orderBy(F.desc("n"), F.asc("date"), F.asc_nulls_first("title")).limit(k))


def catalogue_merge(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert parsed catalogue lines (``line_id, movie_id, title, genres``)
    into the catalogue; the line with the largest line_id wins.

    Returns ``movie_id, title, genres, source`` with source 'lines' for
    replaced or added movies and 'catalogue' for untouched ones.
    """
    latest = (lines.groupBy("movie_id")
              .agg(F.max_by(F.struct("title", "genres"), "line_id").alias("_new")))
    merged = movies.select("movie_id", "title", "genres").join(latest, "movie_id", "full_outer")
    from_lines = F.col("_new").isNotNull()
    return merged.select(
        "movie_id",
        F.when(from_lines, F.col("_new.title")).otherwise(F.col("title")).alias("title"),
        F.when(from_lines, F.col("_new.genres")).otherwise(F.col("genres")).alias("genres"),
        F.when(from_lines, F.lit("lines")).otherwise(F.lit("catalogue")).alias("source"))


def same_films(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movie_id, kept_id, n_ratings``: the id that stands for each movie's film.

    Movies with one release year and one name, letter case and runs of white space
    aside, are one film; it keeps the id with most ratings (ties: the smallest).
    Movies without name or year stand alone.
    """
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    name = F.lower(F.regexp_replace("name", f"{_WS}+", " "))
    film = F.when((name != "") & F.col("year").isNotNull(), F.struct(name.alias("name"), "year"))
    listed = store(title_year_parse(movies).select("movie_id", film.alias("film")).join(counts, "movie_id", "left").fillna(0, "n_ratings"))
    kept = store(listed.filter("film IS NOT NULL").groupBy("film").agg(
        F.min_by("movie_id", F.struct(-F.col("n_ratings"), F.col("movie_id"))).alias("kept_id")))
    return listed.join(kept, "film", "left").select("movie_id", F.coalesce("kept_id", "movie_id").alias("kept_id"), "n_ratings")


def combine_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """The ratings under the ids that ``same_films`` keeps; of a user's ratings of one film the latest (ties: the larger)."""
    moved = films.filter("kept_id != movie_id").select("movie_id", "kept_id")
    renamed = ratings.join(moved, "movie_id", "left").select("user_id", F.coalesce("kept_id", "movie_id").alias("movie_id"), "rating", "ts")
    return renamed.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating")).alias("last")).select(
        "user_id", "movie_id", "last.rating", "last.ts")
