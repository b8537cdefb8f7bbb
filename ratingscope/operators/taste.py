"""What users like: their genres, and how well recommenders find the movies they liked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import tie_safe
from ..session import in_few_parts, store
from . import bias_model
from .catalogue import movie_genres
from .numbering import number_rows

SETS_AT_ONCE = 20_000   # genre combinations that are sent to every task at a time
HEAD = 32               # best movies of a combination whose effects are sent along
SCORES_AT_ONCE = 2**19  # pairs of user and combination that a task scores at a time
SLACK = 2e-9            # effects closer than this may tie once scores are rounded


def user_genre_effects(train: DataFrame, movies: DataFrame, model: bias_model.BiasModel, lam: float = 3.0) -> DataFrame:
    """``user_id, genre, n, effect``: the user's mean residual over movies of a genre, shrunk by ``lam``.

    A rating counts in full for each genre of its movie.
    """
    lam = bias_model.check_lambda(lam)
    genres = store(movie_genres(movies))
    scored = bias_model.predict(model, train.select("user_id", "movie_id", "rating"), cold="drop")
    return scored.join(genres, "movie_id").groupBy("user_id", "genre").agg(
        F.count("*").alias("n"), (F.sum(F.col("rating") - F.col("pred")) / (F.count("*") + lam)).alias("effect"))


# ---------------------------------------------------------------- lists by one ranking for all

def first_unrated(scores: DataFrame, users: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """``user_id, movie_id, rank``: each user's ``k`` best unrated movies where all share one ranking.

    ``scores``: movie_id, score; ``rated``: user_id, movie_id, each pair once.  A list
    ends at place ``k + c`` of the ranking, ``c`` being the user's rated movies that
    fewer than ``k`` unrated ones precede; only these places are looked up.
    """
    ranks = store(number_rows(scores.select("movie_id", tie_safe("score").alias("score")), [F.desc("score"), F.asc("movie_id")], "place"))
    seen = store(rated.join(ranks, "movie_id").select("user_id", "place"))
    unrated_before = F.col("place") - F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    skipped = seen.select("user_id", "place", unrated_before.alias("before")).filter(F.col("before") < k)
    ends = users.join(skipped.groupBy("user_id").agg(F.count("*").alias("c")), "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), k + F.coalesce("c", F.lit(0)))).alias("place"))
    listed = ends.join(skipped.select("user_id", "place"), ["user_id", "place"], "left_anti").join(ranks, "place")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return listed.select("user_id", "movie_id", rank.alias("rank"))


# ---------------------------------------------------------------- lists by taste

def best_by_taste(effects: DataFrame, movie_effects: DataFrame, movies: DataFrame, users: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """``user_id, movie_id, rank``: each user's ``k`` best unrated movies by movie effect plus genre taste.

    The taste for a movie is the mean of the user's effects over its genres, so it
    is the same for all movies of one genre combination, and these keep the order
    of their own effects.  For each user, the best movies of every combination give
    a bound that the ``k``-th movie of the list must reach; only the few places
    above it are looked up, not every pair of user and movie.
    """
    spark = effects.sparkSession
    genres = movie_genres(movies).groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    sets = movie_effects.join(genres, "movie_id", "left").withColumn("genres", F.coalesce("genres", F.array().cast("array<string>")))
    place = Window.partitionBy("genres").orderBy(tie_safe("b_i").desc(), "movie_id")
    placed = store(sets.select("movie_id", "b_i", "genres", F.row_number().over(place).alias("place")))
    numbered = store(number_rows(placed.filter("place = 1").select("genres"), [F.asc("genres")], "number"))
    placed = store(placed.join(numbered, "genres").select("movie_id", "b_i", "number", "place"))
    rated = store(rated.join(users, "user_id", "left_semi"))
    seen = rated.join(placed, "movie_id").groupBy("user_id", "number").agg(F.count("*").alias("n")).groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("number", "n"))).alias("seen"))
    taste = effects.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "effect"))).alias("taste"))
    asking = store(users.join(taste, "user_id", "left").join(seen, "user_id", "left"))

    def looked_up(first: int) -> DataFrame:
        here = F.col("number").between(first, first + SETS_AT_ONCE - 1)
        heads = placed.filter(here & (F.col("place") <= HEAD)).groupBy("number").agg(F.sort_array(F.collect_list("b_i"), asc=False).alias("head"))
        rows = numbered.filter(here).join(heads, "number").orderBy("number").collect()
        names = sorted({g for r in rows for g in r["genres"]})
        column = {g: i for i, g in enumerate(names)}
        share, head = np.zeros((len(rows), len(names))), np.full((len(rows), HEAD + 1), -np.inf)
        for i, row in enumerate(rows):
            head[i, :len(row["head"])] = row["head"]
            for genre in row["genres"]:
                share[i, column[genre]] = 1 / len(row["genres"])
        sent = spark.sparkContext.broadcast((column, share, head))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            column, share, head = sent.value
            at_once = max(1, SCORES_AT_ONCE // len(head))
            for batch in batches:
                for begun in range(0, batch.num_rows, at_once):
                    part = batch.slice(begun, at_once)
                    effect, skipped = np.zeros((part.num_rows, len(column))), np.zeros((part.num_rows, len(head)), np.int32)
                    for i, (taste, seen) in enumerate(zip(part.column("taste").to_pylist(), part.column("seen").to_pylist())):
                        for genre, value in taste or ():
                            if genre in column:
                                effect[i, column[genre]] = value
                        for number, n in seen or ():
                            if first <= number < first + len(head):
                                skipped[i, number - first] = n
                    liking = effect @ share.T
                    # The best unrated movie of a combination is at least as good as the one after as many places as were rated.
                    sure = liking + head[:, 0]
                    rated = np.nonzero(skipped)
                    sure[rated] = liking[rated] + head[rated[1], np.minimum(skipped[rated], HEAD)]
                    bound = np.full(part.num_rows, -np.inf)
                    if len(head) >= k:
                        bound = np.partition(sure, len(head) - k, axis=1)[:, len(head) - k]
                    # Few combinations have any movie above the bound; only their places are looked at.
                    who, number = np.nonzero(liking + head[:, 0] >= (bound - SLACK)[:, None])
                    liked, passed, bound = liking[who, number], skipped[who, number], bound[who] - SLACK
                    at, places = np.nonzero(liked[:, None] + head[number, :HEAD] >= bound[:, None])
                    fits = (places < passed[at] + k) & np.isfinite(head[number[at], places])
                    at, places = at[fits], places[fits]
                    # Places after the known ones may still be good enough where the last known one is.
                    lowest = head[number, HEAD - 1]
                    far = np.flatnonzero((passed + k > HEAD) & (liked + lowest >= bound) & np.isfinite(lowest))
                    more = [np.arange(HEAD, passed[i] + k) for i in far]
                    at = np.concatenate([at, *(np.full(len(m), i) for i, m in zip(far, more))])
                    places = np.concatenate([places, *more])
                    yield pa.RecordBatch.from_arrays(
                        [part.column("user_id").take(pa.array(who[at])), pa.array((number[at] + first).astype(np.int64)),
                         pa.array((places + 1).astype(np.int32)), pa.array(liked[at])], ["user_id", "number", "place", "liking"])

        return asking.select("user_id", "taste", "seen").mapInArrow(run, "user_id long, number long, place int, liking double")

    last = numbered.agg(F.max("number")).first()[0] or 0
    found = looked_up(1)
    for first in range(1 + SETS_AT_ONCE, last + 1, SETS_AT_ONCE):
        found = found.union(looked_up(first))
    scored = found.join(placed, ["number", "place"]).join(rated, ["user_id", "movie_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(tie_safe(F.col("b_i") + F.col("liking")).desc(), "movie_id")
    return scored.select("user_id", "movie_id", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= k)


# ---------------------------------------------------------------- comparison

def _gain(rank: Column) -> Column:
    return 1 / F.log2(1 + rank)


def list_quality(lists: DataFrame, liked: DataFrame, k: int) -> DataFrame:
    """``method, n_users, precision, recall, ndcg, n_movies`` of lists ``method, user_id, movie_id, rank``.

    ``liked``: the movies each judged user liked; every judged user counts, also one without hits.
    """
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_liked")).cast("int")), F.lit(0.0), lambda total, rank: total + _gain(rank))
    users = store(liked.groupBy("user_id").agg(F.count("*").alias("n_liked")).withColumn("best", best))
    n_users = users.count()
    hits = lists.join(liked, ["user_id", "movie_id"]).groupBy("method", "user_id").agg(F.count("*").alias("hits"), F.sum(_gain(F.col("rank"))).alias("gain"))
    sums = hits.join(users, "user_id").groupBy("method").agg(
        F.sum(F.col("hits") / k).alias("precision"), F.sum(F.col("hits") / F.col("n_liked")).alias("recall"), F.sum(F.col("gain") / F.col("best")).alias("ndcg"))
    counted = lists.groupBy("method").agg(F.count_distinct("movie_id").alias("n_movies")).join(sums, "method", "left")
    means = [(F.coalesce(c, F.lit(0.0)) / n_users).alias(c) for c in ("precision", "recall", "ndcg")]
    return counted.select("method", F.lit(n_users).cast("long").alias("n_users"), *means, "n_movies")


def ranking_leaderboard(train: DataFrame, validation: DataFrame, movies: DataFrame, k: int = 10, lam: float = 3.0, liked: float = 4.0) -> DataFrame:
    """Four recommenders, judged by where their lists hold the movies that users liked in ``validation``."""
    liked_rows = store(validation.filter(F.col("rating") >= liked).select("user_id", "movie_id"))
    users = store(liked_rows.select("user_id").distinct())
    rated = store(train.select("user_id", "movie_id").join(users, "user_id", "left_semi"))
    model = bias_model.fit(train, lam)
    effects = user_genre_effects(train.join(users, "user_id", "left_semi"), movies, model, lam)
    scores = {
        "popular": in_few_parts(train).groupBy("movie_id").agg(F.count("*").cast("double").alias("score")),
        "movie effect": bias_model.regularized_movie_effects(train, 0.0, model.mu).withColumnRenamed("b_i", "score"),
        "regularized movie effect": model.movie_effects.withColumnRenamed("b_i", "score"),
    }
    lists = best_by_taste(effects, model.movie_effects, movies, users, rated, k).select(F.lit("genre taste").alias("method"), "*")
    for method, score in scores.items():
        lists = lists.union(first_unrated(score, users, rated, k).select(F.lit(method).alias("method"), "*"))
    return list_quality(store(lists), liked_rows, k)
