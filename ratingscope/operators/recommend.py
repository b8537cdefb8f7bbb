"""Top-k unrated movies per user under the bias model.

``pred = mu + b_i + b_u`` orders a user's movies exactly as ``b_i`` does, so
every user's list is a prefix of one global movie ranking with the user's
rated movies skipped.  Scoring every (user, movie) pair would be a cross
join; instead each user gets only the first ``k + c_u`` global ranks, where
``c_u`` counts the user's rated movies among the first ``k + n_u`` ranks.  That
range always holds at least ``k`` unrated movies.  Predictions are compared
after rounding, so a movie just below the last of these may tie with it and win
by its smaller id.  So a user also gets the first ``k + n_u`` movies of every effect
within ``ROUNDING`` of it, which hold that effect's first ``k`` unrated ones.  Very
many movies may share an effect (all those with a single five-star rating do);
no user is given more of them than that.

Hot groups are split.  Every user's candidates start at rank 1, so the first
ranks are keys shared by all users: ranks up to ``HEAD_RANKS`` (a table of at
most that many rows) are joined by broadcast and only the tail is shuffled.
A user holding a large share of all ratings has that many candidates, so the
top ``k`` is taken in two steps: within (user, salt) sub-groups of the
user's candidates, then over the at most ``SALTS * k`` survivors per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import tie_safe
from ..session import store
from .bias_model import BiasModel
from .numbering import number_rows

# Ranks joined by broadcast: a bounded head shared by every user's candidates.
HEAD_RANKS = 4096

# Sub-groups per user for the first step of the top-k.
SALTS = 16


# Effects further apart than this cannot round to one prediction of nine decimals.
ROUNDING = 2e-9


def global_ranks(movie_effects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The movies' ranks, and which movies may tie after rounding.

    ``movie_id, b_i, g, first_g``: 1-based rank by b_i descending, then movie_id,
    numbered from a range-partitioned sort, and the first rank with the same b_i.
    ``first_g, low, high``: the ranks of each b_i that is at most ``ROUNDING``
    lower than that at ``first_g``, its own included.
    """
    order = [F.col("b_i").desc_nulls_last(), F.asc("movie_id")]
    ranks = store(number_rows(movie_effects.select("movie_id", "b_i"), order, "g").select("movie_id", "b_i", "g"))
    values = store(ranks.groupBy("b_i").agg(F.min("g").alias("first_g"), F.max("g").alias("last_g"))
                   .withColumn("_cell", F.floor(F.col("b_i") / ROUNDING)))
    # A value at most ROUNDING lower lies in the same cell or the next lower one.
    lower = values.select(F.col("b_i").alias("_low"), F.col("first_g").alias("low"), F.col("last_g").alias("high"),
                          F.explode(F.array(F.col("_cell"), F.col("_cell") + 1)).alias("_cell"))
    ties = (values.join(lower, "_cell").filter((F.col("_low") <= F.col("b_i")) & (F.col("_low") >= F.col("b_i") - ROUNDING))
            .select("first_g", "low", "high"))
    return store(ranks.join(values.select("b_i", "first_g"), "b_i").select("movie_id", "b_i", "g", "first_g")), store(ties)


def recommend_top_movies(model: BiasModel, rated: DataFrame, k: int = 10) -> DataFrame:
    """Per user of ``rated``: ``user_id, rank, movie_id, pred`` for the ``k``
    unrated movies with the highest prediction (ranks 1..k; fewer if the
    catalogue runs out)."""
    ranks, ties = global_ranks(model.movie_effects)
    n_movies = ranks.agg(F.max("g").alias("m"))
    pairs = rated.select("user_id", "movie_id").distinct()
    n_u = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_u"))
    rated_ranks = pairs.join(ranks.select("movie_id", "g"), "movie_id").select("user_id", "g")
    c_u = (rated_ranks.join(n_u, "user_id")
           .filter(F.col("g") <= F.col("n_u") + k)
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("c_u")))
    top = F.least(F.col("m"), F.lit(k) + F.coalesce(F.col("c_u"), F.lit(0)))
    bound = (n_u.join(c_u, "user_id", "left").join(model.user_effects, "user_id")
             .crossJoin(F.broadcast(n_movies)).select("user_id", "b_u", "n_u", top.alias("g"))
             .join(ranks.select("g", "first_g"), "g"))
    above = bound.filter(F.col("first_g") > 1).select("user_id", "b_u", F.lit(1).cast("long").alias("low"), (F.col("first_g") - 1).alias("high"))
    tied = bound.join(ties, "first_g").select("user_id", "b_u", "low", F.least("high", F.col("low") + F.col("n_u") + (k - 1)).alias("high"))
    wanted = (above.unionByName(tied)
              .select("user_id", "b_u", F.explode(F.sequence("low", "high")).alias("g"))
              .join(rated_ranks, ["user_id", "g"], "left_anti"))
    head = ranks.filter(F.col("g") <= HEAD_RANKS)
    tail = ranks.filter(F.col("g") > HEAD_RANKS)
    named = (wanted.filter(F.col("g") <= HEAD_RANKS).join(F.broadcast(head), "g")
             .unionByName(wanted.filter(F.col("g") > HEAD_RANKS).join(tail, "g")))
    candidates = named.withColumn("pred", F.lit(model.mu) + F.col("b_i") + F.col("b_u"))
    order = [tie_safe("pred").desc(), F.asc("movie_id")]
    salted = candidates.withColumn("_salt", F.pmod(F.xxhash64("movie_id"), F.lit(SALTS)))
    survivors = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("user_id", "_salt").orderBy(*order)))
                 .filter(F.col("_r") <= k))
    w = Window.partitionBy("user_id").orderBy(*order)
    return (survivors.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "movie_id", "pred"))
