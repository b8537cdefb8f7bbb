"""Batch scoring of prediction requests with a fitted bias model.

Every request keeps its row.  A request is scored only when both its movie and
its user have an effect; otherwise it carries the reason it could not be
scored.  Repeated (user, movie) pairs get the same prediction because the
prediction is a pure function of the two effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bias_model import BiasModel


def score_requests(requests: DataFrame, model: BiasModel) -> DataFrame:
    """``request_id, user_id, movie_id, status, pred`` for every request.

    status is ``no_movie`` (null movie), ``unknown_both``, ``unknown_user``,
    ``unknown_movie`` or ``ok``; pred is ``mu + b_i + b_u`` when ok, else null.
    Both effect tables are joined on their key (left joins), so the hot movie
    is handled by adaptive skew splitting rather than by a single task.
    """
    scored = (requests.select("request_id", "user_id", "movie_id")
              .join(model.movie_effects, "movie_id", "left")
              .join(model.user_effects, "user_id", "left"))
    status = (F.when(F.col("movie_id").isNull(), "no_movie")
              .when(F.col("b_i").isNull() & F.col("b_u").isNull(), "unknown_both")
              .when(F.col("b_u").isNull(), "unknown_user")
              .when(F.col("b_i").isNull(), "unknown_movie")
              .otherwise("ok"))
    pred = F.when(status == "ok", F.lit(model.mu) + F.col("b_i") + F.col("b_u"))
    return scored.select("request_id", "user_id", "movie_id", status.alias("status"),
                         pred.cast("double").alias("pred"))
