"""Laws of the split, the bias model, the histograms and the error metrics, on
small rating tables drawn by hypothesis (made up for the test)."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratingscope.functions.columns import RATING_LEVELS
from ratingscope.operators import bias_model, profiling, splitting

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ratings_tables = st.dictionaries(
    keys=st.tuples(st.integers(1, 12), st.integers(1, 8)),
    values=st.tuples(st.sampled_from(RATING_LEVELS), st.integers(820454400, 1262303999)),
    min_size=1, max_size=60,
).map(lambda d: [(u, m, r, ts) for (u, m), (r, ts) in sorted(d.items())])

SCHEMA = "user_id long, movie_id long, rating double, ts long"


def _frame(spark, rows, partitions=1):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


@SETTINGS
@given(rows=ratings_tables)
def test_warm_split_loses_nothing_and_validation_keys_are_trained(spark, rows):
    split = splitting.warm_split(_frame(spark, rows)).toPandas()
    assert sorted(map(tuple, split[["user_id", "movie_id"]].values.tolist())) == sorted((u, m) for u, m, _, _ in rows)
    train, val = split[split.split == "train"], split[split.split == "validation"]
    assert set(val.user_id) <= set(train.user_id)
    assert set(val.movie_id) <= set(train.movie_id)


@SETTINGS
@given(rows=ratings_tables)
def test_split_does_not_depend_on_partitioning(spark, rows):
    one = splitting.warm_split(_frame(spark, rows, 1)).toPandas().sort_values(["user_id", "movie_id"])
    many = splitting.warm_split(_frame(spark, rows, 7)).toPandas().sort_values(["user_id", "movie_id"])
    assert one["split"].tolist() == many["split"].tolist()


@SETTINGS
@given(rows=ratings_tables)
def test_zero_lambda_gives_plain_means_and_shrinking_keeps_shrinking(spark, rows):
    df = _frame(spark, rows)
    pdf = pd.DataFrame(rows, columns=["user_id", "movie_id", "rating", "ts"])
    mu = pdf.rating.mean()
    plain = (pdf.rating - mu).groupby(pdf.movie_id).mean().to_dict()
    got = dict(bias_model.regularized_movie_effects(df, 0.0).toPandas().values.tolist())
    assert all(math.isclose(got[m], v, rel_tol=1e-9, abs_tol=1e-12) for m, v in plain.items())
    sizes = []
    for lam in (0.0, 1.0, 5.0):
        effects = bias_model.regularized_movie_effects(df, lam).toPandas().set_index("movie_id").b_i
        sizes.append(effects.abs())
    assert all((sizes[i + 1] <= sizes[i] + 1e-12).all() for i in range(2))


@SETTINGS
@given(rows=ratings_tables, bins=st.integers(1, 12))
def test_histogram_counts_add_up(spark, rows, bins):
    df = _frame(spark, rows)
    hist = profiling.histogram(df, "rating", bins).toPandas()
    assert hist["n"].sum() == len(rows)
    assert sorted(hist["bin"]) == list(range(len(hist)))
