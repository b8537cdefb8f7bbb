"""Movie neighbours against a brute-force ranking of every pair."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ratingscope.operators.similarity import most_similar
from ratingscope.plans import jobs


def _brute_force(vectors: dict[int, list[float] | None], k: int) -> dict[int, list[tuple[int, float]]]:
    unit = {}
    for key, v in vectors.items():
        if v is None:
            continue
        a = np.asarray(v, dtype=np.float64)
        length = float(np.sqrt((a * a).sum()))
        if length > 0:
            unit[key] = a / length
    out = {}
    for key, a in unit.items():
        scored = [(other, float(a @ b)) for other, b in unit.items() if other != key]
        scored.sort(key=lambda t: (-round(t[1], 9), t[0]))
        out[key] = scored[:k]
    return out


def _vectors() -> dict[int, list[float] | None]:
    rng = np.random.default_rng(7)
    vectors = {int(i): rng.normal(size=4).tolist() for i in range(1, 40)}
    vectors[100] = [0.0, 0.0, 0.0, 0.0]          # no direction: left out
    vectors[101] = None                          # no vector: left out
    vectors[102] = list(vectors[5])              # exact copy of movie 5: ties broken by id
    vectors[103] = [2 * x for x in vectors[5]]   # same direction, longer
    vectors[104] = [-x for x in vectors[7]]      # opposite direction
    return vectors


@pytest.mark.parametrize("cell_size", [3, 8, 1000])
@pytest.mark.parametrize("k", [1, 4, 60])
def test_most_similar_matches_brute_force(spark, cell_size, k):
    vectors = _vectors()
    df = spark.createDataFrame([(key, v) for key, v in vectors.items()], "movie_id long, features array<float>")
    got = most_similar(df.repartition(5), k=k, cell_size=cell_size).toPandas()
    # Spark holds the vectors as floats; the brute force sees the same values.
    stored = {r["movie_id"]: r["features"] for r in df.collect()}
    want = _brute_force(stored, k)
    assert set(got["movie_id"]) == set(want)
    for key, expected in want.items():
        rows = got[got["movie_id"] == key].sort_values("rank")
        assert list(rows["rank"]) == list(range(1, len(expected) + 1))
        assert list(rows["similar_movie_id"]) == [other for other, _ in expected]
        assert np.allclose(rows["similarity"].to_numpy(), [s for _, s in expected], atol=1e-12)


def test_many_cells_find_nearly_all_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 10))
    vectors[2000:4000] = vectors[2000]  # a third of the movies point the same way
    df = spark.createDataFrame(pd.DataFrame({"movie_id": np.arange(6000), "features": vectors.tolist()}))
    got = most_similar(df, k=10, cell_size=40).toPandas()
    assert (got.groupby("movie_id").size() == 10).all() and got["movie_id"].nunique() == 6000
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = dict(tuple(got.groupby("movie_id")["similar_movie_id"]))
    hits = 0
    for i in range(0, 6000, 20):
        cosine = np.round(unit @ unit[i], 9)
        cosine[i] = -2
        hits += len(set(np.lexsort((np.arange(6000), -cosine))[:10]) & set(found[i]))
    assert hits / 3000 >= 0.9


def test_most_similar_single_movie_has_no_partner(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "movie_id long, features array<double>")
    assert most_similar(df, k=3).count() == 0


def test_similar_movies_job_is_a_ranking(spark, small_dir):
    got = jobs.similar_movies(spark, small_dir).toPandas()
    assert len(got) > 0
    assert (got["movie_id"] != got["similar_movie_id"]).all()
    assert got["similarity"].between(-1 - 1e-9, 1 + 1e-9).all()
    for _, rows in got.groupby("movie_id"):
        assert list(rows.sort_values("rank")["rank"]) == list(range(1, len(rows) + 1))
        assert rows["similar_movie_id"].is_unique
    pairs = {(a, b): s for a, b, s in got[["movie_id", "similar_movie_id", "similarity"]].itertuples(index=False)}
    for (a, b), s in pairs.items():
        if (b, a) in pairs:
            assert abs(pairs[(b, a)] - s) < 1e-12
