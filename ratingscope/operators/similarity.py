"""Nearest neighbours of movies by cosine similarity of their vectors.

Comparing every pair of movies would cost the square of the catalogue.  About one
movie in ``cell_size`` is a pivot instead, and every movie belongs to the cell of
the pivot whose direction is nearest to its own.  A movie is compared only with the
members of the ``probes`` nearest cells, exactly, so the work per movie stays the
same as the catalogue grows; a catalogue with no more cells than that is compared
whole.  The tests measure how many true neighbours larger ones give.

Of movies with the very same direction only the first ``k + 1`` ids can be anyone's
neighbours, so only they are cell members.  Cells that are still large are split
into blocks on both sides, and a task never holds more than two blocks.  The pivots
and the cell sizes are the only shared data: a row for every ``cell_size`` movies.

Ties are decided as in the rest of the library: similarity rounded to nine
decimals, descending, then the partner's id ascending.  Vectors of zero or
undefined length have no direction and take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import tie_safe
from ..session import ship_package, store

CANDIDATE_SCHEMA = "movie_id long, similar_movie_id long, similarity double"

# Similarities are compared as integers of 1e-9, the rounding ``tie_safe`` uses.
_SCALE = 10**9


def _best_per_row(sims: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray, k: int) -> pd.DataFrame:
    """For every row, the ``k`` columns with the highest rounded similarity,
    ties to the smaller column id; a row's own id is never its partner."""
    n_rows, n_cols = sims.shape
    if n_rows == 0 or n_cols == 0:
        return pd.DataFrame({"movie_id": [], "similar_movie_id": [], "similarity": []})
    id_rank = np.empty(n_cols, dtype=np.int64)
    id_rank[np.argsort(col_ids, kind="stable")] = np.arange(n_cols)
    # One integer per cell orders by rounded similarity, then by id: smaller is better.
    key = -np.rint(sims * _SCALE).astype(np.int64) * n_cols + id_rank[None, :]
    key[row_ids[:, None] == col_ids[None, :]] = np.iinfo(np.int64).max
    take = min(k, n_cols)
    part = np.argpartition(key, take - 1, axis=1)[:, :take] if take < n_cols else np.tile(np.arange(n_cols), (n_rows, 1))
    chosen = np.take_along_axis(key, part, axis=1)
    keep = chosen != np.iinfo(np.int64).max
    rows = np.repeat(np.arange(n_rows), take).reshape(n_rows, take)
    return pd.DataFrame({
        "movie_id": row_ids[rows[keep]],
        "similar_movie_id": col_ids[part[keep]],
        "similarity": sims[rows[keep], part[keep]],
    })


def _nearest_cells(pivots: np.ndarray, probes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds ``cells``: the pivots nearest to each vector, nearest first."""
    take = min(probes, len(pivots))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at:at + 500]
                near = np.stack(part["unit"].to_list()) @ pivots.T
                best = np.argpartition(-near, take - 1, axis=1)[:, :take]
                order = np.argsort(-np.take_along_axis(near, best, axis=1), axis=1, kind="stable")
                yield part.assign(cells=list(np.take_along_axis(best, order, axis=1).astype(np.int32)))

    return run


def _best_in_cell(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["member"] == side] for side in (False, True)]
        asking, members = (np.array(side["unit"].to_list(), dtype=np.float64).reshape(len(side), -1) for side in sides)
        ids = [side["movie_id"].to_numpy(dtype=np.int64) for side in sides]
        if not len(asking) or not len(members):
            return _best_per_row(np.zeros((0, 0)), *ids, k)
        return _best_per_row(asking @ members.T, *ids, k)

    return run


def most_similar(vectors: DataFrame, k: int = 10, cell_size: int = 1024, probes: int = 24, key: str = "movie_id",
                 vector: str = "features") -> DataFrame:
    """``movie_id, rank, similar_movie_id, similarity``: per movie of ``vectors``
    (one row per ``key`` with an array of numbers in ``vector``), the ``k``
    other movies whose vectors point most nearly the same way (cosine)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    length = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    unit = (vectors.select(F.col(key).cast("long").alias("movie_id"), F.col(vector).alias("v"))
            .withColumn("length", F.when(F.col("v").isNotNull(), length))
            .filter("length > 0 AND NOT isnan(length)")
            .select("movie_id", F.transform("v", lambda x: x.cast("double") / F.col("length")).alias("unit")))
    alike = Window.partitionBy("unit").orderBy("movie_id")
    first = unit.withColumn("place", F.row_number().over(alike)).filter(F.col("place") <= k + 1).select("movie_id", "place")
    unit = store(unit.join(first, "movie_id", "left").select("movie_id", "unit", F.col("place").isNotNull().alias("eligible"),
                                                             (F.col("place") == 1).alias("distinct")))
    chosen = unit.filter(F.col("distinct") & (F.pmod(F.xxhash64("movie_id"), F.lit(cell_size)) == 0)).select("unit").collect()
    pivots = np.array([row["unit"] for row in chosen])
    if not len(pivots):  # a small catalogue is one cell
        some = unit.select("unit").first()
        pivots = np.array([some["unit"] if some else [1.0]])
    # Every cell holds at least its pivot, so more than k cells hold k neighbours.
    placed = store(unit.select("movie_id", "unit", "eligible").mapInPandas(
        _nearest_cells(pivots, max(probes, k + 1)), "movie_id long, unit array<double>, eligible boolean, cells array<int>"))
    members = placed.filter("eligible").select("movie_id", "unit", F.col("cells")[0].alias("cell"))
    asking = placed.select("movie_id", "unit", F.explode("cells").alias("cell"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(2 * cell_size)).alias(name))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    sizes = F.broadcast(blocks(members, "member_blocks").join(blocks(asking, "asking_blocks"), "cell"))
    own = F.xxhash64("movie_id", F.lit(1))
    sides = [
        asking.join(sizes, "cell").select("movie_id", "unit", "cell", F.lit(False).alias("member"),
                                          F.pmod(own, "asking_blocks").alias("a"), every("member_blocks").alias("b")),
        members.join(sizes, "cell").select("movie_id", "unit", "cell", F.lit(True).alias("member"),
                                           every("asking_blocks").alias("a"), F.pmod(own, "member_blocks").alias("b"))]
    candidates = sides[0].unionByName(sides[1]).groupBy("cell", "a", "b").applyInPandas(_best_in_cell(k), CANDIDATE_SCHEMA)
    w = Window.partitionBy("movie_id").orderBy(tie_safe("similarity").desc(), F.asc("similar_movie_id"))
    return (candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("movie_id", "rank", "similar_movie_id", "similarity"))
