"""How certain an error measure is: a bootstrap over users."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store

USERS_PER_BLOCK = 500_000


def rmse_interval(scored: DataFrame, target: float, replicates: int = 1000, seed: int = 4321, block_users: int = USERS_PER_BLOCK) -> DataFrame:
    """``n_users, rmse, lo, hi, share_below``: the RMSE of ``rating`` and ``pred`` with its 95% interval.

    A replicate draws as many users as there are, with replacement, each with all
    rows.  The ratings of one user are not independent, so drawing single rows would
    make the interval too narrow.  Only a count and a sum of squares per user are
    drawn from.  Users lie in blocks of bounded size; how many draws fall into each
    block is drawn first, which gives the same distribution as drawing from all.
    """
    error = F.col("rating") - F.col("pred")
    users = store(scored.groupBy("user_id").agg(F.count("*").alias("n"), F.sum(error * error).alias("squares")))
    n_users = users.count()
    blocks = max(1, -(-n_users // block_users))
    users = store(users.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int")))
    sizes = np.zeros(blocks, np.int64)
    for row in users.groupBy("block").count().collect():
        sizes[row["block"]] = row["count"]
    rng = np.random.default_rng(seed)
    draws = rng.multinomial(n_users, sizes / max(n_users, 1), size=replicates) if n_users else np.zeros((replicates, blocks), np.int64)
    sent = users.sparkSession.sparkContext.broadcast(draws)

    def draw(key: tuple, table: pa.Table) -> pa.Table:
        block = key[0].as_py()
        table = table.sort_by("user_id")
        n, squares = table["n"].to_numpy(), table["squares"].to_numpy()
        rng, out = np.random.default_rng([seed, block]), np.zeros((replicates, 2))
        for i, count in enumerate(sent.value[:, block]):
            times = np.bincount(rng.integers(0, len(n), count), minlength=len(n))
            out[i] = times @ n, times @ squares
        return pa.table({"replicate": np.arange(replicates), "n": out[:, 0], "squares": out[:, 1]})

    drawn = users.groupBy("block").applyInArrow(draw, "replicate long, n double, squares double")
    found = drawn.groupBy("replicate").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))
    interval = found.agg(F.percentile("rmse", F.lit(0.025)).alias("lo"), F.percentile("rmse", F.lit(0.975)).alias("hi"),
                         F.avg((F.col("rmse") < target).cast("double")).alias("share_below"))
    exact = users.agg(F.count("*").alias("n_users"), F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))
    return exact.crossJoin(F.broadcast(interval))   # one row each
