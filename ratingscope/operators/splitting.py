"""Reproducible stratified holdout and the warm train/validation split.

The ratings are cut into strata at the quartiles of ``rating``.  Inside a
stratum of n rows, rows are ordered by the MD5 of ``'<seed>:<user_id>:<movie_id>'``
(then by the keys) and the first ``ceil(p * n)`` are held out.

An exact per-stratum ``row_number`` would send each stratum through one task.
Instead rows are bucketed by the first hex digits of their hash; bucket counts
(a table bounded by strata x buckets, whatever the data size) give the bucket
that holds each stratum's cut, only that bucket's rows are ranked, and the cut
row's key (one per stratum) becomes a literal that labels every row map-side.
Hashing costs more than all other steps, so the rows are written with their bucket
once; after that only rows of the cut buckets are hashed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hex_md5

from ..session import in_few_parts, store
# Hex digits of the hash used as bucket: 16**3 = 4,096 buckets per stratum.  Parquet numbers so few
# values in two bytes a row; it would write more of them out in full.
BUCKET_HEX_DIGITS = 3


def _order_key(seed: int) -> F.Column:
    return hex_md5(F.lit(str(seed)), F.col("user_id"), F.col("movie_id"))


def quartile_cuts(df: DataFrame, target: str = "rating") -> list[float]:
    """Distinct 25th, 50th and 75th percentiles (linear interpolation) of the
    target, ascending.  Counts per value are aggregated first, so the exact
    percentile only holds one entry per distinct value."""
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("_n"))
    row = counts.agg(F.percentile(F.col(target), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n"))
                     .alias("cuts")).first()
    if row is None or row["cuts"] is None:
        return []
    return sorted(set(float(c) for c in row["cuts"]))


def _stratum_of(target: str, cuts: list[float]) -> F.Column:
    # Right-closed strata on the distinct cut points: the stratum index is the
    # number of cuts strictly below the value.
    expr = F.lit(0)
    for c in cuts:
        expr = expr + (F.col(target) > F.lit(c)).cast("int")
    return expr


def stratified_holdout(df: DataFrame, target: str = "rating", p: float = 0.1, seed: int = 1,
                       holdout_label: str = "holdout", rest_label: str = "train") -> DataFrame:
    """Label the first ``ceil(p * n)`` rows of each rating stratum as held out.

    ``df`` needs ``user_id, movie_id`` identifying a row and a numeric target.
    Returns ``df`` plus ``split``.  Three small aggregates decide the cut of
    each stratum (its quartiles, the bucket holding the cut and the key of the
    cut row); the labelling itself is one map-side pass.
    """
    cuts = quartile_cuts(df, target)
    keyed = store(df.withColumn("_s", _stratum_of(target, cuts))
                  .withColumn("_b", F.substring(_order_key(seed), 1, BUCKET_HEX_DIGITS)))

    per_bucket = in_few_parts(keyed).groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_order = Window.partitionBy("_s").orderBy("_b")
    offsets = (per_bucket
               .withColumn("_before", F.coalesce(
                   F.sum("_n").over(w_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy("_s")))
               .withColumn("_k", F.ceil(F.lit(float(p)) * F.col("_total").cast("double"))))
    cut_rows = (offsets
                .filter((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_n")))
                .select("_s", "_b", (F.col("_k") - F.col("_before")).alias("_need"))
                .collect())

    # Per stratum: rows in earlier buckets are held out, rows in later ones are
    # not, and the cut bucket is ranked to find the last held-out key.
    def by_stratum(values: dict[int, F.Column], kind: str) -> F.Column:
        chosen = F.lit(None).cast(kind)
        for s_id, value in values.items():
            chosen = F.when(F.col("_s") == s_id, value).otherwise(chosen)
        return chosen

    in_cut = F.col("_b") == by_stratum({r["_s"]: F.lit(r["_b"]) for r in cut_rows}, "string")
    w_rank = Window.partitionBy("_s").orderBy("_h", "user_id", "movie_id")
    last = (keyed.filter(in_cut).withColumn("_h", _order_key(seed)).withColumn("_r", F.row_number().over(w_rank))
            .filter(F.col("_r") == by_stratum({r["_s"]: F.lit(r["_need"]) for r in cut_rows}, "long"))
            .select("_s", "_h", "user_id", "movie_id").collect())

    # The hash stands only once in this expression, so it is taken only where the bucket leaves the answer open.
    key = F.struct(_order_key(seed).alias("_h"), F.col("user_id").cast("long").alias("u"), F.col("movie_id").cast("long").alias("m"))
    limits = {r["_s"]: F.struct(F.lit(r["_h"]).alias("_h"), F.lit(r["user_id"]).cast("long").alias("u"),
                                F.lit(r["movie_id"]).cast("long").alias("m")) for r in last}
    cut = by_stratum({r["_s"]: F.lit(r["_h"][:BUCKET_HEX_DIGITS]) for r in last}, "string")
    held = F.when(F.col("_b") < cut, True).when(F.col("_b") == cut, key <= by_stratum(limits, "struct<_h:string,u:bigint,m:bigint>"))
    return keyed.select(*df.columns, F.when(held, F.lit(holdout_label)).otherwise(F.lit(rest_label)).alias("split"))


STRATIFIED_HOLDOUT_SQL = """
WITH cuts AS (
  SELECT list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS c FROM current_ratings
), strat AS (
  SELECT r.*, len(list_filter(cuts.c, lambda x: x < r.rating)) AS s,
         md5(concat_ws(':', '1', r.user_id, r.movie_id)) AS h
  FROM current_ratings r, cuts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY h, user_id, movie_id) AS rn,
         count(*) OVER (PARTITION BY s) AS n
  FROM strat
)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN rn <= ceil(CAST(0.1 AS DOUBLE) * n) THEN 'holdout' ELSE 'train' END AS split
FROM ranked
"""


def warm_split(df: DataFrame, target: str = "rating", p: float = 0.1, seed: int = 1, tasks: int | None = None) -> DataFrame:
    """Stratified holdout, then held-out rows whose user or movie has no
    remaining training row go back to training.

    Returns ``df`` plus ``split`` ('train' or 'validation').  No row is lost or
    doubled, and every validation user and movie occurs in training.
    """
    return warm_split_from_holdout(stratified_holdout(df, target, p, seed), tasks)


def _flag_unseen(labelled: DataFrame) -> DataFrame:
    train = labelled.filter(F.col("split") == "train")
    seen_users = store(train.select("user_id").distinct().withColumn("_user_seen", F.lit(True)))
    seen_movies = store(in_few_parts(train.select("movie_id")).distinct().withColumn("_movie_seen", F.lit(True)))
    held = labelled.filter(F.col("split") == "holdout")
    return held.join(seen_users, "user_id", "left").join(seen_movies, "movie_id", "left")


def warm_split_from_holdout(labelled: DataFrame, tasks: int | None = None) -> DataFrame:
    """The repair step of the warm split on a ``stratified_holdout`` result.

    Judged once against the rows not held out.  Only the held-out part and
    the distinct training keys are shuffled; training rows pass through.
    ``tasks`` deals the held-out part by user over so many tasks, for a table
    that keeps its rows in as many buckets of whole users.
    """
    columns = [c for c in labelled.columns if c != "split"]
    flagged = _flag_unseen(labelled)
    flagged = store(flagged if tasks is None else flagged.repartition(tasks, "user_id"))
    both_seen = F.col("_user_seen").isNotNull() & F.col("_movie_seen").isNotNull()
    held = flagged.select(*columns, F.when(both_seen, F.lit("validation")).otherwise(F.lit("train")).alias("split"))
    return labelled.filter(F.col("split") == "train").select(*columns, F.lit("train").alias("split")).unionByName(held)


def unseen_holdout_rows(labelled: DataFrame) -> DataFrame:
    """Held-out rows whose user, movie or both never occur in a 'train' row.

    Returns the held-out columns plus ``unseen`` ('user', 'movie' or 'both'):
    exactly the rows the warm split moves back to training.
    """
    columns = [c for c in labelled.columns if c != "split"]
    user_new, movie_new = F.col("_user_seen").isNull(), F.col("_movie_seen").isNull()
    return (_flag_unseen(labelled).filter(user_new | movie_new)
            .withColumn("unseen", F.when(user_new & movie_new, "both").when(user_new, "user").otherwise("movie"))
            .select(*columns, "unseen"))


WARM_SPLIT_SQL = """
WITH tr AS (SELECT * FROM stratified_holdout WHERE split = 'train')
SELECT h.user_id, h.movie_id, h.rating, h.ts,
       CASE WHEN h.split = 'holdout'
                 AND h.user_id IN (SELECT user_id FROM tr)
                 AND h.movie_id IN (SELECT movie_id FROM tr) THEN 'validation'
            ELSE 'train' END AS split
FROM stratified_holdout h
"""

HOLDOUT_UNSEEN_ROWS_SQL = """
WITH tr AS (SELECT * FROM stratified_holdout WHERE split = 'train'),
f AS (
  SELECT h.user_id, h.movie_id, h.rating, h.ts,
         h.user_id NOT IN (SELECT user_id FROM tr) AS un_u,
         h.movie_id NOT IN (SELECT movie_id FROM tr) AS un_m
  FROM stratified_holdout h WHERE h.split = 'holdout'
)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN un_u AND un_m THEN 'both' WHEN un_u THEN 'user' ELSE 'movie' END AS unseen
FROM f WHERE un_u OR un_m
"""


def sample_keys(df: DataFrame, key: str, k: int = 100, seed: int = 1) -> DataFrame:
    """The k distinct keys with the smallest MD5 of ``'sample_keys:<seed>:<key>'``,
    ties by key; all keys when there are fewer.  A distributed top-k, so the
    sample does not depend on row order or partitioning.
    """
    keys = df.select(key).distinct()
    h = hex_md5(F.lit("sample_keys"), F.lit(str(seed)), F.col(key))
    return keys.orderBy(h, F.col(key)).limit(k)


SAMPLE_USERS_SQL = """
SELECT user_id FROM (SELECT DISTINCT user_id FROM current_ratings)
ORDER BY md5(concat_ws(':', 'sample_keys', '1', user_id)), user_id LIMIT 100
"""


# The views other reference texts build on: the clean ratings, the two
# splits and the two parts of the warm split.
def split_views() -> tuple[tuple[str, str], ...]:
    from .cleaning import CURRENT_RATINGS_SQL
    return (
        ("current_ratings", CURRENT_RATINGS_SQL),
        ("stratified_holdout", STRATIFIED_HOLDOUT_SQL),
        ("warm_split", WARM_SPLIT_SQL),
        ("train", "SELECT user_id, movie_id, rating, ts FROM warm_split WHERE split = 'train'"),
        ("validation", "SELECT user_id, movie_id, rating, ts FROM warm_split WHERE split = 'validation'"),
    )
