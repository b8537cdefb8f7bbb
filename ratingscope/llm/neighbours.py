"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then stored in the leaf
it falls into.  A query walks the tree best bin first: a priority queue holds the
branches passed by, and the nearest one is opened next.  How many leaves a query
visits is calibrated: for some queries the true neighbours are found by brute
force over all vectors, and visits are widened until the wanted share of them
lies in the leaves visited.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import python_ready, stored

SAMPLE = 20_000       # vectors that the tree is fitted on, at most
BRANCHES = 8
LEAF = 64             # sampled vectors in a leaf, at most
RECALL = 0.97         # share of true neighbours that calibration aims at
TRIED = 200           # queries used for calibration, at most
CHUNK = 20_000        # vectors of a leaf compared in one group


@dataclass
class Node:
    centre: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """The cluster of each row."""
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
        centres = np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
    return nearest


class KMeansTree:
    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.leaves = 0
        self.root = self._grow(sample, np.random.default_rng(seed))

    def _grow(self, x: np.ndarray, rng: np.random.Generator) -> Node:
        node = Node(x.mean(axis=0))
        if len(x) > LEAF:
            part = _k_means(x, BRANCHES, rng)
            groups = [x[part == i] for i in range(BRANCHES) if (part == i).any()]
            if len(groups) > 1:
                node.children = [self._grow(g, rng) for g in groups]
                return node
        node.leaf, self.leaves = self.leaves, self.leaves + 1
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf each row falls into, by the nearest centre at each level."""
        out, todo = np.zeros(len(x), np.int32), [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node.leaf >= 0:
                out[rows] = node.leaf
            elif len(rows):
                centres = np.array([c.centre for c in node.children])
                nearest = ((centres ** 2).sum(axis=1) - 2 * x[rows] @ centres.T).argmin(axis=1)
                todo += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """Leaves in best-bin-first order."""
        out, queue, count = [], [(0.0, 0, self.root)], 1
        while queue and len(out) < most:
            _, _, node = heapq.heappop(queue)
            if node.leaf >= 0:
                out.append(node.leaf)
            for child in node.children:
                heapq.heappush(queue, (float(((query - child.centre) ** 2).sum()), count, child))
                count += 1
        return out


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of vectors that take part, one per id.

    Vectors that are null or zero, hold null or non-finite components, have no id,
    or differ in length from most others take no part.  Of different vectors with
    one id the smallest counts.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    good = vectors.select(F.col("vec_id").cast("long"), x.cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = stored(good.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("embedding") == (common["n"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _nearest(queries: np.ndarray, names: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The k nearest rows of ``x`` to each query, ties to the smaller id, never the query itself."""
    parts = []
    for query, name in zip(queries, names):
        distance = np.sqrt(((x - query) ** 2).sum(axis=1))
        distance[ids == name] = np.inf
        close = np.arange(len(ids)) if len(ids) <= k else np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        best = close[np.lexsort((ids[close], distance[close]))[:k]]
        best = best[np.isfinite(distance[best])]
        parts.append((np.full(len(best), name), ids[best], distance[best]))
    query_id, vec_id, score = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.RecordBatch.from_arrays([pa.array(query_id), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def brute_force(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` over all rows, for a bounded set of queries."""
    sent = rows.sparkSession.sparkContext.broadcast((np.stack(queries["embedding"]), queries["vec_id"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _nearest(*sent.value, _matrix(batch.column(1)), batch.column(0).to_numpy(), k)

    found = python_ready(rows.select("vec_id", "embedding")).mapInArrow(run, "query_id long, vec_id long, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest of all vectors to each query, by Euclidean distance.

    ``vectors`` and ``queries``: usable rows of vec_id and embedding.
    """
    place = F.xxhash64("vec_id")
    sample = vectors.orderBy(place).limit(SAMPLE).toPandas()
    if not len(sample):
        return vectors.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score")
    tree = KMeansTree(np.stack(sample["embedding"]))
    sent = vectors.sparkSession.sparkContext.broadcast(tree)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = sent.value.leaf_of(_matrix(batch.column(1))) if batch.num_rows else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "embedding", "leaf"])

    # Of copies of a vector only the k + 1 smallest ids can be among k neighbours.
    # They are first thinned in parts, as one vector may have very many copies.
    copies = Window.partitionBy("embedding", F.pmod(place, F.lit(64))).orderBy("vec_id")
    thinned = vectors.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    thinned = thinned.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).select("vec_id", "embedding")
    index = stored(python_ready(thinned).mapInArrow(store, "vec_id long, embedding array<double>, leaf int"))

    tried = queries.orderBy(place).limit(TRIED).toPandas()
    if not len(tried):
        return vectors.limit(0).selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score")
    truth = brute_force(index, tried, k).join(index.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    order = {q: {leaf: at for at, leaf in enumerate(tree.visits(x, tree.leaves))} for q, x in zip(tried["vec_id"], tried["embedding"])}
    needed = np.sort([order[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"])])
    visited = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [sent.value.visits(x, visited) for x in _matrix(batch.column(1))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], ["vec_id", "embedding", "leaves"])

    def compare(key: tuple, members: pa.Table, asking: pa.Table) -> pa.Table:
        if not members.num_rows or not asking.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        one = lambda t, c: t[c].combine_chunks()
        return pa.Table.from_batches([_nearest(
            _matrix(one(asking, "embedding")), asking["vec_id"].to_numpy(), _matrix(one(members, "embedding")), members["vec_id"].to_numpy(), k)])

    # A leaf with many vectors is searched in chunks.
    sizes = stored(index.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")))
    members = index.join(F.broadcast(sizes), "leaf").withColumn("chunk", F.pmod(place, F.col("chunks")).cast("int")).drop("chunks")
    asking = python_ready(queries.select("vec_id", "embedding")).mapInArrow(plan, "vec_id long, embedding array<double>, leaves array<int>")
    asking = asking.select("vec_id", "embedding", F.explode("leaves").alias("leaf")).join(F.broadcast(sizes), "leaf").select(
        "vec_id", "embedding", "leaf", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    found = members.groupBy("leaf", "chunk").cogroup(asking.groupBy("leaf", "chunk")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    rows = usable(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return nearest_neighbours(rows, rows.filter("vec_id % 100 = 0"))
