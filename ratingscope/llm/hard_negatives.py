"""Mine hard negatives: rows of another label that lie close to an anchor, but not too close.

All vectors are stored in the leaves of a multiway tree in the manner of GNAT.
A node has several split points and gives each vector to the nearest one, so
hyperplanes part its subtrees.  For each split point it knows the least and
greatest distance to the vectors of every sibling subtree.  A search asks for
inner products within a window, which is an annulus around the anchor, and a
subtree is passed over if its distances to any split point cannot meet that
annulus.  The leaves that remain are compared exactly.

An inner product becomes a distance once every vector is lengthened, by one more
component, to the same norm.  Components are whole numbers, so that scores and
ties are exact.  The window's lower end rises to the last of the best rows found
so far; a search visits a few leaves first and the others in growing rounds.

Defined results: rows without id, label or vector and vectors with null or
non-finite components take no part; missing last components count as zero;
repeated rows count once; equal scores are ordered by id; an anchor without
another row of its label, or without a row in the window, has no result; an empty
table gives an empty result.  Vectors far from the usual scale are safe as long as
the inner products fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import python_ready, stored

SAMPLE = 40_000         # vectors that split points are chosen from, at most
BRANCHES = 8            # split points of a node
LEAF_ROWS = 2_000       # vectors aimed at in a leaf, and compared at a time
MOST_LEAVES = 4_096     # beyond that, leaves grow and are searched in parts
FIRST_LEAVES = 4        # leaves that a search visits in its first round
GROWTH = 16             # how many times more it has visited after each further round
LOWEST, HIGHEST = -(1 << 62), 1 << 62
FOUND = "query long, about long, vec_id long, score long"


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, x``: each component times ``scale``, rounded down; rows that take no part are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("x"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` components; shorter lists end in zeros."""
    lengths, flat = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; in doubles where these hold every sum."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 1 << 53:
        return a @ b.T
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)


@dataclass
class Node:
    splits: np.ndarray                          # one lengthened vector for each child
    children: list[Node | int] = field(default_factory=list)   # subtrees, or numbers of leaves
    number: int = 0


class Tree:
    """Split points, chosen from a sample, and the distance ranges of all vectors."""

    def __init__(self, sample: np.ndarray, norm: float, rows: int, seed: int = 11):
        """``norm``: the greatest norm of any vector; ``rows``: how many there are."""
        self.norm, self.width, self.leaves, self.nodes = norm, sample.shape[1], 0, []
        leaves = min(MOST_LEAVES, max(1, rows // LEAF_ROWS))
        self.root = self._grow(self.lengthened(sample), len(sample) / leaves, np.random.default_rng(seed))
        self.ranges = np.zeros((len(self.nodes), BRANCHES, BRANCHES, 2))

    def lengthened(self, x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float64)
        return np.column_stack([x, np.sqrt(np.maximum(self.norm ** 2 - (x ** 2).sum(axis=1), 0))])

    @staticmethod
    def distances(x: np.ndarray, splits: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((x ** 2).sum(axis=1)[:, None] + (splits ** 2).sum(axis=1) - 2 * x @ splits.T, 0))

    def _grow(self, x: np.ndarray, leaf: float, rng: np.random.Generator) -> Node | int:
        if len(x) > max(leaf, BRANCHES):
            # Of some random vectors, each next split point is the one farthest from those before.
            tried = x[rng.choice(len(x), min(len(x), 4 * BRANCHES), replace=False)]
            apart, chosen = self.distances(tried, tried), [0]
            while len(chosen) < BRANCHES:
                chosen.append(int(apart[chosen].min(axis=0).argmax()))
            node = Node(tried[chosen], number=len(self.nodes))
            nearest = self.distances(x, node.splits).argmin(axis=1)
            if (nearest != nearest[0]).any():
                self.nodes.append(node)
                node.children = [self._grow(x[nearest == i], leaf, rng) for i in range(BRANCHES)]
                return node
        self.leaves += 1
        return self.leaves - 1

    def place(self, x: np.ndarray, ranges: np.ndarray | None = None) -> np.ndarray:
        """The leaf of each vector; ``ranges`` is widened by their distances to the split points on the way."""
        x, out = self.lengthened(x), np.zeros(len(x), np.int32)
        todo: list[tuple[Node | int, np.ndarray]] = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                out[rows] = node
                continue
            distance = self.distances(x[rows], node.splits)
            nearest = distance.argmin(axis=1)
            for i, child in enumerate(node.children):
                here = nearest == i
                if here.any():
                    todo.append((child, rows[here]))
                    if ranges is not None:
                        seen = ranges[node.number, :, i]
                        seen[:, 0] = np.minimum(seen[:, 0], distance[here].min(axis=0))
                        seen[:, 1] = np.maximum(seen[:, 1], distance[here].max(axis=0))
        return out

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query and leaf: the least and greatest distance its vectors can have, and that to its split point."""
        queries = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
        nearest, farthest, split = (np.zeros((len(queries), self.leaves)) for _ in range(3))
        none = np.zeros(len(queries))
        todo: list[tuple] = [(self.root, none, none + np.inf, none)]
        while todo:
            node, low, high, own = todo.pop()
            if isinstance(node, int):
                nearest[:, node], farthest[:, node], split[:, node] = low, high, own
                continue
            distance = self.distances(queries, node.splits)
            for i, child in enumerate(node.children):
                least, most = self.ranges[node.number, :, i].T
                todo.append((child, np.maximum(low, np.maximum(distance - most, least - distance).max(axis=1)),
                             np.minimum(high, (distance + most).min(axis=1)), distance[:, i]))
        return nearest, farthest, split

    def visits(self, queries: np.ndarray, lows: list, highs: list, start: int, end: int) -> list[np.ndarray]:
        """Per query, the leaves from place ``start`` to ``end`` in order of their split points that some window can meet."""
        nearest, farthest, split = self.reach(queries)
        order = split.argsort(axis=1, kind="stable")[:, start:end]
        squares = (queries.astype(np.float64) ** 2).sum(axis=1) + self.norm ** 2
        slack, out = 1e-6 * (np.sqrt(squares) + 1), []
        for i, (low, high) in enumerate(zip(lows, highs)):
            inner, outer = (np.sqrt(np.maximum(squares[i] - 2 * np.asarray(s, np.float64), 0))[:, None] for s in (high, low))
            leaf = order[i]
            meets = (nearest[i, leaf] <= outer + slack[i]) & (farthest[i, leaf] >= inner - slack[i])
            out.append(leaf[meets.any(axis=0)].astype(np.int32))
        return out


@dataclass
class Index:
    """All vectors by leaf and part of a leaf, in a stored frame ``vec_id, label, x, leaf, part``."""

    rows: DataFrame
    parts: DataFrame    # leaf, parts
    tree: Tree


def build_index(vectors: DataFrame, copies: int) -> Index | None:
    """Index ``vec_id, label, x``; of rows with equal vector and label only the ``copies`` smallest ids, as no others can be found."""
    smallest = Window.partitionBy("x", "label").orderBy("vec_id")
    rows = stored(vectors.distinct().withColumn("copy", F.row_number().over(smallest)).filter(F.col("copy") <= copies).drop("copy"))
    square = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    count, norm, width = rows.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("x"))).first()
    if not count:
        return None
    share = min(1.0, SAMPLE / count)
    sample = rows.filter(F.pmod(F.xxhash64("vec_id", "x"), F.lit(1 << 20)) < int(share * (1 << 20))).select("x").toArrow()
    width = max(width, 1)
    tree = Tree(matrix(sample["x"].combine_chunks(), width), norm, count)
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = sent.value.place(matrix(batch.column(2), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = np.stack([np.full(sent.value.ranges.shape[:-1], np.inf), np.zeros(sent.value.ranges.shape[:-1])], axis=-1)
        for batch in batches:
            sent.value.place(matrix(batch.column(0), width), ranges)
        flat = ranges.reshape(-1, 2)
        met = np.flatnonzero(np.isfinite(flat[:, 0]))
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(flat[met, 0]), pa.array(flat[met, 1])], ["at", "least", "most"])

    placed = stored(python_ready(rows).mapInArrow(place, "vec_id long, label long, x array<long>, leaf int"))
    ranges = rows.select("x").mapInArrow(measure, "at long, least double, most double").groupBy("at").agg(F.min("least"), F.max("most"))
    flat = tree.ranges.reshape(-1, 2)   # subtrees without vectors keep the range 0 to 0 and have empty leaves
    for at, least, most in ranges.collect():    # at most BRANCHES entries for each subtree
        flat[at] = least, most
    parts = stored(placed.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * LEAF_ROWS)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    return Index(stored(placed.join(F.broadcast(parts), "leaf").select("vec_id", "label", "x", "leaf", part.alias("part"))), parts, tree)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query", "about").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(index: Index, queries: DataFrame, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``query, about, vec_id, score, rank``: the k best rows of the same or of other labels in each window.

    ``queries``: query, label, x; ``windows``: query, about, low, high, with the
    pair (query, about) unique and both ends of the score allowed.
    """
    width = index.tree.width
    sent = queries.sparkSession.sparkContext.broadcast(index.tree)
    asked = "query long, label long, x array<long>, windows array<struct<about: long, low: long, high: long>>"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part of a leaf comes as its vectors, followed by the queries that visit it."""
        place, ids, labels, x = None, [], [], []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])     # leaf, part, whether it asks
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                piece, here = batch.slice(start, end - start), tuple(keys[:2, start])
                if here != place:
                    place, ids, labels, x = here, [], [], []
                vectors = matrix(piece.column(5), width)
                if not keys[2, start]:
                    ids.append(piece.column(3).to_numpy())
                    labels.append(piece.column(4).to_numpy())
                    x.append(vectors)
                    continue
                if len(ids) > 1:
                    ids, labels, x = [np.concatenate(ids)], [np.concatenate(labels)], [np.concatenate(x)]
                for at in range(0, len(vectors) if ids else 0, 500):
                    yield best(piece.slice(at, 500), products(vectors[at:at + 500], x[0]), ids[0], labels[0])

    def best(asking: pa.RecordBatch, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        out = []
        for query, label, windows, score in zip(asking.column(3).to_pylist(), asking.column(4).to_pylist(), asking.column(6).to_pylist(), scores):
            fits = np.flatnonzero((labels == label) == same_label)
            score = score[fits]
            for window in windows:
                close = np.flatnonzero((score >= window["low"]) & (score <= window["high"]))
                if len(close) > k:
                    close = close[score[close] >= np.partition(score[close], len(close) - k)[len(close) - k]]
                close = close[np.lexsort((ids[fits[close]], -score[close]))[:k]]
                out.append((np.full(len(close), query), np.full(len(close), window["about"]), ids[fits[close]], score[close]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "about", "vec_id", "score"])

    members = index.rows.select("leaf", "part", F.lit(0).alias("asks"), F.col("vec_id").alias("id"), "label", "x",
                                F.lit(None).cast("array<struct<about: long, low: long, high: long>>").alias("windows"))
    found, start, end = None, 0, min(FIRST_LEAVES, index.tree.leaves)
    while start < index.tree.leaves:

        def plan(batches: Iterator[pa.RecordBatch], start: int = start, end: int = end) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    piece = batch.slice(at, 500)
                    asks = piece.column(3).to_pylist()
                    leaves = sent.value.visits(matrix(piece.column(2), width), [[w["low"] for w in row] for row in asks],
                                               [[w["high"] for w in row] for row in asks], start, end)
                    yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(leaves, pa.list_(pa.int32()))], [*piece.schema.names, "leaves"])

        narrowed = windows
        if found is not None:
            # Once k rows are known, only rows at least as good as the last of them matter.
            last = found.filter(F.col("rank") == k).select("query", "about", F.col("score").alias("last"))
            narrowed = windows.join(last, ["query", "about"], "left").select("query", "about", F.greatest("low", "last").alias("low"), "high")
        grouped = narrowed.groupBy("query").agg(F.collect_list(F.struct("about", "low", "high")).alias("windows"))
        asking = python_ready(queries.join(grouped, "query").select("query", "label", "x", "windows")).mapInArrow(plan, f"{asked}, leaves array<int>")
        asking = asking.withColumn("leaf", F.explode("leaves")).join(F.broadcast(index.parts), "leaf").select(
            "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"), F.col("query").alias("id"), "label", "x", "windows")
        met = members.union(asking).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks").mapInArrow(compare, FOUND)
        found = stored(_best(met if found is None else found.drop("rank").union(met), k))
        start, end = end, min(end * GROWTH, index.tree.leaves)
    return found


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` and ``anchors`` hold ``vec_id, label, x`` (whole numbers).  An
    anchor's positives are its best other rows of the same label.  For each of them,
    the negatives are the best rows of other labels whose score is from ``least`` to
    ``most`` percent of the positive's.
    """
    index = build_index(vectors, max(positives + 1, negatives))
    empty = vectors.limit(0).selectExpr("vec_id AS anchor_id", "vec_id AS positive_id", "0 AS rank", "vec_id AS negative_id",
                                        "vec_id AS positive_score", "vec_id AS negative_score")
    if index is None:
        return empty
    # Anchors with equal vector and label share a search.  One more positive than asked for allows for the anchor itself.
    same = F.md5(F.concat_ws(",", "label", F.col("x").cast("array<string>")))
    anchors = stored(anchors.distinct().select("vec_id", "label", "x", same.alias("same")))
    queries = stored(anchors.groupBy("same").agg(F.first("label").alias("label"), F.first("x").alias("x")).withColumn(
        "query", F.monotonically_increasing_id()))
    everything = queries.select("query", F.lit(0).cast("long").alias("about"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = search(index, queries, everything, positives + 1, same_label=True).select("query", "vec_id", "score")
    windows = near.select("query", F.col("score").alias("about")).distinct().select(
        "query", "about", F.ceil(F.col("about") * least / 100).alias("low"), F.floor(F.col("about") * most / 100).alias("high")).filter("low <= high")
    hard = search(index, queries, stored(windows), negatives, same_label=False)

    # Results are nested, one row for each search, so that a much repeated anchor meets a single row.
    lists = hard.groupBy("query", F.col("about").alias("score")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")))).alias("negatives"))
    nested = near.join(lists, ["query", "score"], "left").groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "negatives"))).alias("positives"))
    nested = stored(nested.join(queries.select("query", "same"), "query").select("same", "positives"))
    pairs = anchors.select(F.col("vec_id").alias("anchor_id"), "same").join(nested, "same").select("anchor_id", F.explode(
        F.slice(F.filter("positives", lambda p: p["vec_id"] != F.col("anchor_id")), 1, positives)).alias("p"))
    return pairs.select("anchor_id", F.col("p.vec_id").alias("positive_id"), (-F.col("p.order")).alias("positive_score"), F.inline("p.negatives")).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
