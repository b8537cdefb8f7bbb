"""Hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ratingscope.llm import hard_negatives


def _brute_force(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> list[tuple]:
    out = []
    for anchor in anchors:
        label, x = rows[anchor]
        scores = {i: int(x @ y) for i, (_, y) in rows.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if i != anchor and rows[i][0] == label][:5]:
            score = scores[positive]
            fits = [i for i in order if rows[i][0] != label and 30 * score <= 100 * scores[i] <= 90 * score]
            out += [(anchor, positive, rank, i, score, scores[i]) for rank, i in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows", [2000, 20])
def test_mined_rows_equal_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(12, 6))[rng.integers(0, 12, 900)] + rng.normal(scale=0.2, size=(900, 6))
    points[::3] = points[0]         # a third of all vectors are the same
    points[5] = points[7] = 0
    labels = rng.integers(0, 4, 900)
    labels[11] = 99                 # the only row of its label
    rows = [(i, int(label), p.tolist()) for i, (p, label) in enumerate(zip(points, labels))]
    rows[13] = (13, rows[13][1], rows[13][2][:4])   # missing components count as zero
    points[13, 4:] = 0
    odd = [(None, 1, [1.0] * 6), (2000, None, [1.0] * 6), (2001, 1, None), (2002, 1, [None] * 6), (2003, 1, [float("nan")] * 6), rows[1], rows[0]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string").repartition(3)
    vectors = hard_negatives.whole_components(frame)
    found = hard_negatives.mine(vectors, vectors.filter("vec_id < 40")).collect()
    exact = {i: (int(label), np.floor(256 * p).astype(np.int64)) for i, (p, label) in enumerate(zip(points, labels))}
    assert sorted(map(tuple, found)) == _brute_force(exact, list(range(40)))


def test_far_subtrees_are_passed_over():
    rng = np.random.default_rng(2)
    centres = rng.normal(scale=2000, size=(20, 8))
    x = np.floor(centres[rng.integers(0, 20, 8000)] + rng.normal(scale=20, size=(8000, 8))).astype(np.int64)
    tree = hard_negatives.Tree(x[::4], float(np.sqrt((x ** 2).sum(axis=1).max())), 200_000)
    ranges = np.stack([np.full(tree.ranges.shape[:-1], np.inf), np.zeros(tree.ranges.shape[:-1])], axis=-1)
    leaf = tree.place(x, ranges)
    tree.ranges[:] = np.where(np.isfinite(ranges), ranges, 0)
    scores, visited = x[:50] @ x.T, 0
    lows, highs = np.sort(scores)[:, -10, None].tolist(), np.sort(scores)[:, -3, None].tolist()
    for row, low, high, leaves in zip(scores, lows, highs, tree.visits(x[:50], lows, highs, 0, tree.leaves)):
        assert set(leaf[(row >= low[0]) & (row <= high[0])]) <= set(leaves.tolist())
        visited += len(leaves)
    assert visited < 0.5 * 50 * tree.leaves


def test_large_products_are_exact():
    big = np.array([[1 << 30, 3], [-(1 << 30), 1]])
    assert hard_negatives.products(big, big).tolist() == (big.astype(object) @ big.astype(object).T).tolist()


def test_without_rows_nothing_is_mined(spark):
    empty = hard_negatives.whole_components(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"))
    assert hard_negatives.mine(empty, empty).count() == 0
