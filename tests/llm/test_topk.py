"""Nearest vectors against all scores computed one by one."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import topk


def brute_force(rows, every, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    out = []
    for at, (query_id, query) in enumerate(whole):
        if query_id % every == 0:
            scores = [
                (-sum(a * b for a, b in zip(query, v)), i) for other, (i, v) in enumerate(whole) if other != at
            ]
            out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize(("every", "size", "width", "spread"), [(10, 400, 8, 1), (1, 60, 1, 1), (7, 500, 3, 9), (3, 4, 5, 1)])
def test_equals_brute_force(spark, every, size, width, spread, monkeypatch):
    """Few blocks make long lists; skewed components let the bounds close candidates early."""
    monkeypatch.setattr(topk, "LEAST_BLOCKS", 2)
    rng = random.Random(size)
    rows = [(i, [round(rng.gauss(0, 1) ** spread, 1) for _ in range(width - i % 2 * (width > 1))]) for i in range(size)]
    rows += rows[: size // 4]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, embedding array<double>, row string")
    assert Counter(map(tuple, topk.nearest(table, every).collect())) == brute_force(rows, every, 5)


def test_bounds_close_candidates():
    """On skewed lists most candidates are closed before they are scored."""
    vectors = np.floor(np.random.default_rng(1).pareto(1.0, (4000, 3)) * 10).clip(0, 10_000)
    inside = topk.SortedLists(vectors).open_pairs(vectors[:20], np.eye(4000, 20, dtype=bool), 5)
    assert inside.mean() < 0.1


def test_empty_table(spark):
    assert topk.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
