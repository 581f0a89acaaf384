"""Mixing targets, packing and sharding against plain searches over small made-up cases."""

import functools
import math
import random
import struct

import numpy as np
import pytest
import xxhash

from orderlens.llm import mixing, packing, sharding


def filled_by_hand(sizes, weights, repeats):
    """Share all words by weight; fix what exceeds its limit and share the rest anew until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > repeats * sizes[s]}
        if not over:
            return targets | share
        for s in over:
            targets[s] = repeats * sizes[s]
            left -= targets[s]
        free -= over
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_mixing_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 3, 50, 700, 90_000]) for name in [None, "", *"aBcdéfgh"][: 2 + 2 * seed]}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(rows, (5, 2, 1), 3).collect()}
    assert found == pytest.approx(filled_by_hand(sizes, (5, 2, 1), 3))


@functools.cache
def fewest_sequences(pieces, room, capacity):
    """The least number of new sequences for the pieces, with ``room`` left in the present one."""
    if not pieces:
        return 0
    fitting = {p for p in pieces if p <= room}
    if not fitting:
        return 1 + fewest_sequences(pieces, capacity, capacity)
    rest = lambda p: pieces[: pieces.index(p)] + pieces[pieces.index(p) + 1 :]
    closed = math.inf if room == capacity else 1 + fewest_sequences(pieces, capacity, capacity)
    return min(closed, *(fewest_sequences(rest(p), room - p, capacity) for p in fitting))


@pytest.mark.parametrize("seed", range(12))
def test_packing_needs_at_most_one_sequence_more(seed):
    rng, capacity = random.Random(seed), 16
    pieces = tuple(sorted(rng.randint(1, capacity) for _ in range(rng.randint(1, 9))))
    demand = np.bincount(pieces, minlength=capacity + 1)[1:]
    plan = packing.plan_sequences(demand, capacity)
    filled = {}
    for length in set(pieces):
        rows = plan[plan.length == length]
        for number in range(pieces.count(length)):
            row = rows[rows["first"] <= number].iloc[-1]
            sequence = row.sequence + (number - row["first"]) // row.each
            filled[sequence] = filled.get(sequence, 0) + length
    assert max(filled.values()) <= capacity and sum(filled.values()) == sum(pieces)
    assert len(filled) <= 1 + fewest_sequences(pieces, 0, capacity)


def test_every_key_takes_its_best_shard(spark):
    weights = [1.0, 4.0, 2.0, 0.5]

    def best(key):
        seed = 42 if key is None else xxhash.xxh64(struct.pack("<q", key), seed=42).intdigest()
        hashes = [xxhash.xxh64(struct.pack("<i", shard), seed=seed).intdigest() >> 11 for shard in range(len(weights))]
        return min(range(len(weights)), key=lambda i: -math.log((hashes[i] + 0.5) / 2**53) / weights[i])

    keys = [None, 0, -1, 2**62, *range(500, 3500)]
    rows = spark.createDataFrame([(k,) for k in keys], "id long")
    found = rows.select("id", sharding.shard_of(["id"], weights)).collect()
    assert [tuple(r) for r in found] == [(k, best(k)) for k in keys]
    counts = np.bincount([shard for _, shard in found], minlength=4) / len(keys)
    assert counts == pytest.approx(np.array(weights) / sum(weights), abs=0.03)
