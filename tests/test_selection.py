"""Selection by counting against plain sorting."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.selection import among_largest, nth_largest, running_totals


@pytest.mark.parametrize("values", ["spread", "tied", "negative"])
def test_equals_sorting(spark, values):
    rng = random.Random(values)
    draw = {"spread": lambda: rng.randint(0, 10**7), "tied": lambda: rng.choice([0, 500, 501]), "negative": lambda: rng.randint(-900, 900)}
    rows = [(key, Decimal(draw[values]()) / 100) for key in rng.sample(range(-(10**12), 10**12), 700)]
    table = spark.createDataFrame([*rows, (5, None)], "key long, value decimal(20,2)")
    best = sorted(rows, key=lambda r: (-r[1], r[0]))
    for n in (1, 140, 700):
        found = nth_largest(table, "value", lambda total: F.least(total, F.lit(n))).collect()
        assert [(r.cut, r.sum_top, r.sum_all) for r in found] == [
            (best[n - 1][1], sum(v for _, v in best[:n]), sum(v for _, v in rows))
        ]
        inside = table.where(among_largest(table, "value", "key", lambda _: F.lit(n))).collect()
        assert {r.key for r in inside} == {key for key, _ in best[:n]}
    totals = {r.value: (r.above, r.running, r.total) for r in running_totals(table, "value").collect()}
    whole = sum(v for _, v in rows)
    assert totals == {
        value: (sum(v > value for _, v in rows), sum(v for _, v in rows if v >= value), whole) for _, value in rows
    }


def test_ties_between_the_largest_keys(spark):
    """Keys near the end of the long range, whose sum is beyond it."""
    keys = [2**63 - 1 - i for i in range(40)]
    for sign in (1, -1):
        table = spark.createDataFrame([(sign * key, Decimal(5)) for key in keys], "key long, value decimal(20,2)")
        inside = table.where(among_largest(table, "value", "key", lambda _: F.lit(7))).collect()
        assert sorted(r.key for r in inside) == sorted(sign * key for key in keys)[:7]


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(1, 2)], "key long, value long")
    assert nth_largest(table, "value", lambda total: total + 1).isEmpty()
    assert nth_largest(table.limit(0), "value", lambda total: total).isEmpty()
    assert running_totals(table.limit(0), "value").isEmpty()
