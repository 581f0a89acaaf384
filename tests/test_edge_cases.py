"""Hand-checked answers on a tiny order set with the awkward cases.

The rows are made up for the test: NULL city and category, several records
of one person, a city name in two states, times of day across midnight, a
purchase exactly 90 days before the last order, a timestamp tie, missing
months, a zero-value order, and orders that must not move the as-of time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.money import count_percent, percent, rounded_quotient
from orderlens.functions.text import city_key
from orderlens.operators import behaviour, profiling, reports, views
from orderlens.sources.tables import SCHEMAS, tables_from_frames

C = {"c1": 1, "c1b": 2, "c2": 3, "c3": 4, "c4": 5, "c5": 6, "c6": 7}
U = {"u1": 101, "u2": 102, "u3": 103, "u4": 104, "u5": 105, "u6": 106}
P = {"p1": 201, "p2": 202, "p3": 203, "p4": 204, "p5": 205}
O = {f"o{i}": 300 + i for i in range(1, 12)}

CUSTOMERS = [
    ("c1", "u1", "alpha", "AA"), ("c1b", "u1", "alpha", "AA"), ("c2", "u2", "alpha", "BB"),
    ("c3", "u3", None, "BB"), ("c4", "u4", "beta", "AA"), ("c5", "u5", "gamma", "AA"), ("c6", "u6", "beta", "AA"),
]
PRODUCTS = [("p1", "tools"), ("p2", "toys"), ("p3", None), ("p4", "bulky"), ("p5", "samples")]
ORDERS = [
    ("o1", "c1", "delivered", "2021-01-05 23:59:00"), ("o2", "c1", "delivered", "2021-01-06 00:01:00"),
    ("o3", "c1b", "delivered", "2021-02-10 10:00:00"), ("o4", "c2", "delivered", "2021-01-20 09:00:00"),
    ("o5", "c2", "delivered", "2021-04-01 12:00:00"), ("o6", "c3", "delivered", "2021-04-01 11:59:59"),
    ("o7", "c4", "delivered", "2021-06-30 12:00:00"), ("o8", "c4", "delivered", "2021-06-30 12:00:00"),
    ("o9", "c5", "delivered", "2021-01-15 08:00:00"), ("o10", "c6", "canceled", "2021-07-15 00:00:00"),
    ("o11", "c6", "delivered", "2021-08-01 00:00:00"),
]
ITEMS = [
    ("o1", "p1", "200.00", "20.00"), ("o1", "p2", "70.00", "10.00"), ("o2", "p1", "180.00", "20.00"),
    ("o3", "p2", "90.00", "10.00"), ("o4", "p1", "90.00", "10.00"), ("o5", "p3", "25.00", "25.00"),
    ("o6", "p4", "10.00", "140.00"), ("o7", "p2", "50.00", "10.00"), ("o8", "p2", "30.00", "10.00"),
    ("o9", "p5", "0.00", "0.00"), ("o10", "p1", "450.00", "50.00"),
]


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def t(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    customers = [(C[c], U[u], f"{i:05d}", city, st) for i, (c, u, city, st) in enumerate(CUSTOMERS)]
    products = [(P[p], cat, None, None, None, None, None, None, None) for p, cat in PRODUCTS]
    orders = [(O[o], C[c], s, _ts(ts), None, None, _ts(ts)) for o, c, s, ts in ORDERS]
    items = []
    seen: dict[str, int] = {}
    for o, p, price, freight_value in ITEMS:
        seen[o] = seen.get(o, 0) + 1
        items.append((O[o], seen[o], P[p], 1, _ts("2021-01-01 00:00:00"), Decimal(price), Decimal(freight_value)))
    return tables_from_frames(spark, {
        "customer_records": frame("customer_records", customers),
        "products": frame("products", products),
        "shop_orders": frame("shop_orders", orders),
        "order_items": frame("order_items", items),
        "order_payments": frame("order_payments", []),
        "category_translation": frame("category_translation", [("tools", "tools"), ("toys", "toys")]),
    })


@pytest.fixture(scope="module")
def facts(t):
    return views.order_facts(t)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_profile_counts(t):
    inv = dict(rows(profiling.table_inventory(t)))
    assert inv == {"customer_records": 7, "shop_orders": 11, "order_items": 11, "products": 5, "order_payments": 0}
    assert rows(profiling.order_date_range(t)) == [(_ts("2021-01-05 23:59:00"), _ts("2021-08-01 00:00:00"))]
    assert rows(profiling.order_status_counts(t)) == [("delivered", 10), ("canceled", 1)]
    assert rows(profiling.unique_customers(t)) == [(6,)]
    assert rows(profiling.total_revenue(t)) == [(1500.0,)]
    assert rows(profiling.avg_order_value(t)) == [(150.0,)]
    assert rows(profiling.missing_product_category(t)) == [(1,)]
    assert rows(profiling.missing_customer_city(t)) == [(1,)]


def test_order_revenue_values(t):
    got = {r.order_id: r.order_value for r in views.order_revenue(t).collect()}
    want = dict(zip([O[f"o{i}"] for i in range(1, 10)], [300, 200, 100, 100, 50, 150, 60, 40, 0]))
    assert got == want


def test_behaviour(facts):
    counts = dict(rows(behaviour.orders_per_customer(facts)))
    assert counts == {C["c1"]: 2, C["c2"]: 2, C["c4"]: 2, C["c1b"]: 1, C["c3"]: 1, C["c5"]: 1}
    assert sorted(r[0] for r in rows(behaviour.one_time_customers(facts))) == sorted([C["c1b"], C["c3"], C["c5"]])
    assert rows(behaviour.declining_customers(facts)) == [(U["u1"],)]
    gaps = sorted((r.customer_unique_id, r.days_gap) for r in behaviour.order_gaps(facts).collect())
    assert gaps == [(U["u1"], 1), (U["u1"], 35), (U["u2"], 71), (U["u4"], 0)]
    avg = dict(rows(behaviour.avg_order_gap(facts)))
    assert avg == {U["u1"]: 18.0, U["u2"]: 71.0, U["u4"]: 0.0}


def test_category_revenue_share(t):
    shares = reports.category_revenue_share(t).collect()
    total = sum(r.total_spent for r in shares)
    assert [r.revenue_share_pct for r in shares] == pytest.approx([100 * r.total_spent / total for r in shares])
    assert [r.product_category_name for r in shares if r.in_pareto] == ["tools"]


def test_city_keys_of_null_cities(spark):
    """A batch that holds nothing but NULL, and the spellings of one city."""
    nulls = spark.createDataFrame([(None,)] * 3, "city string").select(city_key("city"))
    assert [r[0] for r in nulls.collect()] == [None] * 3
    named = spark.createDataFrame([("São Bento ",), ("SAO BENTO",), ("sao bento",)], "city string")
    assert len({r[0] for r in named.select(city_key("city")).collect()}) == 1


def test_ratios_are_rounded_once(spark):
    """Quotients just below a half go down, halves away from zero."""
    row = spark.createDataFrame([("1234499999.60", "100000000.00"), ("-0.05", "10"), ("1", "0")], "a string, b string")
    amounts = row.select(F.col("a").cast("decimal(18,2)").alias("a"), F.col("b").cast("decimal(18,2)").alias("b"))
    assert [r[0] for r in amounts.select(rounded_quotient("a", "b", 2)).collect()] == [12.34, -0.01, None]
    tiny = spark.sql("SELECT 12344999999 AS a, 100000000000 AS b")
    assert tiny.select(percent("a", "b"), count_percent("a", "b")).collect() == [(12.34, 12.34)]
