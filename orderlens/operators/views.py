"""The order-level fact table and the two roll-ups built on it.

``order_revenue`` fixes the grain used by most analyses: one row per
delivered order that has a customer record and at least one line, with its
person and price and freight totals.  Lines are totalled per order *before*
the join to customers, so no order is counted twice however many records a
person has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label, month_start
from orderlens.sources.tables import Tables

TS = "order_purchase_timestamp"
PERSON = "customer_unique_id"


def _totalled_orders(t: Tables) -> DataFrame:
    """Delivered orders that have lines, with the totals of these."""
    totals = t.items("price", "freight_value").groupBy("order_id").agg(
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    return t.orders("customer_id", TS, delivered_only=True).join(totals, "order_id")


def record_months(t: Tables) -> DataFrame:
    """The facts per customer record and month: the number of ``orders`` and their ``order_value``.

    The purchase time is that of the month's first order.  Orders are added up before
    they meet the customer records, each where it lies.  So a reseller's record joins as
    a few rows, and no task ever holds all of its orders.
    """
    months = _totalled_orders(t).groupBy("customer_id", month_start(TS).alias("month")).agg(
        F.min(TS).alias(TS),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("total_price") + F.col("total_freight")).alias("order_value"),
    )
    return months.drop("month").join(t.customers(PERSON), "customer_id")


def order_facts(t: Tables, customer_columns: tuple[str, ...] = ()) -> DataFrame:
    """Delivered orders with exact decimal totals (internal form of the facts).

    ``customer_columns`` carries further columns of the customer record (for
    example the state and city) through the same join.

    Plan shape: delivered orders (status filter pushed into the scan) and the
    per-order line totals are both hash-partitioned on ``order_id`` and join
    without a further exchange; the order-grain result then meets the
    customer records on ``customer_id``.  AQE broadcasts the customer side
    only when its measured size is under the threshold.
    """
    customers = t.customers(PERSON, *customer_columns)
    joined = _totalled_orders(t).join(customers, "customer_id")
    return joined.select(
        PERSON,
        "customer_id",
        "order_id",
        TS,
        "total_freight",
        "total_price",
        (F.col("total_price") - F.col("total_freight")).alias("net_value"),
        (F.col("total_price") + F.col("total_freight")).alias("order_value"),
        *customer_columns,
    )


def order_revenue(t: Tables) -> DataFrame:
    """The fact table with amounts as ``double``, as published."""
    f = order_facts(t)
    return f.select(
        PERSON,
        "customer_id",
        "order_id",
        TS,
        *[F.col(c).cast("double").alias(c) for c in ("total_freight", "total_price", "net_value", "order_value")],
    )


def order_revenue_schema() -> str:
    """Schema of the published fact table."""
    return (
        "customer_unique_id bigint, customer_id bigint, order_id bigint, order_purchase_timestamp timestamp_ntz, "
        "total_freight double, total_price double, net_value double, order_value double"
    )


def customer_behaviour(facts: DataFrame) -> DataFrame:
    """Per person: delivered order count and first and last purchase."""
    return facts.groupBy(PERSON).agg(
        F.count("order_id").alias("total_orders"),
        F.min(TS).alias("first_order"),
        F.max(TS).alias("last_order"),
    )


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Exact ``order_value`` total per purchase month (month as a date)."""
    return facts.groupBy(month_start(TS).alias("month")).agg(
        F.sum("order_value").alias("monthly_spent"),
        F.count("order_id").alias("orders"),
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Delivered order value per calendar month of purchase."""
    m = monthly_totals(facts)
    return m.select(
        month_label("month").alias("order_month"),
        F.col("monthly_spent").cast("double").alias("monthly_spent"),
    )


# DuckDB statement computing the fact table over the raw tables; the other
# reference statements start from it.
ORDER_REVENUE_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp
  FROM shop_orders WHERE order_status = 'delivered'
), l AS (
  SELECT order_id, SUM(price) AS total_price, SUM(freight_value) AS total_freight
  FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items)
  GROUP BY order_id
), c AS (
  SELECT DISTINCT customer_id, customer_unique_id FROM customer_records
)
SELECT c.customer_unique_id, o.customer_id, o.order_id, o.order_purchase_timestamp,
       l.total_freight, l.total_price,
       l.total_price - l.total_freight AS net_value,
       l.total_price + l.total_freight AS order_value
FROM o JOIN l ON o.order_id = l.order_id JOIN c ON o.customer_id = c.customer_id
"""


def with_facts(sql: str) -> str:
    """Prefix a reference statement with the fact table as a CTE."""
    return f"WITH order_revenue AS ({ORDER_REVENUE_SQL})\n{sql}"


ORDER_REVENUE_OUTPUT_SQL = with_facts("""
SELECT customer_unique_id, customer_id, order_id, order_purchase_timestamp,
       CAST(total_freight AS DOUBLE) AS total_freight, CAST(total_price AS DOUBLE) AS total_price,
       CAST(net_value AS DOUBLE) AS net_value, CAST(order_value AS DOUBLE) AS order_value
FROM order_revenue
""")

CUSTOMER_BEHAVIOUR_SQL = with_facts("""
SELECT customer_unique_id, COUNT(order_id) AS total_orders,
       MIN(order_purchase_timestamp) AS first_order, MAX(order_purchase_timestamp) AS last_order
FROM order_revenue GROUP BY customer_unique_id
""")

MONTHLY_REVENUE_SQL = with_facts("""
SELECT strftime(order_purchase_timestamp, '%Y-%m-01') AS order_month,
       CAST(SUM(order_value) AS DOUBLE) AS monthly_spent
FROM order_revenue GROUP BY 1
""")
