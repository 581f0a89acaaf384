"""Data understanding: sizes, schemas, missing values and headline totals.

Every count here is one scan with a map-side partial aggregate; the
per-column NULL counts of a table are computed in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import rounded_quotient
from orderlens.sources.tables import ANALYSED_TABLES, Tables


def table_inventory(t: Tables) -> DataFrame:
    """The five analysed tables with their stored row counts (copies included)."""
    parts = [
        t.raw(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in ANALYSED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def column_profile(t: Tables) -> DataFrame:
    """Every column of the analysed tables with its type and NULL count.

    One aggregate per table counts the NULLs of all its columns at once; the
    one-row result is then unpivoted to one row per column.
    """
    parts = []
    for name in ANALYSED_TABLES:
        df = t.raw(name)
        fields = df.schema.fields
        counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields])
        types = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        long = counts.unpivot([], [f.name for f in fields], "column_name", "null_count")
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                types[F.col("column_name")].alias("data_type"),
                F.col("null_count").cast("long").alias("null_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def order_date_range(t: Tables) -> DataFrame:
    """Earliest and latest purchase over all orders of any status."""
    o = t.raw("shop_orders")
    return o.agg(
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
    )


def order_status_counts(t: Tables) -> DataFrame:
    """Distinct orders per status, largest first."""
    o = t.orders("order_status")
    return o.groupBy("order_status").agg(F.count("order_id").alias("total_orders")).orderBy(
        F.col("total_orders").desc()
    )


def unique_customers(t: Tables) -> DataFrame:
    """Exact number of distinct people among the customer records."""
    c = t.raw("customer_records").select("customer_unique_id").distinct()
    return c.agg(F.count("customer_unique_id").alias("unique_customers"))


def total_revenue(t: Tables) -> DataFrame:
    """Price plus freight over all distinct lines, any status, to cents."""
    lines = t.items("price", "freight_value")
    return lines.agg(F.round(F.sum(F.col("price") + F.col("freight_value")), 2).cast("double").alias("total_revenue"))


def avg_order_value(t: Tables) -> DataFrame:
    """Mean per-order price plus freight over orders that have lines, to cents."""
    per_order = t.items("price", "freight_value").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("order_total")
    )
    return per_order.agg(
        rounded_quotient(F.sum("order_total"), F.count("order_total"), 2).alias("avg_order_value")
    )


def missing_product_category(t: Tables) -> DataFrame:
    """Products with a NULL category (an empty string is not missing)."""
    p = t.products("product_category_name")
    return p.agg(F.count_if(F.col("product_category_name").isNull()).cast("long").alias("missing_product_category"))


def missing_customer_city(t: Tables) -> DataFrame:
    """Distinct customer records with a NULL city."""
    c = t.customers("customer_city").filter(F.col("customer_city").isNull()).select("customer_id").distinct()
    return c.agg(F.count("customer_id").alias("missing_customer_city"))


TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}" for n in ANALYSED_TABLES
)

ORDER_DATE_RANGE_SQL = """
SELECT MIN(order_purchase_timestamp) AS first_order_date, MAX(order_purchase_timestamp) AS last_order_date
FROM shop_orders
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, COUNT(DISTINCT order_id) AS total_orders
FROM (SELECT DISTINCT order_id, order_status FROM shop_orders) GROUP BY 1 ORDER BY 2 DESC
"""

UNIQUE_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_unique_id) AS unique_customers FROM customer_records"

TOTAL_REVENUE_SQL = """
SELECT CAST(ROUND(SUM(price + freight_value), 2) AS DOUBLE) AS total_revenue
FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items)
"""

AVG_ORDER_VALUE_SQL = """
SELECT CAST(ROUND(CAST(SUM(t) AS DECIMAL(38,2)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS avg_order_value
FROM (SELECT order_id, SUM(price + freight_value) AS t
      FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items) GROUP BY 1)
"""

MISSING_PRODUCT_CATEGORY_SQL = """
SELECT COUNT(*) AS missing_product_category
FROM (SELECT DISTINCT product_id, product_category_name FROM products) WHERE product_category_name IS NULL
"""

MISSING_CUSTOMER_CITY_SQL = """
SELECT COUNT(DISTINCT customer_id) AS missing_customer_city FROM customer_records WHERE customer_city IS NULL
"""
