"""Data quality: conformed customers, orphan lines, unpaid or overpaid orders.

Checks are anti and outer joins between the raw tables, each side reduced
to distinct keys first, so copies never inflate a count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import city_key
from orderlens.sources.tables import Tables

RAW_TABLES = ("customer_records", "shop_orders", "order_items", "products", "order_payments", "order_status_updates")


def customer_dimension(t: Tables) -> DataFrame:
    """One row per customer record with a normalised city key for grouping."""
    c = t.customers("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    return c.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        city_key("customer_city").alias("city_key"),
        "customer_state",
    )


def orphan_lines(t: Tables) -> DataFrame:
    """Distinct lines whose order or product is unknown, with the reason."""
    lines = t.items("product_id", "price", "freight_value")
    known_orders = t.raw("shop_orders").select("order_id").distinct().withColumn("_order_known", F.lit(True))
    known_products = t.raw("products").select("product_id").distinct().withColumn("_product_known", F.lit(True))
    j = lines.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    no_order = F.col("_order_known").isNull()
    no_product = F.col("_product_known").isNull()
    reason = (
        F.when(no_order & no_product, F.lit("unknown_order_and_product"))
        .when(no_order, F.lit("unknown_order"))
        .when(no_product, F.lit("unknown_product"))
    )
    return j.filter(no_order | no_product).select(
        "order_id",
        "order_item_id",
        "product_id",
        reason.alias("reason"),
        F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"),
    )


def orders_without_items(t: Tables) -> DataFrame:
    """Distinct orders with no line at all, any status."""
    o = t.orders("order_status", "order_purchase_timestamp")
    lines = t.raw("order_items").select("order_id")
    return o.join(lines, "order_id", "left_anti").select("order_id", "order_status", "order_purchase_timestamp")


def payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight.

    Both sides are reduced to one row per order before the join, and only
    orders of the order table are reported.
    """
    items = t.items("price", "freight_value").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    pays = t.payments("payment_value").groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    o = t.orders("order_status").select("order_id", "order_status")
    j = o.join(items, "order_id", "left").join(pays, "order_id", "left")
    it = F.coalesce(F.col("items_total"), F.lit(0).cast("decimal(28,2)"))
    pt = F.coalesce(F.col("payments_total"), F.lit(0).cast("decimal(28,2)"))
    diff = pt - it
    return j.filter(diff != 0).select(
        "order_id",
        "order_status",
        it.cast("double").alias("items_total"),
        pt.cast("double").alias("payments_total"),
        diff.cast("double").alias("difference"),
    )


def _distinct(t: Tables, table: str) -> DataFrame:
    """The table's distinct rows with their number of copies."""
    raw = t.raw(table)
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def _flag_unknown(rows: DataFrame, others: DataFrame, key: str, flag: str) -> DataFrame:
    """Mark the rows whose ``key`` does not occur in ``others``."""
    known = others.select(key).distinct().withColumn("known", F.lit(True))
    return rows.join(known, key, "left").withColumn(flag, F.col("known").isNull()).drop("known")


def _failing(rows: DataFrame, table: str, **checks: Column) -> DataFrame:
    """One row per check of a table, all counted in one pass over its distinct rows."""
    counts = {"repeated_rows": F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))}
    counts |= {name: F.count_if(fails) for name, fails in checks.items()}
    found = rows.agg(*[count.cast("long").alias(name) for name, count in counts.items()])
    lines = [
        F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), F.col(name).alias("failing_rows"))
        for name in counts
    ]
    return found.select(F.inline(F.array(*lines)))


def data_quality_report(t: Tables) -> DataFrame:
    """Rows failing each data quality check, one row per check (0 included).

    Repeated rows fail one check only, that of repeated rows.
    """
    orders, lines = t.raw("shop_orders"), t.raw("order_items")
    category = F.col("product_category_name")
    placed = _flag_unknown(_distinct(t, "shop_orders"), t.raw("customer_records"), "customer_id", "no_customer")
    sold = _flag_unknown(_distinct(t, "order_items"), orders, "order_id", "no_order")
    updates = _flag_unknown(_distinct(t, "order_status_updates"), orders, "order_id", "no_order")
    reports = [
        _failing(_distinct(t, "customer_records"), "customer_records", null_customer_city=F.col("customer_city").isNull()),
        _failing(
            _flag_unknown(placed, lines, "order_id", "no_lines"),
            "shop_orders",
            order_unknown_customer=F.col("no_customer"),
            order_without_lines=F.col("no_lines"),
        ),
        _failing(
            _flag_unknown(sold, t.raw("products"), "product_id", "no_product"),
            "order_items",
            line_unknown_order=F.col("no_order"),
            line_unknown_product=F.col("no_product"),
            zero_price_lines=F.col("price") == 0,
            freight_above_price_lines=F.col("freight_value") > F.col("price"),
        ),
        _failing(
            _distinct(t, "products"), "products", null_product_category=category.isNull(), empty_product_category=category == ""
        ),
        _failing(_distinct(t, "order_payments"), "order_payments"),
        _failing(
            # An update may be received several times; these rows differ but are one update.
            updates.groupBy("update_id").agg(
                (F.sum(F.col("copies") - 1) + 1).alias("copies"), F.max("no_order").alias("no_order")
            ),
            "order_status_updates",
            update_unknown_order=F.col("no_order"),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


ORPHAN_LINE_QUARANTINE_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items),
j AS (SELECT l.*, l.order_id IN (SELECT order_id FROM shop_orders) AS ko,
             l.product_id IN (SELECT product_id FROM products) AS kp FROM l)
SELECT order_id, order_item_id, product_id,
       CASE WHEN NOT ko AND NOT kp THEN 'unknown_order_and_product'
            WHEN NOT ko THEN 'unknown_order' ELSE 'unknown_product' END AS reason,
       CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value
FROM j WHERE NOT ko OR NOT kp
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT order_id, order_status, order_purchase_timestamp FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_items)
"""

PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status FROM shop_orders),
i AS (SELECT order_id, SUM(price + freight_value) AS t
      FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items) GROUP BY 1),
p AS (SELECT order_id, SUM(payment_value) AS t
      FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY 1)
SELECT o.order_id, o.order_status, CAST(COALESCE(i.t, 0) AS DOUBLE) AS items_total,
       CAST(COALESCE(p.t, 0) AS DOUBLE) AS payments_total,
       CAST(COALESCE(p.t, 0) - COALESCE(i.t, 0) AS DOUBLE) AS difference
FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
WHERE COALESCE(p.t, 0) - COALESCE(i.t, 0) <> 0
"""

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'repeated_rows' AS check_name, '{n}' AS table_name, "
        f"(SELECT COUNT(*) FROM {n}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) AS failing_rows"
        for n in RAW_TABLES
    ]
    + [
        "SELECT 'null_customer_city', 'customer_records', COUNT(DISTINCT customer_id) FROM customer_records "
        "WHERE customer_city IS NULL",
        "SELECT 'null_product_category', 'products', COUNT(*) FROM (SELECT DISTINCT product_id, "
        "product_category_name FROM products) WHERE product_category_name IS NULL",
        "SELECT 'empty_product_category', 'products', COUNT(*) FROM (SELECT DISTINCT product_id, "
        "product_category_name FROM products) WHERE product_category_name = ''",
        "SELECT 'line_unknown_order', 'order_items', COUNT(*) FROM (SELECT DISTINCT order_id, order_item_id, "
        "product_id, price, freight_value FROM order_items) WHERE order_id NOT IN (SELECT order_id FROM shop_orders)",
        "SELECT 'line_unknown_product', 'order_items', COUNT(*) FROM (SELECT DISTINCT order_id, order_item_id, "
        "product_id, price, freight_value FROM order_items) WHERE product_id NOT IN (SELECT product_id FROM products)",
        "SELECT 'order_unknown_customer', 'shop_orders', COUNT(DISTINCT order_id) FROM shop_orders "
        "WHERE customer_id NOT IN (SELECT customer_id FROM customer_records)",
        "SELECT 'order_without_lines', 'shop_orders', COUNT(DISTINCT order_id) FROM shop_orders "
        "WHERE order_id NOT IN (SELECT order_id FROM order_items)",
        "SELECT 'zero_price_lines', 'order_items', COUNT(*) FROM (SELECT DISTINCT order_id, order_item_id, "
        "product_id, price, freight_value FROM order_items) WHERE price = 0",
        "SELECT 'freight_above_price_lines', 'order_items', COUNT(*) FROM (SELECT DISTINCT order_id, order_item_id, "
        "product_id, price, freight_value FROM order_items) WHERE freight_value > price",
        "SELECT 'update_unknown_order', 'order_status_updates', COUNT(DISTINCT update_id) FROM order_status_updates "
        "WHERE order_id NOT IN (SELECT order_id FROM shop_orders)",
    ]
)
