"""Sales, payments and deliveries as a business team reads them: one wide table and monthly reports.

Repeated rows count once.  Money stays decimal until the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_day_gap, month_label, month_start
from orderlens.functions.money import count_percent, percent
from orderlens.operators.views import PERSON, TS
from orderlens.sources.tables import Tables

LINE = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


def purchase_month() -> Column:
    """The purchase month as text, ``YYYY-MM-01``."""
    return month_label(month_start(TS))


def in_doubles(df: DataFrame, *amounts: str) -> DataFrame:
    return df.withColumns({name: F.col(name).cast("double") for name in amounts})


def sales_table(t: Tables) -> DataFrame:
    """Every line of a known order with its order, buyer, place and category.

    A missing customer record, product or translation leaves its columns NULL; it
    never drops or repeats a line.  Orders are few columns wide and meet the lines on
    ``order_id``; products and labels are small beside them.
    """
    lines = t.items(*LINE[2:])
    orders = t.orders("customer_id", "order_status", TS)
    customers = t.customers(PERSON, "customer_state", "customer_city")
    rows = (
        lines.join(orders.join(customers, "customer_id", "left"), "order_id")
        .join(t.products("product_category_name"), "product_id", "left")
        .join(t.translation(), "product_category_name", "left")
        .withColumn("order_month", purchase_month())
        .withColumn("line_value", F.col("price") + F.col("freight_value"))
    )
    return in_doubles(rows, "price", "freight_value", "line_value").select(
        "order_id", "order_item_id", "product_id", "seller_id", "order_status", TS, "order_month", PERSON,
        "customer_state", "customer_city", "product_category_name", "product_category_name_english",
        "price", "freight_value", "line_value",
    )


def lines_of_unknown_orders(t: Tables) -> DataFrame:
    """The lines that ``sales_table`` leaves out because their order is not in the order table."""
    return t.items(*LINE[2:]).join(t.orders("customer_id"), "order_id", "left_anti").select(*LINE)


def cancellation_losses(t: Tables) -> DataFrame:
    """Orders and paid money per purchase month and state, and the part lost to cancellation.

    Payments tell the value, since most canceled orders have no lines.
    """
    paid = t.payments("payment_value").groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    orders = t.orders("customer_id", "order_status", TS).join(t.customers("customer_state"), "customer_id")
    canceled = F.col("order_status") == "canceled"
    value = F.coalesce("paid", F.lit(0))
    report = (
        orders.join(paid, "order_id", "left")
        .groupBy(purchase_month().alias("order_month"), "customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(canceled).alias("canceled_orders"),
            F.sum(value).alias("paid_value"),
            F.sum(F.when(canceled, value).otherwise(0)).alias("canceled_value"),
        )
        .withColumn("canceled_value_pct", percent("canceled_value", "paid_value"))
    )
    return in_doubles(report, "paid_value", "canceled_value")


def delivery_delay_by_state(t: Tables) -> DataFrame:
    """Delivered orders per purchase month and state, and how many came after the promised day."""
    arrived, promised = "order_delivered_customer_date", "order_estimated_delivery_date"
    orders = t.orders("customer_id", TS, arrived, promised, delivered_only=True).where(F.col(arrived).isNotNull())
    days = calendar_day_gap(arrived, promised)
    return (
        orders.join(t.customers("customer_state"), "customer_id")
        .groupBy(purchase_month().alias("order_month"), "customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(days > 0).alias("late_orders"),
            F.avg(F.when(days > 0, days)).alias("avg_days_late"),
        )
        .withColumn("late_share_pct", count_percent("late_orders", "delivered_orders"))
        .select("order_month", "customer_state", "delivered_orders", "late_orders", "late_share_pct", "avg_days_late")
    )


def payment_mix_by_month(t: Tables) -> DataFrame:
    """Payments per purchase month, type and number of instalments, with their share of the month's value."""
    payments = t.payments("payment_type", "payment_installments", "payment_value")
    mix = (
        payments.join(t.orders(TS), "order_id")
        .groupBy(purchase_month().alias("order_month"), "payment_type", "payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid_value"))
    )
    whole_month = F.sum("paid_value").over(Window.partitionBy("order_month"))
    return in_doubles(mix.withColumn("value_share_pct", percent("paid_value", whole_month)), "paid_value")


def overdue_open_orders(t: Tables) -> DataFrame:
    """Orders past their promised day that neither the snapshot nor any event shows delivered or canceled.

    Today is the day of the latest order in the data.
    """
    closed = F.col("order_status").isin("delivered", "canceled")
    promised = "order_estimated_delivery_date"
    today = t.orders(TS).agg(F.max(TS)).scalar()
    closing = t.status_updates("order_id", "order_status").where(closed).select("order_id")
    return (
        t.orders("customer_id", "order_status", promised)
        .where(~closed)
        .withColumn("days_overdue", calendar_day_gap(today, promised))
        .where("days_overdue > 0")
        .join(closing, "order_id", "left_anti")
        .select("order_id", "customer_id", "order_status", promised, "days_overdue")
    )


def category_translation_gaps(t: Tables) -> DataFrame:
    """Categories of products that have no English label, with their products and line revenue.

    Lines are totalled per product first, so a best seller does not skew the join.
    """
    lines = t.items("product_id", "price", "freight_value").groupBy("product_id")
    revenue = lines.agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    unlabelled = t.products("product_category_name").where("product_category_name is not null")
    gaps = (
        unlabelled.join(t.translation(), "product_category_name", "left_anti")
        .join(revenue, "product_id", "left")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    )
    return in_doubles(gaps, "revenue")


DASHBOARD_SALES_TABLE_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.order_status, o.order_purchase_timestamp,
       strftime(o.order_purchase_timestamp, '%Y-%m-01') AS order_month,
       c.customer_unique_id, c.customer_state, c.customer_city,
       p.product_category_name, e.product_category_name_english,
       i.price::DOUBLE AS price, i.freight_value::DOUBLE AS freight_value,
       (i.price + i.freight_value)::DOUBLE AS line_value
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM customer_records) c USING (customer_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN category_translation e ON e.product_category_name = p.product_category_name
"""

CANCELLATION_LOSSES_SQL = """
WITH located AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m-01') AS order_month, customer_state,
         order_status = 'canceled' AS lost,
         COALESCE((SELECT SUM(payment_value) FROM (SELECT DISTINCT * FROM order_payments) p
                   WHERE p.order_id = o.order_id), 0) AS paid
  FROM (SELECT DISTINCT * FROM shop_orders) o
  JOIN (SELECT DISTINCT customer_id, customer_state FROM customer_records) USING (customer_id)
)
SELECT order_month, customer_state, COUNT(*) AS orders, COUNT(*) FILTER (lost) AS canceled_orders,
       SUM(paid)::DOUBLE AS paid_value, COALESCE(SUM(paid) FILTER (lost), 0)::DOUBLE AS canceled_value,
       ROUND(COALESCE(SUM(paid) FILTER (lost), 0)::DOUBLE * 100 / NULLIF(SUM(paid), 0)::DOUBLE, 2) AS canceled_value_pct
FROM located GROUP BY ALL
"""

DELIVERY_DELAY_BY_STATE_SQL = """
WITH arrivals AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m-01') AS order_month, customer_state,
         order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days
  FROM (SELECT DISTINCT * FROM shop_orders) JOIN (SELECT DISTINCT customer_id, customer_state FROM customer_records) USING (customer_id)
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT order_month, customer_state, COUNT(*) AS delivered_orders, COUNT(*) FILTER (days > 0) AS late_orders,
       ROUND(COUNT(*) FILTER (days > 0) * 100.0 / COUNT(*), 2)::DOUBLE AS late_share_pct,
       AVG(days) FILTER (days > 0) AS avg_days_late
FROM arrivals GROUP BY ALL
"""

PAYMENT_MIX_BY_MONTH_SQL = """
WITH paid AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m-01') AS order_month, p.*
  FROM (SELECT DISTINCT * FROM order_payments) p
  JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders) USING (order_id)
), months AS (SELECT order_month, SUM(payment_value) AS whole FROM paid GROUP BY 1)
SELECT order_month, payment_type, payment_installments, COUNT(*) AS payments, SUM(payment_value)::DOUBLE AS paid_value,
       ROUND(SUM(payment_value)::DOUBLE * 100 / NULLIF(ANY_VALUE(whole), 0)::DOUBLE, 2) AS value_share_pct
FROM paid JOIN months USING (order_month) GROUP BY ALL
"""

OVERDUE_OPEN_ORDERS_SQL = """
WITH today AS (SELECT MAX(order_purchase_timestamp)::DATE AS day FROM shop_orders)
SELECT DISTINCT order_id, customer_id, order_status, order_estimated_delivery_date,
       (day - order_estimated_delivery_date::DATE)::INT AS days_overdue
FROM shop_orders o, today
WHERE order_estimated_delivery_date::DATE < day AND NOT EXISTS (
  SELECT 1 FROM (SELECT order_id, order_status FROM order_status_updates UNION ALL SELECT order_id, order_status FROM shop_orders) s
  WHERE s.order_id = o.order_id AND s.order_status IN ('delivered', 'canceled'))
"""

CATEGORY_TRANSLATION_GAPS_SQL = """
SELECT product_category_name, COUNT(DISTINCT product_id) AS products,
       COALESCE(SUM(price + freight_value), 0)::DOUBLE AS revenue
FROM products LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (product_id)
WHERE product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY 1
"""
