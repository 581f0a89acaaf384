"""Further reports in the same domain: mixes by month, category, state and city.

They reuse the order facts and the line tables; every window in here runs
over a bounded group (statuses of a month, categories of a state, deciles),
never over all people or all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label, month_start
from orderlens.functions.money import count_percent, percent
from orderlens.operators.views import PERSON, TS, with_facts
from orderlens.sources.tables import Tables


def fact_lines(t: Tables, facts: DataFrame, *fact_columns: str) -> DataFrame:
    """Distinct lines of the fact orders, with chosen fact columns attached."""
    lines = t.items("product_id", "price", "freight_value")
    return lines.join(facts.select("order_id", *fact_columns), "order_id")


def category_monthly_revenue(t: Tables, facts: DataFrame) -> DataFrame:
    """Delivered line revenue and order count per purchase month and category."""
    f = facts.select("order_id", month_start(TS).alias("m"))
    lines = fact_lines(t, f, "m")
    per_order_product = lines.groupBy("m", "order_id", "product_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue")
    )
    products = t.products("product_category_name")
    g = (
        per_order_product.join(products, "product_id")
        .groupBy("m", "product_category_name")
        .agg(F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )
    return g.select(
        month_label("m").alias("order_month"),
        "product_category_name",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
    )


def category_revenue_share(t: Tables, share: float = 0.80) -> DataFrame:
    """Every category's revenue, share, cumulative share, label and Pareto flag."""
    from orderlens.operators.revenue import category_line_totals

    cat = category_line_totals(t).select(
        "product_category_name", (F.col("price") + F.col("freight")).alias("total_spent")
    )
    running = F.sum("total_spent").over(
        Window.orderBy(F.col("total_spent").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    grand = F.sum("total_spent").over(Window.partitionBy())
    ranked = cat.select("product_category_name", "total_spent", running.alias("running"), grand.alias("grand"))
    labelled = ranked.join(t.translation(), "product_category_name", "left")
    cum = F.col("running").cast("double") / F.col("grand").cast("double") * 100
    return labelled.select(
        "product_category_name",
        "product_category_name_english",
        F.col("total_spent").cast("double").alias("total_spent"),
        (F.col("total_spent").cast("double") / F.col("grand").cast("double") * 100).alias("revenue_share_pct"),
        cum.alias("cumulative_share_pct"),
        (F.col("running") <= F.col("grand") * F.lit(share).cast("decimal(10,4)")).alias("in_pareto"),
    )


def city_revenue_freight_report(located_facts: DataFrame) -> DataFrame:
    """Per state and city: delivered orders, revenue, freight and freight percent."""
    g = located_facts.groupBy("customer_state", "customer_city").agg(
        F.count("order_id").alias("orders"),
        F.sum("order_value").alias("revenue"),
        F.sum("total_freight").alias("freight"),
    )
    return g.select(
        "customer_state",
        "customer_city",
        "orders",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("freight").cast("double").alias("total_freight"),
        percent("freight", "revenue").alias("freight_pct"),
    )


def top_categories_per_state(t: Tables, located_facts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` categories with the most delivered revenue in each state.

    Lines are reduced per (state, product) before meeting the products, and
    the ranking window holds one row per category of one state.
    """
    lines = fact_lines(t, located_facts, "customer_state")
    per_product = lines.groupBy("customer_state", "product_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue")
    )
    g = (
        per_product.join(t.products("product_category_name"), "product_id")
        .groupBy("customer_state", "product_category_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy("customer_state").orderBy(
        F.col("revenue").desc(), F.col("product_category_name").asc_nulls_last()
    )
    ranked = g.withColumn("category_rank", F.row_number().over(w))
    return ranked.filter(F.col("category_rank") <= n).select(
        "customer_state",
        F.col("category_rank").cast("int").alias("category_rank"),
        "product_category_name",
        F.col("revenue").cast("double").alias("revenue"),
    )


def monthly_order_status_mix(t: Tables) -> DataFrame:
    """Orders per purchase month and status with the status's share of the month."""
    o = t.orders("order_status", TS)
    g = o.groupBy(month_start(TS).alias("m"), "order_status").agg(F.count_distinct("order_id").alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("m"))
    return g.select(
        month_label("m").alias("order_month"),
        "order_status",
        F.col("orders").cast("long").alias("orders"),
        count_percent(F.col("orders"), month_total).alias("share_pct"),
    )


def monthly_revenue_by_state(located_facts: DataFrame) -> DataFrame:
    """Delivered order value per purchase month and customer state."""
    g = located_facts.groupBy(month_start(TS).alias("m"), "customer_state").agg(
        F.sum("order_value").alias("monthly_spent")
    )
    return g.select(
        month_label("m").alias("order_month"),
        "customer_state",
        F.col("monthly_spent").cast("double").alias("monthly_spent"),
    )


def repeat_customer_share(facts: DataFrame) -> DataFrame:
    """Buyers, buyers with two or more orders, and their share in percent."""
    per = facts.groupBy(PERSON).agg(F.count("order_id").alias("n"))
    s = per.agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    return s.select(
        F.col("buyers").cast("long").alias("buyers"),
        F.col("repeat_buyers").cast("long").alias("repeat_buyers"),
        count_percent("repeat_buyers", "buyers").alias("repeat_share_pct"),
    )


def loss_making_order_share(t: Tables) -> DataFrame:
    """Per month, delivered orders whose freight exceeds their price."""
    from orderlens.operators.freight import delivered_order_totals

    o = delivered_order_totals(t).withColumn("net", F.col("price") - F.col("freight"))
    g = o.groupBy(month_start(TS).alias("m")).agg(
        F.count("order_id").alias("delivered_orders"),
        F.count_if(F.col("net") < 0).alias("loss_orders"),
        F.sum(F.when(F.col("net") < 0, F.col("net")).otherwise(F.lit(0))).alias("lost"),
    )
    return g.select(
        month_label("m").alias("order_month"),
        F.col("delivered_orders").cast("long").alias("delivered_orders"),
        F.col("loss_orders").cast("long").alias("loss_orders"),
        count_percent("loss_orders", "delivered_orders").alias("loss_share_pct"),
        F.col("lost").cast("double").alias("net_value_lost"),
    )


CATEGORY_MONTHLY_REVENUE_SQL = with_facts("""
, l AS (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m-01') AS order_month, p.product_category_name,
       CAST(SUM(l.price + l.freight_value) AS DOUBLE) AS revenue, COUNT(DISTINCT l.order_id) AS orders
FROM l JOIN order_revenue o ON l.order_id = o.order_id
JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p ON l.product_id = p.product_id
GROUP BY 1, 2
""")


_LOCATED = """
, c AS (SELECT DISTINCT customer_id, customer_state, customer_city FROM customer_records)
, lf AS (SELECT o.*, c.customer_state, c.customer_city FROM order_revenue o JOIN c ON o.customer_id = c.customer_id)
"""

CITY_REVENUE_FREIGHT_REPORT_SQL = with_facts(_LOCATED + """
SELECT customer_state, customer_city, COUNT(*) AS orders, CAST(SUM(order_value) AS DOUBLE) AS total_revenue,
       CAST(SUM(total_freight) AS DOUBLE) AS total_freight,
       CAST(ROUND(CAST(SUM(total_freight) AS DECIMAL(38,2)) * 100 / NULLIF(SUM(order_value), 0), 2) AS DOUBLE)
         AS freight_pct
FROM lf GROUP BY 1, 2
""")

TOP_CATEGORIES_PER_STATE_SQL = with_facts(_LOCATED + """
, l AS (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items)
, g AS (
  SELECT lf.customer_state, p.product_category_name, SUM(l.price + l.freight_value) AS revenue
  FROM l JOIN lf ON l.order_id = lf.order_id
  JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p ON l.product_id = p.product_id
  GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_state
                               ORDER BY revenue DESC, product_category_name ASC NULLS LAST) AS category_rank
  FROM g
)
SELECT customer_state, CAST(category_rank AS INTEGER) AS category_rank, product_category_name,
       CAST(revenue AS DOUBLE) AS revenue
FROM r WHERE category_rank <= 3
""")

MONTHLY_ORDER_STATUS_MIX_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status, order_purchase_timestamp FROM shop_orders),
g AS (SELECT strftime(order_purchase_timestamp, '%Y-%m-01') AS order_month, order_status,
             COUNT(DISTINCT order_id) AS orders FROM o GROUP BY 1, 2)
SELECT order_month, order_status, orders,
       CAST(ROUND(CAST(orders AS DECIMAL(20,0)) * 100 / SUM(orders) OVER (PARTITION BY order_month), 2) AS DOUBLE)
         AS share_pct
FROM g
"""

MONTHLY_REVENUE_BY_STATE_SQL = with_facts(_LOCATED + """
SELECT strftime(order_purchase_timestamp, '%Y-%m-01') AS order_month, customer_state,
       CAST(SUM(order_value) AS DOUBLE) AS monthly_spent
FROM lf GROUP BY 1, 2
""")

REPEAT_CUSTOMER_SHARE_SQL = with_facts("""
, p AS (SELECT customer_unique_id, COUNT(*) AS n FROM order_revenue GROUP BY 1)
SELECT COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE n >= 2) AS DECIMAL(20,0)) * 100 / NULLIF(COUNT(*), 0), 2) AS DOUBLE)
         AS repeat_share_pct
FROM p
""")

LOSS_MAKING_ORDER_SHARE_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items),
o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders WHERE order_status = 'delivered'),
t AS (SELECT o.order_id, strftime(o.order_purchase_timestamp, '%Y-%m-01') AS order_month,
             SUM(l.price) - SUM(l.freight_value) AS net
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT order_month, COUNT(*) AS delivered_orders, COUNT(*) FILTER (WHERE net < 0) AS loss_orders,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE net < 0) AS DECIMAL(20,0)) * 100 / COUNT(*), 2) AS DOUBLE)
         AS loss_share_pct,
       CAST(COALESCE(SUM(net) FILTER (WHERE net < 0), 0) AS DOUBLE) AS net_value_lost
FROM t GROUP BY 1
"""
