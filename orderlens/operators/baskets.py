"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import Tables

# The products of an order are dealt into parts of about this many before they are paired.
PART = 64


def products_bought_together(t: Tables) -> DataFrame:
    """Every pair of products that share a delivered order, and how much more often than by chance.

    ``lift`` compares with what two independent products would share.  A product
    counts once per order.  Orders of one product make no pairs and are left out of
    the join; in a large order, each part of its products meets the order's products
    in a group of its own, so no task pairs all of them.
    """
    delivered = t.orders(delivered_only=True).select("order_id")
    baskets = t.items("product_id").join(delivered, "order_id").select("order_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    several = baskets.join(sizes.where("n > 1"), "order_id")
    first = several.select("order_id", F.col("product_id").alias("product_id_a"), F.explode(F.sequence(F.lit(1), "parts")).alias("part"))
    second = several.select(
        "order_id", F.col("product_id").alias("product_id_b"), (F.pmod(F.xxhash64("product_id"), "parts") + 1).cast("int").alias("part")
    )
    pairs = (
        first.join(second, ["order_id", "part"])
        .where("product_id_a < product_id_b")
        .groupBy("product_id_a", "product_id_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_id_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_id_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
), counts AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, COUNT(*) AS orders_together,
       ANY_VALUE(x.n) AS orders_a, ANY_VALUE(y.n) AS orders_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (ANY_VALUE(x.n)::DOUBLE * ANY_VALUE(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts x ON x.product_id = a.product_id JOIN counts y ON y.product_id = b.product_id
GROUP BY 1, 2
"""
