"""Keep the order revenue and customer behaviour tables current as orders, lines and customers arrive.

The rows of each batch are kept as received; then only the orders that the batch
touches are computed anew, from everything received so far.  A line may arrive
before its order or its customer record: the order appears once all three are
there, and a late line changes its totals.

What is known about buyers is kept as partial results, one per buyer and batch: the
number of orders that the batch brought to the facts, the first and the last.  These
merge by sum, minimum and maximum, whatever the order of arrival.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import views
from orderlens.plans.changes import BATCH, ChangeTable
from orderlens.sources.tables import SCHEMAS, tables_from_frames

BEHAVIOUR = "customer_unique_id bigint, total_orders bigint, first_order timestamp_ntz, last_order timestamp_ntz"
INPUTS = ("shop_orders", "order_items", "customer_records")


class OrderRevenueRefresh:
    """Order revenue maintained below ``folder``; a new object goes on where another stopped."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.received = {name: ChangeTable(spark, f"{folder}/{name}", SCHEMAS[name]) for name in INPUTS}
        self.facts = ChangeTable(spark, f"{folder}/order_revenue", views.order_revenue_schema(), ("order_id",))
        self.behaviour = ChangeTable(spark, f"{folder}/customer_behaviour", BEHAVIOUR)

    def _touched(self, batch: dict[str, DataFrame]) -> DataFrame:
        """Ids of the orders whose facts the batch can change."""
        orders = self.received["shop_orders"].all_rows()
        parts = [
            batch["shop_orders"].select("order_id"),
            batch["order_items"].select("order_id"),
            orders.join(batch["customer_records"].select("customer_id"), "customer_id", "left_semi").select("order_id"),
        ]
        return functools.reduce(DataFrame.unionByName, parts).distinct()

    def process(self, batch_id: int, **frames: DataFrame) -> DataFrame:
        """Apply a batch of new rows per table; returns the facts that it changed.

        Batches are numbered in the order of their arrival.  Processing one again
        changes nothing.
        """
        batch = {}
        for name, table in self.received.items():
            rows = frames.get(name)
            batch[name] = table.write(batch_id, self.spark.createDataFrame([], SCHEMAS[name]) if rows is None else rows)
        touched = self._touched(batch)
        known = {name: table.all_rows().drop(BATCH) for name, table in self.received.items()}
        for name in ("shop_orders", "order_items"):
            known[name] = known[name].join(touched, "order_id", "left_semi")
        changed = self.facts.write(batch_id, views.order_revenue(tables_from_frames(self.spark, known)))
        counted = self.facts.all_rows().where(F.col(BATCH) < batch_id).select("order_id")
        self.behaviour.write(batch_id, views.customer_behaviour(changed.join(counted, "order_id", "left_anti")))
        return changed

    def result(self) -> DataFrame:
        """The order revenue table."""
        return self.facts.latest()

    def customer_behaviour(self) -> DataFrame:
        """Orders, first and last purchase per buyer, merged from the batches' partial results."""
        return self.behaviour.all_rows().groupBy(views.PERSON).agg(
            F.sum("total_orders").alias("total_orders"),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
