"""Monthly delivered revenue maintained from streams of orders, lines and customers.

The three tables are read as one stream of tagged rows, so one checkpoint tells how
far all of them have been read.  Every micro-batch refreshes the orders it touches
and then the months of these orders, so late rows change months already written.
A micro-batch that was cut short is processed again and writes the same rows anew.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.operators import views
from orderlens.plans.changes import ChangeTable
from orderlens.plans.incremental import INPUTS, OrderRevenueRefresh
from orderlens.streaming.sources import file_stream, run_until_caught_up

TAG = "_table"


def tagged_rows(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all tables: the table's name, and the row in a column of that name."""
    tagged = [rows.select(F.lit(name).alias(TAG), F.struct("*").alias(name)) for name, rows in streams.items()]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


class MonthlyRevenueStream:
    """The streaming job; its progress and tables live below ``state``."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state
        self.refresh = OrderRevenueRefresh(spark, f"{state}/orders")
        self.months = ChangeTable(spark, f"{state}/months", "order_month string, monthly_spent double", ("order_month",))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        frames = {name: batch.where(F.col(TAG) == name).select(f"{name}.*") for name in INPUTS}
        changed = self.refresh.process(batch_id, **frames)
        months = changed.select(month_start(views.TS).alias("month")).distinct()
        facts = self.refresh.result().withColumn("order_value", F.col("order_value").cast("decimal(20,2)"))
        touched = facts.join(months, month_start(views.TS) == F.col("month"), "left_semi")
        self.months.write(batch_id, views.monthly_revenue(touched))

    def run(self, folder: str, max_files_per_trigger: int | None = None) -> None:
        """Process all files that are there now."""
        streams = {name: file_stream(self.spark, folder, name, max_files_per_trigger) for name in INPUTS}
        run_until_caught_up(tagged_rows(streams).writeStream.foreachBatch(self.apply_batch), self.state)

    def result(self) -> DataFrame:
        return self.months.latest()
