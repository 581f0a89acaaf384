"""Streaming jobs over the order status change feed.

An event is one ``update_id``; the feed may deliver it again later.  The feed's files
follow the time of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.status import latest_status_per_order, status_events
from orderlens.plans.changes import ChangeTable
from orderlens.streaming.sources import file_stream, run_until_caught_up

FEED = "order_status_updates"


class LatestStatusStream:
    """The latest status of every order.

    Each micro-batch keeps, per order, its events with the latest event time.  The
    newest of these over all batches is the order's status, whatever order they came
    in and however often an event was delivered.
    """

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state
        columns = "update_id long, order_id long, order_status string, updated_at timestamp_ntz, first_received_at timestamp_ntz"
        self.newest = ChangeTable(spark, f"{state}/newest", columns)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest = F.rank().over(Window.partitionBy("order_id").orderBy(F.desc("updated_at")))
        self.newest.write(batch_id, status_events(batch).withColumn("place", latest).where("place = 1"))

    def run(self, folder: str, max_files_per_trigger: int | None = None) -> None:
        """Process all files that are there now."""
        feed = file_stream(self.spark, folder, FEED, max_files_per_trigger)
        run_until_caught_up(feed.writeStream.foreachBatch(self.apply_batch), self.state)

    def result(self) -> DataFrame:
        copies = self.newest.all_rows().withColumnRenamed("first_received_at", "received_at")
        return latest_status_per_order(status_events(copies))


class StatusEventsByDayStream:
    """Events per event day and status, without those that arrive over ``max_delay_hours`` late.

    An event counts if any copy of it is in time, so copies in time are told apart by
    ``dropDuplicatesWithinWatermark``: they lie within the allowed delay of each other,
    and Spark forgets them after twice that time.  Each micro-batch adds its counts.

    Late arrivals go to a side table.  The ids of counted events are kept, to
    tell events that are late from late copies of counted ones; storage may drop the
    oldest batches of both.
    """

    def __init__(self, spark: SparkSession, state: str, max_delay_hours: int = 48):
        self.spark = spark
        self.state = state
        self.max_delay_hours = max_delay_hours
        event = "update_id long, order_id long, order_status string, updated_at timestamp_ntz"
        self.counts = ChangeTable(spark, f"{state}/counts", "event_date date, order_status string, events long")
        self.counted = ChangeTable(spark, f"{state}/counted", "update_id long")
        self.late = ChangeTable(spark, f"{state}/late", event)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        in_time = batch.where("not late")
        days = in_time.groupBy(F.to_date("updated_at").alias("event_date"), "order_status")
        self.counts.write(batch_id, days.agg(F.count(F.lit(1)).alias("events")))
        self.counted.write(batch_id, in_time)
        self.late.write(batch_id, batch.where("late"))

    def run(self, folder: str, max_files_per_trigger: int | None = None) -> None:
        """Process all files that are there now."""
        delay = F.make_dt_interval(F.lit(0), F.lit(self.max_delay_hours))
        feed = file_stream(self.spark, folder, FEED, max_files_per_trigger)
        events = (
            feed.withColumn("late", F.col("received_at") > F.col("updated_at") + delay)
            .withColumn("arrival", F.col("received_at").cast("timestamp"))
            .withWatermark("arrival", f"{2 * self.max_delay_hours} hours")
            .dropDuplicatesWithinWatermark(["update_id", "late"])
        )
        run_until_caught_up(events.writeStream.foreachBatch(self.apply_batch), self.state)

    def result(self) -> DataFrame:
        return self.counts.all_rows().groupBy("event_date", "order_status").agg(F.sum("events").alias("events"))

    def late_events(self) -> DataFrame:
        """Events of which no copy came in time."""
        late = self.late.all_rows().drop("batch").distinct()
        return late.join(self.counted.all_rows(), "update_id", "left_anti")
