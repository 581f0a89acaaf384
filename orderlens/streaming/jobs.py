"""Run the streaming jobs over a folder of table files until caught up.

The state of a job lives below the session's checkpoint folder, in a subfolder named
after the job and the source, so a rerun over the same source goes on where the last
one stopped.  The result is published as a table named after both.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.store import published
from orderlens.session import checkpoint_dir
from orderlens.streaming.monthly_revenue import MonthlyRevenueStream
from orderlens.streaming.status import LatestStatusStream, StatusEventsByDayStream


def _caught_up(spark: SparkSession, job: type, name: str, folder: str) -> tuple:
    """The job after it has read all of the source, and the name of its table."""
    table = f"{name}_{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"
    stream = job(spark, f"{checkpoint_dir(spark)}/{table}")
    stream.run(folder)
    return stream, table


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    stream, table = _caught_up(spark, MonthlyRevenueStream, "monthly_revenue", folder)
    return published(stream.result(), table)


def streaming_order_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    stream, table = _caught_up(spark, LatestStatusStream, "order_status_latest", folder)
    return published(stream.result(), table, key="order_id")


def streaming_status_events_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Late events go to the table's ``_late`` neighbour."""
    stream, table = _caught_up(spark, StatusEventsByDayStream, "status_events_by_day", folder)
    published(stream.late_events(), f"{table}_late")
    return published(stream.result(), table)
