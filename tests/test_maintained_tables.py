"""Streams, the order revenue refresh and published tables, stopped and started again."""

from __future__ import annotations

import tempfile

import pytest

from orderlens.operators import views
from orderlens.plans import at_location
from orderlens.plans.incremental import OrderRevenueRefresh
from orderlens.plans.store import publish, published, read_published
from orderlens.sources.tables import read_table
from orderlens.streaming.jobs import streaming_order_status_latest
from orderlens.streaming.status import StatusEventsByDayStream

from .compare import assert_same_rows
from .conftest import data_dir, duck


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def arriving(spark):
    """The tables as folders of several files, which a stream reads one by one."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("shop_orders", "order_items", "customer_records", "order_status_updates"):
        rows = read_table(spark, data_dir("odd"), name)
        for part in rows.randomSplit([1.0, 1.0], seed=3) if name != "order_status_updates" else [rows]:
            part.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
    return target


def test_late_events_are_those_without_a_copy_in_time(spark, folder):
    job = StatusEventsByDayStream(spark, folder)
    job.run(data_dir("sf0.01"))
    late = """SELECT update_id FROM order_status_updates GROUP BY update_id, updated_at
              HAVING MIN(received_at) > updated_at + INTERVAL 48 HOUR"""
    expected = duck(data_dir("sf0.01")).execute(late).df()
    assert_same_rows(job.late_events().select("update_id").toPandas(), expected)
    assert len(expected)


def test_refresh_in_any_order_of_arrival(spark, folder):
    location = data_dir("sf0.001")
    raw = {name: read_table(spark, location, name) for name in ("shop_orders", "order_items", "customer_records")}
    early, late = raw["order_items"].randomSplit([1.0, 1.0], seed=1)
    job = OrderRevenueRefresh(spark, folder)
    for batch, frames in enumerate([{"order_items": early}, {"shop_orders": raw["shop_orders"]}]):
        job.process(batch, **frames)
    job = OrderRevenueRefresh(spark, folder)
    job.process(1, shop_orders=raw["shop_orders"])
    assert job.result().isEmpty()
    job.process(2, customer_records=raw["customer_records"])
    changed = job.process(3, order_items=late)
    assert 0 < changed.count() < job.result().count()
    job.process(3, order_items=late)
    assert_same_rows(job.result().toPandas(), at_location.order_revenue(spark, location).toPandas())
    expected = duck(location).execute(views.CUSTOMER_BEHAVIOUR_SQL).df()
    assert_same_rows(job.customer_behaviour().toPandas(), expected)


def test_a_new_version_replaces_the_table(spark):
    first = published(spark.range(5), "numbers", "store_test")
    assert publish(spark.range(7), "numbers", "store_test") == 7
    assert first.count() == 5  # readers of the earlier version are not disturbed
    assert spark.table("store_test.numbers").count() == 7
    publish(spark.range(3).withColumnRenamed("id", "other"), "numbers", "store_test")
    assert spark.table("store_test.numbers").columns == ["other"]
    spark.sql("DROP TABLE store_test.numbers")  # as in a session whose catalog is new
    assert read_published(spark, "numbers", "store_test").count() == 3
    assert read_published(spark, "unknown", "store_test") is None


def test_bucketed_orders_join_without_an_exchange(spark):
    orders = at_location.order_revenue(spark, data_dir("sf0.001"))
    again = at_location.order_status_upsert(spark, data_dir("sf0.001"))
    joined = orders.hint("merge").join(again.select("order_id", "order_status"), "order_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == orders.count()
