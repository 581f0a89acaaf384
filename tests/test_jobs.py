"""Streaming, incremental, conform and scripted-run jobs; approximate and learned answers."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators import views
from orderlens.plans import at_location
from orderlens.plans.runs import churn_analysis_run, data_understanding_run
from orderlens.sources.conform import conformed_tables, load_order_tables
from orderlens.sources.tables import read_table

from .compare import assert_same_rows
from .conftest import data_dir, duck


def test_conformed_tables(spark):
    """Counts against plain SQL; the analyses give the same answers on the conformed tables."""
    counts = {r.table_name: r for r in load_order_tables(spark, data_dir("odd"), database="conform_test").collect()}
    good = "price >= 0 AND freight_value >= 0 AND order_id IS NOT NULL AND product_id IS NOT NULL"
    read, written = duck(data_dir("odd")).execute(
        f"SELECT (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items WHERE {good}))"
    ).fetchone()
    assert written > 0 and tuple(counts["order_items"])[1:] == (read, written, read - written)
    rejected = spark.table("conform_test.order_items_quarantine").agg(F.sum("rejected_rows")).first()[0]
    assert (rejected or 0) == read - written
    conformed = views.order_revenue(conformed_tables(spark, "conform_test")).toPandas()
    assert_same_rows(conformed, at_location.order_revenue(spark, data_dir("odd")).toPandas())


def test_a_renamed_column_fails_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    products = read_table(spark, data_dir("odd"), "products").withColumnRenamed("product_category_name", "category")
    products.write.parquet(f"{folder}/products.parquet")
    with pytest.raises(ValueError, match="product_category_name"):
        load_order_tables(spark, folder, "renamed_test", ("products",))


def test_scripted_runs_publish_tables(spark):
    report = {r.result_name: r.row_count for r in data_understanding_run(spark, data_dir("sf0.001"), "runs_test").collect()}
    assert report["order_revenue"] == at_location.order_revenue(spark, data_dir("sf0.001")).count()
    assert spark.table("runs_test.monthly_revenue").count() == report["monthly_revenue"]
    churned = {r.result_name: r.row_count for r in churn_analysis_run(spark, data_dir("sf0.001"), "runs_test").collect()}
    assert churned["churn_status"] == report["customer_behaviour"]
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES runs_test.churn_status").collect()}
    assert props["as_of"].startswith("20")


def test_churn_run_with_equal_spenders(spark):
    """Made-up buyers with ids near the end of the long range who spent the same; all but the last have churned."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = spark.range(20).selectExpr(
        "id AS order_id", f"{2**63 - 1} - id AS customer_id", "'delivered' AS order_status",
        "TIMESTAMP_NTZ '2021-01-01 00:00:00' + make_dt_interval(IF(id = 19, 200, 0)) AS order_purchase_timestamp",
    )
    orders.write.parquet(f"{folder}/shop_orders.parquet")
    orders.selectExpr("customer_id", "customer_id AS customer_unique_id").write.parquet(f"{folder}/customer_records.parquet")
    lines = orders.selectExpr("order_id", "1 AS order_item_id", "CAST(5 AS DECIMAL(18,2)) AS price", "CAST(1 AS DECIMAL(18,2)) AS freight_value")
    lines.write.parquet(f"{folder}/order_items.parquet")
    report = {r.result_name: r.row_count for r in churn_analysis_run(spark, folder, "equal_spenders_test").collect()}
    assert len(report) == 6 and report["high_value_churned"] == 3


def test_approximate_answers_within_bounds(spark):
    location = data_dir("sf0.01")
    exact = at_location.unique_customers(spark, location).first()[0]
    approx = at_location.approx_unique_customers(spark, location).first()[0]
    assert abs(approx - exact) <= 0.02 * exact
    facts = views.order_facts(__import__("orderlens").load_tables(spark, location))
    exact_m = dict(facts.groupBy(F.date_format(F.trunc(F.col(views.TS).cast("date"), "month"), "yyyy-MM-dd"))
                   .agg(F.count_distinct(views.PERSON)).collect())
    for month, value in at_location.approx_monthly_active_persons(spark, location).collect():
        assert abs(value - exact_m[month]) <= 0.02 * exact_m[month]
    exact_share = at_location.top_quintile_share(spark, location).first()[0]
    approx_share = at_location.approx_top_quintile_share(spark, location).first()[0]
    assert abs(approx_share - exact_share) <= 0.01 * exact_share
    values = sorted(r[0] for r in facts.select(F.col("order_value").cast("double")).collect())
    n = len(values)
    for q, v in at_location.approx_order_value_quantiles(spark, location).collect():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_forecast_and_segments_cover_the_data(spark):
    location = data_dir("sf0.01")
    forecast = at_location.monthly_revenue_forecast(spark, location).collect()
    assert [r.order_month for r in forecast] == ["2022-01-01", "2022-02-01", "2022-03-01"]
    segments = at_location.customer_segments(spark, location)
    assert segments.count() == at_location.customer_behaviour(spark, location).count()
    assert segments.select("segment").distinct().count() == 4
