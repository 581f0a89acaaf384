"""Each analysis bound to a data location: ``fn(spark, location) -> DataFrame``.

``location`` is the folder holding the raw tables (see
:mod:`orderlens.sources.tables`).  These are the entry points a scheduler or
notebook calls; they only wire the tables to the analysis functions.  Results that
other work builds on are published as tables, and read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    approx,
    baskets,
    behaviour,
    churn,
    freight,
    lifecycle,
    models,
    profiling,
    quality,
    reports,
    revenue,
    sales,
    segmentation,
    shipping,
    status,
    views,
)
from orderlens.plans import runs
from orderlens.plans.store import publish, published
from orderlens.sources import conform
from orderlens.sources.tables import load_tables
from orderlens.streaming import jobs

LOCATED = ("customer_state", "customer_city")


def _facts(spark: SparkSession, location: str, located: bool = False) -> DataFrame:
    t = load_tables(spark, location)
    return views.order_facts(t, LOCATED if located else ())


def _record_months(spark: SparkSession, location: str) -> DataFrame:
    return views.record_months(load_tables(spark, location))


# Profiling
def table_inventory(spark: SparkSession, location: str) -> DataFrame:
    return profiling.table_inventory(load_tables(spark, location))


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    return profiling.column_profile(load_tables(spark, location))


def order_date_range(spark: SparkSession, location: str) -> DataFrame:
    return profiling.order_date_range(load_tables(spark, location))


def order_status_counts(spark: SparkSession, location: str) -> DataFrame:
    return profiling.order_status_counts(load_tables(spark, location))


def unique_customers(spark: SparkSession, location: str) -> DataFrame:
    return profiling.unique_customers(load_tables(spark, location))


def total_revenue(spark: SparkSession, location: str) -> DataFrame:
    return profiling.total_revenue(load_tables(spark, location))


def avg_order_value(spark: SparkSession, location: str) -> DataFrame:
    return profiling.avg_order_value(load_tables(spark, location))


def missing_product_category(spark: SparkSession, location: str) -> DataFrame:
    return profiling.missing_product_category(load_tables(spark, location))


def missing_customer_city(spark: SparkSession, location: str) -> DataFrame:
    return profiling.missing_customer_city(load_tables(spark, location))


# Views
def order_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Published bucketed by order, so joins by order need no further exchange."""
    return published(views.order_revenue(load_tables(spark, location)), "order_revenue", key="order_id")


def customer_behaviour(spark: SparkSession, location: str) -> DataFrame:
    return published(views.customer_behaviour(_facts(spark, location)), "customer_behaviour", key="customer_unique_id")


def monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return published(views.monthly_revenue(_facts(spark, location)), "monthly_revenue")


# Revenue
def revenue_growth(spark: SparkSession, location: str) -> DataFrame:
    return revenue.revenue_growth(_facts(spark, location))


def monthly_aov(spark: SparkSession, location: str) -> DataFrame:
    return revenue.monthly_aov(_facts(spark, location))


def first_vs_repeat_revenue(spark: SparkSession, location: str) -> DataFrame:
    return revenue.first_vs_repeat_revenue(_record_months(spark, location), key="customer_id")


def first_vs_repeat_revenue_by_person(spark: SparkSession, location: str) -> DataFrame:
    return revenue.first_vs_repeat_revenue(_record_months(spark, location), key="customer_unique_id")


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    return revenue.top_customers(_record_months(spark, location), n=10, key="customer_id")


def top_customers_by_person(spark: SparkSession, location: str) -> DataFrame:
    return revenue.top_customers(_record_months(spark, location), n=10, key="customer_unique_id")


def top_quintile_share(spark: SparkSession, location: str) -> DataFrame:
    return revenue.top_quintile_share(_facts(spark, location), buckets=5)


def revenue_by_location(spark: SparkSession, location: str) -> DataFrame:
    return revenue.revenue_by_location(_facts(spark, location, located=True))


def pareto_categories(spark: SparkSession, location: str) -> DataFrame:
    return revenue.pareto_categories(load_tables(spark, location), share=0.80)


def seller_revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    return revenue.seller_revenue_concentration(load_tables(spark, location))


# Customer behaviour
def orders_per_customer(spark: SparkSession, location: str) -> DataFrame:
    return behaviour.orders_per_customer(_record_months(spark, location), key="customer_id")


def orders_per_person(spark: SparkSession, location: str) -> DataFrame:
    return behaviour.orders_per_customer(_record_months(spark, location), key="customer_unique_id")


def one_time_customers(spark: SparkSession, location: str) -> DataFrame:
    return behaviour.one_time_customers(_record_months(spark, location), key="customer_id")


def one_time_persons(spark: SparkSession, location: str) -> DataFrame:
    return behaviour.one_time_customers(_record_months(spark, location), key="customer_unique_id")


def declining_customers(spark: SparkSession, location: str) -> DataFrame:
    return behaviour.declining_customers(_facts(spark, location))


def order_gaps(spark: SparkSession, location: str) -> DataFrame:
    return behaviour.order_gaps(_facts(spark, location))


def avg_order_gap(spark: SparkSession, location: str) -> DataFrame:
    return behaviour.avg_order_gap(_facts(spark, location))


# Churn and retention
def churn_status(spark: SparkSession, location: str) -> DataFrame:
    return churn.churn_status(_facts(spark, location), days=90)


def monthly_churn_count(spark: SparkSession, location: str) -> DataFrame:
    return churn.monthly_churn_count(_facts(spark, location), days=90)


def monthly_churn_rate(spark: SparkSession, location: str) -> DataFrame:
    return churn.monthly_churn_rate(_facts(spark, location), days=90)


def churn_revenue_lost(spark: SparkSession, location: str) -> DataFrame:
    return churn.churn_revenue_lost(_facts(spark, location), days=90, horizon=3, basis="all")


def churn_revenue_lost_churned_basis(spark: SparkSession, location: str) -> DataFrame:
    return churn.churn_revenue_lost(_facts(spark, location), days=90, horizon=3, basis="churned")


def high_value_churned(spark: SparkSession, location: str) -> DataFrame:
    return churn.high_value_churned(_facts(spark, location), days=90, buckets=5)


def monthly_retention(spark: SparkSession, location: str) -> DataFrame:
    return churn.monthly_retention(_facts(spark, location), formula="as_written")


def monthly_retention_standard(spark: SparkSession, location: str) -> DataFrame:
    return churn.monthly_retention(_facts(spark, location), formula="standard")


# Freight cost leakage
def freight_exceeds_price(spark: SparkSession, location: str) -> DataFrame:
    return freight.freight_exceeds_price(load_tables(spark, location))


def negative_value_orders(spark: SparkSession, location: str) -> DataFrame:
    return freight.negative_value_orders(load_tables(spark, location))


def freight_share_by_category(spark: SparkSession, location: str) -> DataFrame:
    return freight.freight_share_by_category(load_tables(spark, location))


def freight_share_by_city(spark: SparkSession, location: str) -> DataFrame:
    return freight.freight_share_by_city(_facts(spark, location, located=True), with_state=False)


def freight_share_by_city_state(spark: SparkSession, location: str) -> DataFrame:
    return freight.freight_share_by_city(_facts(spark, location, located=True), with_state=True)


def low_revenue_high_freight(spark: SparkSession, location: str) -> DataFrame:
    return freight.low_revenue_high_freight(load_tables(spark, location))


# Further reports
def category_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return reports.category_monthly_revenue(t, views.order_facts(t))


def category_revenue_share(spark: SparkSession, location: str) -> DataFrame:
    return reports.category_revenue_share(load_tables(spark, location))


def city_revenue_freight_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.city_revenue_freight_report(_facts(spark, location, located=True))


def top_categories_per_state(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return reports.top_categories_per_state(t, views.order_facts(t, LOCATED))


def monthly_order_status_mix(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_order_status_mix(load_tables(spark, location))


def monthly_revenue_by_state(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_revenue_by_state(_facts(spark, location, located=True))


def repeat_customer_share(spark: SparkSession, location: str) -> DataFrame:
    return reports.repeat_customer_share(_facts(spark, location))


def loss_making_order_share(spark: SparkSession, location: str) -> DataFrame:
    return reports.loss_making_order_share(load_tables(spark, location))


def customer_revenue_deciles(spark: SparkSession, location: str) -> DataFrame:
    return segmentation.customer_revenue_deciles(_facts(spark, location))


def cohort_retention_matrix(spark: SparkSession, location: str) -> DataFrame:
    return segmentation.cohort_retention_matrix(_facts(spark, location))


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    return segmentation.customer_rfm_scores(_facts(spark, location))


def customer_lifetime_summary(spark: SparkSession, location: str) -> DataFrame:
    summary = segmentation.customer_lifetime_summary(_facts(spark, location))
    return published(summary, "customer_lifetime_summary", key="customer_unique_id")


# Data quality and order status
def customer_dimension(spark: SparkSession, location: str) -> DataFrame:
    return quality.customer_dimension(load_tables(spark, location))


def orphan_line_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return published(quality.orphan_lines(load_tables(spark, location)), "orphan_lines")


def orders_without_items(spark: SparkSession, location: str) -> DataFrame:
    return quality.orders_without_items(load_tables(spark, location))


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return quality.payment_reconciliation(load_tables(spark, location))


def data_quality_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.data_quality_report(load_tables(spark, location))


def order_status_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Events of unknown orders go to a table of their own."""
    t = load_tables(spark, location)
    publish(status.events_of_unknown_orders(t), "status_events_of_unknown_orders")
    return published(status.order_status_upsert(t), "orders_with_latest_status", key="order_id")


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    return published(status.order_status_history(load_tables(spark, location)), "order_status_history", key="order_id")


# Sales, payments and deliveries
def dashboard_sales_table(spark: SparkSession, location: str) -> DataFrame:
    """Lines of unknown orders go to a table of their own."""
    t = load_tables(spark, location)
    publish(sales.lines_of_unknown_orders(t), "sales_lines_of_unknown_orders")
    return published(sales.sales_table(t), "sales")


def cancellation_losses(spark: SparkSession, location: str) -> DataFrame:
    return sales.cancellation_losses(load_tables(spark, location))


def delivery_delay_by_state(spark: SparkSession, location: str) -> DataFrame:
    return sales.delivery_delay_by_state(load_tables(spark, location))


def payment_mix_by_month(spark: SparkSession, location: str) -> DataFrame:
    return sales.payment_mix_by_month(load_tables(spark, location))


def overdue_open_orders(spark: SparkSession, location: str) -> DataFrame:
    return sales.overdue_open_orders(load_tables(spark, location))


def category_translation_gaps(spark: SparkSession, location: str) -> DataFrame:
    return sales.category_translation_gaps(load_tables(spark, location))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    return baskets.products_bought_together(load_tables(spark, location))


def expected_line_freight(spark: SparkSession, location: str) -> DataFrame:
    return shipping.expected_line_freight(load_tables(spark, location))


# How buyers come, stay, lapse and return
def monthly_revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.monthly_revenue_bridge(_facts(spark, location))


def repeat_purchase_curve(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.repeat_purchase_curve(_facts(spark, location))


def customer_activity_periods(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.customer_activity_periods(_facts(spark, location))


def repeat_rate_by_delivery_delay(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return lifecycle.repeat_rate_by_delivery_delay(t, views.order_facts(t))


def revenue_restatement(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.revenue_restatement(load_tables(spark, location))


# Approximate answers
def approx_unique_customers(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_unique_customers(load_tables(spark, location))


def approx_monthly_active_persons(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_monthly_active_persons(_facts(spark, location))


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_facts(spark, location))


def approx_top_quintile_share(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_quintile_share(_facts(spark, location))


# Scripted runs and the conform job (they publish tables as a side effect)
def data_understanding_run(spark: SparkSession, location: str) -> DataFrame:
    return runs.data_understanding_run(spark, location)


def revenue_diagnosis_run(spark: SparkSession, location: str) -> DataFrame:
    return runs.revenue_diagnosis_run(spark, location)


def customer_behaviour_run(spark: SparkSession, location: str) -> DataFrame:
    return runs.customer_behaviour_run(spark, location)


def churn_analysis_run(spark: SparkSession, location: str) -> DataFrame:
    return runs.churn_analysis_run(spark, location)


def cost_leakage_run(spark: SparkSession, location: str) -> DataFrame:
    return runs.cost_leakage_run(spark, location)


def load_order_tables(spark: SparkSession, location: str) -> DataFrame:
    return conform.load_order_tables(spark, location)


# Streaming jobs, run until caught up with the files in ``location``
def streaming_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return jobs.streaming_monthly_revenue(spark, location)


def streaming_order_status_latest(spark: SparkSession, location: str) -> DataFrame:
    return jobs.streaming_order_status_latest(spark, location)


def streaming_status_events_by_day(spark: SparkSession, location: str) -> DataFrame:
    return jobs.streaming_status_events_by_day(spark, location)


# Learned analyses
def churn_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    return models.churn_risk_scores(_facts(spark, location))


def customer_value_forecast(spark: SparkSession, location: str) -> DataFrame:
    return models.customer_value_forecast(_facts(spark, location))


def monthly_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    return models.monthly_revenue_forecast(_facts(spark, location))


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    return models.customer_segments(_facts(spark, location))
