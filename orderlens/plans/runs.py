"""The five analysis scripts as single runs that publish every result.

``data_understanding_run`` profiles the tables and publishes the three
analytical views; the other runs always start from the base tables of their own
location, whatever other runs have published.  Each returns one row per table
written with its row count.  Constants are parameters whose defaults are
the analyses' standard values.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import behaviour, churn, freight, profiling, revenue, views
from orderlens.operators.views import PERSON, TS
from orderlens.plans.store import DEFAULT_DATABASE, publish, read_published, run_report
from orderlens.sources.tables import Tables, load_tables

AMOUNTS = ("total_freight", "total_price", "net_value", "order_value")


def facts_from_published(published: DataFrame) -> DataFrame:
    """Turn the published fact table back into exact decimals.

    Amounts are published as doubles of whole cents, which convert back to
    ``decimal`` without loss, so sums stay independent of partitioning.
    """
    return published.select(
        *[F.col(c).cast("decimal(20,2)").alias(c) if c in AMOUNTS else F.col(c) for c in published.columns]
    )


def located(t: Tables, facts: DataFrame) -> DataFrame:
    where = t.customers("customer_state", "customer_city").select("customer_id", "customer_state", "customer_city")
    return facts.join(where, "customer_id")


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Compute ``df`` once for all results of a run.

    The rows stay on the executors' disks, partitioned as they were computed, until
    the run ends.  What an executor loses is computed again.
    """
    df = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def data_understanding_run(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Profile the raw tables and publish the order revenue, behaviour and monthly views."""
    t = load_tables(spark, location)
    counts = []
    for name, fn in (
        ("table_inventory", profiling.table_inventory),
        ("column_profile", profiling.column_profile),
        ("order_date_range", profiling.order_date_range),
        ("order_status_counts", profiling.order_status_counts),
        ("unique_customers", profiling.unique_customers),
        ("total_revenue", profiling.total_revenue),
        ("avg_order_value", profiling.avg_order_value),
        ("missing_product_category", profiling.missing_product_category),
        ("missing_customer_city", profiling.missing_customer_city),
    ):
        counts.append((name, publish(fn(t), name, database)))
    counts.append(("order_revenue", publish(views.order_revenue(t), "order_revenue", database)))
    facts = facts_from_published(read_published(spark, "order_revenue", database))
    counts.append(("customer_behaviour", publish(views.customer_behaviour(facts), "customer_behaviour", database)))
    counts.append(("monthly_revenue", publish(views.monthly_revenue(facts), "monthly_revenue", database)))
    return run_report(spark, counts)


def revenue_diagnosis_run(
    spark: SparkSession,
    location: str,
    database: str = DEFAULT_DATABASE,
    top_n: int = 10,
    buckets: int = 5,
    pareto_share: float = 0.80,
) -> DataFrame:
    """Growth, order value, first vs repeat, top customers, concentration, location, Pareto."""
    t = load_tables(spark, location)
    columns = (PERSON, "customer_id", "order_id", TS, "order_value")
    with kept(views.order_facts(t).select(*columns)) as facts:
        results = {
            "revenue_growth": revenue.revenue_growth(facts),
            "monthly_aov": revenue.monthly_aov(facts),
            "first_vs_repeat_revenue": revenue.first_vs_repeat_revenue(facts, key="customer_id"),
            "top_customers": revenue.top_customers(facts, n=top_n, key="customer_id"),
            "top_quintile_share": revenue.top_quintile_share(facts, buckets=buckets),
            "revenue_by_location": revenue.revenue_by_location(located(t, facts)),
            "pareto_categories": revenue.pareto_categories(t, share=pareto_share),
        }
        return run_report(spark, [(name, publish(df, name, database)) for name, df in results.items()])


def customer_behaviour_run(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Orders per customer, one-time customers, falling order values and order gaps."""
    t = load_tables(spark, location)
    facts = views.order_facts(t)
    results = {
        "orders_per_customer": behaviour.orders_per_customer(facts),
        "one_time_customers": behaviour.one_time_customers(facts),
        "declining_customers": behaviour.declining_customers(facts),
        "order_gaps": behaviour.order_gaps(facts),
        "avg_order_gap": behaviour.avg_order_gap(facts),
    }
    return run_report(spark, [(name, publish(df, name, database)) for name, df in results.items()])


def churn_analysis_run(
    spark: SparkSession,
    location: str,
    database: str = DEFAULT_DATABASE,
    days: int = 90,
    horizon: int = 3,
    buckets: int = 5,
) -> DataFrame:
    """Churn labels, monthly churn and rate, revenue lost, high-value churners, retention.

    The as-of time comes from the data and is recorded on every result table
    as the ``as_of`` table property.
    """
    t = load_tables(spark, location)
    with kept(views.order_facts(t).select(PERSON, "order_id", TS, "order_value")) as facts:
        as_of_value = facts.agg(F.max(TS)).first()[0]
        props = {"as_of": str(as_of_value), "churn_days": str(days)}
        results = {
            "churn_status": churn.churn_status(facts, days),
            "monthly_churn_count": churn.monthly_churn_count(facts, days),
            "monthly_churn_rate": churn.monthly_churn_rate(facts, days),
            "churn_revenue_lost": churn.churn_revenue_lost(facts, days, horizon),
            "high_value_churned": churn.high_value_churned(facts, days, buckets),
            "monthly_retention": churn.monthly_retention(facts),
        }
        return run_report(spark, [(n, publish(df, n, database, properties=props)) for n, df in results.items()])


def cost_leakage_run(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Freight above price, freight share by category and city, low-revenue high-freight, losses."""
    t = load_tables(spark, location)
    results = {
        "freight_exceeds_price": freight.freight_exceeds_price(t),
        "freight_share_by_category": freight.freight_share_by_category(t),
        "freight_share_by_city": freight.freight_share_by_city(views.order_facts(t, ("customer_state", "customer_city"))),
        "low_revenue_high_freight": freight.low_revenue_high_freight(t),
        "negative_value_orders": freight.negative_value_orders(t),
    }
    return run_report(spark, [(name, publish(df, name, database)) for name, df in results.items()])
