"""Customer behaviour: order counts, one-time buyers, gaps, falling values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_day_gap
from orderlens.functions.sequences import with_previous
from orderlens.operators.views import PERSON, TS, with_facts


def _order_counts(facts: DataFrame, key: str) -> DataFrame:
    """Orders per key; rows that stand for several orders say so in the column ``orders``."""
    number = F.sum("orders") if "orders" in facts.columns else F.count("order_id")
    return facts.groupBy(key).agg(number.alias("order_count"))


def orders_per_customer(facts: DataFrame, key: str = "customer_id") -> DataFrame:
    """Delivered orders per key, most first.

    ``key="customer_id"`` counts per customer record; a source that issues a
    new record per order then shows one order each.  Use
    ``key="customer_unique_id"`` to count per person.  Takes the order facts or their
    totals per month (:func:`record_months`).
    """
    return _order_counts(facts, key).orderBy(F.col("order_count").desc())


def one_time_customers(facts: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys with exactly one delivered order, from the order facts or their totals per month."""
    return _order_counts(facts, key).filter(F.col("order_count") == 1)


def person_history(facts: DataFrame) -> DataFrame:
    """Each order with the person's previous order (time, id, value).

    Orders are sequenced by purchase time, equal times by ``order_id``.  The
    lookup is bucketed by purchase day, so one very active person does not
    end up in a single task.
    """
    return with_previous(
        facts.select(PERSON, "order_id", TS, "order_value"),
        key=PERSON,
        order=[TS, "order_id"],
        carry=[TS, "order_id", "order_value"],
        bucket=F.col(TS).cast("date"),
    )


def order_gaps(facts: DataFrame) -> DataFrame:
    """Calendar days between consecutive delivered orders of each person."""
    h = person_history(facts)
    return (
        h.filter(F.col("prev_order_id").isNotNull())
        .select(
            PERSON,
            "order_id",
            calendar_day_gap(TS, "prev_" + TS).cast("long").alias("days_gap"),
        )
        .orderBy(PERSON)
    )


def avg_order_gap(facts: DataFrame) -> DataFrame:
    """Mean gap in days per person with at least two orders.

    The gaps add up to the days between first and last order, so one mergeable
    aggregate gives the mean without looking at any order's predecessor.
    """
    people = facts.groupBy(PERSON).agg(F.count(F.lit(1)).alias("orders"), F.min(TS).alias("first"), F.max(TS).alias("last"))
    mean = calendar_day_gap("last", "first") / (F.col("orders") - 1)
    return people.where("orders > 1").select(PERSON, mean.alias("avg_days_gap")).orderBy(PERSON)


def declining_customers(facts: DataFrame, min_orders: int = 3) -> DataFrame:
    """People with at least ``min_orders`` orders, each cheaper than the last.

    An equal consecutive pair disqualifies.  Equal purchase times are ordered
    by ``order_id`` so the answer does not depend on the data's layout.
    """
    h = person_history(facts)
    has_prev = F.col("prev_order_id").isNotNull()
    not_lower = has_prev & ~(F.col("order_value") < F.col("prev_order_value"))
    per_person = h.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(not_lower).alias("breaks"),
    )
    return per_person.filter((F.col("orders") >= min_orders) & (F.col("breaks") == 0)).select(PERSON)


def _counts_sql(key: str, having: str = "") -> str:
    return with_facts(f"""
SELECT {key}, COUNT(order_id) AS order_count FROM order_revenue GROUP BY {key} {having}
""")


ORDERS_PER_CUSTOMER_SQL = _counts_sql("customer_id")
ORDERS_PER_PERSON_SQL = _counts_sql("customer_unique_id")
ONE_TIME_CUSTOMERS_SQL = _counts_sql("customer_id", "HAVING COUNT(order_id) = 1")
ONE_TIME_PERSONS_SQL = _counts_sql("customer_unique_id", "HAVING COUNT(order_id) = 1")
