"""Approximate answers for very large inputs, with stated error bounds.

HyperLogLog sketches (``hll_sketch_agg``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are mergeable sketches: each task builds a
small sketch and only sketches move, so memory per group is bounded however
many rows or copies a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label, month_start
from orderlens.operators.revenue import person_spend
from orderlens.operators.views import PERSON, TS
from orderlens.sources.tables import Tables

# Binary logarithm of a distinct-count sketch's registers: a standard deviation of 0.4%,
# a fifth of the promised 2%, so that every month of a long series keeps it.
SKETCH_SIZE = 16
# Accuracy of the quantile summary: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _distinct_people() -> Column:
    """Aggregate: the estimated number of distinct people."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(PERSON, SKETCH_SIZE)).cast("long")


def approx_unique_customers(t: Tables) -> DataFrame:
    """Estimated distinct people among all customer records."""
    c = t.raw("customer_records")
    return c.agg(_distinct_people().alias("unique_customers"))


def approx_monthly_active_persons(facts: DataFrame) -> DataFrame:
    """Estimated distinct buyers per purchase month (the months are exact)."""
    g = facts.groupBy(month_start(TS).alias("m")).agg(_distinct_people().alias("active_persons"))
    return g.select(month_label("m").alias("order_month"), "active_persons")


def approx_order_value_quantiles(facts: DataFrame, quantiles: tuple[float, ...] = ORDER_VALUE_QUANTILES) -> DataFrame:
    """Approximate quantiles of delivered order value (rank error <= N / 10,000)."""
    q = facts.agg(
        F.percentile_approx(F.col("order_value").cast("double"), list(quantiles), QUANTILE_ACCURACY).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("v").alias("value"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast("double").alias("order_value")
    )


def approx_top_quintile_share(facts: DataFrame, buckets: int = 5) -> DataFrame:
    """Top-fifth revenue share from a spend quantile instead of a global rank.

    The spend at the ``1 - 1/buckets`` quantile splits the people; the top
    ``ceil(N / buckets)`` spend is the spend above the split plus the
    remaining places filled at the split value.  Two aggregates, no sort.
    """
    spend = person_spend(facts).select(F.col("spend").cast("double").alias("spend"))
    split = spend.agg(F.percentile_approx("spend", 1.0 - 1.0 / buckets, QUANTILE_ACCURACY)).scalar()
    s = spend.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("spend").alias("total"),
        F.sum(F.when(F.col("spend") > split, F.col("spend"))).alias("above"),
        F.count_if(F.col("spend") > split).alias("n_above"),
    )
    k = F.ceil(F.col("n") / buckets)
    top = F.coalesce(F.col("above"), F.lit(0.0)) + (k - F.col("n_above")) * split
    return s.select(
        F.round(top / F.nullif(F.col("total"), F.lit(0.0)) * 100, 2).alias("revenue_percentage")
    )
