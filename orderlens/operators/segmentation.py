"""Person-level segmentation: spend deciles, RFM scores, cohorts, lifetime rows.

Rankings over all people use the distributed exact rank in
:mod:`orderlens.functions.ranking`; cohorts work on distinct person-months,
so any window in here holds at most one row per month of one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_day_gap, month_label, month_start, months_between_starts
from orderlens.functions.money import count_percent
from orderlens.functions.ranking import POSITION, TOTAL, global_positions, ntile_bucket, top_share_size
from orderlens.operators.churn import as_of, churn_label
from orderlens.operators.revenue import person_spend, rank_by_spend
from orderlens.operators.views import PERSON, TS, with_facts


def customer_revenue_deciles(facts: DataFrame, buckets: int = 10) -> DataFrame:
    """Spend and cumulative share of each tenth of people ranked by spend."""
    ranked = rank_by_spend(person_spend(facts))
    d = ranked.withColumn("decile", ntile_bucket(POSITION, TOTAL, buckets))
    g = d.groupBy("decile").agg(F.count(F.lit(1)).alias("persons"), F.sum("spend").alias("revenue"))
    everything = Window.partitionBy()
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("revenue").over(everything).cast("double")
    return g.select(
        F.col("decile").cast("int").alias("decile"),
        F.col("persons").cast("long").alias("persons"),
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("revenue").cast("double") / total * 100).alias("share_pct"),
        (F.sum("revenue").over(upto).cast("double") / total * 100).alias("cumulative_share_pct"),
    ).orderBy("decile")


def cohort_retention_matrix(facts: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying in each later month."""
    pm = facts.select(PERSON, month_start(TS).alias("m")).distinct()
    pm = pm.withColumn("cohort", F.min("m").over(Window.partitionBy(PERSON)))
    sizes = pm.filter(F.col("m") == F.col("cohort")).groupBy("cohort").agg(F.count(PERSON).alias("cohort_size"))
    active = pm.groupBy("cohort", months_between_starts("m", "cohort").alias("months_since")).agg(
        F.count(PERSON).alias("active_persons")
    )
    j = active.join(sizes, "cohort")
    return j.select(
        month_label("cohort").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("active_persons").cast("long").alias("active_persons"),
        count_percent("active_persons", "cohort_size").alias("retention_pct"),
    )


def customer_rfm_scores(facts: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best) for every buyer.

    Each measure is ranked best first, ties by person, and cut into
    ``buckets`` near-equal consecutive groups; score = buckets + 1 - group.
    """
    spend = person_spend(facts)
    reference = as_of(spend, "last_order")
    p = spend.select(
        PERSON,
        F.datediff(reference.cast("date"), F.col("last_order").cast("date")).cast("int").alias("recency_days"),
        F.col("orders").cast("long").alias("frequency"),
        F.col("spend").alias("monetary"),
    )

    def score():
        return (F.lit(buckets + 1) - ntile_bucket(POSITION, TOTAL, buckets)).cast("int")

    r = global_positions(p, [F.col("recency_days").asc(), F.col(PERSON).asc()]).withColumn("r_score", score())
    r = r.drop(POSITION, TOTAL)
    f = global_positions(r, [F.col("frequency").desc(), F.col(PERSON).asc()]).withColumn("f_score", score())
    f = f.drop(POSITION, TOTAL)
    m = global_positions(f, [F.col("monetary").desc(), F.col(PERSON).asc()]).withColumn("m_score", score())
    return m.select(
        PERSON,
        "recency_days",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_segment"),
    )


def customer_lifetime_summary(facts: DataFrame, days: int = 90, buckets: int = 5) -> DataFrame:
    """One row per buyer: orders, spend, first/last purchase, gap, churn, top fifth."""
    spend = facts.groupBy(PERSON).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("order_value").alias("spend"),
        F.min(TS).alias("first_order"),
        F.max(TS).alias("last_order"),
    )
    ranked = global_positions(spend, [F.col("spend").desc(), F.col(PERSON).asc()])
    # The gaps between a person's orders add up to the days from the first to the last.
    mean_gap = calendar_day_gap("last_order", "first_order") / F.nullif(F.col("total_orders") - 1, F.lit(0))
    return ranked.select(
        PERSON,
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("spend").cast("double").alias("lifetime_revenue"),
        "first_order",
        "last_order",
        mean_gap.alias("avg_days_gap"),
        churn_label(F.col("last_order"), as_of(ranked, "last_order"), days).alias("customer_type"),
        (F.col(POSITION) <= top_share_size(TOTAL, buckets)).alias("in_top_fifth"),
    )


CUSTOMER_REVENUE_DECILES_SQL = with_facts("""
, s AS (SELECT customer_unique_id, SUM(order_value) AS spend FROM order_revenue GROUP BY 1)
, d AS (SELECT spend, NTILE(10) OVER (ORDER BY spend DESC, customer_unique_id) AS decile FROM s)
, g AS (SELECT decile, COUNT(*) AS persons, SUM(spend) AS revenue FROM d GROUP BY 1)
SELECT CAST(decile AS INTEGER) AS decile, persons, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) * 100 AS share_pct,
       CAST(SUM(revenue) OVER (ORDER BY decile) AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) * 100
         AS cumulative_share_pct
FROM g ORDER BY decile
""")

COHORT_RETENTION_MATRIX_SQL = with_facts("""
, pm AS (SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS m FROM order_revenue)
, c AS (SELECT customer_unique_id, MIN(m) AS cohort FROM pm GROUP BY 1)
, s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
, a AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, pm.m) AS INTEGER) AS months_since,
               COUNT(*) AS active_persons
        FROM pm JOIN c ON pm.customer_unique_id = c.customer_unique_id GROUP BY 1, 2)
SELECT strftime(a.cohort, '%Y-%m-01') AS cohort_month, a.months_since, s.cohort_size, a.active_persons,
       CAST(ROUND(CAST(a.active_persons AS DECIMAL(20,0)) * 100 / s.cohort_size, 2) AS DOUBLE) AS retention_pct
FROM a JOIN s ON a.cohort = s.cohort
""")

CUSTOMER_RFM_SCORES_SQL = with_facts("""
, d AS (SELECT MAX(order_purchase_timestamp) AS as_of FROM order_revenue)
, p AS (SELECT customer_unique_id,
               CAST(date_diff('day', CAST(MAX(order_purchase_timestamp) AS DATE), CAST(ANY_VALUE(d.as_of) AS DATE))
                    AS INTEGER) AS recency_days,
               COUNT(*) AS frequency, SUM(order_value) AS monetary
        FROM order_revenue, d GROUP BY 1)
, s AS (SELECT *,
          CAST(6 - NTILE(5) OVER (ORDER BY recency_days ASC, customer_unique_id) AS INTEGER) AS r_score,
          CAST(6 - NTILE(5) OVER (ORDER BY frequency DESC, customer_unique_id) AS INTEGER) AS f_score,
          CAST(6 - NTILE(5) OVER (ORDER BY monetary DESC, customer_unique_id) AS INTEGER) AS m_score
        FROM p)
SELECT customer_unique_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment
FROM s
""")

CUSTOMER_LIFETIME_SUMMARY_SQL = with_facts("""
, d AS (SELECT MAX(order_purchase_timestamp) AS as_of FROM order_revenue)
, g AS (SELECT customer_unique_id, order_purchase_timestamp,
               LAG(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id
                                                   ORDER BY order_purchase_timestamp, order_id) AS prev_ts
        FROM order_revenue)
, ag AS (SELECT customer_unique_id,
                AVG(date_diff('day', CAST(prev_ts AS DATE), CAST(order_purchase_timestamp AS DATE))) AS avg_days_gap
         FROM g WHERE prev_ts IS NOT NULL GROUP BY 1)
, p AS (SELECT customer_unique_id, COUNT(*) AS total_orders, SUM(order_value) AS spend,
               MIN(order_purchase_timestamp) AS first_order, MAX(order_purchase_timestamp) AS last_order
        FROM order_revenue GROUP BY 1)
, r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY spend DESC, customer_unique_id) AS pos, COUNT(*) OVER () AS n FROM p)
SELECT r.customer_unique_id, r.total_orders, CAST(r.spend AS DOUBLE) AS lifetime_revenue, r.first_order,
       r.last_order, ag.avg_days_gap,
       CASE WHEN r.last_order < d.as_of - INTERVAL 90 DAY THEN 'Churned Customer' ELSE 'Active Customer' END
         AS customer_type,
       r.pos <= CEIL(r.n / 5.0) AS in_top_fifth
FROM r LEFT JOIN ag ON r.customer_unique_id = ag.customer_unique_id, d
""")
