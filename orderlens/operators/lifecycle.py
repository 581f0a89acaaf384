"""How buyers come, stay, lapse and return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_day_gap, minus_days, month_label, month_start, plus_days
from orderlens.functions.money import count_percent
from orderlens.operators.behaviour import person_history
from orderlens.operators.churn import as_of
from orderlens.operators.sales import in_doubles, purchase_month
from orderlens.operators.views import PERSON, TS, with_facts
from orderlens.sources.tables import Tables


def monthly_revenue_bridge(facts: DataFrame) -> DataFrame:
    """Each month's change in revenue, split into new, returning, growing, shrinking and lost buyers.

    A person has one row per month, so looking back at the month before stays small
    for any buyer.  What lost buyers spent is the rest of the previous month.
    """
    spend = facts.groupBy(PERSON, month_start(TS).alias("month")).agg(F.sum("order_value").alias("spend"))
    months = spend.groupBy("month").agg(F.sum("spend").alias("revenue"))
    in_time = Window.orderBy("month")  # one row per month
    months = months.select(
        "month",
        "revenue",
        F.lag("month").over(in_time).alias("month_before"),
        F.coalesce(F.lag("revenue").over(in_time), F.lit(0)).alias("previous_revenue"),
    )
    own = Window.partitionBy(PERSON).orderBy("month")
    rows = spend.select(
        "month", "spend", F.lag("month").over(own).alias("last_month"), F.lag("spend").over(own).alias("last_spend")
    ).join(F.broadcast(months.select("month", "month_before")), "month")
    stayed = F.col("last_month") == F.col("month_before")
    change = F.col("spend") - F.col("last_spend")
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
    parts = rows.groupBy("month").agg(
        total(F.col("last_month").isNull(), F.col("spend")).alias("new_revenue"),
        total(F.col("last_month") < F.col("month_before"), F.col("spend")).alias("returned_revenue"),
        total(stayed & (change > 0), change).alias("expansion_revenue"),
        total(stayed & (change < 0), change).alias("contraction_revenue"),
        total(stayed, F.col("last_spend")).alias("kept"),
    )
    amounts = ("previous_revenue", "new_revenue", "returned_revenue", "expansion_revenue", "contraction_revenue", "lost_revenue", "revenue")
    bridge = parts.join(months, "month").withColumn("lost_revenue", F.col("kept") - F.col("previous_revenue"))
    return in_doubles(bridge, *amounts).select(month_label("month").alias("order_month"), *amounts)


def repeat_purchase_curve(facts: DataFrame) -> DataFrame:
    """The share of buyers who order again within any number of days, by the Kaplan-Meier estimate.

    People who have not come back yet count for as long as they have been watched.
    Only the first two orders of a person take part.
    """
    order = Window.partitionBy(PERSON).orderBy(TS, "order_id")
    first_two = facts.select(PERSON, "order_id", TS).withColumn("place", F.row_number().over(order)).where("place <= 2")
    people = first_two.groupBy(PERSON).agg(
        F.min(TS).alias("first"), F.max(TS).alias("second"), (F.count(F.lit(1)) == 2).alias("came_back")
    )
    watched = F.when(F.col("came_back"), F.col("second")).otherwise(as_of(facts))
    days = people.groupBy(calendar_day_gap(watched, "first").alias("days_since_first")).agg(
        F.count(F.lit(1)).alias("people"), F.count_if("came_back").alias("repeated")
    )
    later = Window.orderBy(F.desc("days_since_first"))  # one row per number of days
    steps = days.withColumn("at_risk", F.sum("people").over(later)).where("repeated > 0")
    stayed_away = F.product(1 - F.col("repeated") / F.col("at_risk")).over(Window.orderBy("days_since_first"))
    return steps.select("days_since_first", "at_risk", "repeated", (1 - stayed_away).alias("repeat_share"))


def customer_activity_periods(facts: DataFrame, days: int = 90) -> DataFrame:
    """Every stretch of a buyer's orders without a gap of more than ``days`` days.

    A person starts few periods, whatever their number of orders.  So only the starts
    are numbered, and the orders are then totalled between them.
    """
    history = person_history(facts)
    before = F.col("prev_" + TS)
    starts = history.where(before.isNull() | (F.col(TS) > plus_days(before, days))).select(PERSON, F.col(TS).alias("start"))
    own = Window.partitionBy(PERSON).orderBy("start")
    starts = starts.select(
        PERSON, "start", F.lead("start").over(own).alias("next_start"), F.row_number().over(own).alias("period_no")
    )
    inside = (F.col(TS) >= F.col("start")) & (F.col("next_start").isNull() | (F.col(TS) < F.col("next_start")))
    periods = (
        facts.select(PERSON, TS, "order_value")
        .join(starts, PERSON)
        .where(inside)
        .groupBy(PERSON, "period_no", F.col("next_start").isNotNull().alias("came_back"))
        .agg(
            F.min(TS).alias("first_order"),
            F.max(TS).alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_value").cast("double").alias("revenue"),
        )
    )
    previous = F.lag("last_order").over(Window.partitionBy(PERSON).orderBy("period_no"))
    return periods.select(
        PERSON, "period_no", "first_order", "last_order", "orders", "revenue",
        calendar_day_gap("first_order", previous).alias("days_away"),
        (F.col("came_back") | (F.col("last_order") < minus_days(as_of(facts), days))).alias("lapsed"),
    )


def repeat_rate_by_delivery_delay(t: Tables, facts: DataFrame, days: int = 90) -> DataFrame:
    """The share of first-time buyers who order again within ``days`` days, by how late the first order came."""
    arrived, promised = "order_delivered_customer_date", "order_estimated_delivery_date"
    first = facts.groupBy(PERSON).agg(F.min(F.struct(TS, "order_id"))["order_id"].alias("order_id"))
    people = (
        first.join(t.orders(arrived, promised, delivered_only=True), "order_id")
        .where(F.col(arrived) <= minus_days(as_of(facts), days))
        .select(PERSON, F.col("order_id").alias("first_id"), arrived, calendar_day_gap(arrived, promised).alias("days_late"))
    )
    in_time = (F.col(TS) > F.col(arrived)) & (F.col(TS) <= plus_days(arrived, days)) & (F.col("order_id") != F.col("first_id"))
    back = facts.select(PERSON, "order_id", TS).join(people, PERSON).where(in_time)
    back = back.groupBy(PERSON).agg(F.lit(1).alias("back"))
    return (
        people.join(back, PERSON, "left")
        .groupBy("days_late")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count("back").alias("repeat_buyers"))
        .withColumn("repeat_pct", count_percent("repeat_buyers", "buyers"))
    )


def revenue_restatement(t: Tables) -> DataFrame:
    """Monthly revenue as reported by the order snapshot, and as status events correct it."""
    lines = t.items("price", "freight_value").groupBy("order_id")
    value = lines.agg(F.sum(F.col("price") + F.col("freight_value")).alias("value"))
    is_status = lambda status: F.col("order_status") == status
    seen = t.status_updates("order_id", "order_status").groupBy("order_id").agg(
        F.bool_or(is_status("delivered")).alias("delivered"), F.bool_or(is_status("canceled")).alias("canceled")
    )
    known = t.customers(PERSON).select("customer_id")
    orders = t.orders("customer_id", "order_status", TS).join(known, "customer_id").join(value, "order_id")
    either = lambda status, event: is_status(status) | F.coalesce(event, F.lit(False))
    judged = orders.join(seen, "order_id", "left").select(
        purchase_month().alias("order_month"),
        "value",
        is_status("delivered").alias("reported"),
        (either("delivered", F.col("delivered")) & ~either("canceled", F.col("canceled"))).alias("final"),
    )
    total = lambda condition: F.coalesce(F.sum(F.when(F.expr(condition), F.col("value"))), F.lit(0)).cast("double")
    return judged.where("reported or final").groupBy("order_month").agg(
        total("reported").alias("reported_revenue"),
        total("final and not reported").alias("added_revenue"),
        total("reported and not final").alias("removed_revenue"),
        total("final").alias("restated_revenue"),
        F.count_if(F.expr("reported <> final")).alias("changed_orders"),
    )


MONTHLY_REVENUE_BRIDGE_SQL = with_facts("""
, spend AS (
  SELECT customer_unique_id AS who, date_trunc('month', order_purchase_timestamp) AS m, SUM(order_value) AS v
  FROM order_revenue GROUP BY 1, 2
), months AS (SELECT m, LAG(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT m FROM spend)),
moves AS (
  SELECT months.m, COALESCE(a.v, 0) AS now, COALESCE(b.v, 0) AS before, a.who IS NOT NULL AS buys, b.who IS NOT NULL AS bought,
         EXISTS (SELECT 1 FROM spend e WHERE e.who = a.who AND e.m < months.m) AS known
  FROM months JOIN spend a ON a.m = months.m LEFT JOIN spend b ON b.who = a.who AND b.m = months.p
  UNION ALL
  SELECT months.m, 0, b.v, FALSE, TRUE, TRUE FROM months JOIN spend b ON b.m = months.p
  WHERE NOT EXISTS (SELECT 1 FROM spend a WHERE a.who = b.who AND a.m = months.m)
)
SELECT strftime(m, '%Y-%m-01') AS order_month, SUM(before)::DOUBLE AS previous_revenue,
       COALESCE(SUM(now) FILTER (NOT known), 0)::DOUBLE AS new_revenue,
       COALESCE(SUM(now) FILTER (known AND buys AND NOT bought), 0)::DOUBLE AS returned_revenue,
       COALESCE(SUM(now - before) FILTER (buys AND bought AND now > before), 0)::DOUBLE AS expansion_revenue,
       COALESCE(SUM(now - before) FILTER (buys AND bought AND now < before), 0)::DOUBLE AS contraction_revenue,
       COALESCE(-SUM(before) FILTER (NOT buys), 0)::DOUBLE AS lost_revenue, SUM(now)::DOUBLE AS revenue
FROM moves GROUP BY m
""")

REPEAT_PURCHASE_CURVE_SQL = with_facts("""
, ranked AS (
  SELECT customer_unique_id AS who, order_purchase_timestamp::DATE AS day,
         ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS n
  FROM order_revenue
), people AS (
  SELECT COALESCE(b.day, (SELECT MAX(day) FROM ranked)) - a.day AS days, b.day IS NOT NULL AS again
  FROM ranked a LEFT JOIN ranked b ON b.who = a.who AND b.n = 2 WHERE a.n = 1
), steps AS (
  SELECT d.days, (SELECT COUNT(*) FROM people p WHERE p.days >= d.days) AS at_risk,
         (SELECT COUNT(*) FROM people p WHERE p.days = d.days AND again) AS repeated
  FROM (SELECT DISTINCT days FROM people WHERE again) d
)
SELECT days::INT AS days_since_first, at_risk, repeated,
       1 - (SELECT PRODUCT(1 - e.repeated / e.at_risk) FROM steps e WHERE e.days <= s.days) AS repeat_share
FROM steps s
""")

CUSTOMER_ACTIVITY_PERIODS_SQL = with_facts("""
, marked AS (
  SELECT *, COALESCE(order_purchase_timestamp - LAG(order_purchase_timestamp) OVER own > INTERVAL 90 DAY, TRUE) AS begins
  FROM order_revenue WINDOW own AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
), numbered AS (
  SELECT *, SUM(begins::INT) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS period_no FROM marked
), periods AS (
  SELECT customer_unique_id, period_no::INT AS period_no, MIN(order_purchase_timestamp) AS first_order,
         MAX(order_purchase_timestamp) AS last_order, COUNT(*) AS orders, SUM(order_value)::DOUBLE AS revenue
  FROM numbered GROUP BY 1, 2
)
SELECT *, (first_order::DATE - LAG(last_order::DATE) OVER own)::INT AS days_away,
       LEAD(period_no) OVER own IS NOT NULL
       OR last_order < (SELECT MAX(last_order) FROM periods) - INTERVAL 90 DAY AS lapsed
FROM periods WINDOW own AS (PARTITION BY customer_unique_id ORDER BY period_no)
""")

REPEAT_RATE_BY_DELIVERY_DELAY_SQL = with_facts("""
, firsts AS (
  SELECT DISTINCT ON (customer_unique_id) customer_unique_id AS who, order_id, order_delivered_customer_date AS came,
         order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late
  FROM order_revenue JOIN (SELECT DISTINCT order_id, order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders)
  USING (order_id) ORDER BY customer_unique_id, order_purchase_timestamp, order_id
), judged AS (
  SELECT days_late, EXISTS (SELECT 1 FROM order_revenue r WHERE r.customer_unique_id = who AND r.order_id <> f.order_id
    AND r.order_purchase_timestamp > came AND r.order_purchase_timestamp <= came + INTERVAL 90 DAY) AS again
  FROM firsts f WHERE came <= (SELECT MAX(order_purchase_timestamp) FROM order_revenue) - INTERVAL 90 DAY
)
SELECT days_late::INT AS days_late, COUNT(*) AS buyers, COUNT(*) FILTER (again) AS repeat_buyers,
       ROUND(COUNT(*) FILTER (again) * 100.0 / COUNT(*), 2)::DOUBLE AS repeat_pct
FROM judged GROUP BY 1
""")

REVENUE_RESTATEMENT_SQL = """
WITH states AS (
  SELECT order_id, order_status FROM shop_orders UNION SELECT order_id, order_status FROM order_status_updates
), orders AS (
  SELECT strftime(ANY_VALUE(order_purchase_timestamp), '%Y-%m-01') AS order_month, SUM(price + freight_value) AS v,
         ANY_VALUE(o.order_status) = 'delivered' AS reported,
         EXISTS (SELECT 1 FROM states s WHERE s.order_id = o.order_id AND s.order_status = 'delivered')
         AND NOT EXISTS (SELECT 1 FROM states s WHERE s.order_id = o.order_id AND s.order_status = 'canceled') AS final
  FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
  WHERE customer_id IN (SELECT customer_id FROM customer_records) GROUP BY o.order_id
)
SELECT order_month, COALESCE(SUM(v) FILTER (reported), 0)::DOUBLE AS reported_revenue,
       COALESCE(SUM(v) FILTER (final AND NOT reported), 0)::DOUBLE AS added_revenue,
       COALESCE(SUM(v) FILTER (reported AND NOT final), 0)::DOUBLE AS removed_revenue,
       COALESCE(SUM(v) FILTER (final), 0)::DOUBLE AS restated_revenue, COUNT(*) FILTER (reported <> final) AS changed_orders
FROM orders WHERE reported OR final GROUP BY 1
"""
