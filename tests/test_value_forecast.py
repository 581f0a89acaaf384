"""The spend forecast against what people really spent after the cutoff."""

import pytest

from orderlens.operators.models import customer_value_forecast
from orderlens.operators.views import with_facts
from orderlens.plans import at_location

from .conftest import data_dir, duck

SPENT_SQL = with_facts("""
SELECT customer_unique_id, SUM(order_value)::DOUBLE AS spent FROM order_revenue
WHERE order_purchase_timestamp > (SELECT MAX(order_purchase_timestamp) - INTERVAL 90 DAY FROM order_revenue) GROUP BY 1
""")
BUYERS_SQL = with_facts("""
SELECT COUNT(DISTINCT customer_unique_id) FROM order_revenue
WHERE order_purchase_timestamp <= (SELECT MAX(order_purchase_timestamp) - INTERVAL 90 DAY FROM order_revenue)
""")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_finds_the_later_spend(spark, folder):
    found = at_location.customer_value_forecast(spark, data_dir(folder)).toPandas()
    assert found.customer_unique_id.is_unique and (found.expected_spend >= 0).all()
    assert len(found) == duck(data_dir(folder)).execute(BUYERS_SQL).fetchall()[0][0]
    real = found.merge(duck(data_dir(folder)).execute(SPENT_SQL).df(), how="left").fillna({"spent": 0.0})
    assert 0.4 <= real.expected_spend.sum() / real.spent.sum() <= 2.5
    best = real.sort_values(["expected_spend", "customer_unique_id"], ascending=[False, True]).head(-(-len(real) // 5))
    assert best.spent.sum() >= 0.8 * real.spent.sum()


def test_nobody_to_learn_from(spark):
    """Made-up orders: one person's first order lies before the cutoff, and nobody came back before it."""
    facts = spark.sql("""
        SELECT * FROM VALUES (1L, 10L, TIMESTAMP_NTZ '2021-01-01 00:00:00', 5.00BD), (2L, 11L, TIMESTAMP_NTZ '2021-12-01 00:00:00', 7.00BD)
        AS f(customer_unique_id, order_id, order_purchase_timestamp, order_value)""")
    assert customer_value_forecast(facts).collect() == [(1, 0.0)]
    assert customer_value_forecast(facts.limit(0)).collect() == []
