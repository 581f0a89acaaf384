"""Learned analyses join the order tables once, however often fitting passes over the result."""

from orderlens import load_tables
from orderlens.operators import models, shipping, views

from .conftest import data_dir


def counted(df):
    """The rows of ``df``, and a count of how many of them have been computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_churn_risk(spark):
    facts = views.order_facts(load_tables(spark, data_dir("sf0.001")))
    watched, seen = counted(facts)
    models.churn_risk_scores(watched).collect()
    assert seen.value == facts.count()


def test_segments(spark):
    facts = views.order_facts(load_tables(spark, data_dir("sf0.001")))
    watched, seen = counted(facts)
    models.customer_segments(watched).collect()
    assert seen.value == facts.count()


def test_line_freight(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    watched, seen = counted(t.raw("order_items"))
    shipping.expected_line_freight(t.with_tables(order_items=watched)).collect()
    assert seen.value == t.raw("order_items").count()
