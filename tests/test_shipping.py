"""The learned freight against the plain mean, on lines it has not seen."""

import pandas as pd
from pyspark.sql import functions as F

from orderlens import load_tables
from orderlens.operators import shipping
from orderlens.plans import at_location

from .conftest import data_dir


def test_estimates_halve_the_error_of_the_mean(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    lines = shipping.shipped_lines(t).select("order_id", "order_item_id", "order_purchase_timestamp")
    found = at_location.expected_line_freight(spark, data_dir("sf0.01")).join(lines, ["order_id", "order_item_id"]).toPandas()
    assert len(found) == lines.count() and found.notna().all().all()
    latest = found.order_purchase_timestamp.max()
    seen = found.order_purchase_timestamp <= latest - pd.Timedelta(days=90)
    plain = (found.freight_value[~seen] - found.freight_value[seen].mean()).abs().mean()
    assert found.excess_freight[~seen].abs().mean() <= 0.5 * plain


def test_odd_and_empty_tables(spark):
    t = load_tables(spark, data_dir("odd"))
    assert shipping.expected_line_freight(t).where(F.col("expected_freight").isNull()).isEmpty()
    none = t.with_tables(order_items=t.raw("order_items").limit(0))
    assert shipping.expected_line_freight(none).isEmpty()
