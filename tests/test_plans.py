"""Plan shape: pushed filters, pruned scans, no cross products, no Python rows."""

from __future__ import annotations

import pytest

from orderlens import load_tables
from orderlens.operators import views
from orderlens.plans import at_location

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Jobs that write tables, run streams or fit models when called are checked
# in test_jobs; here every plain analysis is planned.
JOBS = ("load_order_tables", "churn_risk_scores", "monthly_revenue_forecast", "customer_segments", "expected_line_freight")
ALL = [
    name for name in dir(at_location)
    if not name.startswith("_") and callable(getattr(at_location, name))
    and getattr(getattr(at_location, name), "__module__", "") == at_location.__name__
    and name not in JOBS and not name.endswith("_run") and not name.startswith("streaming_")
]


@pytest.mark.parametrize("query", sorted(ALL))
def test_no_cartesian_or_row_udf(spark, query):
    df = getattr(at_location, query)(spark, data_dir("sf0.001"))
    assert "CartesianProduct" not in plan_text(df)
    assert "BroadcastNestedLoopJoin" not in plan_text(df)
    assert "BatchEvalPython" not in plan_text(df)
    if query != "customer_dimension":
        assert "ArrowEvalPython" not in plan_text(df)


def test_status_filter_reaches_the_scan(spark):
    df = views.order_revenue(load_tables(spark, data_dir("sf0.001")))
    text = plan_text(df)
    assert "EqualTo(order_status,delivered)" in text
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_status:string,order_purchase_timestamp" in (
        df._jdf.queryExecution().explainString(
            df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    )


def test_people_are_never_ranked_in_one_partition(spark):
    for query in ("top_quintile_share", "high_value_churned", "customer_revenue_deciles", "customer_rfm_scores"):
        df = getattr(at_location, query)(spark, data_dir("sf0.001"))
        text = df._jdf.queryExecution().optimizedPlan().toString()
        assert "ntile(" not in text
        for line in text.splitlines():
            if "row_number()" in line and "Window" in line:
                assert "_range" in line
