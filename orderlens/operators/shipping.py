"""What shipping a line should cost, learned from earlier orders."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import minus_days
from orderlens.operators.views import TS
from orderlens.session import checkpoint_dir
from orderlens.sources.tables import Tables

SIDES = ("product_length_cm", "product_height_cm", "product_width_cm")
MEASURES = ("weight", "volume")


def shipped_lines(t: Tables) -> DataFrame:
    """Delivered lines with their package's measures and the buyer's state; both may be missing."""
    volume = F.lit(1.0)
    for side in SIDES:
        volume = volume * F.col(side) / 10
    packages = t.products("product_weight_g", *SIDES).select(
        "product_id", (F.col("product_weight_g") / 1000).alias("weight"), volume.alias("volume")
    )
    return (
        t.items("product_id", "freight_value")
        .join(t.orders("customer_id", TS, delivered_only=True), "order_id")
        .join(packages, "product_id", "left")
        .join(t.customers("customer_state"), "customer_id", "left")
        .select(
            "order_id",
            "order_item_id",
            TS,
            F.col("freight_value").cast("double").alias("freight_value"),
            *MEASURES,
            F.coalesce("customer_state", F.lit("unknown")).alias("state"),
            F.col("weight").isNull().cast("double").alias("unmeasured"),
        )
    )


def expected_line_freight(t: Tables, days: int = 90) -> DataFrame:
    """Every delivered line's freight, the learned estimate, and how much more was charged.

    The estimate is linear in weight and volume, with a rate per kilogram for each
    state.  It learns from orders placed up to ``days`` days before the latest one, so
    the lines since then show how well it holds.  Missing measures count as average.
    Without any earlier orders the estimate is 0.  The joined lines are kept, since
    fitting passes over them several times.
    """
    checkpoint_dir(t.spark)
    lines = shipped_lines(t).checkpoint()
    latest = lines.agg(F.max(TS)).scalar()
    earlier = lines.where(F.col(TS) <= minus_days(latest, days))
    columns = ["order_id", "order_item_id", "freight_value"]
    if earlier.where("weight is not null and volume is not null").isEmpty():
        expected, scored = F.lit(0.0), lines
    else:
        model = Pipeline(
            stages=[
                Imputer(inputCols=list(MEASURES), outputCols=[f"{m}_known" for m in MEASURES]),
                RFormula(
                    formula="freight_value ~ weight_known + volume_known + unmeasured + state + weight_known:state",
                    handleInvalid="keep",
                ),
                LinearRegression(regParam=0.01, solver="normal", predictionCol="estimate"),
            ]
        ).fit(earlier)
        expected, scored = F.greatest("estimate", F.lit(0.0)), model.transform(lines)
    return scored.select(*columns, expected.alias("expected_freight")).withColumn(
        "excess_freight", F.col("freight_value") - F.col("expected_freight")
    )
