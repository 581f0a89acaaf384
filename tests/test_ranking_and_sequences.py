"""The distributed rank equals a global window; the bucketed lookup equals LAG."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.functions.ranking import POSITION, TOTAL, global_positions, ntile_bucket, top_distinct_values
from orderlens.functions.sequences import with_previous


def _spend(spark, n, distinct_values):
    return spark.range(n).select(
        F.col("id").alias("person"), (F.col("id") * 7919 % distinct_values).cast("decimal(18,2)").alias("spend")
    )


@pytest.mark.parametrize("n,values,buckets", [(0, 1, 5), (3, 3, 5), (7, 2, 5), (1003, 4, 5), (1003, 1003, 10)])
def test_positions_and_ntile_match_global_window(spark, n, values, buckets):
    df = _spend(spark, n, values)
    order = [F.col("spend").desc(), F.col("person").asc()]
    ours = global_positions(df, order, num_ranges=4).select(
        "person", POSITION, ntile_bucket(POSITION, TOTAL, buckets).alias("bucket")
    )
    w = Window.orderBy(*order)
    plain = df.select("person", F.row_number().over(w).alias(POSITION), F.ntile(buckets).over(w).alias("bucket"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.collect()))


def test_ranges_stay_balanced_when_one_value_dominates(spark):
    # A third of the people share one spend value.
    df = spark.range(3000).select(
        F.col("id").alias("person"),
        F.when(F.col("id") % 3 == 0, F.lit(50)).otherwise(F.col("id")).cast("decimal(18,2)").alias("spend"),
    )
    ranged = df.repartitionByRange(6, F.col("spend").desc(), F.col("person").asc())
    sizes = [r[1] for r in ranged.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3000 / 3
    pos = global_positions(df, [F.col("spend").desc(), F.col("person").asc()], num_ranges=6)
    assert sorted(r[0] for r in pos.select(POSITION).collect()) == list(range(1, 3001))


def test_top_distinct_values(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 4.0), (4, 3.0), (5, 1.0)], "k int, v double")
    threshold = top_distinct_values(df, "v", 2)
    assert sorted(r.k for r in df.filter(F.col("v") >= threshold).collect()) == [1, 2, 3]


def test_previous_row_matches_lag_with_a_hot_key(spark):
    # Key 0 holds a third of the rows, spread over many days.
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        (F.lit("2021-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), (F.col("id") * 37) % 2000))
        .alias("ts"),
        F.col("id").alias("oid"),
        (F.col("id") % 13).alias("v"),
    )
    ours = with_previous(rows, "k", ["ts", "oid"], ["oid", "v"], F.col("ts").cast("date"))
    w = Window.partitionBy("k").orderBy("ts", "oid")
    plain = rows.select("k", "ts", "oid", "v", F.lag("oid").over(w).alias("prev_oid"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.collect()))
