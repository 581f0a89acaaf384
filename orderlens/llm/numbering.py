"""Gapless numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

PART, SEQ = "__part", "__seq"


def with_places(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once, each with the task that wrote it and its place there."""
    return materialize(
        rows.withColumn(PART, F.spark_partition_id()).withColumn(SEQ, F.monotonically_increasing_id()), name
    )


def number_within(written: DataFrame, group: str, out: str) -> DataFrame:
    """Number the rows of each value of ``group`` from 0 without gaps, as column ``out``.

    ``written`` comes from ``with_places``.  Numbers are counted within (group,
    task), which no group can outgrow, and shifted by the rows that earlier tasks
    hold of the group.  Null is a group like any other; the order within a group
    is that of the input's partitions.
    """
    counts = written.groupBy(group, PART).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col(group).alias("__group"),
        F.col(PART).alias("__of"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__shift"),
    )
    local = F.row_number().over(Window.partitionBy(group, PART).orderBy(SEQ)) - 1
    same: Column = F.col(group).eqNullSafe(F.col("__group")) & (F.col(PART) == F.col("__of"))
    return (
        written.withColumn("__local", local)
        .join(shifts, same)
        .withColumn(out, (F.col("__local") + F.col("__shift")).cast("long"))
        .drop(PART, SEQ, "__local", "__group", "__of", "__shift")
    )
