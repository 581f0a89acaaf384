"""Ranks, cuts and running totals of a distributed table, found by counting instead of sorting.

One aggregate counts the rows in buckets of the values' logarithm, a few thousand at
most.  Running totals over them tell which bucket the n-th row falls in; only the
distinct values of that bucket, about one percent of the value wide, are counted
singly.  No rows are sorted or sent through one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the value.
FINENESS = 64


def _bucket(value: Column) -> Column:
    """Whole number that never falls as the value rises."""
    size = F.floor(F.log2(F.abs(value).cast("double") + 1) * FINENESS)
    return F.when(value < 0, -size).otherwise(size)


def _holding(groups: DataFrame, by: str, n: Column) -> DataFrame:
    """The group that the n-th row falls in, largest first, with the rows and the sum above it."""
    above = Window.orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
    placed = groups.withColumns(
        {
            "above": F.col("above") + F.coalesce(F.sum("rows").over(above), F.lit(0)),
            "sum_above": F.col("sum_above") + F.coalesce(F.sum("sum").over(above), F.lit(0)),
        }
    )
    return placed.where((F.col("above") < n) & (F.col("above") + F.col("rows") >= n))


def nth_largest(df: DataFrame, value: str, n: Callable[[Column], Column]) -> DataFrame:
    """One row about the n-th largest ``value``; none if there are fewer rows.

    ``n`` makes the rank from the number of rows.  ``cut`` is the value, ``taken`` how
    many of the rows that equal it are among the first n, ``sum_top`` the sum of the
    first n values and ``sum_all`` that of all.  Rows without a value take no part.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.col(value).alias("value"), _bucket(F.col(value)).alias("bucket"))
    counts = [F.count(F.lit(1)).alias("rows"), F.sum("value").alias("sum")]
    everything = Window.partitionBy()
    buckets = rows.groupBy("bucket").agg(*counts).withColumns(
        {
            "n": n(F.sum("rows").over(everything)),
            "sum_all": F.sum("sum").over(everything),
            "above": F.lit(0).cast("long"),
            "sum_above": F.lit(0),
        }
    )
    known = ["n", "sum_all", "above", "sum_above"]
    bucket = _holding(buckets, "bucket", F.col("n")).select("bucket", *known)
    singly = rows.join(F.broadcast(bucket), "bucket").groupBy("value", *known).agg(*counts)
    taken = F.col("n") - F.col("above")
    return _holding(singly, "value", F.col("n")).select(
        F.col("value").alias("cut"),
        taken.alias("taken"),
        (F.col("sum_above") + taken * F.col("value")).alias("sum_top"),
        "sum_all",
    )


def among_largest(df: DataFrame, value: str, key: str, n: Callable[[Column], Column]) -> Column:
    """Whether a row is among the n with the largest ``value``, ties to the smaller ``key``, a unique whole number."""
    limit = nth_largest(df, value, n).select(F.struct("cut", "taken")).scalar()
    cut, taken = limit["cut"], limit["taken"]
    # The keys are added up with the rows; a few large ones are more than a long holds.
    equal = df.where(F.col(value) == cut).select((-F.col(key).cast("decimal(20,0)")).alias("key"))
    last_key = -nth_largest(equal, "key", lambda _: taken).select("cut").scalar()
    return (F.col(value) > cut) | ((F.col(value) == cut) & (F.col(key) <= last_key))


def running_totals(df: DataFrame, value: str) -> DataFrame:
    """One row per distinct ``value``: how many rows are larger, and what they and its own rows add up to.

    ``above`` counts the rows with a larger value, ``running`` is the sum of all rows
    that are at least as large and ``total`` that of all rows.  Running totals over the
    buckets are completed inside each bucket, so no task sees more than the distinct
    values of one bucket.  Rows without a value take no part.
    """
    counts = [F.sum("rows").alias("rows"), F.sum("sum").alias("sum")]
    values = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("sum"))
        .withColumn("bucket", _bucket(F.col(value)))
    )
    larger = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = values.groupBy("bucket").agg(*counts).select(
        "bucket",
        F.coalesce(F.sum("rows").over(larger), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("sum").over(larger), F.lit(0)).alias("sum_before"),
        F.sum("sum").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return values.join(F.broadcast(buckets), "bucket").select(
        value,
        (F.col("rows_before") + F.sum("rows").over(inside) - F.col("rows")).alias("above"),
        (F.col("sum_before") + F.sum("sum").over(inside)).alias("running"),
        "total",
    )
