"""Exact global ranking without a single-partition window.

``NTILE(k) OVER (ORDER BY spend DESC)`` and ``row_number()`` over a whole
table make Spark move every row into one partition.  Here the rows are range
partitioned on the full (unique) sort key, each range is numbered on its own,
and a tiny table of range sizes turns local numbers into global positions.
The sort key includes a unique tie-breaker, so even when a third of the rows
share one value the ranges stay balanced.

The ranged rows are checkpointed before the sizes are counted: the range an
individual row falls in is fixed once, so the counting pass and the numbering
pass always see the same assignment, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

POSITION = "_position"
TOTAL = "_total"


def _range_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_positions(df: DataFrame, order: list[Column], num_ranges: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and the row total.

    ``order`` must be a total order (end it with a unique column).  Adds the
    columns ``_position`` and ``_total``.
    """
    checkpoint_dir(df.sparkSession)
    n = num_ranges or _range_count(df)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per range: at most ``n`` rows, so broadcasting it is bounded.
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias(TOTAL),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_range")
        .withColumn(POSITION, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )


def ntile_bucket(position: str | Column, total: str | Column, buckets: int) -> Column:
    """Bucket of a 1-based position under ``NTILE(buckets)`` semantics.

    Buckets hold consecutive rows, differ in size by at most one, and the
    larger buckets come first.
    """
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    first = F.floor((p - 1) / (q + 1)) + 1
    rest = r + F.floor((p - big - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(p <= big, first).otherwise(rest).cast("int")


def top_share_size(total: str | Column, buckets: int) -> Column:
    """Size of the first ``NTILE(buckets)`` bucket: ``ceil(total / buckets)``."""
    n = F.col(total) if isinstance(total, str) else total
    return F.ceil(n / buckets)


def top_distinct_values(df: DataFrame, value: str, n: int) -> Column:
    """Scalar: the ``n``-th largest distinct ``value`` (the smallest kept).

    A top-k over distinct values: each partition keeps its own best ``n``
    before anything moves, so only ``n`` values per partition reach the final
    step.  NULL when ``df`` is empty.
    """
    top = df.select(value).distinct().orderBy(F.col(value).desc()).limit(n)
    return top.agg(F.min(value)).scalar()
