"""The previous row of a key's ordered history, safe for very hot keys.

``LAG(x) OVER (PARTITION BY person ORDER BY ts)`` sends all of one person's
rows to one task.  A reseller account, or any key holding a large share of
the rows, then becomes a single straggler that has to buffer its whole
history.  Here the history is cut into time buckets (calendar days by
default): rows are numbered inside ``(key, bucket)``, and only the first row
of a bucket looks up the last row of the key's previous non-empty bucket in a
small per-bucket summary.  The result equals the plain window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry`` from the preceding row.

    ``order`` must order a key's rows totally (end it with a unique column)
    and ``bucket`` must be non-decreasing along that order within a key,
    e.g. the calendar day of the timestamp that leads ``order``.  Columns of
    the first row of a key are NULL.
    """
    b = "_seq_bucket"
    base = df.withColumn(b, bucket)
    payload = F.struct(*[F.col(c) for c in carry])
    sort_key = F.struct(*[F.col(c) for c in order])
    in_bucket = Window.partitionBy(key, b).orderBy(*order)
    rows = base.withColumn("_seq_prev", F.lag(payload).over(in_bucket))

    # One row per (key, bucket): a hot key contributes one row per bucket.
    last_of_bucket = base.groupBy(key, b).agg(F.max_by(payload, sort_key).alias("_seq_last"))
    by_bucket = Window.partitionBy(key).orderBy(b)
    boundary = last_of_bucket.select(key, b, F.lag("_seq_last").over(by_bucket).alias("_seq_before"))

    joined = rows.join(boundary, [key, b], "left")
    prev = F.coalesce(F.col("_seq_prev"), F.col("_seq_before"))
    out = joined.select(
        *[F.col(c) for c in rows.columns if c not in (b, "_seq_prev")],
        *[prev.getField(c).alias(prefix + c) for c in carry],
    )
    return out
