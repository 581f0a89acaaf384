"""Month labels and interval arithmetic on ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a ``date``.

    Grouping on a date keeps the key narrow; the text label is produced only
    at the output boundary by :func:`month_label`.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(col.cast("date"), "month")


def month_label(month: str | Column) -> Column:
    """Render a month-start date as the text label ``YYYY-MM-01``."""
    col = F.col(month) if isinstance(month, str) else month
    return F.date_format(col, "yyyy-MM-dd")


def plus_days(ts: str | Column, days: int) -> Column:
    """Add exactly ``days`` days, keeping the time of day.

    ``date_add`` would return a date and drop the time of day, which moves
    the churn boundary; an interval keeps it.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return col + F.make_dt_interval(F.lit(days))


def minus_days(ts: str | Column, days: int) -> Column:
    """Subtract exactly ``days`` days, keeping the time of day."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col - F.make_dt_interval(F.lit(days))


def calendar_day_gap(later: str | Column, earlier: str | Column) -> Column:
    """Calendar days between two timestamps, ignoring the time of day."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(a.cast("date"), b.cast("date"))


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months between two month-start dates."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
