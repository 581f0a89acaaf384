"""Exact money arithmetic and rounded ratios.

Amounts stay ``decimal`` inside every plan, so sums do not depend on how rows
are split across partitions, and are turned into ``double`` only when a result
leaves the library.  Spark's ``round`` on decimals rounds half away from zero,
which is the rounding the analyses specify.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rounded_quotient(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``numerator / denominator`` rounded once, half away from zero; NULL on a zero or NULL base.

    Both sides have at most two decimals.  The division is one of whole numbers
    with its remainder taken off first, so no intermediate digit is rounded.
    """
    num, den = _c(numerator).cast("decimal(38,2)"), _c(denominator).cast("decimal(38,2)")
    base = F.nullif((F.abs(den) * 100).cast("decimal(26,0)"), F.lit(0))
    doubled = (F.abs(num) * 100).cast("decimal(28,0)") * F.lit(2 * 10**places) + base
    twice = (base * 2).cast("decimal(27,0)")
    whole = ((doubled - doubled % twice) / twice).cast("double") / float(10**places)
    return F.when((num < 0) != (den < 0), -whole).otherwise(whole)


def percent(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``numerator / denominator * 100`` of two amounts, rounded once."""
    return rounded_quotient(_c(numerator).cast("decimal(30,2)") * 100, denominator, places)


def ratio(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``numerator / denominator`` of two counts, rounded once."""
    return rounded_quotient(numerator, denominator, places)


def count_percent(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """Percentage of two counts, rounded once; NULL on 0."""
    return percent(numerator, denominator, places)
