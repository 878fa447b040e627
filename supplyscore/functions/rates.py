"""Small Column helpers for ratios, exact percentages and year-month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is NULL or 0."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def pct_half_up(num: str | Column, den: str | Column, result_type: str) -> Column:
    """100 * num / den rounded half up to two places with integer arithmetic.

    Exact for non-negative counts; NULL when den is 0 or NULL.
    """
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    a, b = n * 20000 + d, d * 2
    # (a - a % b) is a multiple of b, so the division is an exact integer.
    hundredths = ((a - a % b) / b).cast("bigint")
    return F.when(d != 0, (hundredths.cast("decimal(20,0)") / 100).cast(result_type))


def year_month(date_col: str | Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(_col(date_col), "yyyy-MM")


def first_value(c: str) -> Column:
    """The one non-NULL value of a column within a group (used to merge partial rows)."""
    return F.first(c, ignorenulls=True).alias(c)


def sorted_small(df, *cols):
    """Sort a result whose size is bounded by the calendar or a fixed list, in one task.

    Only for outputs such as one row per month of a period or per named KPI:
    it saves the sampling pass of a distributed sort.
    """
    return df.coalesce(1).sortWithinPartitions(*cols)
