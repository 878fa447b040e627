"""Time operators: month spine, same period last year and trailing-month pooling.

Monthly figures are aggregated once per month (a table as long as the time span,
not the data) and then matched to a generated month spine by calendar, so gaps
in the data never shift a comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar month from start's month to end's month: year_month, month_start."""
    first = dt.date(start.year, start.month, 1)
    last = dt.date(end.year, end.month, 1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return months.select(F.date_format("month_start", "yyyy-MM").alias("year_month"), "month_start")


def month_start(date_col: str) -> F.Column:
    return F.trunc(F.col(date_col), "month")


def shift_year(period: tuple[dt.date, dt.date], years: int = -1) -> tuple[dt.date, dt.date]:
    """The same dates moved by whole years; a month end stays a month end (29 Feb -> 28 Feb)."""

    def move(d: dt.date) -> dt.date:
        y = d.year + years
        nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        if (nxt - dt.timedelta(days=1)) == d:
            n2 = dt.date(y + (d.month == 12), d.month % 12 + 1, 1)
            return n2 - dt.timedelta(days=1)
        return dt.date(y, d.month, d.day)

    return (move(period[0]), move(period[1]))


def trailing_months(monthly: DataFrame, sums: list[str], months: int = 3) -> DataFrame:
    """Pool sums over each month and the `months - 1` before it.

    Each monthly row is sent to the months it contributes to (itself and the next
    ones), then regrouped: an equi-grouping instead of a range join.
    """
    targets = F.explode(
        F.sequence(F.col("month_start"), F.add_months("month_start", months - 1), F.expr("INTERVAL 1 MONTH"))
    )
    spread = monthly.select(targets.alias("month_start"), *sums)
    return spread.groupBy("month_start").agg(*[F.sum(c).alias(c) for c in sums])
