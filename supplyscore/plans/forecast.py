"""Forecast each seller's monthly items, for capacity plans.

Single sellers sell too little to show a season of their own. So a seller's forecast is its share of all items,
with recent months counting more, times the expected number of all items. That number is the mean of the last
three months, moved by what the same step brought a year earlier. How fast a share forgets, and how
far last year's step is followed, are chosen by the errors they would have made in the months before.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.plans.model import Model
from supplyscore.sources.storage import reliable_checkpoint

MONTHS = 12  # months that a seller's share is taken from
FORGET = (0.05, 0.1, 0.3)  # part by which each month counts less than the next
FOLLOW = (0.0, 0.5, 1.0)  # power of last year's step


def month_number(date: Column | dt.date) -> Column | int:
    if isinstance(date, dt.date):
        return 12 * date.year + date.month
    return 12 * F.year(date) + F.month(date)


def expected_total(totals: dict[int, int], start: int, month: int, follow: float) -> float:
    """All items expected in a month, from the totals of the months before `start`; months count from the first forecast one."""
    recent = [totals.get(start - k, 0) for k in (1, 2, 3)]
    year_before = sum(totals.get(start - 12 - k, 0) for k in (1, 2, 3)) / 3
    then = totals.get(month - 12, 0) if month - 12 < start else 0
    step = then / year_before if then and year_before else 1.0
    return sum(recent) / 3 * step**follow


def expected_items(totals: dict[int, int], start: int, month: int, forget: float, follow: float) -> Column:
    """A seller's items expected in a month, from its columns `m-1`, `m-2`, ... of the months before `start`."""
    weights = {start - k: (1 - forget) ** (k - 1) for k in range(1, MONTHS + 1)}
    weighted = sum(w * totals.get(m, 0) for m, w in weights.items())
    scale = expected_total(totals, start, month, follow) / weighted if weighted else 0.0
    return sum((F.col(f"m{m}") * F.lit(w * scale) for m, w in weights.items()), F.lit(0.0))


def supplier_volume_forecast(model: Model, first: dt.date = dt.date(2018, 6, 1), months: int = 3) -> DataFrame:
    """Per relevant seller and month from `first` on: forecast and actual items.

    Forecasts rest on purchases before `first` alone. A seller is relevant with enough items from the
    start of the analysis period until then. Months without items count as 0.
    """
    oldest = -months - MONTHS - 15
    month = month_number(F.col("purchase_date")) - month_number(first)
    past = F.col("purchase_date").between(F.lit(model.settings.period_start), F.lit(first - dt.timedelta(1)))
    sold = reliable_checkpoint(
        model.fact_order_items.select("seller_id", month.alias("month"), past.alias("past"))
        .where(F.col("month").between(oldest, months - 1))
        .groupBy("seller_id")
        .agg(F.count_if("past").alias("history"), *[F.count_if(F.col("month") == m).alias(f"m{m}") for m in range(oldest, months)])
    )
    before = sold.agg(*[F.sum(f"m{m}").alias(str(m)) for m in range(oldest, 0)]).first()
    totals = {m: before[str(m)] or 0 for m in range(oldest, 0)}
    relevant = sold.where(F.col("history") >= model.settings.min_items).join(model.seller_ids, "seller_id", "left_semi")

    choices = list(product(FORGET, FOLLOW))
    known = {m: n for m, n in totals.items() if m < -months}
    errors = [
        F.sum(sum(F.abs(expected_items(known, -months, m, *choice) - F.col(f"m{m}")) for m in range(-months, 0))).alias(str(i))
        for i, choice in enumerate(choices)
    ]
    tried = relevant.agg(*errors).first()
    best = min(range(len(choices)), key=lambda i: tried[str(i)] or 0.0)
    rows = [
        F.struct(
            F.date_format(F.add_months(F.lit(first), m), "yyyy-MM").alias("year_month"),
            expected_items(totals, 0, m, *choices[best]).alias("forecast_items"),
            F.col(f"m{m}").alias("actual_items"),
        )
        for m in range(months)
    ]
    return relevant.select("seller_id", F.explode(F.array(*rows)).alias("row")).select("seller_id", "row.*")
