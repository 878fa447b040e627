"""KPI requests: any measures of both facts, grouped and filtered by any dimension columns.

A customer or time column reaches both facts. Seller and product columns reach items only, because an order has no
single seller or product: as filters they leave order measures as they are, and grouping order measures by
them is refused.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.operators.measures import ALL_MEASURES, ORDERS, in_period, kpis
from supplyscore.plans.model import Model

# Dimension columns, as (key of the facts, column of the dimension).
LOOKUPS = {
    "customer_city": ("customer_id", "city"),
    "customer_state": ("customer_id", "state"),
    "seller_city": ("seller_id", "city"),
    "seller_state": ("seller_id", "state"),
    "category": ("product_id", "category"),
}
TIMES = {"purchase_year": "yyyy", "purchase_month": "yyyy-MM"}
ITEM_KEYS = ("seller_id", "product_id")


@dataclass(frozen=True)
class Request:
    """Measures by up to any number of columns, over rows whose columns have one of the given values."""

    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Mapping[str, Collection[str]] = field(default_factory=dict)

    @property
    def refused(self) -> bool:
        """Whether it groups order measures by seller or product columns."""
        return any(ALL_MEASURES[m].fact == ORDERS for m in self.measures) and any(map(items_only, self.by))


def items_only(column: str) -> bool:
    return column in LOOKUPS and LOOKUPS[column][0] in ITEM_KEYS


def sliced(model: Model, fact: DataFrame, by: Sequence[str], where: Mapping[str, Collection[str]]) -> DataFrame:
    """The fact with the dimension columns it is grouped by, and only the rows that the filters leave.

    Unknown keys have NULL in these columns. Filtered dimensions are narrowed before they meet the fact.
    """
    tables = {"customer_id": model.dim_customer, "seller_id": model.seller_places, "product_id": model.product_categories}
    for column, values in where.items():
        if column in TIMES:
            fact = fact.where(F.date_format("purchase_date", TIMES[column]).isin(*values))
        else:
            key, source = LOOKUPS[column]
            fact = fact.join(tables[key].where(F.col(source).isin(*values)).select(key), key, "left_semi")
    for key, table in tables.items():
        wanted = [F.col(LOOKUPS[c][1]).alias(c) for c in by if c in LOOKUPS and LOOKUPS[c][0] == key]
        if wanted:
            fact = fact.join(table.select(key, *wanted), key, "left")
    return fact.withColumns({c: F.date_format("purchase_date", TIMES[c]) for c in by if c in TIMES})


def answer(model: Model, request: Request) -> DataFrame:
    """One row per combination of members found, with a column for each measure."""
    if request.refused:
        raise ValueError(f"order measures cannot be grouped by {[c for c in request.by if items_only(c)]}")
    orders, items = (in_period(f, *model.settings.period) for f in (model.fact_orders, model.fact_order_items))
    shared = {c: v for c, v in request.where.items() if not items_only(c)}
    return kpis(
        sliced(model, orders, [c for c in request.by if not items_only(c)], shared),
        sliced(model, items, request.by, request.where),
        request.measures,
        request.by,
    )


def answer_all(model: Model, requests: Sequence[Request]) -> DataFrame:
    """All answers in one long table: request (from 1), group_1, group_2 and so on, measure, value and refused."""
    groups = [f"group_{i + 1}" for i in range(max([2, *(len(r.by) for r in requests)]))]
    schema = ", ".join(["request int", *(f"{g} string" for g in groups), "measure string", "value double", "refused boolean"])
    refused = [(i, *[None] * (len(groups) + 2), True) for i, r in enumerate(requests, 1) if r.refused]
    answers = [model.spark.createDataFrame(refused, schema)]
    for i, request in enumerate(requests, 1):
        if not request.refused:
            members = [F.col(c).cast("string").alias(g) for c, g in zip(request.by, groups)]
            members += [F.lit(None).cast("string").alias(g) for g in groups[len(request.by) :]]
            wide = answer(model, request).select(F.lit(i).alias("request"), *members, *[F.col(m).cast("double") for m in request.measures])
            long = wide.unpivot(["request", *groups], list(request.measures), "measure", "value")
            answers.append(long.withColumn("refused", F.lit(False)))
    return reduce(DataFrame.union, answers)
