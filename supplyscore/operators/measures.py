"""Named measures over the two facts, evaluated for any grouping.

A measure is a name bound to one fact and one aggregate `Column`. `kpis` groups
each fact once by the requested keys, computes only the requested measures and
merges the two results by key. Rates are means of nullable 0/1 flags, so an
unknown outcome is neither on time nor late, and a rate over nothing is NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.functions.rates import first_value, ratio
from supplyscore.settings import DEFAULT

ORDERS = "orders"
ITEMS = "items"


@dataclass(frozen=True)
class Measure:
    name: str
    fact: str
    build: Callable[[], Column]
    description: str = ""

    def column(self) -> Column:
        return self.build().alias(self.name)


def _dot() -> Column:
    return F.col("delivery_on_time")


def _hot() -> Column:
    return F.col("handover_on_time")


ORDER_MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        Measure("orders", ORDERS, lambda: F.count(F.lit(1)), "Order rows, any status"),
        Measure("canceled_orders", ORDERS, lambda: F.count_if(F.col("is_canceled") == 1),
                "Canceled or unavailable orders"),
        Measure("cancellation_rate", ORDERS, lambda: F.avg("is_canceled"),
                "Canceled or unavailable orders over all orders"),
        Measure("customer_otd", ORDERS, lambda: F.avg(_dot()),
                "On-time orders over orders with a known delivery outcome"),
        Measure("on_time_orders", ORDERS, lambda: F.count_if(_dot() == 1), "Orders known to be on time"),
        Measure("known_orders", ORDERS, lambda: F.count(_dot()), "Orders with a known delivery outcome"),
        Measure("late_orders", ORDERS, lambda: F.count_if(_dot() == 0), "Orders known to be late"),
        Measure("avg_lead_time", ORDERS, lambda: F.avg("lead_time_days"), "Mean known lead time in days"),
        Measure("avg_days_late", ORDERS, lambda: F.avg(F.when(_dot() == 0, F.col("days_late"))),
                "Mean delay of late orders only"),
        Measure("complaint_rate", ORDERS, lambda: F.avg("is_complaint"),
                "1-2 star orders over reviewed orders"),
        Measure("complaint_rate_late", ORDERS, lambda: F.avg(F.when(_dot() == 0, F.col("is_complaint"))),
                "Complaint rate among late orders"),
        Measure("complaint_rate_on_time", ORDERS,
                lambda: F.avg(F.when(_dot() == 1, F.col("is_complaint"))),
                "Complaint rate among on-time orders"),
    ]
}

ITEM_MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        Measure("order_items", ITEMS, lambda: F.count(F.lit(1)), "Item rows"),
        Measure("revenue", ITEMS, lambda: F.sum("price_brl"), "Sum of item prices, canceled orders included"),
        Measure("freight", ITEMS, lambda: F.sum("freight_brl"), "Sum of item freight"),
        Measure("active_suppliers", ITEMS,
                lambda: F.count_distinct(F.struct(F.col("seller_id"))),
                "Distinct seller ids in the item fact, unknown ids included"),
        Measure("avg_order_value", ITEMS,
                lambda: ratio(F.sum("price_brl"), F.count_distinct("order_id")),
                "Revenue over distinct orders with items"),
        Measure("freight_share", ITEMS,
                lambda: ratio(F.sum("freight_brl"),
                              F.coalesce(F.sum("price_brl"), F.lit(0)) + F.sum("freight_brl")),
                "Freight over revenue plus freight"),
        Measure("supplier_otd", ITEMS, lambda: F.avg(_hot()),
                "On-time handovers over items with a known handover outcome"),
        Measure("on_time_handovers", ITEMS, lambda: F.count_if(_hot() == 1), "Items handed over on time"),
        Measure("known_handovers", ITEMS, lambda: F.count(_hot()), "Items with a known handover outcome"),
        Measure("late_handovers", ITEMS, lambda: F.count_if(_hot() == 0), "Items handed over late"),
        Measure("avg_processing_days", ITEMS, lambda: F.avg("seller_processing_days"),
                "Mean seller processing days, weighted by item"),
        Measure("supplier_complaint_rate", ITEMS, lambda: F.avg("is_complaint"),
                "Complaint items over reviewed items"),
        Measure("is_relevant", ITEMS,
                lambda: (F.count(F.lit(1)) >= F.lit(DEFAULT.min_items)).cast("int"),
                "1 when the slice holds at least the relevance floor of items, else 0"),
        Measure("canceled_items", ITEMS,
                lambda: F.count_if(F.col("order_status").isin("canceled", "unavailable")),
                "Items of canceled or unavailable orders"),
    ]
}

ALL_MEASURES = {**ORDER_MEASURES, **ITEM_MEASURES}

# Measures that are 0, not unknown, where there are no rows.
COUNTS = frozenset({
    "orders", "canceled_orders", "on_time_orders", "known_orders", "late_orders", "order_items", "active_suppliers",
    "on_time_handovers", "known_handovers", "late_handovers", "canceled_items", "is_relevant",
})

# Grouping an order measure by an item-only column would repeat one total per row.
ITEM_ONLY_COLUMNS = frozenset({"seller_id", "product_id", "order_item_id", "category"})


def in_period(fact: DataFrame, start: dt.date, end: dt.date, date_col: str = "purchase_date") -> DataFrame:
    """Rows whose purchase date lies in [start, end]; NULL dates drop out.

    On a stored snapshot split by purchase year the year predicate prunes whole
    directories before any file is opened.
    """
    cond = F.col(date_col).between(F.lit(start), F.lit(end))
    if "purchase_year" in fact.columns:
        cond = cond & F.col("purchase_year").between(start.year, end.year)
    return fact.where(cond)


def aggregate(
    fact: DataFrame, names: Sequence[str], by: Sequence[str | Column] = (), min_items: int = DEFAULT.min_items
) -> DataFrame:
    """Evaluate measures of one fact, grouped by `by` (one row when empty).

    `min_items` is the number of items from which `is_relevant` is 1.
    """
    relevant = (F.count(F.lit(1)) >= min_items).cast("int").alias("is_relevant")
    cols = [relevant if n == "is_relevant" else ALL_MEASURES[n].column() for n in names]
    return fact.groupBy(*by).agg(*cols) if by else fact.agg(*cols)


def merge_by_key(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge frames that share key columns and carry disjoint value columns.

    A union plus a grouped `first` instead of a full outer join: NULL keys meet
    each other, and each side is already aggregated, so the shuffle is small.
    """
    if len(frames) == 1:
        return frames[0]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    values = [c for c in stacked.columns if c not in keys]
    if keys:
        return stacked.groupBy(*keys).agg(*[first_value(c) for c in values])
    return stacked.agg(*[first_value(c) for c in values])


def kpis(
    fact_orders: DataFrame,
    fact_items: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    where: Column | None = None,
    min_items: int = DEFAULT.min_items,
) -> DataFrame:
    """Evaluate any mix of order and item measures by the same keys, one row per key.

    `where` filters both facts, so it may only name columns that they share. A key that only
    one fact holds has 0 for the counts of the other, and NULL for its sums and rates.
    """
    order_names = [n for n in names if ALL_MEASURES[n].fact == ORDERS]
    item_names = [n for n in names if ALL_MEASURES[n].fact == ITEMS]
    if order_names and ITEM_ONLY_COLUMNS.intersection(by):
        raise ValueError(f"order measures {order_names} cannot be grouped by item columns {list(by)}")
    if where is not None:
        fact_orders, fact_items = fact_orders.where(where), fact_items.where(where)
    frames = []
    if order_names:
        frames.append(aggregate(fact_orders, order_names, by))
    if item_names:
        frames.append(aggregate(fact_items, item_names, by, min_items))
    merged = merge_by_key(frames, list(by))
    return merged.select(*by, *[F.coalesce(n, F.lit(0)).alias(n) if n in COUNTS else F.col(n) for n in names])


ORDER_MEASURE_COLUMNS = (
    "orders",
    "cancellation_rate",
    "customer_otd",
    "late_orders",
    "avg_lead_time",
    "avg_days_late",
    "complaint_rate",
    "complaint_rate_late",
    "complaint_rate_on_time",
)

ITEM_MEASURE_COLUMNS = (
    "order_items",
    "revenue",
    "freight",
    "active_suppliers",
    "avg_order_value",
    "freight_share",
    "supplier_otd",
    "late_handovers",
    "avg_processing_days",
    "supplier_complaint_rate",
)
