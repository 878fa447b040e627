"""Measures for every combination of the report slicers, so that any slicer setting is one lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.functions.rates import ratio
from supplyscore.operators.item_sums import item_sums, pooled
from supplyscore.operators.measures import in_period, merge_by_key
from supplyscore.plans.model import Model
from supplyscore.plans.suppliers import period_items

DIMENSIONS = ("quarter", "customer_state", "category", "abc_segment")
ITEM_FIGURES = ("order_items", "revenue", "supplier_otd", "late_handovers", "supplier_complaint_rate")


def _subtotals(sums: DataFrame, dimensions: tuple[str, ...], figures: list) -> DataFrame:
    """All subtotals of small pre-summed rows; `grouped_by` names the dimensions of a row's set."""
    names = [F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions]
    cube = sums.cube(*dimensions).agg(F.concat_ws(",", *names).alias("grouped_by"), *figures)
    # The grand total is there without any rows too.
    total = sums.agg(F.lit("").alias("grouped_by"), *figures)
    return cube.where("grouped_by <> ''").unionByName(total, allowMissingColumns=True)


def kpi_cube(model: Model, segments: DataFrame) -> DataFrame:
    """Order and item measures per quarter, customer state, category and ABC segment, with all subtotals.

    `segments` holds the stored seller_id and abc_segment. Unknown customers, products and sellers
    form the member NULL of their dimension. Category and segment do not reach the order grain,
    so order measures are NULL there.
    """
    quarter = F.concat(F.year("purchase_date"), F.lit("-Q"), F.quarter("purchase_date")).alias("quarter")
    states = model.customer_states.withColumnRenamed("state", "customer_state")
    items = period_items(model).join(states, "customer_id", "left")
    sums = item_sums(items, [quarter, "customer_state", "product_id", "seller_id"])
    sums = sums.join(model.product_categories, "product_id", "left")
    sums = sums.join(segments.select("seller_id", "abc_segment"), "seller_id", "left")
    # Subtotals copy each row for every set of dimensions, so sellers and products are summed up before.
    figures = [c for c in sums.columns if c not in (*DIMENSIONS, "product_id", "seller_id")]
    sums = sums.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in figures])
    by_item = _subtotals(sums, DIMENSIONS, pooled(*ITEM_FIGURES))

    orders = in_period(model.fact_orders, *model.settings.period).join(states, "customer_id", "left")
    order_sums = orders.groupBy(quarter, "customer_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delivery_on_time") == 1).alias("on_time"),
        F.count("delivery_on_time").alias("known"),
        F.count_if(F.col("is_complaint") == 1).alias("complaints"),
        F.count("is_complaint").alias("reviewed"),
    )
    by_order = _subtotals(order_sums, DIMENSIONS[:2], [
        F.coalesce(F.sum("n"), F.lit(0)).alias("orders"),
        ratio(F.sum("on_time"), F.sum("known")).alias("customer_otd"),
        ratio(F.sum("complaints"), F.sum("reviewed")).alias("complaint_rate"),
    ])
    merged = merge_by_key([by_item, by_order], ["grouped_by", *DIMENSIONS])
    return merged.fillna(0, ["order_items", "late_handovers"]).select(
        "grouped_by", *DIMENSIONS, "orders", "customer_otd", "complaint_rate", *ITEM_FIGURES
    )
