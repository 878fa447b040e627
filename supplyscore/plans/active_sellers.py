"""Active sellers of any span of months, from stored sketches of distinct sellers.

Distinct counts of months cannot be added up, but their sketches can be merged. One sketch per month, customer
state and product category serves every span and every choice of both, without reading items again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.operators.measures import in_period
from supplyscore.plans.model import Model
from supplyscore.sources.storage import write_table

SKETCH_BITS = 14  # a standard error of 0.8 %, in at most 16 KB a sketch


def seller_sketches(model: Model) -> DataFrame:
    """One sketch of distinct sellers per purchase month of the analysis period, customer state and category."""
    items = in_period(model.fact_order_items, *model.settings.period)
    items = items.select("seller_id", "customer_id", "product_id", F.date_format("purchase_date", "yyyy-MM").alias("month"))
    return (
        items.join(model.product_categories, "product_id", "left")
        .join(model.customer_states.withColumnRenamed("state", "customer_state"), "customer_id", "left")
        .groupBy("month", "customer_state", "category")
        .agg(F.hll_sketch_agg("seller_id", F.lit(SKETCH_BITS)).alias("sellers"))
    )


def store_seller_sketches(model: Model, path: str) -> DataFrame:
    """Store the sketches and return them as stored."""
    write_table(seller_sketches(model), path)
    return model.spark.read.parquet(path)


def active_suppliers_any_span(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Estimated active sellers of every span of months: overall, per customer state and per category.

    For each first month the sketches are merged month by month, so every span costs one merge.
    """
    months = F.transform(
        F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH")), lambda d: F.date_format(d, "yyyy-MM")
    )
    merged = lambda name, member: sketches.groupBy(
        F.lit(name).alias("grouped_by"), member.cast("string").alias("member"), F.col("month").alias("to_month")
    ).agg(F.hll_union_agg("sellers").alias("sellers"))
    monthly = merged("", F.lit(None)).union(merged("customer_state", F.col("customer_state"))).union(merged("category", F.col("category")))
    key = ["grouped_by", "member"]
    every_month = monthly.select(*key).distinct().select(*key, F.explode(months).alias("to_month"))
    filled = monthly.unionByName(every_month, allowMissingColumns=True).groupBy(*key, "to_month").agg(F.max("sellers").alias("sellers"))
    spans = filled.withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("to_month"))))
    so_far = Window.partitionBy(*key, "from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    found = F.hll_sketch_estimate(F.hll_union_agg("sellers").over(so_far)).cast("double")
    return (
        spans.select("from_month", "to_month", *key, found.alias("active_suppliers")).where(F.col("active_suppliers") > 0)
    )
