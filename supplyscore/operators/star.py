"""Star schema: dimensions, calendar and the two fact tables.

The order fact keeps every clean order row; the item fact keeps every item whose
order exists. Items and reviews are aggregated to one row per order *before*
they meet the orders, so no join can multiply an order. All big joins are on
order_id: the order side, the review rollup and the item totals are all hash
partitioned on order_id, so Spark joins them without further exchanges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.settings import DEFAULT, Settings


def dim_seller(clean_sellers: DataFrame) -> DataFrame:
    return clean_sellers.select("seller_id", "city", "state")


def dim_customer(clean_customers: DataFrame) -> DataFrame:
    return clean_customers.select("customer_id", "customer_unique_id", "city", "state")


def dim_product(clean_products: DataFrame) -> DataFrame:
    return clean_products.select("product_id", "category", "weight_g")


def dim_date(
    spark: SparkSession,
    start: dt.date | None = None,
    end: dt.date | None = None,
    period: tuple[dt.date, dt.date] | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """One row per calendar day with year, quarter, month labels, ISO week and period flag."""
    start = start or settings.calendar_start
    end = end or settings.calendar_end
    p_start, p_end = period or settings.period
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMM yyyy").alias("month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).alias("iso_week"),
        d.between(F.lit(p_start), F.lit(p_end)).alias("is_analysis_period"),
    )


def _days_between(later_ts: Column, earlier_ts: Column) -> Column:
    """Calendar days from the earlier to the later time; NULL when they run backwards."""
    return F.when(later_ts >= earlier_ts, F.datediff(later_ts.cast("date"), earlier_ts.cast("date")))


def order_outcomes(clean_orders: DataFrame, review_rollup: DataFrame) -> DataFrame:
    """Clean orders with delivery outcome and worst review: the shared core of both facts."""
    worst = review_rollup.select("order_id", "review_score_min")
    o = clean_orders.join(worst, "order_id", "left")
    delivered_date = F.col("delivered_ts").cast("date")
    return o.select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_ts",
        "approved_ts",
        "carrier_ts",
        "delivered_ts",
        F.col("purchase_ts").cast("date").alias("purchase_date"),
        "estimated_delivery_date",
        delivered_date.alias("delivered_date"),
        (delivered_date <= F.col("estimated_delivery_date")).cast("int").alias("delivery_on_time"),
        "review_score_min",
        (F.col("review_score_min") <= 2).cast("int").alias("is_complaint"),
    )


def order_item_totals(clean_items: DataFrame) -> DataFrame:
    """Item count, price and freight sums per order (map-side combined before the shuffle)."""
    return clean_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price_brl").alias("order_value_brl"),
        F.sum("freight_brl").alias("freight_brl"),
    )


def fact_orders(outcomes: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Order-grain fact: every clean order row, with or without items."""
    o = outcomes.join(order_item_totals(clean_items), "order_id", "left")
    status = F.col("order_status")
    return o.select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_date",
        "estimated_delivery_date",
        "delivered_date",
        F.when(status == "delivered", 1).otherwise(0).alias("is_delivered"),
        F.when(status.isin("canceled", "unavailable"), 1).otherwise(0).alias("is_canceled"),
        "delivery_on_time",
        _days_between(F.col("delivered_ts"), F.col("purchase_ts")).alias("lead_time_days"),
        F.datediff("delivered_date", "estimated_delivery_date").alias("days_late"),
        "review_score_min",
        "is_complaint",
        F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
        F.coalesce("order_value_brl", F.lit(0).cast("decimal(22,2)")).alias("order_value_brl"),
        F.coalesce("freight_brl", F.lit(0).cast("decimal(22,2)")).alias("freight_brl"),
    )


def fact_order_items(outcomes: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Item-grain fact: each item paired with each clean row of its order."""
    i = clean_items.join(outcomes, "order_id", "inner")
    return i.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_status",
        "purchase_date",
        "price_brl",
        "freight_brl",
        (F.col("carrier_ts") <= F.col("shipping_limit_ts")).cast("int").alias("handover_on_time"),
        _days_between(F.col("carrier_ts"), F.col("approved_ts")).alias("seller_processing_days"),
        "delivery_on_time",
        "review_score_min",
        "is_complaint",
    )
