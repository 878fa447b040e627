"""Cleaning: typed, normalised versions of the raw export tables.

Each function is a pure projection (plus one small lookup join for products and
one grouped aggregate for reviews). No row is dropped or deduplicated here;
repeated raw rows are kept and reported by the profiling and quality jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.functions.parse import (
    parse_date_prefix,
    parse_int,
    parse_money,
    parse_number,
    parse_time,
)
from supplyscore.settings import DEFAULT, Settings


def clean_orders(purchase_orders: DataFrame) -> DataFrame:
    """Trim and lower-case the status, parse four times and the promised day."""
    return purchase_orders.select(
        "order_id",
        "customer_id",
        F.lower(F.trim("order_status")).alias("order_status"),
        parse_time("order_purchase_timestamp").alias("purchase_ts"),
        parse_time("order_approved_at").alias("approved_ts"),
        parse_time("order_delivered_carrier_date").alias("carrier_ts"),
        parse_time("order_delivered_customer_date").alias("delivered_ts"),
        parse_date_prefix("order_estimated_delivery_date").alias("estimated_delivery_date"),
    )


def clean_order_items(order_items: DataFrame) -> DataFrame:
    """Type item number, shipping limit, price and freight."""
    return order_items.select(
        "order_id",
        parse_int("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_time("shipping_limit_date").alias("shipping_limit_ts"),
        parse_money("price").alias("price_brl"),
        parse_money("freight_value").alias("freight_brl"),
    )


def clean_customers(shop_customers: DataFrame) -> DataFrame:
    """Rename columns; upper-case the state without trimming it."""
    return shop_customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_prefix"),
        F.col("customer_city").alias("city"),
        F.upper("customer_state").alias("state"),
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Rename columns; upper-case the state without trimming it."""
    return sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_prefix"),
        F.col("seller_city").alias("city"),
        F.upper("seller_state").alias("state"),
    )


def category_override(raw_category: str, settings: Settings = DEFAULT):
    """The fixed English name for an untranslated raw category, else NULL."""
    expr = None
    for raw_name, english in settings.category_overrides:
        cond = F.col(raw_category) == F.lit(raw_name)
        expr = F.when(cond, F.lit(english)) if expr is None else expr.when(cond, F.lit(english))
    return expr if expr is not None else F.lit(None).cast("string")


def clean_products(
    products: DataFrame, category_translation: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """English category (translation, else a fixed override, else 'unknown'), flag and weight.

    The translation is a lookup of one row per category name; Spark broadcasts it
    on its own when its measured size is under the broadcast threshold.
    """
    translation = category_translation.select(
        F.col("product_category_name").alias("_raw_name"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = products.join(
        translation, products["product_category_name"] == translation["_raw_name"], "left"
    )
    raw = F.col("product_category_name")
    return joined.select(
        "product_id",
        F.coalesce(
            F.col("_english"), category_override("product_category_name", settings), F.lit("unknown")
        ).alias("category"),
        F.when(raw.isNotNull() & F.col("_raw_name").isNull(), 1)
        .otherwise(0)
        .alias("category_not_translated"),
        parse_int("product_weight_g", trim=True).alias("weight_g"),
    )


def review_rollup(order_reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: worst score, mean score and number of review rows.

    Every row counts, repeated rows and shared review ids included. Partial
    aggregation runs before the shuffle on order_id, so an order with very many
    reviews costs one row per map task.
    """
    return order_reviews.groupBy("order_id").agg(
        F.min(parse_int("review_score")).alias("review_score_min"),
        F.avg(parse_number("review_score")).alias("review_score_avg"),
        F.count(F.lit(1)).alias("review_count"),
    )
