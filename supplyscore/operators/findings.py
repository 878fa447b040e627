"""The records behind the data-quality checks, for the people who can correct them at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.functions.parse import parse_money
from supplyscore.operators.quality import CHECKS


def _failing(rows: DataFrame, checks: dict[int, Column], record: str, item_no: str | None = None) -> DataFrame:
    """One row per check and record with the number of its failing rows."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(check_id)) for check_id, cond in checks.items()]))
    number = F.col(item_no) if item_no else F.lit(None).cast("string")
    hits = rows.select(F.explode(failed).alias("check_id"), F.col(record).alias("record_id"), number.alias("item_no"))
    return hits.groupBy("check_id", "record_id", "item_no").agg(F.count(F.lit(1)).alias("failed_rows"))


def quality_findings(model) -> DataFrame:
    """One row per quality check and record with failing rows.

    `record_id` is the order, review or product id; item checks add the item number as it was
    exported. The failed rows of a check add up to those that `run_quality_checks` counts.
    """
    status, delivered, carrier = F.col("order_status"), F.col("delivered_ts"), F.col("carrier_ts")
    with_items = model.clean_order_items.select("order_id").distinct().withColumn("has_item", F.lit(True))
    with_reviews = model.review_rollup.select("order_id").withColumn("has_review", F.lit(True))
    orders = model.clean_orders.join(with_items, "order_id", "left").join(with_reviews, "order_id", "left")
    order_checks = {
        1: (status == "delivered") & delivered.isNull(),
        2: F.col("has_item").isNull(),
        3: F.col("has_review").isNull(),
        4: F.col("purchase_ts").isNull(),
        5: carrier < F.col("approved_ts"),
        6: carrier < F.col("purchase_ts"),
        7: delivered < carrier,
        8: (status != "delivered") & delivered.isNotNull(),
    }
    items = model.raw.order_items.select("order_id", "order_item_id", "seller_id", parse_money("price").alias("price"))
    no_price = {9: F.col("price").isNull() | (F.col("price") <= 0)}
    # Unknown sellers are told per seller id, so that items meet only the few ids that fail.
    unknown = items.select("seller_id").distinct().join(model.seller_ids, "seller_id", "left_anti")
    of_unknown = items.join(unknown, items["seller_id"].eqNullSafe(unknown["seller_id"]), "left_semi")
    reviews = model.raw.order_reviews.groupBy(F.col("review_id").alias("record_id")).agg(
        (F.count(F.lit(1)) - F.when(F.col("review_id").isNull(), 0).otherwise(1)).alias("failed_rows")
    )
    reviews = reviews.where("failed_rows > 0").select(
        F.lit(10).alias("check_id"), "record_id", F.lit(None).cast("string").alias("item_no"), "failed_rows"
    )
    product_checks = {11: F.col("category") == "unknown", 12: F.col("category_not_translated") == 1}
    found = (
        _failing(orders, order_checks, "order_id")
        .unionByName(_failing(items, no_price, "order_id", "order_item_id"))
        .unionByName(_failing(of_unknown, {13: F.lit(True)}, "order_id", "order_item_id"))
        .unionByName(reviews)
        .unionByName(_failing(model.clean_products, product_checks, "product_id"))
    )
    tables = F.create_map(*[F.lit(x) for check_id, _, table, _ in CHECKS for x in (check_id, table)])
    return found.select("check_id", tables[F.col("check_id")].alias("table_name"), "record_id", "item_no", "failed_rows")
