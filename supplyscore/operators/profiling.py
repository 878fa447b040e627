"""Profiling of the raw layer: the first look before any cleaning.

Every profile is one grouped or global aggregate per table; wide results are
turned long with `unpivot`, so adding a column to a table adds a row, not code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.functions.parse import (
    parse_date_prefix,
    parse_int,
    parse_money,
    parse_time,
)
from supplyscore.sources.raw import RAW_TABLES, RawTables


def raw_row_counts(raw: RawTables, tables=RAW_TABLES) -> DataFrame:
    """Row count of each raw table, repeated rows included."""
    frames = [
        raw.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def order_status_counts(purchase_orders: DataFrame) -> DataFrame:
    """Frequency of each raw status text exactly as stored, largest first."""
    return (
        purchase_orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col("order_status").asc_nulls_last())
    )


def missing_times_by_status(purchase_orders: DataFrame) -> DataFrame:
    """Missing approval, carrier and delivery times per raw status text."""
    return purchase_orders.groupBy("order_status").agg(
        F.count_if(F.col("order_approved_at").isNull()).alias("missing_approved"),
        F.count_if(F.col("order_delivered_carrier_date").isNull()).alias("missing_carrier"),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("missing_customer"),
    )


# (table, column, conversion) of every typed raw column, in cleaning order.
TYPED_COLUMNS = (
    ("purchase_orders", "order_purchase_timestamp", parse_time),
    ("purchase_orders", "order_approved_at", parse_time),
    ("purchase_orders", "order_delivered_carrier_date", parse_time),
    ("purchase_orders", "order_delivered_customer_date", parse_time),
    ("purchase_orders", "order_estimated_delivery_date", parse_date_prefix),
    ("order_items", "order_item_id", parse_int),
    ("order_items", "shipping_limit_date", parse_time),
    ("order_items", "price", parse_money),
    ("order_items", "freight_value", parse_money),
    ("order_reviews", "review_score", parse_int),
    ("products", "product_weight_g", lambda c: parse_int(c, trim=True)),
)


def unparseable_values(raw: RawTables) -> DataFrame:
    """Per typed raw column: present values and present values that fail conversion."""
    frames = []
    tables = dict.fromkeys(t for t, _, _ in TYPED_COLUMNS)
    for table in tables:
        cols = [(c, conv) for t, c, conv in TYPED_COLUMNS if t == table]
        aggs = []
        for c, conv in cols:
            aggs.append(F.count(F.col(c)).alias(f"p__{c}"))
            aggs.append(F.count_if(F.col(c).isNotNull() & conv(c).isNull()).alias(f"u__{c}"))
        wide = raw.table(table).agg(*aggs)
        structs = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"p__{c}").alias("present_rows"),
                F.col(f"u__{c}").alias("unparseable_rows"),
            )
            for c, _ in cols
        ]
        frames.append(wide.select(F.inline(F.array(*structs))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_key_counts(raw: RawTables) -> DataFrame:
    """Rows minus distinct non-NULL keys for orders, reviews and sellers."""
    keys = (("purchase_orders", "order_id"), ("order_reviews", "review_id"), ("sellers", "seller_id"))
    frames = [
        raw.table(t)
        .agg((F.count(F.lit(1)) - F.count_distinct(k)).alias("duplicates"))
        .select(F.lit(f"{t}.{k}").alias("key_column"), "duplicates")
        for t, k in keys
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def sequence_violations(clean_orders: DataFrame) -> DataFrame:
    """Rows whose parsed times run backwards."""
    return clean_orders.agg(
        F.count_if(F.col("delivered_ts") < F.col("purchase_ts")).alias("delivered_before_purchase"),
        F.count_if(F.col("carrier_ts") < F.col("approved_ts")).alias("carrier_before_approval"),
    )


def _orphans(items: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Item rows whose key matches no parent, counted per key before the lookup."""
    per_key = items.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = parents.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    return per_key.join(known, key, "left").agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphans")
    )


def orphan_item_counts(raw: RawTables) -> DataFrame:
    """Raw items whose seller or product does not exist."""
    items = raw.order_items
    sellers = _orphans(items, "seller_id", raw.sellers).select(F.col("orphans").alias("items_without_seller"))
    products = _orphans(items, "product_id", raw.products).select(F.col("orphans").alias("items_without_product"))
    from supplyscore.operators.measures import merge_by_key

    return merge_by_key([sellers, products], []).select("items_without_seller", "items_without_product")


def column_width_profile(raw: RawTables, tables=RAW_TABLES) -> DataFrame:
    """Longest value (in code points) of every raw column and a suggested text width.

    The width is 1.5 times the longest value, rounded up, kept within 50 to 4,000.
    """
    frames = []
    for t in tables:
        df = raw.table(t)
        wide = df.agg(*[F.max(F.length(F.col(c))).alias(c) for c in df.columns])
        long = wide.unpivot([], df.columns, "column_name", "max_length").select(
            F.lit(t).alias("table_name"),
            "column_name",
            F.coalesce(F.col("max_length"), F.lit(0)).cast("int").alias("max_length"),
        )
        frames.append(long)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    m = F.col("max_length")
    widened = F.floor((m * 3 + 1) / 2).cast("int")
    return out.select("table_name", "column_name", "max_length",
                      F.least(F.greatest(widened, F.lit(50)), F.lit(4000)).alias("suggested_width"))


def profile_raw_tables(raw: RawTables) -> DataFrame:
    """All profiles in one long table: (profile, table_name, subject, measure, value).

    Covers row counts, the status mix, missing times, unparseable values,
    duplicate keys, broken sequences, orphans and column widths.
    """
    from supplyscore.operators.clean import clean_orders

    def long(df: DataFrame, profile: str, table: str | F.Column, subject: str | F.Column | None,
             measures: list[str]) -> DataFrame:
        tab = F.lit(table) if isinstance(table, str) else table
        subj = F.lit(None).cast("string") if subject is None else (
            F.col(subject).cast("string") if isinstance(subject, str) else subject)
        base = df.select(tab.alias("table_name"), subj.alias("subject"),
                         *[F.col(m).cast("bigint").alias(m) for m in measures])
        return base.unpivot(["table_name", "subject"], measures, "measure", "value").select(
            F.lit(profile).alias("profile"), "table_name", "subject", "measure", "value")

    parts = [
        long(raw_row_counts(raw), "row_counts", F.col("table_name"), None, ["row_count"]),
        long(order_status_counts(raw.purchase_orders), "status_mix", "purchase_orders", "order_status", ["orders"]),
        long(missing_times_by_status(raw.purchase_orders), "missing_times", "purchase_orders", "order_status",
             ["missing_approved", "missing_carrier", "missing_customer"]),
        long(unparseable_values(raw), "unparseable", F.col("table_name"), "column_name",
             ["present_rows", "unparseable_rows"]),
        long(duplicate_key_counts(raw), "duplicate_keys", F.split("key_column", "[.]")[0], "key_column",
             ["duplicates"]),
        long(sequence_violations(clean_orders(raw.purchase_orders)), "sequences", "purchase_orders", None,
             ["delivered_before_purchase", "carrier_before_approval"]),
        long(orphan_item_counts(raw), "orphans", "order_items", None,
             ["items_without_seller", "items_without_product"]),
        long(column_width_profile(raw), "column_widths", F.col("table_name"), "column_name",
             ["max_length", "suggested_width"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
