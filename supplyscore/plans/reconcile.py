"""Reconciliation: fifteen control figures across layers and a PASS/FAIL comparison.

The figures are computed with one aggregate per table and compared with an
expected table exactly, at two decimals. Nothing is raised on failure: the
result table is the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.functions.rates import pct_half_up
from supplyscore.operators.measures import merge_by_key
from supplyscore.plans.model import Model

# Control figure names, in report order.
CONTROL_NAMES = (
    "stg.orders rows",
    "stg.order_items rows",
    "stg.customers rows",
    "stg.sellers rows",
    "stg.products rows",
    "stg.order_reviews rows",
    "mart.fact_orders rows",
    "mart.fact_order_items rows",
    "revenue BRL (all)",
    "canceled orders",
    "late orders",
    "late handovers",
    "customer OTD % (all)",
    "supplier OTD % (all)",
    "DQ failed rows (sum)",
)

_RAW_COUNTS = (
    ("stg.orders rows", "purchase_orders"),
    ("stg.order_items rows", "order_items"),
    ("stg.customers rows", "shop_customers"),
    ("stg.sellers rows", "sellers"),
    ("stg.products rows", "products"),
    ("stg.order_reviews rows", "order_reviews"),
)

_DEC = "decimal(18,2)"


def control_totals(model: Model) -> DataFrame:
    """The fifteen named figures as (test_name, actual_value decimal(18,2))."""
    raw = model.raw
    key = {name: f"v{i}" for i, name in enumerate(CONTROL_NAMES)}
    frames = [raw.table(t).agg(F.count(F.lit(1)).cast(_DEC).alias(key[name])) for name, t in _RAW_COUNTS]
    dot, hot = F.col("delivery_on_time"), F.col("handover_on_time")
    frames.append(
        model.fact_orders.agg(
            F.count(F.lit(1)).cast(_DEC).alias(key["mart.fact_orders rows"]),
            F.sum("is_canceled").cast(_DEC).alias(key["canceled orders"]),
            F.count_if(dot == 0).cast(_DEC).alias(key["late orders"]),
            pct_half_up(F.count_if(dot == 1), F.count(dot), _DEC).alias(key["customer OTD % (all)"]),
        )
    )
    frames.append(
        model.fact_order_items.agg(
            F.count(F.lit(1)).cast(_DEC).alias(key["mart.fact_order_items rows"]),
            F.sum("price_brl").cast(_DEC).alias(key["revenue BRL (all)"]),
            F.count_if(hot == 0).cast(_DEC).alias(key["late handovers"]),
            pct_half_up(F.count_if(hot == 1), F.count(hot), _DEC).alias(key["supplier OTD % (all)"]),
        )
    )
    frames.append(model.dq_checks.agg(F.sum("failed_rows").cast(_DEC).alias(key["DQ failed rows (sum)"])))
    wide = merge_by_key(frames, [])
    rows = [
        F.struct(F.lit(name).alias("test_name"), F.col(key[name]).alias("actual_value")) for name in CONTROL_NAMES
    ]
    return wide.select(F.inline(F.array(*rows)))


def validate_mart(model: Model, expected: DataFrame) -> DataFrame:
    """PASS or FAIL per expected figure; a missing actual fails. Failures first, then by name."""
    actual = control_totals(model)
    exp = expected.select("test_name", F.col("expected_value").cast(_DEC).alias("expected_value"))
    joined = exp.join(actual, "test_name", "left")
    passed = F.coalesce(F.col("actual_value") == F.col("expected_value"), F.lit(False))
    return joined.select(
        "test_name",
        "expected_value",
        "actual_value",
        F.when(passed, "PASS").otherwise("FAIL").alias("result"),
    ).orderBy(passed.asc(), F.col("test_name").asc())
