"""SQL access: expose the model's clean, mart and check tables as temporary views."""

from __future__ import annotations

from supplyscore.plans.model import Model

VIEW_TABLES = (
    "clean_orders",
    "clean_order_items",
    "clean_customers",
    "clean_sellers",
    "clean_products",
    "review_rollup",
    "dim_seller",
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_orders",
    "fact_order_items",
    "dq_checks",
)


def register_views(model: Model, prefix: str = "") -> list[str]:
    """Register every table of the model as a temporary view; safe to repeat.

    Returns the view names, so `spark.sql("SELECT ... FROM fact_orders")` works.
    """
    names = []
    for table in VIEW_TABLES:
        name = f"{prefix}{table}"
        getattr(model, table).createOrReplaceTempView(name)
        names.append(name)
    return names
