"""Sellers month by month: how they cope with load, and how a stored segment develops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.functions.rates import ratio, year_month
from supplyscore.operators.item_sums import item_sums, pooled
from supplyscore.plans.model import Model
from supplyscore.plans.suppliers import period_items


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation over rows with both values; NULL below three of them or where one side never changes."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y))
    varied = (F.count(a) >= 3) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(varied, F.round(F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)), 6))


def supplier_capacity_check(model: Model) -> DataFrame:
    """Correlation of each relevant seller's monthly volume with processing time and punctuality.

    A seller that fails under load has a positive first and a negative second figure; one that is
    always slow has neither. Every month with items weighs the same.
    """
    monthly = item_sums(period_items(model), ["seller_id", year_month("purchase_date").alias("year_month")])
    monthly = monthly.withColumns({
        "month_days": ratio("processing_days", "processing_known"),
        "month_otd": ratio("handovers_on_time", "handovers_known"),
    })
    per_seller = monthly.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("active_months"),
        *pooled("order_items", "supplier_otd"),
        _correlation("order_items", "month_days").alias("volume_processing_corr"),
        _correlation("order_items", "month_otd").alias("volume_otd_corr"),
    )
    relevant = per_seller.where(F.col("order_items") >= model.settings.min_items)
    return relevant.join(model.seller_ids, "seller_id", "left_semi")


def segment_monthly_trend(model: Model, segments: DataFrame, abc: str = "A", otd: str = "Red") -> DataFrame:
    """Monthly figures of the sellers in one stored segment, with their share of all sellers' figures.

    `segments` holds seller_id, abc_segment and otd_segment as stored for the whole period.
    """
    chosen = segments.where((F.col("abc_segment") == abc) & (F.col("otd_segment") == otd))
    chosen = chosen.select("seller_id", F.lit(True).alias("chosen"))
    monthly = item_sums(period_items(model), ["seller_id", year_month("purchase_date").alias("year_month")])
    everyone = monthly.groupBy("year_month").agg(
        F.sum("revenue").alias("all_revenue"),
        F.sum(F.col("handovers_known") - F.col("handovers_on_time")).alias("all_late"),
    )
    group = monthly.join(chosen, "seller_id").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("active_suppliers"),
        *pooled("order_items", "revenue", "supplier_otd", "late_handovers", "avg_processing_days"),
    )
    return group.join(everyone, "year_month").select(
        *group.columns,
        ratio("revenue", "all_revenue").alias("revenue_share"),
        ratio("late_handovers", "all_late").alias("late_handover_share"),
    ).orderBy("year_month")
