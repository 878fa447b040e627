"""What late handovers cost in complaints, per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.operators.measures import aggregate, in_period
from supplyscore.plans.model import Model
from supplyscore.plans.suppliers import period_items


def supplier_complaint_cost(model: Model) -> DataFrame:
    """Late deliveries that follow a seller's late handover, and the complaints beyond the usual number.

    An order counts once for each seller that handed over late. `extra_complaints` compares its
    complaints with those expected at the complaint rate of orders that arrive on time.
    """
    late = period_items(model).where("handover_on_time = 0 AND delivery_on_time = 0")
    charged = late.groupBy("order_id", "seller_id").agg(F.max("is_complaint").alias("is_complaint"))
    per_seller = charged.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("late_deliveries"),
        F.count("is_complaint").alias("reviewed_orders"),
        F.count_if(F.col("is_complaint") == 1).alias("complaints"),
    )
    orders = in_period(model.fact_orders, *model.settings.period)
    usual = aggregate(orders, ["complaint_rate_on_time"]).scalar()
    extra = F.round(F.col("complaints") - F.col("reviewed_orders") * usual, 6)
    return per_seller.join(model.seller_ids, "seller_id", "left_semi").withColumn("extra_complaints", extra)
