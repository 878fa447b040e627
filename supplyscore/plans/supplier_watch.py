"""Early signs of trouble at single sellers: waiting items per day, and months worse than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.functions.rates import ratio
from supplyscore.operators.measures import in_period
from supplyscore.plans.model import Model


def supplier_backlog_by_day(model: Model) -> DataFrame:
    """Open and overdue items of each relevant seller at the end of every day of the analysis period that has any.

    An item is open from the day its order was approved until the day before its handover, and overdue from its
    shipping limit on. Items that were never handed over, or before their approval, stay out. Each item adds one
    and takes one away, so running sums over a seller's days give the backlog, however long items wait.
    """
    start, end = model.settings.period
    items = model.clean_order_items.join(model.order_outcomes, "order_id").where("carrier_ts >= approved_ts")
    items = items.select(
        "seller_id", *[F.col(f"{c}_ts").cast("date").alias(c) for c in ("approved", "carrier", "shipping_limit")]
    ).withColumn("late", F.greatest("approved", "shipping_limit"))
    overdue = F.coalesce((F.col("shipping_limit").isNotNull() & (F.col("late") < F.col("carrier"))).cast("long"), F.lit(0))
    one = F.lit(1).cast("long")
    change = lambda day, open_, late: F.struct(F.col(day).alias("day"), open_.alias("open_items"), late.alias("overdue_items"))
    changes = F.array(change("approved", one, 0 * one), change("late", 0 * one, overdue), change("carrier", -one, -overdue))
    daily = (
        items.select("seller_id", F.explode(changes).alias("change"))
        .select("seller_id", "change.*")
        .where(F.col("day") <= F.lit(end))
        .groupBy("seller_id", F.greatest("day", F.lit(start)).alias("day"))
        .agg(F.sum("open_items").alias("open_items"), F.sum("overdue_items").alias("overdue_items"))
    )
    sold = in_period(model.fact_order_items, start, end).groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    relevant = sold.where(F.col("n") >= model.settings.min_items).join(model.seller_ids, "seller_id", "left_semi")
    days = Window.partitionBy("seller_id").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    last = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(end))
    waiting = daily.join(relevant, "seller_id", "left_semi").select(
        "seller_id", "day", last.alias("last"), *[F.sum(c).over(so_far).alias(c) for c in ("open_items", "overdue_items")]
    )
    every_day = F.explode(F.sequence("day", "last", F.expr("INTERVAL 1 DAY"))).alias("day")
    return waiting.where("open_items > 0").select("seller_id", every_day, "open_items", "overdue_items")


def supplier_otd_alerts(model: Model, deviations: int = 3) -> DataFrame:
    """Months in which a seller handed over on time less often than all its earlier months let expect.

    The limit lies three standard errors of the month's rate below the past rate. Months need enough items, and
    enough before them. Whether a month is below the limit is decided on whole numbers, so that rounding
    never raises an alert.
    """
    items = in_period(model.fact_order_items, *model.settings.period).where("handover_on_time IS NOT NULL")
    monthly = items.groupBy("seller_id", F.date_format("purchase_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("known_items"), F.count_if(F.col("handover_on_time") == 1).alias("on_time")
    )
    before = Window.partitionBy("seller_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    rows = monthly.select("*", F.sum("known_items").over(before).alias("past_items"), F.sum("on_time").over(before).alias("past_on_time"))
    floor = model.settings.min_items
    rows = rows.where((F.col("known_items") >= floor) & (F.col("past_items") >= floor)).join(model.seller_ids, "seller_id", "left_semi")

    n, k, past_n, past_k = (F.col(c) for c in ("known_items", "on_time", "past_items", "past_on_time"))
    past = ratio(past_k, past_n)
    limit = past - deviations * F.sqrt(past * (1 - past) / n)
    # past_k / past_n - k / n > deviations * sqrt(...), multiplied by n * past_n and squared.
    whole = lambda c: c.cast("decimal(19,0)")
    gap = past_k * n - k * past_n
    alert = (gap > 0) & (whole(gap) * whole(gap) > whole(n * past_k) * whole(deviations**2 * (past_n - past_k)))
    return rows.select(
        "seller_id", "year_month", "known_items", ratio(k, n).alias("supplier_otd"), past.alias("past_otd"),
        F.round(F.greatest(limit, F.lit(0.0)), 6).alias("lower_limit"), alert.alias("alert"),
    )
