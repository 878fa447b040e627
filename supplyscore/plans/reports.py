"""Report tables of the overview and delivery pages, and the two regional views.

Each function takes a `Model` and returns the rows behind one visual. Measures
come from `operators.measures`, so a rate means the same on every page.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.functions.parse import parse_int, parse_time
from supplyscore.functions.rates import ratio, sorted_small, year_month
from supplyscore.operators.item_sums import item_sums, pooled
from supplyscore.operators.measures import (
    ITEM_MEASURE_COLUMNS,
    ORDER_MEASURE_COLUMNS,
    aggregate,
    in_period,
    merge_by_key,
)
from supplyscore.operators.periods import month_spine, shift_year, trailing_months
from supplyscore.plans.model import Model
from supplyscore.sources.storage import reliable_checkpoint

# Named purchase-date ranges compared side by side by default (inclusive).
DEFAULT_PERIODS: tuple[tuple[str, dt.date, dt.date], ...] = (
    ("2017", dt.date(2017, 1, 1), dt.date(2017, 12, 31)),
    ("2018 Jan-Aug", dt.date(2018, 1, 1), dt.date(2018, 8, 31)),
    ("2017 Jan-Aug", dt.date(2017, 1, 1), dt.date(2017, 8, 31)),
)


def _orders(model: Model) -> DataFrame:
    return in_period(model.fact_orders, *model.settings.period)


def _items(model: Model) -> DataFrame:
    return in_period(model.fact_order_items, *model.settings.period)


def _spine(model: Model) -> DataFrame:
    return month_spine(model.spark, *model.settings.period)


def order_measures(model: Model) -> DataFrame:
    """Customer-view measures over the analysis period, one row."""
    return aggregate(_orders(model), ORDER_MEASURE_COLUMNS)


def item_measures(model: Model) -> DataFrame:
    """Supplier-view measures over the analysis period, one row."""
    return aggregate(_items(model), ITEM_MEASURE_COLUMNS)


def headline_kpis(model: Model) -> DataFrame:
    """Overview cards: revenue, orders, both on-time rates, complaints and revenue YoY.

    Current and prior-year revenue come from one scan of the item fact filtered to
    the union of both date ranges.
    """
    period = model.settings.period
    prior = shift_year(period)
    cur_d = F.col("purchase_date").between(F.lit(period[0]), F.lit(period[1]))
    py_d = F.col("purchase_date").between(F.lit(prior[0]), F.lit(prior[1]))
    items = in_period(model.fact_order_items, min(prior[0], period[0]), max(prior[1], period[1]))
    item_row = items.agg(
        F.sum(F.when(cur_d, F.col("price_brl"))).alias("revenue"),
        F.avg(F.when(cur_d, F.col("handover_on_time"))).alias("supplier_otd"),
        F.sum(F.when(py_d, F.col("price_brl"))).alias("revenue_py"),
    )
    order_row = aggregate(_orders(model), ["orders", "customer_otd", "complaint_rate"])
    row = merge_by_key([item_row, order_row], [])
    change = F.coalesce(F.col("revenue"), F.lit(0)) - F.col("revenue_py")
    return row.select(
        "revenue",
        "orders",
        "customer_otd",
        "supplier_otd",
        "complaint_rate",
        "revenue_py",
        ratio(change, F.col("revenue_py")).alias("revenue_yoy"),
    )


def _monthly(fact: DataFrame, names: Sequence[str]) -> DataFrame:
    return aggregate(fact, names, [year_month("purchase_date").alias("year_month")])


def _whole_months(fact: DataFrame, model: Model, earlier: int) -> DataFrame:
    """Rows of the period's months and of `earlier` months before them, with their `month_start`."""
    start, end = model.settings.period
    first = start.year * 12 + start.month - 1 - earlier
    after = end.year * 12 + end.month
    days = dt.date(first // 12, first % 12 + 1, 1), dt.date(after // 12, after % 12 + 1, 1) - dt.timedelta(days=1)
    return in_period(fact, *days).withColumn("month_start", F.trunc("purchase_date", "month"))


def order_month_sums(model: Model, earlier: int = 2) -> DataFrame:
    """Additive sums of the order fact, one row per purchase month of the period and `earlier` months before it.

    Computed once per model and checkpointed (a row per month): the monthly visuals and the
    rolling rate derive from it, since sums and counts add up across any set of months.
    """

    def build() -> DataFrame:
        dot = F.col("delivery_on_time")
        late_days = F.when(dot == 0, F.col("days_late"))
        sums = _whole_months(model.fact_orders, model, earlier).groupBy("month_start").agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(dot == 1).alias("on_time"),
            F.count(dot).alias("known"),
            F.sum(F.col("lead_time_days").cast("bigint")).alias("lead_sum"),
            F.count("lead_time_days").alias("lead_n"),
            F.sum(late_days.cast("bigint")).alias("late_days_sum"),
            F.count(late_days).alias("late_days_n"),
        )
        return reliable_checkpoint(sums)

    return model.shared(("order_month_sums", *model.settings.period, earlier), build)


def item_month_sums(model: Model) -> DataFrame:
    """Additive sums of the item fact per purchase month of the period and the year before it."""

    def build() -> DataFrame:
        hot = F.col("handover_on_time")
        sums = _whole_months(model.fact_order_items, model, 12).groupBy("month_start").agg(
            F.sum("price_brl").alias("revenue"),
            F.count_if(hot == 1).alias("handovers_on_time"),
            F.count(hot).alias("handovers_known"),
        )
        return reliable_checkpoint(sums)

    return model.shared(("item_month_sums", *model.settings.period), build)


def _month_aligned(period: tuple[dt.date, dt.date]) -> bool:
    start, end = period
    return start.day == 1 and (end + dt.timedelta(days=1)).day == 1


def _period_months(model: Model, *sums: Callable[[Model], DataFrame]) -> DataFrame | None:
    """The period's months with the given monthly sums, or None when the period cuts a month."""
    if not _month_aligned(model.settings.period):
        return None
    months = _spine(model)
    for build in sums:
        months = months.join(build(model), "month_start", "left")
    return months


def monthly_otd(model: Model, target: float | None = None) -> DataFrame:
    """Customer and supplier on-time rate per month of the period, against the target."""
    target = model.settings.customer_otd_target if target is None else target
    months = _period_months(model, order_month_sums, item_month_sums)
    if months is not None:
        rows = months.select(
            "year_month",
            ratio("on_time", "known").alias("customer_otd"),
            ratio("handovers_on_time", "handovers_known").alias("supplier_otd"),
        )
    else:
        cust = _monthly(_orders(model), ["customer_otd"])
        supp = _monthly(_items(model), ["supplier_otd"])
        rows = _spine(model).join(cust, "year_month", "left").join(supp, "year_month", "left")
    out = rows.select("year_month", "customer_otd", "supplier_otd", F.lit(target).cast("double").alias("target"))
    return sorted_small(out, "year_month")


def monthly_revenue(model: Model) -> DataFrame:
    """Revenue and orders per month of the period, empty months included."""
    months = _period_months(model, order_month_sums, item_month_sums)
    if months is None:
        rev = _monthly(_items(model), ["revenue"])
        cnt = _monthly(_orders(model), ["orders"])
        months = _spine(model).join(rev, "year_month", "left").join(cnt, "year_month", "left")
    out = months.select(
        "year_month",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )
    return sorted_small(out, "year_month")


def _with_customer_state(model: Model, orders: DataFrame) -> DataFrame:
    """Orders with their customer's clean state; unknown customers get NULL."""
    return orders.join(model.customer_states, "customer_id", "left")


def state_month_sums(model: Model) -> DataFrame:
    """Additive sums of the period's orders per customer state and purchase month.

    Computed once per model and period and checkpointed; it has one row per
    (state, month), however many orders there are. Unknown customers and NULL
    states form the state NULL.
    """
    a, b = model.settings.period

    def build() -> DataFrame:
        dot, lead = F.col("delivery_on_time"), F.col("lead_time_days")
        rows = _with_customer_state(model, _orders(model))
        sums = rows.groupBy("state", year_month("purchase_date").alias("year_month")).agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(dot == 0).alias("late_orders"),
            F.count_if(dot == 1).alias("on_time"),
            F.count(dot).alias("known"),
            F.sum(lead.cast("bigint")).alias("lead_sum"),
            F.count(lead).alias("lead_n"),
        )
        return reliable_checkpoint(sums)

    return model.shared(("state_month_sums", a, b), build)


def _pooled() -> list:
    """Re-aggregate state-month sums: counts add up, rates are recomputed from their parts."""
    return [
        F.sum("late_orders").cast("bigint").alias("late_orders"),
        F.sum("orders").cast("bigint").alias("orders"),
        ratio(F.sum("on_time"), F.sum("known")).alias("customer_otd"),
        ratio(F.sum("lead_sum"), F.sum("lead_n")).alias("avg_lead_time"),
    ]


def worst_regions(model: Model, min_orders: int | None = None) -> DataFrame:
    """Customer states with enough orders, worst on-time delivery first."""
    floor = model.settings.min_region_orders if min_orders is None else min_orders
    per_state = state_month_sums(model).groupBy("state").agg(*_pooled()).select("state", "orders", "customer_otd")
    return per_state.where(F.col("orders") >= floor).orderBy(
        F.col("customer_otd").asc_nulls_last(), F.col("state").asc_nulls_last()
    )


def _period_label(periods: Sequence[tuple[str, dt.date, dt.date]]) -> F.Column:
    """Every named range holding the row's purchase date (ranges may overlap)."""
    d = F.col("purchase_date")
    hits = [F.when(d.between(F.lit(a), F.lit(b)), F.lit(name)) for name, a, b in periods]
    return F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull()))


def compare_periods(
    model: Model, periods: Sequence[tuple[str, dt.date, dt.date]] = DEFAULT_PERIODS
) -> DataFrame:
    """Orders, revenue and both on-time rates for named, possibly overlapping, ranges.

    Each row is expanded to the ranges that hold its date (at most one copy per
    range) instead of joining against the range list.
    """
    lo, hi = min(p[1] for p in periods), max(p[2] for p in periods)
    orders = in_period(model.fact_orders, lo, hi).select(_period_label(periods).alias("period"), "*")
    items = in_period(model.fact_order_items, lo, hi).select(_period_label(periods).alias("period"), "*")
    o = aggregate(orders, ["orders", "customer_otd"], ["period"])
    i = aggregate(items, ["revenue", "supplier_otd"], ["period"])
    # One row per named range, so a range without rows still appears.
    ids = model.spark.range(len(periods))
    names = ids.select(_by_name(F.col("id"), {k: n for k, (n, _, _) in enumerate(periods)}).alias("period"))
    position = _by_name(F.col("period"), {n: k for k, (n, _, _) in enumerate(periods)})
    merged = merge_by_key([names, o, i], ["period"]).withColumn("_pos", position)
    return (
        sorted_small(merged, "_pos")
        .select(
            "period",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            "revenue",
            "customer_otd",
            "supplier_otd",
        )
    )


def cancellation_by_grain(model: Model) -> DataFrame:
    """Cancellation rate per order and per item over all data."""
    o = model.fact_orders.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_canceled") == 1).alias("canceled")
    ).select(F.lit("order").alias("grain"), "*")
    i = model.fact_order_items.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_status").isin("canceled", "unavailable")).alias("canceled"),
    ).select(F.lit("item").alias("grain"), "*")
    return o.unionByName(i).select("grain", "rows", "canceled", ratio("canceled", "rows").alias("rate"))


def category_performance(model: Model) -> DataFrame:
    """Items, revenue, supplier on-time and complaint rate per product category of the period."""
    per_product = item_sums(_items(model), ["product_id"]).join(model.product_categories, "product_id", "left")
    figures = pooled("order_items", "revenue", "supplier_otd", "supplier_complaint_rate")
    return per_product.groupBy("category").agg(*figures).orderBy(
        F.col("order_items").desc(), F.col("category").asc_nulls_first()
    )


def revenue_yoy_by_month(model: Model) -> DataFrame:
    """Monthly revenue beside the same calendar month a year earlier, and the change."""
    monthly = item_month_sums(model).select("month_start", "revenue")
    prior = monthly.select(
        F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("revenue_py")
    )
    change = F.coalesce(F.col("revenue"), F.lit(0)) - F.col("revenue_py")
    out = (
        _spine(model)
        .join(monthly, "month_start", "left")
        .join(prior, "month_start", "left")
        .select(
            "year_month",
            F.col("revenue").cast("decimal(22,2)").alias("revenue"),
            F.col("revenue_py").cast("decimal(22,2)").alias("revenue_py"),
            ratio(change, F.col("revenue_py")).alias("revenue_yoy"),
        )
    )
    return sorted_small(out, "year_month")


def rolling_otd_3m(model: Model, months: int = 3) -> DataFrame:
    """Customer on-time rate pooled over each month and the months before it."""
    monthly = order_month_sums(model, earlier=max(2, months - 1)).select(
        "month_start", F.col("on_time").alias("on_time_3m"), F.col("known").alias("known_3m")
    )
    pooled = trailing_months(monthly, ["on_time_3m", "known_3m"], months)
    out = _spine(model).join(pooled, "month_start", "left").select(
        "year_month",
        F.coalesce("on_time_3m", F.lit(0)).cast("bigint").alias("on_time_3m"),
        F.coalesce("known_3m", F.lit(0)).cast("bigint").alias("known_3m"),
        ratio("on_time_3m", "known_3m").alias("customer_otd_3m"),
    )
    return sorted_small(out, "year_month")


def complaint_lift(model: Model) -> DataFrame:
    """Complaint rate of late against on-time orders, and their ratio."""
    row = aggregate(_orders(model), ["complaint_rate_late", "complaint_rate_on_time"])
    return row.select("*", ratio("complaint_rate_late", "complaint_rate_on_time").alias("lift"))


def lead_time_trend(model: Model) -> DataFrame:
    """Mean lead time, mean delay of late orders, on-time rate and orders per month."""
    months = _period_months(model, order_month_sums)
    if months is not None:
        rows = months.select(
            "year_month",
            ratio("lead_sum", "lead_n").alias("avg_lead_time"),
            ratio("late_days_sum", "late_days_n").alias("avg_days_late"),
            ratio("on_time", "known").alias("customer_otd"),
            "orders",
        )
    else:
        monthly = _monthly(_orders(model), ["avg_lead_time", "avg_days_late", "customer_otd", "orders"])
        rows = _spine(model).join(monthly, "year_month", "left")
    out = rows.select(
        "year_month", "avg_lead_time", "avg_days_late", "customer_otd",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )
    return sorted_small(out, "year_month")


def late_order_breakdown(model: Model) -> DataFrame:
    """Late orders overall, per customer state and per state and month, ranked within parent.

    All levels come from the shared state-month sums, so the orders are joined with
    their customers and aggregated once per model and period. The total row is there
    for a period without orders too.
    """
    sums = state_month_sums(model)
    total = sums.agg(*_pooled()).withColumns({"level": F.lit(0), "state": F.lit(None), "year_month": F.lit(None)})
    states = sums.groupBy("state").agg(*_pooled()).withColumns({"level": F.lit(1), "year_month": F.lit(None)})
    months = sums.groupBy("state", "year_month").agg(*_pooled()).withColumn("level", F.lit(2))
    leveled = months.unionByName(states).unionByName(total)
    leveled = leveled.fillna(0, ["orders", "late_orders"])
    parent = F.when(F.col("level") == 2, F.col("state"))
    # Level 1 ranks the states (one row each); level 2 ranks months within a state.
    in_parent = Window.partitionBy("level", parent).orderBy(F.col("late_orders").desc())
    return leveled.select(
        "level",
        "state",
        "year_month",
        "late_orders",
        "orders",
        "customer_otd",
        "avg_lead_time",
        F.rank().over(in_parent).cast("int").alias("rank_in_parent"),
    ).orderBy("level", "rank_in_parent", F.col("state").asc_nulls_first(), F.col("year_month").asc_nulls_first())


def approx_active_suppliers_by_month(model: Model, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct sellers per purchase month (HyperLogLog++, mergeable partials)."""
    return (
        _items(model)
        .groupBy(year_month("purchase_date").alias("year_month"))
        .agg(F.approx_count_distinct("seller_id", relative_error).cast("double").alias("active_suppliers"))
    ).transform(lambda df: sorted_small(df, "year_month"))


def regional_role_view(model: Model, state: str = "PQ") -> DataFrame:
    """Headline KPIs for a viewer who may only see customers of one state.

    The restriction narrows customers first and both facts through them, so every
    total in the view obeys it.
    """
    from supplyscore.operators.slicing import restrict_rows

    view = restrict_rows(model, F.col("state") == F.lit(state))
    row = merge_by_key(
        [aggregate(_orders(view), ["orders", "customer_otd", "complaint_rate"]),
         aggregate(_items(view), ["revenue", "supplier_otd"])],
        [],
    )
    return row.select("orders", "revenue", "customer_otd", "supplier_otd", "complaint_rate")


def seller_state_slice(model: Model, state: str = "PQ") -> DataFrame:
    """Headline figures under a seller-state filter: it narrows items, not orders."""
    sellers = model.seller_places.where(F.col("state") == F.lit(state)).select("seller_id")
    per_seller = item_sums(_items(model), ["seller_id"]).join(sellers, "seller_id", "left_semi")
    row = merge_by_key(
        [aggregate(_orders(model), ["orders", "customer_otd"]),
         per_seller.agg(*pooled("order_items", "revenue", "supplier_otd"))],
        [],
    )
    return row.select("orders", "customer_otd", "order_items", "revenue", "supplier_otd")


def _by_name(name: F.Column, values: dict) -> F.Column:
    """A CASE expression mapping each name to its value (NULL for other names)."""
    expr = None
    for key, val in values.items():
        expr = F.when(name == key, F.lit(val)) if expr is None else expr.when(name == key, F.lit(val))
    return expr


def kpi_targets(model: Model) -> DataFrame:
    """Each headline KPI against its threshold and whether it is met."""
    from supplyscore.operators.quality import dq_score

    wide = [
        aggregate(_orders(model), ["customer_otd", "complaint_rate", "cancellation_rate"]),
        aggregate(_items(model), ["supplier_otd", "avg_processing_days", "supplier_complaint_rate"]),
        dq_score(model.dq_checks).select(F.col("score").alias("dq_score")),
    ]
    # Each one-row result becomes (kpi, value) rows; the union needs no merge step.
    long = None
    for frame in wide:
        names = frame.columns
        part = frame.select(*[F.col(n).cast("double").alias(n) for n in names]).unpivot([], names, "kpi", "value")
        long = part if long is None else long.unionByName(part)
    kpi = F.col("kpi")
    targets = model.settings.kpi_targets
    target = _by_name(kpi, {k: float(t) for k, t, _ in targets}).cast("double")
    direction = _by_name(kpi, {k: d for k, _, d in targets})
    position = _by_name(kpi, {k: i for i, (k, _, _) in enumerate(targets)})
    rows = long.where(kpi.isin(*[k for k, _, _ in targets])).select(
        "kpi", "value", target.alias("target"), direction.alias("direction"), position.alias("_pos")
    )
    met = (
        F.when(F.col("value").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("direction") == "min", F.col("value") >= F.col("target"))
        .otherwise(F.col("value") <= F.col("target"))
    )
    return sorted_small(rows, "_pos").select("kpi", "value", "target", "direction", met.alias("met"))


# Delay bands of delivered orders, as (label, lowest days late, highest days late).
DELAY_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("early", None, -1),
    ("on the day", 0, 0),
    ("1-3 days late", 1, 3),
    ("4-7 days late", 4, 7),
    ("8-14 days late", 8, 14),
    ("15+ days late", 15, None),
)


def _delay_band(days: F.Column) -> F.Column:
    expr = None
    for label, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def complaint_rate_by_delay(model: Model) -> DataFrame:
    """Complaint rate of reviewed orders per delivery delay band over the analysis period.

    Shows how the share of 1-2 star reviews grows with the days a delivery is
    late; orders without a delivery or promised date form the band NULL.
    """
    orders = _orders(model).select(_delay_band(F.col("days_late")).alias("delay_band"), "is_complaint")
    per_band = orders.groupBy("delay_band").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("is_complaint").alias("reviewed_orders"),
        F.avg("is_complaint").alias("complaint_rate"),
    )
    position = _by_name(F.col("delay_band"), {label: i for i, (label, _, _) in enumerate(DELAY_BANDS)})
    return sorted_small(per_band.withColumn("_pos", position), F.col("_pos").asc_nulls_last()).drop("_pos")


def review_delay_profile(model: Model) -> DataFrame:
    """Days from delivery to the review, per score, over orders of the analysis period.

    Shows how late complaints arrive. A review written before delivery has a negative delay; without
    one of both dates the delay is unknown. Orders that are exported twice count once.
    """
    orders = _orders(model).groupBy("order_id").agg(F.min("delivered_date").alias("delivered_date"))
    reviews = model.raw.order_reviews.select(
        "order_id",
        parse_int("review_score").alias("review_score"),
        parse_time("review_creation_date").cast("date").alias("created"),
    )
    delays = reviews.join(orders, "order_id").withColumn("delay", F.datediff("created", "delivered_date"))

    def at_most(share: float) -> F.Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY delay)").cast("int")

    return delays.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("delay").alias("measured_reviews"),
        F.count_if(F.col("delay") < 0).alias("before_delivery"),
        F.avg("delay").alias("avg_days"),
        at_most(0.5).alias("median_days"),
        at_most(0.9).alias("p90_days"),
    )
