"""Supplier report tables: scorecard, segments, ABC views, Pareto and drill-through.

Every report starts from one grouped aggregate of the item fact per seller (a
few hundred bytes per seller, whatever the item volume), ranks on those rows and
applies display filters last, so a volume floor or a class filter never changes
the ranking population.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.functions.rates import ratio, year_month
from supplyscore.operators.measures import in_period
from supplyscore.operators.ranking import (
    classify_revenue,
    descending_totals,
    distinct_values,
    seller_members,
    top_k_sum,
    with_seller_rates,
)
from supplyscore.plans.model import Model
from supplyscore.sources.storage import reliable_checkpoint

OTD_SEGMENT_NAMES = {1: "Green", 2: "Amber", 3: "Red"}


def _period(model: Model, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    s = model.settings
    return (start or s.period_start, end or s.period_end)


def period_items(model: Model, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    a, b = _period(model, start, end)
    return in_period(model.fact_order_items, a, b)


def supplier_revenue_abc(model: Model, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Every member ranked by revenue over the period and classified A, B or C."""
    ranked = seller_profile(model, start, end)
    return ranked.select("seller_id", "order_items", "revenue", "revenue_rank", "cumulative_share", "abc_class")


# Member columns whose grand totals the profile carries (as `<c>_total`).
PROFILE_TOTALS = ("late_handovers", "order_items", "active")


def seller_profile(model: Model, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """All members with place, sums, rates, rank, share, class and traffic light.

    Computed once per model and period: the scorecard and delivery pages'
    visuals all start from it. Grand totals of revenue, late handovers and items
    ride along, and so does a ranking by late handovers (`_lcum` tie-inclusive
    running total, `_lbefore` members with more, `_lties` members with as many,
    `_ltotal`).
    """
    a, b = _period(model, start, end)

    def build() -> DataFrame:
        members = seller_members(period_items(model, a, b), model.seller_places)
        members = members.withColumn("active", (F.col("order_items") > 0).cast("bigint"))
        # The members are materialised once: both rankings re-read them, so the fact is scanned once.
        members = reliable_checkpoint(members)
        ranked = classify_revenue(members, settings=model.settings, totals=PROFILE_TOTALS, materialize=False)
        rated = with_seller_rates(ranked, model.settings)
        profile = descending_totals(rated, "late_handovers", prefix="_l", materialize=False)
        # Every visual of the supplier pages reads the finished profile.
        return reliable_checkpoint(profile)

    return model.shared(("seller_profile", a, b), build)


def supplier_scorecard(model: Model, min_items: int | None = None) -> DataFrame:
    """Relevant sellers with state, volume, revenue, class, punctuality, processing, complaints, light."""
    floor = model.settings.min_items if min_items is None else min_items
    prof = seller_profile(model)
    relevant = prof.where(F.col("seller_id").isNotNull() & (F.col("order_items") >= floor))
    return (
        relevant.select(
            "seller_id", "state", "order_items", "revenue", "abc_class", "supplier_otd",
            "avg_processing_days", "supplier_complaint_rate", "otd_status",
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())
    )


def otd_segment(status: str) -> F.Column:
    c = F.col(status)
    expr = None
    for code, name in OTD_SEGMENT_NAMES.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr


def supplier_segments(model: Model) -> DataFrame:
    """ABC and on-time segment of every known seller for the analysis period."""
    prof = seller_profile(model).where(F.col("seller_id").isNotNull())
    return prof.select(
        "seller_id",
        F.col("abc_class").alias("abc_segment"),
        otd_segment("otd_status").alias("otd_segment"),
    )


def abc_summary(model: Model) -> DataFrame:
    """Members, revenue and both shares per ABC class."""
    classed = supplier_revenue_abc(model).where(F.col("abc_class").isNotNull())
    per_class = classed.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("revenue").alias("revenue")
    )
    totals = Window.partitionBy()
    # At most three rows: the window over them is trivially small.
    return per_class.select(
        "abc_class",
        "sellers",
        "revenue",
        ratio(F.col("sellers"), F.sum("sellers").over(totals)).alias("seller_share"),
        ratio(F.col("revenue"), F.sum("revenue").over(totals)).alias("revenue_share"),
    ).orderBy("abc_class")


def segment_counts(model: Model) -> DataFrame:
    """Sellers and relevant sellers per (ABC class, traffic light) among active known sellers."""
    prof = seller_profile(model).where(F.col("seller_id").isNotNull() & (F.col("order_items") > 0))
    floor = model.settings.min_items
    return (
        prof.groupBy("abc_class", "otd_status")
        .agg(
            F.count(F.lit(1)).alias("sellers"),
            F.count_if(F.col("order_items") >= floor).alias("relevant_sellers"),
        )
        .orderBy("abc_class", "otd_status")
    )


def risk_matrix(model: Model, otd_line: float | None = None, complaint_line: float | None = None) -> DataFrame:
    """Scorecard sellers placed by punctuality against complaints, with the critical quadrant."""
    s = model.settings
    otd_line = s.risk_otd_line if otd_line is None else otd_line
    complaint_line = s.risk_complaint_line if complaint_line is None else complaint_line
    card = supplier_scorecard(model)
    late = F.col("supplier_otd") < F.lit(otd_line)
    bad = F.col("supplier_complaint_rate") > F.lit(complaint_line)
    quadrant = (
        F.when(F.col("supplier_otd").isNull() | F.col("supplier_complaint_rate").isNull(), None)
        .when(late & bad, "critical")
        .when(late, "late")
        .when(bad, "complaints")
        .otherwise("ok")
    )
    return card.select(
        "seller_id", "supplier_otd", "supplier_complaint_rate", "revenue", quadrant.alias("quadrant")
    )


def critical_suppliers(model: Model, classes: Sequence[str] | None = None) -> DataFrame:
    """Relevant red sellers of the chosen classes with their shares of revenue and late handovers.

    Shares are over all members, unknown sellers included; both grand totals
    come out of the bounded bucket table of the revenue ranking, not a global window.
    """
    classes = ("A",) if classes is None else tuple(classes)
    prof = seller_profile(model)
    floor = model.settings.min_items
    picked = prof.where(
        F.col("seller_id").isNotNull()
        & (F.col("order_items") >= floor)
        & (F.col("otd_status") == 3)
        & F.col("abc_class").isin(*classes)
    )
    return picked.select(
        "seller_id",
        "abc_class",
        "revenue",
        "late_handovers",
        ratio(F.col("revenue"), F.col("revenue_total")).alias("revenue_share"),
        ratio(F.col("late_handovers"), F.col("late_handovers_total")).alias("late_handover_share"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())


def late_handover_pareto(model: Model, n: int = 50) -> DataFrame:
    """The n members with most late handovers and the cumulative share they cause.

    Shares are computed over every member before the top-n cut; the cut itself is a
    distributed top-k (each task keeps n rows), and only n rows are numbered.
    """
    ranked = seller_profile(model).where(F.col("late_handovers") > 0)
    top = ranked.orderBy(F.col("late_handovers").desc(), F.col("seller_id").asc_nulls_last()).limit(n)
    numbered = Window.orderBy(F.col("late_handovers").desc(), F.col("seller_id").asc_nulls_last())
    return top.select(
        F.row_number().over(numbered).cast("int").alias("position"),
        "seller_id",
        "late_handovers",
        ratio(F.col("_lcum"), F.col("_ltotal")).alias("cumulative_share"),
    )


def late_handover_concentration(model: Model, fraction: float = 0.10) -> DataFrame:
    """Share of all late handovers caused by the worst `fraction` of active members.

    The top k members (ties by seller id) are summed from the distinct values of
    the late-handover ranking: tied members carry the same count, so the
    tie-breaker never changes the sum. Members without late handovers add 0
    wherever they stand.
    """
    prof = seller_profile(model)
    groups = distinct_values(prof, "late_handovers", ["active_total", "late_handovers_total"], prefix="_l")
    top_k = F.ceil(F.col("active_total") * F.lit(Decimal(str(fraction)))).cast("bigint")
    summary = groups.agg(
        F.max("active_total").alias("active_sellers"),
        F.max(top_k).alias("top_k"),
        top_k_sum(groups, "late_handovers", top_k, prefix="_l").alias("late_top"),
        F.max("late_handovers_total").alias("late_total"),
    )
    return summary.select(
        F.coalesce("active_sellers", F.lit(0)).cast("bigint").alias("active_sellers"),
        F.coalesce("top_k", F.lit(0)).cast("bigint").alias("top_k"),
        F.coalesce("late_top", F.lit(0)).cast("bigint").alias("late_top"),
        F.coalesce("late_total", F.lit(0)).cast("bigint").alias("late_total"),
        ratio(F.col("late_top"), F.col("late_total")).alias("share"),
    )


def late_handover_share_by_state(model: Model) -> DataFrame:
    """Late handovers per seller state and their share of all late handovers of the period."""
    per_id = period_items(model).groupBy("seller_id").agg(
        F.count_if(F.col("handover_on_time") == 0).alias("late_handovers")
    )
    places = model.seller_places.select("seller_id", "state")
    per_state = per_id.join(places, "seller_id", "left").groupBy("state").agg(
        F.sum("late_handovers").alias("late_handovers")
    )
    # One row per seller state: a small table, so the total is a window over it.
    everything = Window.partitionBy()
    return per_state.select(
        "state",
        F.col("late_handovers").cast("bigint").alias("late_handovers"),
        ratio(F.col("late_handovers"), F.sum("late_handovers").over(everything)).alias("share"),
    ).orderBy(F.col("late_handovers").desc(), F.col("state").asc_nulls_last())


def default_seller(model: Model) -> DataFrame:
    """One row: the known seller with most items in the analysis period, ties by smallest id."""
    known = seller_profile(model).where(F.col("seller_id").isNotNull())
    return known.orderBy(F.col("order_items").desc(), F.col("seller_id").asc()).limit(1).select("seller_id")


def _chosen(model: Model, seller_id: str | None) -> DataFrame:
    if seller_id is not None:
        return model.spark.range(1).select(F.lit(seller_id).alias("seller_id"))
    return default_seller(model)


def _seller_items(model: Model, seller_id: str | None) -> DataFrame:
    """The period's items of one seller.

    A named seller becomes a literal filter, which reaches the Parquet scan and
    skips row groups by their statistics; the default seller is found first and
    joined as a one-row broadcast.
    """
    items = period_items(model)
    if seller_id is not None:
        return items.where(F.col("seller_id") == F.lit(seller_id))
    return items.join(F.broadcast(default_seller(model)), "seller_id", "left_semi")


def supplier_detail(model: Model, seller_id: str | None = None) -> DataFrame:
    """Drill-through header of one seller: place, volume, revenue, punctuality and complaints.

    Read from the period's seller profile, which holds every known seller, so a
    seller without items still gets its row with counts 0.
    """
    chosen = _chosen(model, seller_id)
    return seller_profile(model).join(F.broadcast(chosen), "seller_id", "left_semi").select(
        "seller_id", "city", "state", "order_items", "revenue", "supplier_otd", "late_handovers",
        "avg_processing_days", "supplier_complaint_rate",
    )


def supplier_monthly(model: Model, seller_id: str | None = None) -> DataFrame:
    """One seller's months: items, on-time rate, late handovers, processing; worst and busiest."""
    items = _seller_items(model, seller_id)
    monthly = items.groupBy(year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("order_items"),
        F.avg("handover_on_time").alias("supplier_otd"),
        F.count_if(F.col("handover_on_time") == 0).alias("late_handovers"),
        F.avg("seller_processing_days").alias("avg_processing_days"),
    )
    # At most one row per month of the period.
    months = Window.partitionBy()
    return monthly.select(
        "*",
        F.coalesce(F.col("supplier_otd") == F.min("supplier_otd").over(months), F.lit(False)).alias("is_worst"),
        (F.col("order_items") == F.max("order_items").over(months)).alias("is_busiest"),
    ).orderBy("year_month")


def supplier_categories(model: Model, seller_id: str | None = None) -> DataFrame:
    """One seller's items and on-time rate per product category, largest first."""
    items = _seller_items(model, seller_id)
    with_cat = items.join(model.product_categories, "product_id", "left")
    return (
        with_cat.groupBy("category")
        .agg(F.count(F.lit(1)).alias("order_items"), F.avg("handover_on_time").alias("supplier_otd"))
        .orderBy(F.col("order_items").desc(), F.col("category").asc_nulls_first())
    )


def _quarter_label(date_col: str) -> F.Column:
    d = F.col(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def seller_abc_by_quarter(model: Model) -> DataFrame:
    """ABC classes recomputed inside each calendar quarter of the analysis period."""
    items = period_items(model).withColumn("quarter", _quarter_label("purchase_date"))
    members = seller_members(items, model.seller_places.select("seller_id"), keys=["quarter"], include_idle=False)
    ranked = classify_revenue(members, partition=["quarter"], settings=model.settings)
    return ranked.select(
        "quarter", "seller_id", "order_items", "revenue", "cumulative_share", "abc_class"
    ).orderBy("quarter", F.col("revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last())


def supplier_otd_by_quarter(model: Model) -> DataFrame:
    """Traffic light of every relevant seller per calendar quarter, beside the quarter before.

    A seller counts in a quarter with at least `min_items` items of that quarter; `previous_status` is
    NULL where the quarter directly before has no such row.
    """
    first_day = F.trunc("purchase_date", "quarter")
    items = period_items(model).withColumn("first_day", first_day)
    members = seller_members(items, model.seller_places.select("seller_id"), keys=["first_day"], include_idle=False)
    rated = with_seller_rates(members.where(F.col("seller_id").isNotNull()), model.settings)
    rated = rated.where(F.col("order_items") >= model.settings.min_items)
    in_time = Window.partitionBy("seller_id").orderBy("first_day")
    follows = F.lag("first_day").over(in_time) == F.add_months("first_day", -3)
    return rated.select(
        _quarter_label("first_day").alias("quarter"),
        "seller_id",
        "order_items",
        "supplier_otd",
        "otd_status",
        F.when(follows, F.lag("otd_status").over(in_time)).alias("previous_status"),
    ).orderBy("quarter", "seller_id")


def abc_class_transitions(
    model: Model,
    before: tuple[dt.date, dt.date] = (dt.date(2017, 1, 1), dt.date(2017, 8, 31)),
    after: tuple[dt.date, dt.date] = (dt.date(2018, 1, 1), dt.date(2018, 8, 31)),
) -> DataFrame:
    """How many members moved between ABC classes from one period to another."""

    def classes(period: tuple[dt.date, dt.date], name: str) -> DataFrame:
        items = in_period(model.fact_order_items, *period)
        members = seller_members(items, model.seller_places.select("seller_id"), include_idle=False)
        return classify_revenue(members, settings=model.settings).select(
            "seller_id", F.col("abc_class").alias(name)
        )

    stacked = classes(before, "class_from").unionByName(classes(after, "class_to"), allowMissingColumns=True)
    # Group, rather than join, so the member of unknown sellers (NULL id) meets itself.
    per_member = stacked.groupBy("seller_id").agg(
        F.first("class_from", ignorenulls=True).alias("class_from"),
        F.first("class_to", ignorenulls=True).alias("class_to"),
    )
    return (
        per_member.groupBy("class_from", "class_to")
        .agg(F.count(F.lit(1)).alias("sellers"))
        .orderBy(F.col("class_from").asc_nulls_last(), F.col("class_to").asc_nulls_last())
    )


def state_filtered_abc(model: Model, state: str = "PQ") -> DataFrame:
    """ABC ranking among the sellers of one state only (their own total)."""
    # Items are summed per seller before the state narrows the sellers.
    places = model.seller_places.select("seller_id", "state")
    members = seller_members(period_items(model), places).where(F.col("state") == F.lit(state)).drop("state")
    ranked = classify_revenue(members, settings=model.settings)
    return ranked.select(
        "seller_id", "revenue", "revenue_rank", "cumulative_share", "abc_class"
    ).orderBy(F.col("revenue_rank"), F.col("seller_id"))


def late_handover_by_category(model: Model) -> DataFrame:
    """Late handovers per product category and their share of all late handovers of the period.

    Separates category effects from seller effects; items of unknown products form
    the category NULL. Largest first, ties by category.
    """
    per_product = period_items(model).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_items"),
        F.count_if(F.col("handover_on_time") == 0).alias("late_handovers"),
        F.count(F.col("handover_on_time")).alias("known_handovers"),
    )
    per_category = per_product.join(model.product_categories, "product_id", "left").groupBy("category").agg(
        F.sum("order_items").alias("order_items"),
        F.sum("late_handovers").alias("late_handovers"),
        F.sum("known_handovers").alias("known_handovers"),
    )
    # One row per category: a small table, so the total is a window over it.
    everything = Window.partitionBy()
    return per_category.select(
        "category",
        F.col("order_items").cast("bigint").alias("order_items"),
        F.col("late_handovers").cast("bigint").alias("late_handovers"),
        ratio(F.col("late_handovers"), F.col("known_handovers")).alias("late_rate"),
        ratio(F.col("late_handovers"), F.sum("late_handovers").over(everything)).alias("share"),
    ).orderBy(F.col("late_handovers").desc(), F.col("category").asc_nulls_first())
