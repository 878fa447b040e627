"""Summaries of check results against sums by hand, and reports added up over few rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_data import FIXTURE_SETTINGS, ITEM_COLS, ORDER_COLS, five_orders, frame
from supplyscore.operators.measures import kpis
from supplyscore.plans import reconcile, reports, suppliers
from supplyscore.plans.model import Model
from supplyscore.settings import Settings


@pytest.fixture(scope="module")
def model(spark):
    return Model(five_orders(spark), FIXTURE_SETTINGS)


def test_every_check_on_five_orders(model):
    failed = {r["check_id"]: (r["failed_rows"], r["total_rows"]) for r in model.dq_checks.collect()}
    assert failed[1] == (1, 5) and failed[2] == (1, 5) and failed[3] == (2, 5) and failed[4] == (1, 5)
    assert failed[9] == (1, 6) and failed[10] == (1, 4) and failed[13] == (1, 6)
    assert set(failed) == set(range(1, 14))


def test_all_control_figures(model):
    got = {r["test_name"]: float(r["actual_value"]) for r in reconcile.control_totals(model).collect()}
    figures = [5, 6, 2, 6, 4, 4, 5, 6, 100.0, 1, 1, 2, 66.67, 60.0, 16]
    assert got == dict(zip(reconcile.CONTROL_NAMES, figures))


def test_period_without_orders_has_a_total_row(spark):
    import datetime as dt

    quiet = Settings(period_start=dt.date(2010, 1, 1), period_end=dt.date(2010, 12, 31))
    rows = reports.late_order_breakdown(Model(five_orders(spark), quiet)).collect()
    assert [(r["level"], r["late_orders"], r["orders"], r["customer_otd"], r["rank_in_parent"]) for r in rows] == [(0, 0, 0, None, 1)]


def test_top_share_is_rounded_exactly(spark):
    """0.07 of 100 sellers are 7, though the product of the floats is a little more."""
    sellers = frame(spark, ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"], [(f"s{i}", "1", "c", "SP") for i in range(100)])
    items = frame(spark, ITEM_COLS, [("o1", str(i), "p1", f"s{i}", "2017-01-12 10:00:00", "1.00", "1.00") for i in range(100)])
    one = Model(five_orders(spark, sellers=sellers, order_items=items), FIXTURE_SETTINGS)
    assert suppliers.late_handover_concentration(one, fraction=0.07).collect()[0]["top_k"] == 7


def test_quarters_follow_each_other_across_the_year(spark):
    times = {"o1": "2017-11-05", "o2": "2018-02-05", "o3": "2018-08-05"}
    orders = [(o, "c1", "delivered", f"{t} 10:00:00", f"{t} 11:00:00", f"{t} 12:00:00", None, None) for o, t in times.items()]
    items = [(o, "1", "p1", "s1", f"{t} {'13' if o != 'o2' else '11'}:00:00", "1.00", "1.00") for o, t in times.items()]
    items += [("o1", "2", "p1", "unknown", "2017-11-05 13:00:00", "1.00", "1.00")]
    raw = five_orders(spark, purchase_orders=frame(spark, ORDER_COLS, orders), order_items=frame(spark, ITEM_COLS, items))
    rows = suppliers.supplier_otd_by_quarter(Model(raw, Settings(min_items=1))).collect()
    assert [(r["quarter"], r["seller_id"], r["supplier_otd"], r["otd_status"], r["previous_status"]) for r in rows] == [
        ("2017-Q4", "s1", 1.0, 1, None), ("2018-Q1", "s1", 0.0, 3, 1), ("2018-Q3", "s1", 1.0, 1, None)]


def test_review_delays(model):
    rows = {r["review_score"]: r for r in reports.review_delay_profile(model).collect()}
    assert {s: (r["reviews"], r["measured_reviews"], r["median_days"]) for s, r in rows.items()} == {
        5: (1, 1, 1), 4: (1, 1, 1), 1: (1, 1, 1), 3: (1, 0, None)}


def test_measures_filter_and_fill_missing_counts(model):
    got = kpis(model.fact_orders, model.fact_order_items, ["orders", "order_items", "revenue", "is_relevant"], ["order_id"],
               where=F.col("order_id").isin("o1", "o4"), min_items=2)
    rows = {r["order_id"]: (r["orders"], r["order_items"], r["revenue"] and float(r["revenue"]), r["is_relevant"]) for r in got.collect()}
    assert rows == {"o1": (1, 2, 65.0, 1), "o4": (1, 0, None, 0)}
