"""The five-order fixture: every fact column, measure, ranking and check against hand results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_data import FIXTURE_SETTINGS, ORDER_COLS, frame, five_orders
from supplyscore.operators.measures import ITEM_MEASURE_COLUMNS, ORDER_MEASURE_COLUMNS, aggregate, kpis
from supplyscore.plans import reconcile, reports
from supplyscore.plans.model import Model
from supplyscore.operators.ranking import classify_revenue, seller_members, with_seller_rates

@pytest.fixture(scope="module")
def model(spark):
    return Model(five_orders(spark), FIXTURE_SETTINGS)

def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}

def test_order_outcomes(model):
    facts = by_key(model.fact_orders, "order_id")
    expect = {
        "o1": (1, 10, 0, 0),   # the last second of the promised day is on time
        "o2": (0, 15, 1, 1),   # the worst of two reviews wins
        "o3": (None, None, None, 0),  # unknown is not late
        "o4": (None, None, None, None),  # an order without items stays
        "o5": (1, None, -16, None),  # status is ignored; unreadable purchase time
    }
    for oid, (dot, lead, late, complaint) in expect.items():
        row = facts[oid]
        assert (row["delivery_on_time"], row["lead_time_days"], row["days_late"], row["is_complaint"]) == (
            dot, lead, late, complaint), oid
    assert facts["o2"]["order_status"] == "delivered"
    assert facts["o4"]["item_count"] == 0 and float(facts["o4"]["order_value_brl"]) == 0.0
    assert float(facts["o5"]["order_value_brl"]) == 6.0  # the unreadable price is skipped

def test_item_outcomes(model):
    rows = {(r["order_id"], r["order_item_id"]): r for r in model.fact_order_items.collect()}
    assert len(rows) == 6
    assert rows[("o1", 1)]["handover_on_time"] == 1  # exactly at the limit
    assert rows[("o1", 2)]["handover_on_time"] == 0
    assert rows[("o2", 1)]["handover_on_time"] == 0  # one second late
    assert rows[("o5", 1)]["handover_on_time"] is None  # no limit
    assert rows[("o1", 1)]["seller_processing_days"] == 1  # counts midnights
    assert rows[("o3", 1)]["seller_processing_days"] is None  # handover before approval
    assert rows[("o5", 2)]["price_brl"] is None

def test_order_measures_over_all_dates(model):
    row = aggregate(model.fact_orders, ORDER_MEASURE_COLUMNS).collect()[0]
    assert row["orders"] == 5
    assert row["cancellation_rate"] == pytest.approx(0.2)
    assert row["customer_otd"] == pytest.approx(2 / 3)
    assert row["late_orders"] == 1
    assert row["avg_lead_time"] == pytest.approx(12.5)
    assert row["avg_days_late"] == pytest.approx(1.0)
    assert row["complaint_rate"] == pytest.approx(1 / 3)
    assert row["complaint_rate_late"] == pytest.approx(1.0)
    assert row["complaint_rate_on_time"] == pytest.approx(0.0)

def test_item_measures_over_all_dates(model):
    row = aggregate(model.fact_order_items, ITEM_MEASURE_COLUMNS).collect()[0]
    assert row["order_items"] == 6
    assert float(row["revenue"]) == 100.0
    assert float(row["freight"]) == 15.0
    assert row["active_suppliers"] == 6  # the unknown id counts
    assert row["supplier_otd"] == pytest.approx(0.6)
    assert row["late_handovers"] == 2
    assert row["avg_processing_days"] == pytest.approx(3.0)
    assert row["supplier_complaint_rate"] == pytest.approx(0.25)
    assert row["avg_order_value"] == pytest.approx(100 / 4)
    assert row["freight_share"] == pytest.approx(15 / 115)

def test_revenue_ranking_and_classes(model):
    # No date filter: o5 has no purchase date, so any period would drop its items.
    members = seller_members(model.fact_order_items, model.seller_places)
    ranked = with_seller_rates(classify_revenue(members, settings=FIXTURE_SETTINGS))
    abc = by_key(ranked, "seller_id")
    expect = {
        "s1": (50.0, 1, 0.5, "A"),
        "s2": (15.0, 2, 0.8, "A"),  # a tie on the boundary stays A for both
        "s3": (15.0, 2, 0.8, "A"),
        "s4": (14.0, 3, 0.94, "B"),  # dense rank
        "s5": (6.0, 4, 1.0, "C"),
        "s6": (None, 5, None, None),  # no sales: rank as zero revenue, no class
        None: (None, 5, None, None),  # the unknown member's only price is unreadable
    }
    for sid, (rev, rank, share, cls) in expect.items():
        r = abc[sid]
        assert (None if r["revenue"] is None else float(r["revenue"])) == rev, sid
        assert r["revenue_rank"] == rank, sid
        assert (r["cumulative_share"] is None and share is None) or r["cumulative_share"] == pytest.approx(share), sid
        assert r["abc_class"] == cls, sid
    prof = abc
    assert prof["s2"]["otd_status"] == 3 and prof["s2"]["supplier_otd"] == 0.0  # 0 % is red, not unknown
    assert prof["s1"]["otd_status"] == 1
    assert prof["s5"]["otd_status"] is None

def test_measure_by_item_column_is_refused(model):
    with pytest.raises(ValueError):
        kpis(model.fact_orders, model.fact_order_items, ["orders", "revenue"], by=["seller_id"])

def test_repeated_order_row_doubles_its_items(spark):
    extra = frame(spark, ORDER_COLS, [
        ("o1", "c1", "delivered", "2017-01-10 23:50:00", "2017-01-11 00:10:00", "2017-01-12 10:00:00",
         "2017-01-20 23:59:59", "2017-01-20 00:00:00")])
    raw = five_orders(spark)
    doubled = raw.with_tables(purchase_orders=raw.purchase_orders.unionByName(extra))
    m = Model(doubled, FIXTURE_SETTINGS)
    assert m.fact_orders.count() == 6
    assert m.fact_order_items.where(F.col("order_id") == "o1").count() == 4

def test_empty_tables_give_zero_counts_and_null_rates(spark):
    raw = five_orders(spark)
    empty = {n: raw.table(n).limit(0) for n in ("purchase_orders", "order_items", "order_reviews")}
    m = Model(raw.with_tables(**empty), FIXTURE_SETTINGS)
    row = reports.order_measures(m).collect()[0]
    assert row["orders"] == 0 and row["late_orders"] == 0 and row["customer_otd"] is None
    checks = {r["check_id"]: r for r in m.dq_checks.collect()}
    assert checks[1]["total_rows"] == 0 and checks[1]["failed_pct"] is None

def test_control_totals_and_validation(model):
    totals = {r["test_name"]: float(r["actual_value"]) for r in reconcile.control_totals(model).collect()}
    assert totals["stg.orders rows"] == 5
    assert totals["mart.fact_order_items rows"] == 6
    assert totals["revenue BRL (all)"] == 100.0
    assert totals["customer OTD % (all)"] == 66.67
    assert totals["supplier OTD % (all)"] == 60.0
    assert totals["DQ failed rows (sum)"] == 16
    spark = model.spark
    expected = spark.createDataFrame(
        [("stg.orders rows", 5.0), ("late orders", 2.0), ("no such figure", 1.0)],
        "test_name string, expected_value double",
    )
    rows = reconcile.validate_mart(model, expected).collect()
    assert [(r["test_name"], r["result"]) for r in rows] == [
        ("late orders", "FAIL"), ("no such figure", "FAIL"), ("stg.orders rows", "PASS")]
    assert rows[1]["actual_value"] is None

def test_headline_compares_same_dates_a_year_earlier(model):
    row = reports.headline_kpis(model).collect()[0]
    # The period 2017-01-01..2018-08-31 holds o1..o4 (o5 has no date); the prior year 2016-01..2017-08 holds o1, o2.
    assert float(row["revenue"]) == 94.0
    assert float(row["revenue_py"]) == 80.0
    assert row["revenue_yoy"] == pytest.approx((94 - 80) / 80)

def test_rolling_otd_is_pooled(model):
    rows = {r["year_month"]: r for r in reports.rolling_otd_3m(model).collect()}
    assert (rows["2017-02"]["on_time_3m"], rows["2017-02"]["known_3m"]) == (1, 2)
    assert rows["2017-03"]["customer_otd_3m"] == pytest.approx(0.5)
    assert rows["2017-05"]["known_3m"] == 0 and rows["2017-05"]["customer_otd_3m"] is None


def test_pareto_ties_break_by_seller_id_and_share_counts_ties(model):
    from supplyscore.plans import suppliers

    rows = suppliers.late_handover_pareto(model).collect()
    assert [(r["position"], r["seller_id"], r["late_handovers"]) for r in rows] == [(1, "s2", 1), (2, "s3", 1)]
    assert [r["cumulative_share"] for r in rows] == [1.0, 1.0]  # both tied sellers reach the whole total
    conc = suppliers.late_handover_concentration(model, fraction=0.25).collect()[0]
    assert (conc["active_sellers"], conc["top_k"], conc["late_top"], conc["late_total"]) == (4, 1, 1, 2)


def test_risk_lines_are_parameters(spark):
    from supplyscore.plans import suppliers
    from supplyscore.settings import Settings

    relaxed = Settings(min_items=1, category_overrides=FIXTURE_SETTINGS.category_overrides)
    m = Model(five_orders(spark), relaxed)
    strict = {r["seller_id"]: r["quadrant"] for r in suppliers.risk_matrix(m).collect()}
    loose = {r["seller_id"]: r["quadrant"] for r in suppliers.risk_matrix(m, complaint_line=1.0).collect()}
    assert strict["s3"] == "critical"  # never on time and its only order drew a 1-star review
    assert loose["s3"] == "late"
    assert strict["s1"] == "ok"


def test_drill_through_for_a_named_seller(model):
    from supplyscore.plans import suppliers

    detail = suppliers.supplier_detail(model, "s1").collect()
    assert [(r["seller_id"], r["order_items"], float(r["revenue"])) for r in detail] == [("s1", 1, 50.0)]
    idle = suppliers.supplier_detail(model, "s6").collect()[0]
    assert (idle["order_items"], idle["revenue"], idle["late_handovers"]) == (0, None, 0)
    months = suppliers.supplier_monthly(model, "s2").collect()
    assert [(r["year_month"], r["order_items"], r["is_worst"], r["is_busiest"]) for r in months] == [
        ("2017-01", 1, True, True)]
    cats = suppliers.supplier_categories(model, "s3").collect()
    assert [(r["category"], r["order_items"]) for r in cats] == [("unknown", 1)]
