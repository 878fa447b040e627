"""Findings, capacity, segment trend, cube and lanes: hand-checked rows and comparison with direct computation."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from fixture_data import FIXTURE_SETTINGS, five_orders, frame
from pyspark.sql import functions as F

from supplyscore import queries
from supplyscore.operators.findings import quality_findings
from supplyscore.operators.measures import aggregate, in_period
from supplyscore.plans import reports
from supplyscore.plans.complaint_cost import supplier_complaint_cost
from supplyscore.plans.cube import kpi_cube
from supplyscore.plans.model import Model
from supplyscore.plans.supplier_months import segment_monthly_trend


@pytest.fixture(scope="module")
def small(spark):
    geolocation = frame(
        spark,
        [f"geolocation_{c}" for c in ("zip_code_prefix", "lat", "lng", "city", "state")],
        [("01000", "0", "0", "a", "sp"), ("01000", "0", "n/a", "a", "sp"), ("02000", "0", "90", "b", "sp"),
         ("02000", "0", "92", "b", "sp"), ("20000", "0", "180", "c", "rj")],
    )
    return Model(five_orders(spark, geolocation=geolocation), FIXTURE_SETTINGS)


def test_findings_name_the_failing_records(small):
    rows = {(r.check_id, r.record_id, r.item_no): r.failed_rows for r in quality_findings(small).collect()}
    assert rows == {
        (1, "o3", None): 1, (2, "o4", None): 1, (3, "o4", None): 1, (3, "o5", None): 1, (4, "o5", None): 1,
        (5, "o3", None): 1, (6, "o3", None): 1, (7, "o5", None): 1, (8, "o5", None): 1, (9, "o5", "2"): 1,
        (10, "r1", None): 1, (11, "p3", None): 1, (11, "p4", None): 1, (12, "p2", None): 1, (12, "p3", None): 1, (13, "o5", "2"): 1,
    }


def test_findings_add_up_to_the_checks(spark, odd):
    found = queries.quality_findings(spark, odd).groupBy("check_id", "table_name").agg(F.sum("failed_rows")).collect()
    checks = queries.run_quality_checks(spark, odd).where("failed_rows > 0").collect()
    assert sorted(map(tuple, found)) == sorted((r.check_id, r.table_name, r.failed_rows) for r in checks)


def test_segment_trend(spark, small):
    segments = spark.createDataFrame(
        [("s1", "A", "Red"), ("s2", "A", "Green"), ("s3", "A", "Red")], "seller_id string, abc_segment string, otd_segment string"
    )
    first, second = segment_monthly_trend(small, segments).collect()
    assert (first.year_month, first.active_suppliers, first.order_items, first.supplier_otd) == ("2017-01", 1, 1, 1.0)
    assert (first.late_handovers, first.late_handover_share) == (0, 0.0)
    assert first.revenue_share == pytest.approx(50 / 65)
    assert (second.year_month, second.late_handovers, second.late_handover_share, second.revenue_share) == ("2017-02", 1, 1.0, 1.0)


def test_capacity_equals_correlation_by_hand(spark, odd):
    model = Model.from_path(spark, odd)
    months = defaultdict(lambda: defaultdict(list))
    for r in in_period(model.fact_order_items, *model.settings.period).collect():
        months[r.seller_id][r.purchase_date.strftime("%Y-%m")].append((r.seller_processing_days, r.handover_on_time))

    def correlation(volumes: list, values: list):
        pairs = [(len(v), [x for x in xs if x is not None]) for v, xs in zip(volumes, values)]
        pairs = [(n, sum(xs) / len(xs)) for n, xs in pairs if xs]
        if len(pairs) < 3 or any(len(set(side)) == 1 for side in zip(*pairs)):
            return None
        mx, my = (sum(side) / len(pairs) for side in zip(*pairs))
        cov = sum((x - mx) * (y - my) for x, y in pairs)
        return cov / math.sqrt(sum((x - mx) ** 2 for x, _ in pairs) * sum((y - my) ** 2 for _, y in pairs))

    known = {r.seller_id for r in model.seller_ids.collect()}
    rows = {r.seller_id: r for r in queries.supplier_capacity_check(spark, odd).collect()}
    assert rows.keys() == {s for s, m in months.items() if s in known and sum(map(len, m.values())) >= 20}
    for seller, row in rows.items():
        volumes = list(months[seller].values())
        assert row.active_months == len(volumes)
        for got, i in ((row.volume_processing_corr, 0), (row.volume_otd_corr, 1)):
            want = correlation(volumes, [[x[i] for x in v] for v in volumes])
            assert got == (None if want is None else pytest.approx(want, abs=2e-6)), seller


def test_cube_equals_direct_measures(spark, odd):
    model = Model.from_path(spark, odd)
    segments = queries.supplier_segments(spark, odd)
    cube = kpi_cube(model, segments).cache()
    assert cube.select("grouped_by").distinct().count() == 16
    assert cube.count() == cube.select("grouped_by", "quarter", "customer_state", "category", "abc_segment").distinct().count()
    items = in_period(model.fact_order_items, *model.settings.period)
    orders = in_period(model.fact_orders, *model.settings.period)
    figures = ["order_items", "revenue", "supplier_otd", "late_handovers", "supplier_complaint_rate"]
    total = cube.where("grouped_by = ''")
    assert total.select(*figures).collect() == aggregate(items, figures).collect()
    names = ["orders", "customer_otd", "complaint_rate"]
    assert total.select(*names).collect() == aggregate(orders, names).collect()
    by_segment = items.join(segments, "seller_id", "left")
    want = aggregate(by_segment, figures, ["abc_segment"]).collect()
    assert set(cube.where("grouped_by = 'abc_segment'").select("abc_segment", *figures).collect()) == set(want)
    by_state = orders.join(model.customer_states, "customer_id", "left").withColumnRenamed("state", "customer_state")
    want = aggregate(by_state, names, ["customer_state"]).collect()
    assert set(cube.where("grouped_by = 'customer_state'").select("customer_state", *names).collect()) == set(want)


def test_cube_of_an_empty_period_has_its_total(spark, odd):
    from supplyscore.settings import Settings

    model = Model.from_path(spark, odd, Settings(period_start=dt.date(1990, 1, 1), period_end=dt.date(1990, 12, 31)))
    segments = spark.createDataFrame([], "seller_id string, abc_segment string")
    (row,) = kpi_cube(model, segments).collect()
    assert (row.grouped_by, row.orders, row.order_items, row.revenue) == ("", 0, 0, None)


def test_order_trends_never_read_items(spark, odd):
    model = Model.from_path(spark, odd)
    model.__dict__["fact_order_items"] = None
    assert reports.rolling_otd_3m(model).count() == reports.lead_time_trend(model).count() == 20


def test_complaint_cost(spark, small, odd):
    # o2 was handed over and delivered late and drew a complaint; on time, no order did.
    assert [tuple(r) for r in supplier_complaint_cost(small).collect()] == [("s3", 1, 1, 1, 1.0)]
    model = Model.from_path(spark, odd)
    (usual,) = aggregate(in_period(model.fact_orders, *model.settings.period), ["complaint_rate_on_time"]).first()
    for row in queries.supplier_complaint_cost(spark, odd).collect():
        assert row.extra_complaints == pytest.approx(row.complaints - row.reviewed_orders * usual, abs=1e-6)
