"""Backlog and punctuality alerts against plain loops over items."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from supplyscore.plans.model import Model
from supplyscore.plans.supplier_watch import supplier_backlog_by_day, supplier_otd_alerts


@pytest.fixture(scope="module", params=["odd", "sf01"])
def model(spark, request):
    return Model.from_path(spark, request.getfixturevalue(request.param))


def test_backlog(model):
    start, end = model.settings.period
    known = {r.seller_id for r in model.seller_ids.collect()}
    sold = Counter(r.seller_id for r in model.fact_order_items.collect() if r.purchase_date and start <= r.purchase_date <= end)
    expected: dict = defaultdict(lambda: [0, 0])
    for r in model.clean_order_items.join(model.order_outcomes, "order_id").collect():
        if sold[r.seller_id] >= 20 and r.seller_id in known and r.approved_ts and r.carrier_ts and r.carrier_ts >= r.approved_ts:
            day = max(r.approved_ts.date(), start)
            while day <= end and day < r.carrier_ts.date():
                expected[r.seller_id, day][0] += 1
                expected[r.seller_id, day][1] += r.shipping_limit_ts is not None and r.shipping_limit_ts.date() <= day
                day += dt.timedelta(1)
    got = {(r.seller_id, r.day): [r.open_items, r.overdue_items] for r in supplier_backlog_by_day(model).collect()}
    assert got and got == dict(expected)


def test_alerts(model):
    months: dict = defaultdict(lambda: defaultdict(list))
    known = {r.seller_id for r in model.seller_ids.collect()}
    start, end = model.settings.period
    for r in model.fact_order_items.collect():
        if r.handover_on_time is not None and r.purchase_date and start <= r.purchase_date <= end and r.seller_id in known:
            months[r.seller_id][f"{r.purchase_date:%Y-%m}"].append(r.handover_on_time)
    expected = {}
    for seller, of in months.items():
        past: list = []
        for month in sorted(of):
            now = of[month]
            if len(now) >= 20 and len(past) >= 20:
                p, q = Fraction(sum(past), len(past)), Fraction(sum(now), len(now))
                expected[seller, month] = (len(now), float(q), float(p), q < p and (p - q) ** 2 > 9 * p * (1 - p) / len(now))
            past += now
    got = {(r.seller_id, r.year_month): (r.known_items, r.supplier_otd, r.past_otd, r.alert) for r in supplier_otd_alerts(model).collect()}
    assert got == expected
