"""Small stored summaries answer what would otherwise need a scan of the facts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from supplyscore.plans import active_sellers
from supplyscore.plans.model import Model
from supplyscore.plans.reports import compare_periods
from supplyscore.sources.storage import run_dir


@pytest.fixture(scope="module", params=["odd", "sf001"])
def model(spark, request):
    return Model.from_path(spark, request.getfixturevalue(request.param))


def test_active_sellers_of_every_span(spark, model):
    sketches = active_sellers.store_seller_sketches(model, run_dir(spark, "test-sketches"))
    got = {tuple(r)[:4]: r.active_suppliers for r in active_sellers.active_suppliers_any_span(sketches, *model.settings.period).collect()}
    items = (
        model.fact_order_items.where(F.col("purchase_date").between(*model.settings.period))
        .join(model.product_categories, "product_id", "left").join(model.customer_states, "customer_id", "left")
        .select(F.date_format("purchase_date", "yyyy-MM"), "state", "category", "seller_id").distinct().collect()
    )
    months = [f"{2017 + m // 12}-{m % 12 + 1:02}" for m in range(20)]
    expected: dict = {}
    for month, state, category, seller in items:
        for a in months:
            for b in months:
                if a <= month <= b:
                    for key in ((a, b, "", None), (a, b, "customer_state", state), (a, b, "category", category)):
                        expected.setdefault(key, set()).add(seller)
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - len(s)) <= 0.05 * len(s) for k, s in expected.items())
