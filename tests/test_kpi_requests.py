"""KPI requests against plain loops over the joined rows."""

from __future__ import annotations

import pytest

from supplyscore.plans.kpi_requests import Request, answer, answer_all
from supplyscore.plans.model import Model


@pytest.fixture(scope="module", params=["odd", "sf001"])
def model(spark, request):
    return Model.from_path(spark, request.getfixturevalue(request.param))


def rows_of(model, fact):
    states = {r.customer_id: r for r in model.dim_customer.collect()}
    sellers = {r.seller_id: r for r in model.seller_places.collect()}
    products = {r.product_id: r for r in model.product_categories.collect()}
    start, end = model.settings.period
    for r in fact.collect():
        if r.purchase_date and start <= r.purchase_date <= end:
            customer = states.get(r.customer_id)
            out = {"customer_city": customer and customer.city, "customer_state": customer and customer.state, "purchase_year": str(r.purchase_date.year)}
            if "seller_id" in r:
                seller, product = sellers.get(r.seller_id), products.get(r.product_id)
                out |= {"seller_state": seller and seller.state, "category": product and product.category}
            yield r, out


def test_measures_of_both_facts(model):
    requests = [
        Request(["orders", "late_orders", "order_items", "supplier_otd"], ["customer_city", "purchase_year"]),
        Request(["order_items"], ["seller_state", "category"], {"customer_state": ["PQ"]}),
        Request(["orders", "order_items"], ["purchase_year"], {"seller_state": ["PQ"]}),
        Request(["orders", "order_items"], ["category"]),
    ]
    got = {tuple(r)[:4]: r.value for r in answer_all(model, requests).collect() if not r.refused}
    expected: dict = {}
    late: dict = {}
    for r, of in rows_of(model, model.fact_orders):
        for key, n in (((1, of["customer_city"], of["purchase_year"], "orders"), 1), ((3, of["purchase_year"], None, "orders"), 1),
                       ((1, of["customer_city"], of["purchase_year"], "late_orders"), r.delivery_on_time == 0)):
            expected[key] = expected.get(key, 0) + n
    for r, of in rows_of(model, model.fact_order_items):
        keys = [(1, of["customer_city"], of["purchase_year"], "order_items")]
        keys += [(2, of["seller_state"], of["category"], "order_items")] * (of["customer_state"] == "PQ")
        keys += [(3, of["purchase_year"], None, "order_items")] * (of["seller_state"] == "PQ")
        for key in keys:
            expected[key] = expected.get(key, 0) + 1
        if r.handover_on_time is not None:
            late.setdefault((1, of["customer_city"], of["purchase_year"], "supplier_otd"), []).append(r.handover_on_time)
    for key in got:  # members that only the other fact holds
        expected.setdefault(key, None if key[3] == "supplier_otd" else 0)
    expected |= {k: sum(v) / len(v) for k, v in late.items()}
    assert got == pytest.approx(expected)


def test_order_measures_by_product_are_refused(model):
    by_category = Request(["orders", "order_items"], ["category"])
    assert [tuple(r) for r in answer_all(model, [by_category]).collect()] == [(1, None, None, None, None, True)]
    with pytest.raises(ValueError):
        answer(model, by_category)
    assert answer(model, Request(["orders", "revenue"])).count() == 1
