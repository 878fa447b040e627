"""Forecasts of monthly items: no look ahead, and better than repeating the last month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplyscore.plans.forecast import supplier_volume_forecast
from supplyscore.plans.model import Model


def found(df):
    return {(r.seller_id, r.year_month): (r.forecast_items, r.actual_items) for r in df.collect()}


def test_later_purchases_change_no_forecast(spark, sf001):
    model = Model.from_path(spark, sf001)
    orders = model.raw.purchase_orders
    later = F.col("order_purchase_timestamp") >= "2018-06"
    moved = Model(model.raw.with_tables(purchase_orders=orders.where(~later | (F.col("order_id") < "4"))))
    one, other = found(supplier_volume_forecast(model)), found(supplier_volume_forecast(moved))
    assert one and one.keys() == other.keys()
    assert {k: v[0] for k, v in one.items()} == {k: v[0] for k, v in other.items()}
    assert sum(v[1] for v in one.values()) > sum(v[1] for v in other.values())


def test_forecasts_beat_the_last_month(spark, sf01):
    model = Model.from_path(spark, sf01)
    rows = found(supplier_volume_forecast(model))
    items = model.fact_order_items.groupBy("seller_id", F.date_format("purchase_date", "yyyy-MM").alias("m")).count()
    counted = {(r.seller_id, r.m): r["count"] for r in items.collect()}
    assert len(rows) >= 100 and all(f >= 0 for f, _ in rows.values())
    assert all(actual == counted.get(key, 0) for key, (_, actual) in rows.items())
    ours = sum(abs(f - actual) for f, actual in rows.values())
    plain = sum(abs(counted.get((seller, "2018-05"), 0) - actual) for (seller, _), (_, actual) in rows.items())
    assert ours < 0.9 * plain


@pytest.mark.parametrize("table", ["order_items", "sellers"])
def test_no_sellers(spark, sf001, table):
    model = Model.from_path(spark, sf001)
    empty = Model(model.raw.with_tables(**{table: model.raw.table(table).where("false")}))
    assert supplier_volume_forecast(empty).count() == 0
