"""Promised delivery dates: no look ahead, cheap on later orders, and later where deliveries are slow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from supplyscore.plans.model import Model
from supplyscore.plans.promises import DAYS_WITHOUT_PAST, promised_dates

FIRST = dt.date(2018, 6, 1)


def found(df):
    rows = df.collect()
    by_order = {r.order_id: r for r in rows}
    assert len(by_order) == len(rows)
    return by_order


def test_later_deliveries_change_no_promise(spark, sf001):
    model = Model.from_path(spark, sf001)
    orders = model.raw.purchase_orders
    name = "order_delivered_customer_date"
    time = F.col(name)
    moved = orders.withColumn(name, F.when(time >= "2018-06-01", F.lit("2018-12-24 10:00:00")).otherwise(time))
    one = found(promised_dates(model))
    other = found(promised_dates(Model(model.raw.with_tables(purchase_orders=moved))))
    assert one and {k: r.promised_date for k, r in one.items()} == {k: r.promised_date for k, r in other.items()}
    assert any(one[k].delivered_date != other[k].delivered_date for k in one)


def test_promises_cost_no_more_than_one_number_of_days(spark, sf01):
    model = Model.from_path(spark, sf01)
    facts = model.fact_orders.select("order_id", "purchase_date", "delivered_date", "lead_time_days").distinct().collect()
    rows = found(promised_dates(model))
    asked = {f.order_id: f for f in facts if f.purchase_date and FIRST <= f.purchase_date <= dt.date(2018, 8, 31)}
    assert rows.keys() == asked.keys()
    assert all((r.purchase_date, r.delivered_date) == (asked[k].purchase_date, asked[k].delivered_date) for k, r in rows.items())
    assert all(r.promised_date >= r.purchase_date for r in rows.values())
    known = sorted(f.lead_time_days for f in facts if f.lead_time_days is not None and f.delivered_date < FIRST)
    plain = known[-(-92 * len(known) // 100) - 1]

    def cost(days):
        late = [f.lead_time_days - days(k) for k, f in asked.items() if f.lead_time_days is not None]
        return sum(0.92 * d if d > 0 else -0.08 * d for d in late)

    assert cost(lambda k: (rows[k].promised_date - rows[k].purchase_date).days) <= 1.05 * cost(lambda k: plain)


def made_up_marketplace(spark, model, past):
    """Orders made up for the test: seller `slow` takes 20 to 29 days to deliver, seller `fast` 2 to 6."""
    orders, items = [], []
    for i in range(past):
        seller, days = ("slow", 20 + i // 2 % 10) if i % 2 else ("fast", 2 + i // 2 % 5)
        bought = dt.datetime(2018, 1, 1, 12) + dt.timedelta(i % 60)
        orders.append((f"past{i}", "c", str(bought), str(bought + dt.timedelta(days))))
        items.append((f"past{i}", seller))
    for sellers in ("slow", "fast", "fast slow", "new", ""):
        orders += [(f"of {sellers}", "c" if sellers else None, "2018-07-01 10:00:00", None)] * 2  # each row twice
        items += [(f"of {sellers}", seller) for seller in sellers.split()]
    blank = {t: model.raw.table(t).where("false") for t in ("purchase_orders", "order_items", "shop_customers", "sellers")}
    columns = "order_id string, customer_id string, order_purchase_timestamp string, order_delivered_customer_date string"
    added = {
        "purchase_orders": spark.createDataFrame(orders, columns),
        "order_items": spark.createDataFrame(items, "order_id string, seller_id string"),
        "shop_customers": spark.createDataFrame([("c", "XY ")], "customer_id string, customer_state string"),
        "sellers": spark.createDataFrame([("slow", "XY"), ("fast", "ZW")], "seller_id string, seller_state string"),
    }
    return Model(model.raw.with_tables(**{t: blank[t].unionByName(rows, allowMissingColumns=True) for t, rows in added.items()}))


def test_slow_sellers_get_later_promises(spark, sf001):
    model = made_up_marketplace(spark, Model.from_path(spark, sf001), 6000)
    days = {k: (r.promised_date - r.purchase_date).days for k, r in found(promised_dates(model)).items()}
    assert days["of fast"] < 10 < 27 <= days["of slow"] <= 29
    assert days["of fast slow"] == days["of slow"]
    assert days["of new"] > days["of fast"] and days["of "] > days["of fast"]


def test_without_past_deliveries(spark, sf001):
    rows = found(promised_dates(made_up_marketplace(spark, Model.from_path(spark, sf001), 0)))
    assert {(r.promised_date - r.purchase_date).days for r in rows.values()} == {DAYS_WITHOUT_PAST} and len(rows) == 5
