"""Slices, row restrictions, SQL views and the generic column typing."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixture_data import FIXTURE_SETTINGS, five_orders
from supplyscore.functions.parse import cast_columns
from supplyscore.operators.slicing import restrict_rows, slice_model
from supplyscore.plans.model import Model
from supplyscore.plans.reports import item_measures, kpi_targets, order_measures
from supplyscore.plans.suppliers import supplier_revenue_abc
from supplyscore.sources.views import VIEW_TABLES, register_views


def test_seller_filter_reaches_items_only(spark):
    m = Model(five_orders(spark), FIXTURE_SETTINGS)
    sliced = slice_model(m, sellers=F.col("seller_id").isin("s1", "s4"))
    assert sliced.fact_orders.count() == 5
    assert sorted(r[0] for r in sliced.fact_order_items.select("seller_id").collect()) == ["s1", "s4"]


def test_customer_restriction_narrows_both_facts_and_dimension(spark):
    m = Model(five_orders(spark), FIXTURE_SETTINGS)
    view = restrict_rows(m, F.col("state") == "SP")
    assert sorted(r[0] for r in view.fact_orders.select("order_id").collect()) == ["o1", "o3"]
    assert view.fact_order_items.count() == 3
    assert view.dim_customer.count() == 1
    assert view.dq_checks.count() == 13  # no filter reaches the checks


def test_restricted_viewer_sees_no_other_customer_in_any_view(spark):
    m = Model(five_orders(spark), FIXTURE_SETTINGS)
    register_views(restrict_rows(m, F.col("state") == "SP"), prefix="sp_")
    own = {r[0] for r in m.dim_customer.where("state = 'SP'").select("customer_id").collect()}
    orders = {r[0] for r in m.clean_orders.where(F.col("customer_id").isin(*own)).select("order_id").collect()}
    assert orders and len(orders) < m.clean_orders.count()
    for table in VIEW_TABLES:
        view = spark.table(f"sp_{table}")
        for column, allowed in (("customer_id", own), ("order_id", orders)):
            if column in view.columns:
                assert {r[0] for r in view.select(column).collect()} <= allowed, table


def test_seller_filter_narrows_the_ranking(spark, sf001):
    m = Model.from_path(spark, sf001)
    state = m.seller_places.groupBy("state").count().orderBy(F.desc("count")).first().state
    inside = {r[0] for r in m.seller_places.where(F.col("state") == state).select("seller_id").collect()}
    ranked = supplier_revenue_abc(slice_model(m, sellers=F.col("state") == state)).where("seller_id IS NOT NULL").collect()
    assert {r.seller_id for r in ranked} == inside
    everyone = supplier_revenue_abc(m).collect()
    assert len(everyone) > len(ranked) and min(r.revenue_rank for r in ranked) == 1


def test_state_compares_exactly(spark):
    m = Model(five_orders(spark), FIXTURE_SETTINGS)
    padded = slice_model(m, customers=F.col("state") == "SP ")
    assert padded.fact_orders.count() == 0


def test_register_views_twice(spark):
    m = Model(five_orders(spark), FIXTURE_SETTINGS)
    register_views(m, prefix="fx_")
    register_views(m, prefix="fx_")
    got = spark.sql("SELECT count(*) FROM fx_fact_orders o JOIN fx_dim_customer c USING (customer_id)").collect()[0][0]
    assert got == 5


def test_cast_columns(spark):
    df = spark.createDataFrame([("2017-01-10 10:00:00.6", "12,50", " 7 ", "x")], "t string, p string, w string, k string")
    row = cast_columns(df, {"t": "timestamp", "p": "money", "w": "int_trimmed"}).collect()[0]
    assert str(row["t"]) == "2017-01-10 10:00:01" and row["p"] is None and row["w"] == 7 and row["k"] == "x"
