"""Physical plans: JVM-only expressions, pruned snapshot scans, map-side combining, partitioned windows."""

from __future__ import annotations

import re

import pytest

from supplyscore.plans import mart, reports
from supplyscore.plans.model import Model
from supplyscore.plans.refresh import REPORT_TABLES
from supplyscore.sources.storage import run_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def snapshot(spark, sf001):
    model = Model.from_path(spark, sf001)
    root = run_dir(spark, "test-plans")
    mart.refresh_mart_snapshot(model, root)
    return mart.open_snapshot(model, root)


@pytest.mark.parametrize("name,build", REPORT_TABLES)
def test_no_python_evaluation(snapshot, name, build):
    text = plan_text(build(snapshot))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_date_filter_prunes_years_and_is_pushed(snapshot):
    from supplyscore.operators.measures import aggregate, in_period

    df = aggregate(in_period(snapshot.fact_order_items, *snapshot.settings.period), ["revenue"])
    explained = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert re.search(r"PartitionFilters: \[.*purchase_year", explained)
    assert re.search(r"PushedFilters: \[.*purchase_date", explained)
    assert "ReadSchema: struct<purchase_date:date,price_brl:decimal(12,2)>" in explained


def test_monthly_sums_read_only_the_years_they_need(snapshot):
    for fact, earlier in ((snapshot.fact_orders, 2), (snapshot.fact_order_items, 12)):
        df = reports._whole_months(fact, snapshot, earlier).groupBy("month_start").count()
        explained = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        assert re.search(r"PartitionFilters: \[.*purchase_year", explained)
        assert re.search(r"PushedFilters: \[.*purchase_date", explained)


def test_seller_figures_combine_before_the_shuffle(spark, sf001):
    from supplyscore.operators.ranking import seller_members

    model = Model.from_path(spark, sf001)
    members = seller_members(model.fact_order_items, model.seller_places)
    explained = members._sc._jvm.PythonSQLUtils.explainString(members._jdf.queryExecution(), "formatted")
    assert re.search(r"HashAggregate.*\n.*Keys \[\d+\]: \[seller_id", explained) or "partial_" in explained


def test_ranking_windows_are_partitioned(spark):
    from decimal import Decimal

    from supplyscore.operators.ranking import descending_totals

    rows = spark.createDataFrame([(f"k{i}", Decimal(i % 11)) for i in range(50)], "key string, v decimal(22,2)")
    ranked = descending_totals(rows, "v", prefix="_t", materialize=False)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    by_bucket = [w for w in windows if re.search(r"\], \[_tbucket#\d+L?\]", w)]
    assert len(by_bucket) >= 1, windows
    # The one unpartitioned window runs over the per-bucket summary, not over the rows.
    unpartitioned = [w for w in windows if re.search(r"\], \[\], \[", w)]
    assert all("_tbsum" in w or "_tbn" in w for w in unpartitioned), unpartitioned
