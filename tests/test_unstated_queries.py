"""Queries whose result no SQL states exactly: estimates, the long profile and the report refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from supplyscore import queries
from supplyscore.functions.rates import year_month
from supplyscore.operators.measures import in_period
from supplyscore.plans.model import Model
from supplyscore.plans.refresh import REPORT_TABLES, refresh_reports
from supplyscore.sources.storage import run_dir


def test_approximate_active_sellers_within_five_percent(spark, sf01):
    approx = {r["year_month"]: r["active_suppliers"] for r in queries.approx_active_suppliers_by_month(spark, sf01).collect()}
    model = Model.from_path(spark, sf01)
    exact = {
        r[0]: r[1]
        for r in in_period(model.fact_order_items, *model.settings.period)
        .groupBy(year_month("purchase_date"))
        .agg(F.count_distinct("seller_id"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_profile_covers_every_section(spark, odd):
    prof = queries.profile_raw_tables(spark, odd)
    sections = {r[0] for r in prof.select("profile").distinct().collect()}
    assert sections == {"row_counts", "status_mix", "missing_times", "unparseable", "duplicate_keys",
                        "sequences", "orphans", "column_widths"}
    rows = {r["value"] for r in prof.where((F.col("profile") == "row_counts") & (F.col("table_name") == "purchase_orders")).collect()}
    assert rows == {spark.read.parquet(f"{odd}/purchase_orders.parquet").count()}


def test_report_refresh_stores_every_report(spark, sf001):
    model = Model.from_path(spark, sf001)
    out = run_dir(spark, "test-refresh")
    counts = {r["report_name"]: r["rows"] for r in refresh_reports(model, out).collect()}
    assert set(counts) == {name for name, _ in REPORT_TABLES}
    direct = dict(REPORT_TABLES)
    for name in ("overview_monthly_otd", "scorecard_suppliers", "quality_checks"):
        assert counts[name] == direct[name](model).count()
        assert spark.read.parquet(f"{out}/reports/{name}").count() == counts[name]
