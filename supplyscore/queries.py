"""Ready-to-run queries: each takes a Spark session and the folder of raw tables.

The folder holds one Parquet file per raw export (`purchase_orders.parquet`,
`order_items.parquet`, ...). Every function builds the model over those tables
and returns a lazy DataFrame, except the jobs that store tables, which write
below the session's shared folder (`spark.checkpoint.dir`) and return a small
summary of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscore.operators import findings, profiling
from supplyscore.plans import (
    active_sellers,
    complaint_cost,
    cube,
    forecast,
    mart,
    promises,
    reconcile,
    reports,
    supplier_months,
    supplier_watch,
    suppliers,
)
from supplyscore.plans.complaint_words import complaint_words as _complaint_words
from supplyscore.plans.kpi_requests import Request, answer_all
from supplyscore.plans.model import Model
from supplyscore.sources.raw import RAW_TABLES
from supplyscore.sources.storage import run_dir


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model.from_path(spark, data_dir)


# ---- cleaning and star schema ------------------------------------------------------
def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders: trimmed lower-case status, four parsed times and the promised day."""
    return _model(spark, data_dir).clean_orders


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed items: item number, shipping limit, price and freight; failures are NULL."""
    return _model(spark, data_dir).clean_order_items


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with renamed columns and the state upper-cased, not trimmed."""
    return _model(spark, data_dir).clean_customers


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with renamed columns and the state upper-cased, not trimmed."""
    return _model(spark, data_dir).clean_sellers


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with an English category, the untranslated flag and the weight."""
    return _model(spark, data_dir).clean_products


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reviewed order: worst score, mean score and review rows."""
    return _model(spark, data_dir).review_rollup


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-grain fact: every clean order with outcome, lead time, delay, review and item totals."""
    return _model(spark, data_dir).fact_orders


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-grain fact: items of known orders with handover outcome, processing days and complaint flag."""
    return _model(spark, data_dir).fact_order_items


# ---- stored layers -------------------------------------------------------------------
def build_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the six clean tables below the shared folder; rows per table."""
    return mart.build_clean_tables(_model(spark, data_dir), run_dir(spark, "clean"))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimensions, calendar, both facts and the check table; rows per table."""
    return mart.build_star_schema(_model(spark, data_dir), run_dir(spark, "mart"))


def refresh_mart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report snapshot with facts split by purchase year; rows per table and year."""
    return mart.refresh_mart_snapshot(_model(spark, data_dir), run_dir(spark, "snapshot"))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the mart and store every report table from it; rows per report."""
    from supplyscore.plans.refresh import refresh_reports

    return refresh_reports(_model(spark, data_dir), run_dir(spark, "reports"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each raw table as CSV, read it back by the ingest rules and count differing rows."""
    from supplyscore.plans.roundtrip import csv_round_trip as round_trip

    return round_trip(_model(spark, data_dir).raw, run_dir(spark, "csv"), RAW_TABLES)


# ---- quality and profiling -------------------------------------------------------------
def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen data-quality checks with failed rows, checked rows and failure percentage."""
    return _model(spark, data_dir).dq_checks


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen named figures as (test_name, actual_value decimal(18,2))."""
    return reconcile.control_totals(_model(spark, data_dir))


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table, repeated rows included."""
    return profiling.raw_row_counts(_model(spark, data_dir).raw)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw status text exactly as stored, largest first."""
    return profiling.order_status_counts(_model(spark, data_dir).raw.purchase_orders)


def missing_times_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing approval, carrier and delivery times per raw status text."""
    return profiling.missing_times_by_status(_model(spark, data_dir).raw.purchase_orders)


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed raw column: present values and present values that fail conversion."""
    return profiling.unparseable_values(_model(spark, data_dir).raw)


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows minus distinct non-NULL keys for orders, reviews and sellers."""
    return profiling.duplicate_key_counts(_model(spark, data_dir).raw)


def sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose parsed times run backwards."""
    return profiling.sequence_violations(_model(spark, data_dir).clean_orders)


def orphan_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw items whose seller or product does not exist."""
    return profiling.orphan_item_counts(_model(spark, data_dir).raw)


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest value (in code points) of every raw column and a suggested text width."""
    return profiling.column_width_profile(_model(spark, data_dir).raw)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profiles in one long table: (profile, table_name, subject, measure, value)."""
    return profiling.profile_raw_tables(_model(spark, data_dir).raw)


# ---- measures and overview -------------------------------------------------------------
def order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-view measures over the analysis period, one row."""
    return reports.order_measures(_model(spark, data_dir))


def item_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier-view measures over the analysis period, one row."""
    return reports.item_measures(_model(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview cards: revenue, orders, both on-time rates, complaints and revenue YoY."""
    return reports.headline_kpis(_model(spark, data_dir))


def monthly_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and supplier on-time rate per month of the period, against the target."""
    return reports.monthly_otd(_model(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per month of the period, empty months included."""
    return reports.monthly_revenue(_model(spark, data_dir))


def worst_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer states with enough orders, worst on-time delivery first."""
    return reports.worst_regions(_model(spark, data_dir))


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and both on-time rates for named, possibly overlapping, ranges."""
    return reports.compare_periods(_model(spark, data_dir))


def cancellation_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate per order and per item over all data."""
    return reports.cancellation_by_grain(_model(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, revenue, supplier on-time and complaint rate per product category of the period."""
    return reports.category_performance(_model(spark, data_dir))


def kpi_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each headline KPI against its threshold and whether it is met."""
    return reports.kpi_targets(_model(spark, data_dir))


def revenue_yoy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue beside the same calendar month a year earlier, and the change."""
    return reports.revenue_yoy_by_month(_model(spark, data_dir))


def rolling_otd_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer on-time rate pooled over each month and the months before it."""
    return reports.rolling_otd_3m(_model(spark, data_dir))


def complaint_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint rate of late against on-time orders, and their ratio."""
    return reports.complaint_lift(_model(spark, data_dir))


def lead_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lead time, mean delay of late orders, on-time rate and orders per month."""
    return reports.lead_time_trend(_model(spark, data_dir))


def late_order_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders overall, per customer state and per state and month, ranked within parent."""
    return reports.late_order_breakdown(_model(spark, data_dir))


def approx_active_suppliers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sellers per purchase month (HyperLogLog++, mergeable partials)."""
    return reports.approx_active_suppliers_by_month(_model(spark, data_dir))


def regional_role_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs for a viewer who may only see customers of one state."""
    return reports.regional_role_view(_model(spark, data_dir))


def seller_state_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures under a seller-state filter: it narrows items, not orders."""
    return reports.seller_state_slice(_model(spark, data_dir))


def complaint_rate_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint rate of reviewed orders per delivery delay band over the analysis period."""
    return reports.complaint_rate_by_delay(_model(spark, data_dir))


# ---- suppliers ---------------------------------------------------------------------------
def supplier_revenue_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member ranked by revenue over the period and classified A, B or C."""
    return suppliers.supplier_revenue_abc(_model(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant sellers with state, volume, revenue, class, punctuality, processing, complaints, light."""
    return suppliers.supplier_scorecard(_model(spark, data_dir))


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the seller dimension with ABC and on-time segments; the segments per seller."""
    from supplyscore.plans.refresh import store_supplier_segments

    return store_supplier_segments(_model(spark, data_dir), run_dir(spark, "segments"))


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, revenue and both shares per ABC class."""
    return suppliers.abc_summary(_model(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers and relevant sellers per (ABC class, traffic light) among active known sellers."""
    return suppliers.segment_counts(_model(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard sellers placed by punctuality against complaints, with the critical quadrant."""
    return suppliers.risk_matrix(_model(spark, data_dir))


def critical_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant red sellers of the chosen classes with their shares of revenue and late handovers."""
    return suppliers.critical_suppliers(_model(spark, data_dir))


def late_handover_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n members with most late handovers and the cumulative share they cause."""
    return suppliers.late_handover_pareto(_model(spark, data_dir))


def late_handover_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all late handovers caused by the worst `fraction` of active members."""
    return suppliers.late_handover_concentration(_model(spark, data_dir))


def late_handover_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late handovers per seller state and their share of all late handovers of the period."""
    return suppliers.late_handover_share_by_state(_model(spark, data_dir))


def supplier_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-through header of one seller: place, volume, revenue, punctuality and complaints."""
    return suppliers.supplier_detail(_model(spark, data_dir))


def supplier_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seller's months: items, on-time rate, late handovers, processing; worst and busiest."""
    return suppliers.supplier_monthly(_model(spark, data_dir))


def supplier_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seller's items and on-time rate per product category, largest first."""
    return suppliers.supplier_categories(_model(spark, data_dir))


def seller_abc_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes recomputed inside each calendar quarter of the analysis period."""
    return suppliers.seller_abc_by_quarter(_model(spark, data_dir))


def abc_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members moved between ABC classes from one period to another."""
    return suppliers.abc_class_transitions(_model(spark, data_dir))


def state_filtered_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC ranking among the sellers of one state only (their own total)."""
    return suppliers.state_filtered_abc(_model(spark, data_dir))


def late_handover_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late handovers per product category and their share of all late handovers of the period."""
    return suppliers.late_handover_by_category(_model(spark, data_dir))


def supplier_otd_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic light of every relevant seller per quarter, to see whether red sellers recover."""
    return suppliers.supplier_otd_by_quarter(_model(spark, data_dir))


def review_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from delivery to the review, per score, to judge how late complaints arrive."""
    return reports.review_delay_profile(_model(spark, data_dir))


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records behind each failed quality check, to correct them at the source."""
    return findings.quality_findings(_model(spark, data_dir))


def supplier_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each relevant seller gets slower and less punctual in its busy months."""
    return supplier_months.supplier_capacity_check(_model(spark, data_dir))


def segment_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures of the red A-sellers as a group, by the stored segments."""
    return supplier_months.segment_monthly_trend(_model(spark, data_dir), supplier_segments(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures for every combination of quarter, customer state, category and stored ABC segment."""
    return cube.kpi_cube(_model(spark, data_dir), supplier_segments(spark, data_dir))


def supplier_complaint_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries and extra complaints that follow each seller's late handovers."""
    return complaint_cost.supplier_complaint_cost(_model(spark, data_dir))


# ---- complaint risk ----------------------------------------------------------------------
def complaint_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the complaint risk model and report held-out quality and feature weights."""
    from supplyscore.operators.risk_model import complaint_risk_model as fit_and_report

    model = _model(spark, data_dir)
    return fit_and_report(model.fact_orders, model.fact_order_items)


def supplier_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual items of each relevant seller for June to August 2018, to agree capacity before peaks."""
    return forecast.supplier_volume_forecast(_model(spark, data_dir))


def active_suppliers_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches of active sellers and estimate from them the sellers of every span of months."""
    model = _model(spark, data_dir)
    sketches = active_sellers.store_seller_sketches(model, run_dir(spark, "seller-sketches"))
    return active_sellers.active_suppliers_any_span(sketches, *model.settings.period)


# Requests of typical report pages; the last one has no answer, since orders have no category.
REPORT_REQUESTS = (
    Request(["orders", "late_orders", "order_items", "supplier_otd"], ["customer_city", "purchase_year"]),
    Request(["revenue", "supplier_complaint_rate"], ["seller_state", "category"], {"customer_state": ["PQ"]}),
    Request(["orders", "order_items"], ["purchase_year"], {"seller_state": ["PQ"]}),
    Request(["orders", "order_items"], ["category"]),
)


def kpi_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to a list of KPI requests, each with its own measures, grouping columns and filters."""
    return answer_all(_model(spark, data_dir), REPORT_REQUESTS)


def supplier_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and overdue items waiting at each relevant seller at the end of every day."""
    return supplier_watch.supplier_backlog_by_day(_model(spark, data_dir))


def supplier_otd_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a seller's punctuality fell further below its own past than chance explains."""
    return supplier_watch.supplier_otd_alerts(_model(spark, data_dir))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that mark complaints in the reviews of each product category."""
    return _complaint_words(_model(spark, data_dir))


def promised_date_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A delivery date for each order of June to August 2018 that 92 % of such orders should meet."""
    return promises.promised_dates(_model(spark, data_dir))
