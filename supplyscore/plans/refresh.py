"""Report refresh: store the mart once, then recompute every report table from it.

Reports read the typed snapshot (facts split by purchase year) instead of the
raw text, so the expensive cleaning and joining happen once per refresh and the
date filter of every report prunes whole years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyscore.operators.quality import dq_score, dq_summary
from supplyscore.plans import mart, reports, suppliers
from supplyscore.plans.model import Model
from supplyscore.sources.storage import counts_frame, write_table

# Report tables per page, as (name, builder over a model).
REPORT_TABLES = (
    ("overview_headline_kpis", reports.headline_kpis),
    ("overview_monthly_otd", reports.monthly_otd),
    ("overview_monthly_revenue", reports.monthly_revenue),
    ("overview_worst_regions", reports.worst_regions),
    ("overview_kpi_targets", reports.kpi_targets),
    ("scorecard_suppliers", suppliers.supplier_scorecard),
    ("scorecard_abc_summary", suppliers.abc_summary),
    ("scorecard_segment_counts", suppliers.segment_counts),
    ("scorecard_risk_matrix", suppliers.risk_matrix),
    ("scorecard_critical_suppliers", suppliers.critical_suppliers),
    ("delivery_late_handover_pareto", suppliers.late_handover_pareto),
    ("delivery_late_handover_concentration", suppliers.late_handover_concentration),
    ("delivery_late_order_breakdown", reports.late_order_breakdown),
    ("delivery_lead_time_trend", reports.lead_time_trend),
    ("delivery_complaint_lift", reports.complaint_lift),
    ("drill_supplier_detail", suppliers.supplier_detail),
    ("drill_supplier_monthly", suppliers.supplier_monthly),
    ("drill_supplier_categories", suppliers.supplier_categories),
    ("quality_checks", lambda m: m.dq_checks),
    ("quality_score", lambda m: dq_score(m.dq_checks)),
    ("quality_by_dimension", lambda m: dq_summary(m.dq_checks, ["dimension"])),
)


def refresh_reports(model: Model, out_root: str) -> DataFrame:
    """Snapshot the mart below `out_root/mart`, then write every report table; rows per report."""
    out_root = out_root.rstrip("/")
    snap_root = f"{out_root}/mart"
    mart.refresh_mart_snapshot(model, snap_root)
    snapshot = mart.open_snapshot(model, snap_root)
    rows = [
        (name, write_table(build(snapshot), f"{out_root}/reports/{name}")) for name, build in REPORT_TABLES
    ]
    return counts_frame(model.spark, rows, "report_name string, rows bigint")


def store_supplier_segments(model: Model, out_root: str) -> DataFrame:
    """Store the seller dimension with its ABC and on-time segment; return the segments."""
    path = f"{out_root.rstrip('/')}/dim_seller_segments"
    segments = suppliers.supplier_segments(model)
    dim = model.seller_places.join(segments, "seller_id", "left")
    write_table(dim, path)
    return model.spark.read.parquet(path).select("seller_id", "abc_segment", "otd_segment")
