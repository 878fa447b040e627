"""Every query with a SQL statement of its result is compared with DuckDB on real tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from supplyscore import queries
from supplyscore.oracle import oracle_queries

ORACLE = oracle_queries()
ORDERED = {
    "order_status_counts", "monthly_otd", "monthly_revenue", "worst_regions", "compare_periods",
    "supplier_scorecard", "critical_suppliers", "late_handover_pareto", "supplier_monthly",
    "revenue_yoy_by_month", "rolling_otd_3m", "lead_time_trend", "run_quality_checks",
    "complaint_rate_by_delay", "late_handover_by_category",
}
# Order among ties is open in these: compare as sets.
TIES_OPEN = {"order_status_counts", "worst_regions", "category_performance", "supplier_categories"}


@pytest.mark.parametrize("name", sorted(ORACLE))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    df = getattr(queries, name)(spark, path)
    assert_same(df, duck(path), ORACLE[name], ordered=name in ORDERED - TIES_OPEN)
