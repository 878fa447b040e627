"""Business settings shared by every job: periods, thresholds and category overrides.

Keeping them in one frozen dataclass means a threshold changes in one place and
every report that uses it follows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Analysis period of the reports (inclusive purchase dates).
    period_start: dt.date = dt.date(2017, 1, 1)
    period_end: dt.date = dt.date(2018, 8, 31)
    # Calendar table range.
    calendar_start: dt.date = dt.date(2016, 1, 1)
    calendar_end: dt.date = dt.date(2018, 12, 31)
    # A seller is "relevant" with at least this many items in the slice.
    min_items: int = 20
    # ABC cut-offs on cumulative revenue share, in percent (A <= 80 %, B <= 95 %).
    abc_a_pct: int = 80
    abc_b_pct: int = 95
    # Handover traffic light, in percent: green >= 95 %, amber >= 90 %, else red.
    otd_green_pct: int = 95
    otd_amber_pct: int = 90
    # Target line of the monthly on-time chart.
    customer_otd_target: float = 0.92
    # Risk matrix lines.
    risk_otd_line: float = 0.90
    risk_complaint_line: float = 0.12
    # Minimum orders for a customer state to appear among the worst regions.
    min_region_orders: int = 500
    # Raw category names without a translation that still get a fixed English name.
    category_overrides: tuple[tuple[str, str], ...] = (
        ("pc_gamer", "pc_gamer"),
        ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_and_food_preparers"),
    )
    # KPI thresholds: (kpi, target, direction) where 'min' means at least and 'max' at most.
    kpi_targets: tuple[tuple[str, float, str], ...] = field(
        default=(
            ("customer_otd", 0.92, "min"),
            ("complaint_rate", 0.10, "max"),
            ("cancellation_rate", 0.01, "max"),
            ("supplier_otd", 0.95, "min"),
            ("avg_processing_days", 3.0, "max"),
            ("supplier_complaint_rate", 0.12, "max"),
            ("dq_score", 0.99, "min"),
        )
    )

    @property
    def period(self) -> tuple[dt.date, dt.date]:
        return (self.period_start, self.period_end)


DEFAULT = Settings()
