"""Calendar helpers: the year shift keeps month ends, the spine covers empty months."""

from __future__ import annotations

import datetime as dt

from supplyscore.operators.periods import month_spine, shift_year


def test_shift_year_keeps_month_ends_and_leap_day():
    assert shift_year((dt.date(2017, 1, 1), dt.date(2018, 8, 31))) == (dt.date(2016, 1, 1), dt.date(2017, 8, 31))
    assert shift_year((dt.date(2016, 2, 29), dt.date(2016, 2, 29))) == (dt.date(2015, 2, 28), dt.date(2015, 2, 28))
    assert shift_year((dt.date(2017, 2, 28), dt.date(2017, 3, 15))) == (dt.date(2016, 2, 29), dt.date(2016, 3, 15))
    assert shift_year((dt.date(2018, 4, 30), dt.date(2018, 4, 29))) == (dt.date(2017, 4, 30), dt.date(2017, 4, 29))


def test_month_spine(spark):
    months = [r["year_month"] for r in month_spine(spark, dt.date(2017, 11, 15), dt.date(2018, 2, 3)).collect()]
    assert months == ["2017-11", "2017-12", "2018-01", "2018-02"]


def test_monthly_sums_equal_direct_computation(spark, odd, monkeypatch):
    from compare import rows_of
    from supplyscore.plans import reports
    from supplyscore.plans.model import Model

    shared = Model.from_path(spark, odd)
    direct = Model.from_path(spark, odd)
    for build in (reports.monthly_otd, reports.monthly_revenue, reports.lead_time_trend):
        a = rows_of(build(shared).collect())
        with monkeypatch.context() as m:
            m.setattr(reports, "_month_aligned", lambda period: False)
            b = rows_of(build(direct).collect())
        assert a == b, build.__name__


def test_period_cutting_a_month_uses_its_own_days(spark, odd):
    from supplyscore.plans import reports
    from supplyscore.plans.model import Model
    from supplyscore.settings import Settings

    m = Model.from_path(spark, odd, Settings(period_start=dt.date(2017, 1, 15), period_end=dt.date(2017, 3, 10)))
    rows = reports.monthly_revenue(m).collect()
    assert [r["year_month"] for r in rows] == ["2017-01", "2017-02", "2017-03"]
    mid = m.fact_orders.where("purchase_date between '2017-01-15' and '2017-01-31'").count()
    assert rows[0]["orders"] == mid
