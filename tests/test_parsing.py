"""Text conversion rules: shape first, then value; failures are NULL and rows stay."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplyscore.functions.parse import parse_date_prefix, parse_int, parse_money, parse_number, parse_time

TIMES = [
    ("2017-01-10 23:50:00", dt.datetime(2017, 1, 10, 23, 50, 0)),
    ("2017-01-10T23:50:00", dt.datetime(2017, 1, 10, 23, 50, 0)),
    ("2017-01-10", dt.datetime(2017, 1, 10)),
    ("2017-01-10 10:00:00.4", dt.datetime(2017, 1, 10, 10, 0, 0)),
    ("2017-01-10 10:00:00.5", dt.datetime(2017, 1, 10, 10, 0, 1)),
    ("2017-12-31 23:59:59.999", dt.datetime(2018, 1, 1, 0, 0, 0)),
    ("2016-02-29 12:00:00", dt.datetime(2016, 2, 29, 12, 0, 0)),
    ("2017-02-29 12:00:00", None),
    ("2017-02-30", None),
    ("10/01/2017 23:50", None),
    ("n/a", None),
    ("2017", None),
    (" 2017-01-10 10:00:00", None),
    ("2017-01-10 10:00", None),
    ("2017-01-10 25:00:00", None),
    (None, None),
]


def _eval(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_time_rule(spark):
    got = _eval(spark, [t for t, _ in TIMES], parse_time)
    assert got == [e for _, e in TIMES]


def test_promised_date_uses_first_ten_characters(spark):
    values = ["2017-01-20 00:00:00", "2017-01-20", "2017-01-20garbage", "20/01/2017", "2017-1-20", None]
    assert _eval(spark, values, parse_date_prefix) == [
        dt.date(2017, 1, 20), dt.date(2017, 1, 20), dt.date(2017, 1, 20), None, None, None]


def test_money_rule(spark):
    values = ["12.50", " 12.50 ", "12,50", "1e2", "abc", "-3.5", "0.00", "123.455", "-0.005",
              "9999999999.994", "99999999999.99", "+1.00", "12.", None]
    expect = [Decimal("12.50"), Decimal("12.50"), None, None, None, Decimal("-3.50"), Decimal("0.00"),
              Decimal("123.46"), Decimal("-0.01"), Decimal("9999999999.99"), None, None, None, None]
    assert _eval(spark, values, parse_money) == expect


@pytest.mark.parametrize("trim", [False, True])
def test_integer_rule(spark, trim):
    values = ["5", "+5", "-2", "5.0", "NA", " 7 ", "1.5kg", "0", "99999999999", None]
    got = _eval(spark, values, lambda c: parse_int(c, trim=trim))
    assert got == [5, 5, -2, None, None, 7 if trim else None, None, 0, None, None]


def test_number_rule_reads_decimals(spark):
    assert _eval(spark, ["5.0", "4", "NA", "1e2", None], parse_number) == [5.0, 4.0, None, None, None]
