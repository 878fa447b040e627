"""The bucketed running total equals a brute-force evaluation, ties and signs included."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplyscore.operators.ranking import descending_totals, distinct_values, share_at_most, top_k_sum


def brute(rows):
    out = {}
    for key, part, v in rows:
        peers = [r for r in rows if r[1] == part]
        cum = sum(x for _, _, x in peers if x >= v)
        dense = len({x for _, _, x in peers if x > v}) + 1
        before = sum(1 for _, _, x in peers if x > v)
        ties = sum(1 for _, _, x in peers if x == v)
        out[key] = (cum, dense, before, ties, sum(x for _, _, x in peers), len(peers))
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    pool = [Decimal("0.00"), Decimal("0.01"), Decimal("-5.25"), Decimal("1000000.00"), Decimal("3.50")]
    rows = []
    for i in range(400):
        v = rnd.choice(pool) if i % 3 == 0 else Decimal(rnd.randint(-20000, 2000000)) / 100
        rows.append((f"k{i:04d}", f"g{i % 3}", v))
    df = spark.createDataFrame(rows, "key string, part string, v decimal(22,2)")
    got = descending_totals(df, "v", ["part"], prefix="_t")
    result = {
        r["key"]: (r["_tcum"], r["_tdense"], r["_tbefore"], r["_tties"], r["_ttotal"], r["_tmembers"])
        for r in got.collect()
    }
    assert result == brute(rows)


@pytest.mark.parametrize("materialize", [True, False])
def test_one_value_held_by_most_rows(spark, materialize):
    rows = [(f"k{i}", "all", 0 if i % 4 else i) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, part string, v bigint")
    got = {r["key"]: (r["_cum"], r["_dense"], r["_before"], r["_ties"], r["_total"], r["_members"])
           for r in descending_totals(df, "v", ["part"], materialize=materialize).collect()}
    assert got == brute(rows)


def test_top_k_sum_ignores_how_ties_are_broken(spark):
    rnd = random.Random(11)
    values = [rnd.choice([0, 0, 0, 1, 2, 2, 5, 9]) for _ in range(97)]
    df = spark.createDataFrame([(f"s{i:03d}", v) for i, v in enumerate(values)], "seller_id string, v bigint")
    ranked = descending_totals(df, "v")
    groups = distinct_values(ranked, "v")
    for fraction in (0.0, 0.1, 0.33, 0.5, 1.0):
        k = math.ceil(len(values) * fraction)
        got = groups.agg(top_k_sum(groups, "v", F.lit(k))).collect()[0][0] or 0
        assert got == sum(sorted(values, reverse=True)[:k]), fraction


def test_unpartitioned_and_repartitioned_agree(spark):
    rows = [(f"k{i}", "all", Decimal(i % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "key string, part string, v decimal(22,2)")
    a = descending_totals(df, "v").select("key", "_cum", "_dense").collect()
    b = descending_totals(df.repartition(13), "v").select("key", "_cum", "_dense").collect()
    assert sorted(a) == sorted(b)
    expect = brute(rows)
    assert {r["key"]: (r["_cum"], r["_dense"]) for r in a} == {k: v[:2] for k, v in expect.items()}


def test_share_cut_off_is_exact(spark):
    df = spark.createDataFrame([(80, 100), (81, 100), (-80, -100), (-81, -100), (1, 0)], "cum int, total int")
    got = [r[0] for r in df.select(share_at_most(F.col("cum"), F.col("total"), 80)).collect()]
    assert got == [True, False, True, False, None]
