"""Differences of two stored snapshots against a comparison of all rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from supplyscore.plans.model import Model
from supplyscore.plans.snapshot_diff import RECORDS, reconcile_snapshots
from supplyscore.sources.storage import run_dir, write_table


def test_every_changed_record_is_named(spark, odd):
    model, root = Model.from_path(spark, odd), run_dir(spark, "test-diff")
    kind = F.pmod(F.xxhash64("order_id"), F.lit(50))
    expected = []
    for name, key in RECORDS.items():
        old = getattr(model, name)
        new = old.where(kind != 1).withColumn("order_status", F.when(kind != 2, F.col("order_status")))
        new = new.withColumns({"delivery_on_time": F.when(kind == 3, F.col("is_complaint")).otherwise(F.col("delivery_on_time")),
                               "is_complaint": F.when(kind == 3, F.col("delivery_on_time")).otherwise(F.col("is_complaint"))})
        new = new.unionByName(old.where(kind == 4)).unionByName(old.where(kind == 5).withColumn("order_id", F.lit("new")))
        records = defaultdict(lambda: ([], []))
        for side, df in enumerate((old, new)):
            write_table(df, f"{root}/{side}/{name}")
            for r in df.select(*old.columns).collect():
                records[tuple(r[k] for k in key)][side].append(tuple(r))
        for k, (a, b) in records.items():
            if Counter(a) != Counter(b):
                change = "changed" if a and b else "removed" if a else "added"
                columns = [c for i, c in enumerate(old.columns) if Counter(r[i] for r in a) != Counter(r[i] for r in b) and c not in key]
                expected.append((name, k[0], k[1] if len(k) > 1 else None, change, len(a), len(b), ",".join(columns) if a and b else None))
    got = [tuple(r) for r in reconcile_snapshots(spark, f"{root}/0", f"{root}/1").collect()]
    assert len(got) > 20 and sorted(got, key=str) == sorted(expected, key=str)
    assert reconcile_snapshots(spark, f"{root}/1", f"{root}/1").count() == 0
