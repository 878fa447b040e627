"""Streaming jobs end equal to the batch computation, also when stopped and restarted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of, sort_key
from supplyscore.functions.rates import ratio
from supplyscore.operators.clean import review_rollup
from supplyscore.plans.model import Model
from supplyscore.sources.storage import run_dir
from supplyscore.streaming import jobs


def split_into_files(spark, df, folder, files):
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    parts = ordered.repartitionByRange(files, "_pos").drop("_pos")
    parts.write.mode("overwrite").parquet(f"{folder}/all")
    return [r[0] for r in spark.read.parquet(f"{folder}/all").select(F.input_file_name()).distinct().collect()]


def copy_files(spark, paths, source, first=0):
    for i, p in enumerate(paths, start=first):
        spark.read.parquet(p).write.mode("overwrite").parquet(f"{source}/part={i}")


def same(a, b):
    assert sorted(rows_of(a.collect()), key=sort_key) == sorted(rows_of(b.collect()), key=sort_key)


def run_in_two_goes(spark, table, start, work):
    """Run a stream over the first half of the files, stop, add the rest, restart."""
    paths = sorted(split_into_files(spark, table, f"{work}/parts", 4))
    source = f"{work}/source"
    half = len(paths) // 2
    copy_files(spark, paths[:half], source)
    start(jobs.read_stream(spark, source, 1)).awaitTermination()
    copy_files(spark, paths[half:], source, first=half)
    start(jobs.read_stream(spark, source, 1)).awaitTermination()


@pytest.fixture(scope="module")
def odd_model(spark, odd):
    return Model.from_path(spark, odd)


def test_orders_dedup_keeps_each_order_once(spark, odd_model):
    work = run_dir(spark, "test-stream-dedup")
    raw = odd_model.raw.purchase_orders
    run_in_two_goes(spark, raw, lambda s: jobs.orders_dedup(s, f"{work}/sink", f"{work}/ckpt"), work)
    out = spark.read.parquet(f"{work}/sink").drop("part")
    assert out.count() == raw.select("order_id").distinct().count()
    same(out, raw.dropDuplicates(["order_id"]))


def test_daily_kpis_equal_batch(spark, odd_model):
    work = run_dir(spark, "test-stream-daily")
    raw = odd_model.raw.purchase_orders
    run_in_two_goes(spark, raw, lambda s: jobs.daily_delivery_kpis(s, f"{work}/changes", f"{work}/ckpt", fold_every=3), work)
    got = jobs.daily_delivery_view(spark, f"{work}/changes")
    f = odd_model.fact_orders
    expect = f.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_on_time").alias("known"),
        F.count_if(F.col("delivery_on_time") == 0).alias("late_orders"),
    ).select("*", ratio(F.col("known") - F.col("late_orders"), F.col("known")).alias("customer_otd"))
    same(got, expect)


def test_review_rollup_equals_batch(spark, odd_model):
    work = run_dir(spark, "test-stream-reviews")
    raw = odd_model.raw.order_reviews
    run_in_two_goes(spark, raw, lambda s: jobs.review_rollup_updates(s, f"{work}/changes", f"{work}/ckpt", fold_every=1), work)
    same(jobs.review_rollup_view(spark, f"{work}/changes"), review_rollup(raw))


def test_seller_daily_handovers_equal_batch(spark, odd_model):
    work = run_dir(spark, "test-stream-handovers")
    raw = odd_model.raw.order_items
    orders = odd_model.raw.purchase_orders
    run_in_two_goes(
        spark, raw,
        lambda s: jobs.seller_daily_handovers(s, orders, f"{work}/changes", f"{work}/ckpt"), work)
    expect = odd_model.fact_order_items.groupBy("seller_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("order_items"),
        F.count("handover_on_time").alias("known_handovers"),
        F.count_if(F.col("handover_on_time") == 0).alias("late_handovers"),
    )
    same(jobs.seller_daily_view(spark, f"{work}/changes"), expect)


def test_folding_survives_a_stop_and_bounds_what_is_read(spark, monkeypatch):
    table, keys = f"{run_dir(spark, 'test-folds')}/table", ["k"]
    upsert = jobs._upsert(table, keys, fold_every=3)
    batch = lambda i: spark.createDataFrame([(i % 4, i), (None, -i)], "k int, v int")
    expected = {}
    for i in range(8):
        expected.update({i % 4: i, None: -i})
        if i in (2, 5):
            with monkeypatch.context() as patched:
                def stop(*args):
                    raise RuntimeError("stopped")
                patched.setattr(jobs.journal, "note", stop)
                with pytest.raises(RuntimeError):
                    upsert(batch(i), i)
            assert dict(map(tuple, jobs.current_view(spark, table, keys).collect())) == expected
        upsert(batch(i), i)
        upsert(batch(i), i)  # replayed
        view = jobs.current_view(spark, table, keys)
        assert dict(map(tuple, view.collect())) == expected
        folders = {f.rsplit("/", 1)[0] for f in view.inputFiles()}
        assert len(folders) <= 3 and (i < 2 or any("/base/" in f for f in folders))
