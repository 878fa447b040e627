"""Merging batches of new raw rows into stored facts equals a full rebuild, even when stopped and replayed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of, sort_key
from supplyscore.plans import incremental
from supplyscore.plans.model import Model
from supplyscore.sources.raw import RAW_TABLES, RawTables
from supplyscore.sources.storage import run_dir, write_table


def same(a, b):
    assert sorted(rows_of(a.collect()), key=sort_key) == sorted(rows_of(b.collect()), key=sort_key)


def is_rebuilt(spark, mart_root, counts, full):
    rebuilt, counts = Model(full), {r["table_name"]: r["rows"] for r in counts.collect()}
    for name in incremental.FACTS:
        stored, expected = spark.read.parquet(f"{mart_root}/{name}"), getattr(rebuilt, name)
        assert counts[name] == expected.count()
        same(stored.select(*expected.columns), expected)


@pytest.fixture()
def three_parts(spark, odd):
    """A work folder with the earlier share of the raw rows stored, and two later batches."""
    work, full = run_dir(spark, "test-incremental"), RawTables(spark, odd)
    parts: list[dict] = [{}, {}, {}]
    for t in RAW_TABLES:
        df = full.table(t)
        share = F.least(F.pmod(F.xxhash64(*df.columns), F.lit(6)), F.lit(2))
        for k, part in enumerate(parts):
            write_table(df.where(share == 2 - k), f"{work}/{'raw' if k == 0 else k}/{t}.parquet")
            part[t] = spark.read.parquet(f"{work}/{'raw' if k == 0 else k}/{t}.parquet")
    incremental.store_facts(Model.from_path(spark, f"{work}/raw"), f"{work}/mart")
    return work, full, *(RawTables.from_frames(spark, **p) for p in parts[1:])


@pytest.mark.parametrize("stop", ["order_reviews/batch_id=1", "_stage/batch_1/fact_order_items", "mart/fact_order_items"])
def test_a_stopped_batch_loses_nothing(spark, three_parts, stop, monkeypatch):
    work, full, first, second = three_parts
    merge = lambda batch, k: incremental.merge_batch(spark, f"{work}/raw", f"{work}/mart", batch, batch_id=k)

    def stop_while_writing(df, path, **options):
        if path.endswith(stop):
            raise RuntimeError("stopped")
        if path == f"{work}/mart/fact_orders":  # months are gone and their new rows are not there yet
            df = df.where("false").unionByName(df.limit(1))
        return write_table(df, path, **options)

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_table", stop_while_writing)
        with pytest.raises(RuntimeError):
            merge(first, 1)
    merge(second, 2)
    for _ in range(2):  # the second time changes nothing
        is_rebuilt(spark, f"{work}/mart", merge(first, 1), full)


def test_a_small_batch_rewrites_its_months_only(spark, three_parts):
    work, _, first, _ = three_parts
    month = spark.read.parquet(f"{work}/mart/fact_orders").where("purchase_month LIKE '2018%'")
    order = month.orderBy("order_id").first()
    files = lambda: {(name, f) for name in incremental.FACTS for f in spark.read.parquet(f"{work}/mart/{name}").inputFiles()}
    before = files()
    review = spark.createDataFrame([("made up", order.order_id, "1")], "review_id string, order_id string, review_score string")
    empty = {t: first.table(t).where("false") for t in incremental.ORDER_TABLES}
    empty["order_reviews"] = empty["order_reviews"].unionByName(review, allowMissingColumns=True)
    incremental.merge_batch(spark, f"{work}/raw", f"{work}/mart", RawTables.from_frames(spark, **empty), batch_id=1)
    assert all(f"purchase_month={order.purchase_month}" in f for _, f in before ^ files())
    stored = spark.read.parquet(f"{work}/mart/fact_orders").where(F.col("order_id") == order.order_id)
    assert {r.review_score_min for r in stored.collect()} == {1}


def test_recomputed_rows_are_staged_once(spark, three_parts):
    work, _, first, _ = three_parts
    incremental.merge_batch(spark, f"{work}/raw", f"{work}/mart", first, batch_id=1)
    stage = f"{work}/mart/_stage/batch_1"
    for name in incremental.FACTS:
        assert spark.read.parquet(f"{stage}/{name}").join(spark.read.parquet(f"{stage}/touched"), "order_id").isEmpty()


def test_ids_of_random_digits_are_stored_in_little_room(spark):
    path = run_dir(spark, "test-compression")
    write_table(spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id")).coalesce(1), path)
    size = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).agg(F.sum("length")).first()[0]
    assert size < 20_000 * 24
