"""Delimited-text exports: round trip, ingest rules, missing files and resuming a stopped load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplyscore.plans.roundtrip import csv_round_trip, multiset_difference
from supplyscore.sources import csv as csv_source
from supplyscore.sources.raw import RawTables
from supplyscore.sources.storage import run_dir, write_table

# Review texts made up for the test, with the characters that break naive CSV handling.
AWKWARD = [
    ("r1", "o1", "5", None, 'He said "fine", then left'),
    ("r2", "o2", "NA", "  padded  ", "line one\nline two\r\nline three"),
    ("r3", "o3", "1", "emoji 😀 and ção", "ends with a quote\""),
    ("r4", "o4", None, "trailing comma,", None),
    ("r4", "o4", None, "trailing comma,", None),
]
COLS = "review_id order_id review_score review_comment_title review_comment_message"


@pytest.fixture
def awkward(spark):
    return spark.createDataFrame(AWKWARD, ", ".join(f"{c} string" for c in COLS.split()))


def test_round_trip_keeps_every_row(spark, awkward):
    raw = RawTables.from_frames(spark, order_reviews=awkward)
    row = csv_round_trip(raw, run_dir(spark, "test-csv"), ["order_reviews"]).collect()[0]
    assert (row["rows_written"], row["rows_read"]) == (5, 5)
    assert row["rows_differing"] == 0


def test_export_starts_with_byte_order_mark_and_header(spark, awkward):
    path = run_dir(spark, "test-bom") + "/reviews.csv"
    csv_source.write_csv(awkward.coalesce(1), path)
    text = spark.read.text(path, wholetext=True).collect()[0][0]
    assert text.startswith("﻿review_id,order_id")
    back = csv_source.read_raw_csv(spark, path)
    assert back.columns == COLS.split()
    assert back.where(F.col("review_score") == "NA").count() == 1  # NA stays text


def test_quoted_empty_field_reads_as_null(spark):
    path = run_dir(spark, "test-empty") + "/t.csv"
    csv_source.write_csv(spark.createDataFrame([("a", "")], "k string, v string"), path)
    assert csv_source.read_raw_csv(spark, path).collect()[0]["v"] is None


def test_multiset_difference_counts_both_directions(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "v string")
    b = spark.createDataFrame([("x",), ("z",), (None,)], "v string")
    assert multiset_difference(a, b).collect()[0][0] == 3


def _export(spark, folder, tables):
    for name, df in tables.items():
        csv_source.write_csv(df, f"{folder}/{csv_source.DEFAULT_MANIFEST[name]}")


def test_ingest_skips_missing_files_and_replaces_tables(spark, awkward):
    work = run_dir(spark, "test-ingest")
    orders = spark.createDataFrame([("o1", " Delivered "), ("o1", " Delivered ")], "Order_ID string, order_status string")
    _export(spark, f"{work}/export", {"order_reviews": awkward, "purchase_orders": orders})
    first = {r["table_name"]: r["rows"] for r in csv_source.ingest_raw_files(spark, f"{work}/export", f"{work}/raw").collect()}
    assert first == {"order_reviews": 5, "purchase_orders": 2}
    again = {r["table_name"]: r["rows"] for r in csv_source.ingest_raw_files(spark, f"{work}/export", f"{work}/raw").collect()}
    assert again == first
    loaded = spark.read.parquet(f"{work}/raw/purchase_orders.parquet")
    assert loaded.columns == ["order_id", "order_status"]  # header trimmed and lower-cased
    assert loaded.where(F.col("order_status") == " Delivered ").count() == 2  # text kept exactly


def test_resume_finishes_a_stopped_load(spark, awkward):
    work = run_dir(spark, "test-resume")
    folder, raw_root = f"{work}/export", f"{work}/raw"
    orders = spark.createDataFrame([(f"o{i}", "delivered") for i in range(20)], "order_id string, order_status string")
    _export(spark, folder, {"order_reviews": awkward, "purchase_orders": orders})
    csv_source.ingest_raw_files(spark, folder, raw_root, manifest={"purchase_orders": "purchase_orders.csv"}, load_id="L1")
    # The stop: reviews were half written and never recorded as complete.
    write_table(awkward.limit(2), f"{raw_root}/order_reviews.parquet")
    result = {r["table_name"]: r["rows"] for r in csv_source.resume_ingest(spark, folder, raw_root, load_id="L1").collect()}
    assert result == {"purchase_orders": 20, "order_reviews": 5}
    assert spark.read.parquet(f"{raw_root}/order_reviews.parquet").count() == 5
    assert spark.read.parquet(f"{raw_root}/purchase_orders.parquet").count() == 20


def test_resume_reloads_a_table_that_a_second_load_left_half_written(spark, monkeypatch):
    work = run_dir(spark, "test-second-load")
    folder, raw_root = f"{work}/export", f"{work}/raw"
    orders = spark.createDataFrame([(f"o{i}",) for i in range(20)], "order_id string")
    _export(spark, folder, {"purchase_orders": orders})
    csv_source.ingest_raw_files(spark, folder, raw_root)
    _export(spark, folder, {"purchase_orders": orders.union(spark.createDataFrame([("new",)], "order_id string"))})

    def stop_half_way(df, target, **options):
        if "purchase_orders" in target:
            write_table(df.limit(3), target)
            raise RuntimeError("stopped")
        return write_table(df, target, **options)

    with monkeypatch.context() as patched:
        patched.setattr(csv_source, "write_table", stop_half_way)
        with pytest.raises(RuntimeError):
            csv_source.ingest_raw_files(spark, folder, raw_root)
    result = [tuple(r) for r in csv_source.resume_ingest(spark, folder, raw_root).collect()]
    assert result == [("purchase_orders", 21)]
    assert spark.read.parquet(f"{raw_root}/purchase_orders.parquet").count() == 21


def test_line_breaks_stay_in_every_table_and_malformed_records_are_counted(spark):
    work = run_dir(spark, "test-malformed")
    lines = ['customer_id,customer_city', 'c1,"two\nlines"', "c2,city,surplus", "c3"]
    text = spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1)
    text.write.text(f"{work}/export/shop_customers.csv")
    csv_source.ingest_raw_files(spark, f"{work}/export", f"{work}/raw", load_id="L")
    rows = {r[0]: r[1] for r in spark.read.parquet(f"{work}/raw/shop_customers.parquet").collect()}
    assert rows == {"c1": "two\nlines", "c2": "city", "c3": None}
    assert [tuple(r) for r in csv_source.load_log(spark, f"{work}/raw", "L").collect()] == [("shop_customers", 3, 2)]


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from supplyscore.sources.storage import shared_dir

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
