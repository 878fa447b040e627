"""Incremental refresh of the stored facts from batches of newly exported raw rows.

Stored facts are split by purchase month. A batch is merged in three steps, each noted in a journal once it is
complete: its rows are recorded in the raw layer; the orders it touches (new order rows, new items or new
reviews) are recomputed from all their raw rows and staged, and so are the other orders of their months;
both together replace the stored months. A batch that was stopped is finished before the next one
starts, from the step that it had reached, so that no stage is ever based on facts older than those it replaces.
Rows of a batch that was stopped while they were being recorded count nowhere until it runs again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.plans.model import Model
from supplyscore.sources import journal
from supplyscore.sources.raw import RawTables
from supplyscore.sources.storage import counts_frame, write_table

# Raw tables whose new rows can change a fact; all of them name the order.
ORDER_TABLES = ("purchase_orders", "order_items", "order_reviews")
FACTS = ("fact_orders", "fact_order_items")
STEPS = ("recorded", "staged", "merged")
PROGRESS = "batch_id long, step string"


def with_purchase_month(fact: DataFrame) -> DataFrame:
    """The month that a row is stored under; rows without purchase date have one of their own."""
    return fact.withColumn("purchase_month", F.coalesce(F.date_format("purchase_date", "yyyy-MM"), F.lit("none")))


def store_facts(model: Model, mart_root: str) -> DataFrame:
    """Write both facts split by purchase month; return rows per fact."""
    rows = [
        (name, write_table(with_purchase_month(getattr(model, name)), f"{mart_root}/{name}", partition_by=["purchase_month"]))
        for name in FACTS
    ]
    return counts_frame(model.spark, rows, "table_name string, rows bigint")


def progress(spark: SparkSession, mart_root: str) -> dict[int, int]:
    """Steps that each batch has completed, in the order in which the batches were recorded."""
    done: dict[int, int] = {}
    for entry in journal.entries(spark, f"{mart_root}/batches", PROGRESS):
        done[entry.batch_id] = STEPS.index(entry.step) + 1
    return done


def raw_with_batches(spark: SparkSession, raw_root: str, batch_ids: list[int]) -> RawTables:
    """The raw layer with the rows of the given batches added to its base tables."""
    base = RawTables(spark, raw_root)
    added = {t: spark.read.parquet(f"{raw_root}/_batches/{t}").where(F.col("batch_id").isin(batch_ids)) for t in ORDER_TABLES}
    return base.with_tables(**{t: base.table(t).unionByName(df.drop("batch_id")) for t, df in added.items()})


def record_batch(batch: RawTables, raw_root: str, batch_id: int) -> None:
    """Add a batch's rows to the raw layer under its id, replacing what an earlier attempt left."""
    for table in ORDER_TABLES:
        folder = f"{raw_root}/_batches/{table}/batch_id={batch_id}"
        write_table(batch.table(table), folder)


def stage_months(spark: SparkSession, raw_root: str, mart_root: str, stage: str, batch_id: int, recorded: list[int]) -> None:
    """Write the new contents of all months in which the batch changes a fact: touched orders anew, others as stored.

    Raw rows are only ever added, so every month that holds a touched order still holds it afterwards, and is
    found among the recomputed rows.
    """
    own = [spark.read.parquet(f"{raw_root}/_batches/{t}/batch_id={batch_id}").select("order_id") for t in ORDER_TABLES]
    write_table(reduce(DataFrame.unionByName, own).where(F.col("order_id").isNotNull()).distinct(), f"{stage}/touched")
    touched = spark.read.parquet(f"{stage}/touched")
    raw = raw_with_batches(spark, raw_root, recorded)
    fresh = Model(raw.with_tables(**{t: raw.table(t).join(touched, "order_id", "left_semi") for t in ORDER_TABLES}))
    for name in FACTS:
        write_table(with_purchase_month(getattr(fresh, name)), f"{stage}/touched_{name}", partition_by=["purchase_month"])
        new = spark.read.schema(fresh_schema(fresh, name)).parquet(f"{stage}/touched_{name}")
        months = [r.purchase_month for r in new.select("purchase_month").distinct().collect()]  # calendar months, few
        stored = spark.read.schema(fresh_schema(fresh, name)).parquet(f"{mart_root}/{name}")
        kept = stored.where(F.col("purchase_month").isin(months)).join(touched, "order_id", "left_anti")
        write_table(kept, f"{stage}/{name}", partition_by=["purchase_month"])


def fresh_schema(model: Model, name: str):
    """Columns of a stored fact; months stay text, and a fact without rows can be read."""
    return with_purchase_month(getattr(model, name)).schema


def replace_months(spark: SparkSession, mart_root: str, stage: str) -> None:
    for name in FACTS:
        read = spark.read.schema(spark.read.parquet(f"{mart_root}/{name}").schema).parquet
        months = read(f"{stage}/{name}").unionByName(read(f"{stage}/touched_{name}"))
        write_table(months, f"{mart_root}/{name}", partition_by=["purchase_month"], dynamic_partitions=True)


def merge_batch(spark: SparkSession, raw_root: str, mart_root: str, batch: RawTables, batch_id: int) -> DataFrame:
    """Merge one batch of raw rows into the stored facts; return rows per fact after the merge.

    A batch id is merged once: running it again finishes a merge that was stopped, and changes nothing after a
    complete one. Batches that were stopped earlier are finished first. One merge runs at a time.
    """
    raw_root, mart_root = raw_root.rstrip("/"), mart_root.rstrip("/")
    note = lambda which, step: journal.note(spark, f"{mart_root}/batches", PROGRESS, which, step)
    if batch_id not in progress(spark, mart_root):
        record_batch(batch, raw_root, batch_id)
        note(batch_id, "recorded")
    done = progress(spark, mart_root)
    for i, (which, steps) in enumerate(done.items()):
        stage = f"{mart_root}/_stage/batch_{which}"
        if steps < 2:
            stage_months(spark, raw_root, mart_root, stage, which, list(done)[: i + 1])
            note(which, "staged")
        if steps < 3:
            replace_months(spark, mart_root, stage)
            note(which, "merged")
    rows = [(name, spark.read.parquet(f"{mart_root}/{name}").count()) for name in FACTS]
    return counts_frame(spark, rows, "table_name string, rows bigint")
