"""Structured Streaming jobs that keep order, review and handover figures current.

Sources are folders of raw export files (all text) that grow as files arrive.
No watermark is used: these jobs must never drop a late row, so
state is kept per key (orders, days, sellers and days). For large key spaces the
RocksDB state store provider keeps that state off the JVM heap.

Aggregations are upserted with `foreachBatch` into a table that consists of a base and
the changes of the batches after it. A replayed batch overwrites its own changes, so a
restart from the checkpoint can neither lose nor double rows. Every few batches the
changes are folded into a new base, so that a reader (`current_view`) never meets more than that many
batches. Readers move to the new base by one journal entry; until then the old one stays complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplyscore.functions.parse import parse_int, parse_number
from supplyscore.operators.clean import clean_order_items, clean_orders
from supplyscore.sources import journal
from supplyscore.sources.storage import is_missing_path, write_table

FOLD_EVERY = 20  # batches of changes that a reader meets at most


def read_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files of a raw table folder (schema from the files present)."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _folded(spark: SparkSession, table: str) -> int:
    """The last batch that the table's base holds, -1 before the first fold."""
    return max((e.last_batch for e in journal.entries(spark, f"{table}/folds", "last_batch long")), default=-1)


def _upsert(table: str, keys: Sequence[str], fold_every: int) -> Callable[[DataFrame, int], None]:
    """Writes the new values of a batch, and folds them into a new base once `fold_every` batches have come."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = _folded(spark, table)
        if batch_id <= last:  # replayed after a stop, and already part of the base
            return
        write_table(batch, f"{table}/changes/after={last}/batch_id={batch_id}")
        if batch_id - last >= fold_every:
            write_table(current_view(spark, table, keys), f"{table}/base/{batch_id}")
            journal.note(spark, f"{table}/folds", "last_batch long", batch_id)

    return write


def current_view(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key (NULL keys form one key): the table's base with the changes after it."""
    last, parts = _folded(spark, table), []
    if last >= 0:
        parts.append(spark.read.parquet(f"{table}/base/{last}").withColumn("batch_id", F.lit(last)))
    try:
        parts.append(spark.read.parquet(f"{table}/changes/after={last}"))
    except AnalysisException as error:
        if not parts or not is_missing_path(error):
            raise
    rows = reduce(DataFrame.unionByName, parts)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def _start_upserts(agg: DataFrame, table: str, checkpoint: str, keys: Sequence[str], fold_every: int) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert(table, keys, fold_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def orders_dedup(stream: DataFrame, sink_dir: str, checkpoint: str) -> StreamingQuery:
    """Append each order once to a Parquet sink, however late its repeat arrives.

    Deduplication state holds every order id seen; the file sink and the
    checkpoint together make each batch land exactly once.
    """
    return (
        stream.dropDuplicates(["order_id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_delivery_kpis(
    stream: DataFrame, table: str, checkpoint: str, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Per purchase day: orders, known outcomes and late orders, upserted as rows arrive."""
    o = clean_orders(stream)
    dot = (F.col("delivered_ts").cast("date") <= F.col("estimated_delivery_date")).cast("int")
    agg = o.select(F.col("purchase_ts").cast("date").alias("purchase_date"), dot.alias("dot")).groupBy(
        "purchase_date"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("dot").alias("known"),
        F.count_if(F.col("dot") == 0).alias("late_orders"),
    )
    return _start_upserts(agg, table, checkpoint, ["purchase_date"], fold_every)


def daily_delivery_view(spark: SparkSession, table: str) -> DataFrame:
    cur = current_view(spark, table, ["purchase_date"])
    known, late = F.col("known"), F.col("late_orders")
    return cur.select(
        "purchase_date",
        "orders",
        "known",
        "late_orders",
        F.when(known != 0, (known - late).cast("double") / known.cast("double")).alias("customer_otd"),
    )


def review_rollup_updates(
    stream: DataFrame, table: str, checkpoint: str, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Per order: worst score, mean score and review rows, upserted as reviews arrive."""
    agg = stream.groupBy("order_id").agg(
        F.min(parse_int("review_score")).alias("review_score_min"),
        F.avg(parse_number("review_score")).alias("review_score_avg"),
        F.count(F.lit(1)).alias("review_count"),
    )
    return _start_upserts(agg, table, checkpoint, ["order_id"], fold_every)


def review_rollup_view(spark: SparkSession, table: str) -> DataFrame:
    return current_view(spark, table, ["order_id"])


def seller_daily_handovers(
    stream: DataFrame, purchase_orders: DataFrame, table: str, checkpoint: str, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Per seller and purchase day: items, known and late handovers, from streaming items.

    Items are joined with the clean orders as a fixed table; items of unknown
    orders drop out, and a repeated order row counts its items twice, as in the
    item fact.
    """
    orders = clean_orders(purchase_orders).select(
        "order_id", F.col("purchase_ts").cast("date").alias("purchase_date"), "carrier_ts"
    )
    items = clean_order_items(stream).join(orders, "order_id", "inner")
    hot = (F.col("carrier_ts") <= F.col("shipping_limit_ts")).cast("int")
    agg = items.select("seller_id", "purchase_date", hot.alias("hot")).groupBy("seller_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("order_items"),
        F.count("hot").alias("known_handovers"),
        F.count_if(F.col("hot") == 0).alias("late_handovers"),
    )
    return _start_upserts(agg, table, checkpoint, ["seller_id", "purchase_date"], fold_every)


def seller_daily_view(spark: SparkSession, table: str) -> DataFrame:
    return current_view(spark, table, ["seller_id", "purchase_date"])
