"""Compare two stored snapshots of the facts down to the record.

Rows are hashed, and hashes add up in any order. So each snapshot is first summed per range of order keys, and only
the ranges whose sums differ are looked into: their rows are summed per record, and per column of it. Rows
of equal ranges, nearly all of them after a usual refresh, are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = {"fact_orders": ["order_id"], "fact_order_items": ["order_id", "order_item_id"]}
RANGES = 1 << 16  # of hashed keys; sums of all of them are small enough to be broadcast


def hash_of(*columns: str) -> Column:
    """Equal for equal values; NULL differs from every value, and in each place."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))]).cast("decimal(20,0)")


def differing_ranges(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ranges (key_range) in which the two tables hold different rows."""
    sums = [side.groupBy("key_range").agg(F.count(F.lit(1)).alias("n"), F.sum(hash_of(*columns)).alias("h")) for side in (old, new)]
    both = sums[0].withColumn("side", F.lit(1)).union(sums[1].withColumn("side", F.lit(-1)))
    total = both.groupBy("key_range").agg(F.sum(F.col("n") * F.col("side")).alias("n"), F.sum(F.col("h") * F.col("side")).alias("h"))
    return total.where("n != 0 OR h != 0").select("key_range")


def differing_records(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per record that the tables hold different rows of: the key, change, old_rows, new_rows and changed_columns.

    A record's rows are compared as a multiset: repeats count, their order doesn't. Columns are those of `old`.
    """
    columns = old.columns
    ranged = [df.select(*columns).withColumn("key_range", F.pmod(F.xxhash64("order_id"), F.lit(RANGES))) for df in (old, new)]
    ranges = F.broadcast(differing_ranges(*ranged, columns))  # RANGES rows at most
    rows = [df.join(ranges, "key_range", "left_semi").withColumn("side", F.lit(side)) for df, side in zip(ranged, (1, -1))]
    values = [c for c in columns if c not in key]
    signed = lambda *of: F.sum(hash_of(*of) * F.col("side"))
    records = rows[0].union(rows[1]).groupBy(*key).agg(
        F.count_if(F.col("side") == 1).alias("old_rows"),
        F.count_if(F.col("side") == -1).alias("new_rows"),
        signed(*columns).alias("row_sum"),
        F.array(*[F.when(signed(c) != 0, F.lit(c)) for c in values]).alias("differing"),
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return records.where("old_rows != new_rows OR row_sum != 0").select(
        *key,
        change.alias("change"),
        "old_rows",
        "new_rows",
        F.when(change == "changed", F.concat_ws(",", "differing")).alias("changed_columns"),
    )


def reconcile_snapshots(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """Every order and item that was added, removed or changed between two stored snapshots."""
    found = []
    for name, key in RECORDS.items():
        old, new = (spark.read.parquet(f"{root.rstrip('/')}/{name}").drop("purchase_year") for root in (old_root, new_root))
        item = F.col("order_item_id") if "order_item_id" in key else F.lit(None)
        found.append(
            differing_records(old, new, key).select(
                F.lit(name).alias("table_name"), "order_id", item.cast("int").alias("order_item_id"),
                "change", "old_rows", "new_rows", "changed_columns",
            )
        )
    return found[0].union(found[1])
