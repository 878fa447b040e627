"""Round trip of raw tables through delimited text: export, read back by ingest rules, compare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.sources.csv import read_raw_csv, write_csv
from supplyscore.sources.raw import RawTables
from supplyscore.sources.storage import counts_frame


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: the size of the multiset difference of two tables in both directions.

    Rows are grouped on all columns (NULLs compare equal), each side counting +1
    or -1, so one shuffle compares the whole tables.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(
        right.select(*cols, F.lit(-1).alias("_side"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_side").alias("_d"))
    return per_row.agg(F.coalesce(F.sum(F.abs("_d")), F.lit(0)).cast("bigint").alias("rows_differing"))


def csv_round_trip(raw: RawTables, out_root: str, tables: Sequence[str]) -> DataFrame:
    """Export each raw table with a byte-order mark and header, read it back, compare rows."""
    spark = raw.spark
    out_root = out_root.rstrip("/")
    results = []
    for table in tables:
        original = raw.table(table)
        path = f"{out_root}/{table}.csv"
        written = write_csv(original, path)
        back = read_raw_csv(spark, path)
        if back.columns != original.columns:
            raise ValueError(f"{table}: header came back as {back.columns}")
        row = back.agg(F.count(F.lit(1)).alias("n")).collect()[0]
        diff = multiset_difference(original, back).collect()[0]
        results.append((table, written, int(row["n"]), int(diff["rows_differing"])))
    return counts_frame(
        spark, results, "table_name string, rows_written bigint, rows_read bigint, rows_differing bigint"
    )
