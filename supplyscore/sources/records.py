"""Read the records of delimited text with many tasks a file, although quoted fields hold line breaks.

A line break ends a record only where the number of quotes before it is even. So quotes are counted for
each split of a file first, and a running sum tells whether a split starts inside quotes. From there each task
joins its lines to records. A record that crosses splits comes in pieces, at most two for each split, which
are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "record string, file string, place long, opens boolean"
SPLIT = ["file", "split"]


def join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of lines (value, odd, file, split, inside) that come in order within each split of a file.

    The first record of a file is its header and left out. Pieces of a record that crosses splits carry their file
    and place in it; `opens` marks the first piece.
    """
    now, held, whole, header, quoted = (None, 0), [], True, False, False
    last_piece = lambda: [("\n".join(held), now[0], 2 * now[1] + whole, whole)] if held else []
    for batch in batches:
        out = []
        for value, odd, file, split, inside in batch.itertuples(index=False, name=None):
            if (file, split) != now:
                out += last_piece()
                now, held, whole, header, quoted = (file, split), [], not inside, split == 0, inside
            held.append(value)
            quoted ^= odd
            if not quoted:
                if not header:
                    out.append(("\n".join(held), *((None, None, None) if whole else (file, 2 * split, False))))
                held, whole, header = [], True, False
        yield pd.DataFrame(out, columns=["record", "file", "place", "opens"], dtype=object)
    yield pd.DataFrame(last_piece(), columns=["record", "file", "place", "opens"], dtype=object)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row (record) per record of the UTF-8 files at `path`, without their headers and without empty lines."""
    odd = (F.length("value") - F.length(F.translate("value", '"', ""))) % 2 == 1
    where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")]
    lines = spark.read.option("lineSep", "\n").text(path).select("value", odd.alias("odd"), *where)
    # One row per split, so per 128 MB of text or so.
    quotes = lines.groupBy(*SPLIT).agg(F.count_if("odd").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = quotes.select(*SPLIT, (before % 2 == 1).alias("inside"), ((before + F.col("n")) % 2 == 1).alias("goes_on"))
    checked = F.when(F.col("inside").isNull(), F.raise_error("a file was split anew while it was read")).otherwise(F.col("inside"))

    def pieces(of: DataFrame, how: str) -> DataFrame:
        placed = lines.join(F.broadcast(of), SPLIT, how)
        return placed.select("value", "odd", *SPLIT, checked.alias("inside")).mapInPandas(join_lines, PIECES)

    crossing = pieces(splits.where("inside OR goes_on"), "inner").where("file IS NOT NULL")
    record = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("place"))
    parts = F.array_sort(F.collect_list(F.struct("place", "record")))
    joined = crossing.withColumn("number", record).groupBy("file", "number").agg(parts.alias("parts"))
    joined = joined.select(F.array_join(F.transform("parts", lambda p: p["record"]), "\n").alias("record"))
    found = pieces(splits, "left").where("file IS NULL").select("record").union(joined)
    return found.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''")
