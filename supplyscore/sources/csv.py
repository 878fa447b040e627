"""Delimited-text exports: reading them into the raw layer, writing them, resuming a load.

Every column is read as text exactly as exported; only an empty field is NULL
('NA' and 'n/a' stay text). Quoted line breaks stay inside their value, in every
table, and large files are still read by many tasks (`sources.records`). Records with
too many or too few fields are counted.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplyscore.sources.raw import OPTIONAL_TABLES, RAW_TABLES
from supplyscore.sources.records import read_records
from supplyscore.sources.storage import counts_frame, is_missing_path, write_table

log = logging.getLogger(__name__)

BOM = "﻿"

# Raw table -> file (or folder of part files) name inside an export folder.
DEFAULT_MANIFEST: dict[str, str] = {t: f"{t}.csv" for t in RAW_TABLES + OPTIONAL_TABLES}

MALFORMED = "_malformed"

# Text is kept exactly: Spark's writer would otherwise trim spaces around values.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Drop a byte-order mark, trim and lower-case every column name."""
    return df.toDF(*[c.replace(BOM, "").strip().lower() for c in df.columns])


def read_raw_csv(spark: SparkSession, path: str, keep_malformed: bool = False) -> DataFrame:
    """Read one export as all-text columns; only an empty field becomes NULL.

    With `keep_malformed`, a last column holds the text of each record whose number of
    fields differs from the header's, and NULL for the others.
    """
    header = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)
    columns = normalize_headers(header).columns
    schema = ", ".join(f"`{c}` string" for c in [*columns, MALFORMED])
    options = {**_CSV_OPTIONS, "header": "false", "multiLine": "true", "columnNameOfCorruptRecord": MALFORMED}
    parsed = read_records(spark, path).select(F.from_csv("record", F.lit(schema), options).alias("row")).select("row.*")
    return parsed if keep_malformed else parsed.drop(MALFORMED)


def write_csv(df: DataFrame, path: str) -> int:
    """Export a table as UTF-8 text with a byte-order mark and a header in every file.

    Fields holding a comma, a quote or a line break are quoted with inner quotes
    doubled; NULL is an empty field. The mark is written as the start of the first
    header name, so every part file begins with it.
    """
    first, *rest = df.columns
    marked = df.toDF(BOM + first, *rest)
    return write_table(
        marked,
        path,
        mode="overwrite",
        writer_format="csv",
        options={**_CSV_OPTIONS, "quoteAll": "false", "escapeQuotes": "true"},
    )


def _load_one(spark: SparkSession, source: str, table: str, target: str) -> tuple[int, int]:
    """Load one export; return its rows and how many of them are malformed."""
    seen = Observation()
    df = read_raw_csv(spark, source, keep_malformed=True)
    df = df.observe(seen, F.count(MALFORMED).alias("malformed")).drop(MALFORMED)
    rows = write_table(df, target)
    malformed = int(seen.get["malformed"])
    if malformed:
        log.warning("%s: %d of %d records have too many or too few fields", table, malformed, rows)
    return rows, malformed


def ingest_raw_files(
    spark: SparkSession,
    source_dir: str,
    raw_root: str,
    include_geolocation: bool = False,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    load_id: str | None = None,
    skip: Iterable[str] = (),
) -> DataFrame:
    """Load each export of the manifest into `raw_root/<table>.parquet`, replacing old copies.

    Missing files are reported and skipped. The load log (`raw_root/_load_log`) marks a
    table as open before its old copy is touched and as complete, with its rows and
    malformed records, when the new one is written; that lets `resume_ingest` finish a
    stopped load. Returns (table_name, rows, seconds) per loaded table.
    """
    source_dir, raw_root = source_dir.rstrip("/"), raw_root.rstrip("/")
    load_id = load_id or source_dir
    skipped = set(skip)
    results = []
    for table, file_name in manifest.items():
        if table in OPTIONAL_TABLES and not include_geolocation:
            continue
        if table in skipped:
            continue
        started = time.monotonic()
        try:
            _record_load(spark, raw_root, load_id, table)
            rows, malformed = _load_one(spark, f"{source_dir}/{file_name}", table, f"{raw_root}/{table}.parquet")
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            log.warning("raw export for %s not found in %s; skipped", table, source_dir)
            continue
        seconds = time.monotonic() - started
        _record_load(spark, raw_root, load_id, table, rows, malformed)
        results.append((table, rows, seconds))
    return counts_frame(spark, results, "table_name string, rows bigint, seconds double")


def _record_load(
    spark: SparkSession, raw_root: str, load_id: str, table: str, rows: int | None = None, malformed: int | None = None
) -> None:
    """Replace the table's entry in the load log; without rows the table is open."""
    schema = "load_id string, table_name string, rows bigint, malformed bigint"
    entry = spark.createDataFrame([(load_id, table, rows, malformed)], schema)
    write_table(entry, f"{raw_root}/_load_log", partition_by=["table_name"], dynamic_partitions=True)


def load_log(spark: SparkSession, raw_root: str, load_id: str) -> DataFrame:
    """Tables already completed by the given load (empty if there is no log)."""
    try:
        log_df = spark.read.parquet(f"{raw_root.rstrip('/')}/_load_log")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], "table_name string, rows bigint, malformed bigint")
    done = (F.col("load_id") == load_id) & F.col("rows").isNotNull()
    return log_df.where(done).select("table_name", "rows", "malformed")


def resume_ingest(
    spark: SparkSession,
    source_dir: str,
    raw_root: str,
    include_geolocation: bool = False,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    load_id: str | None = None,
) -> DataFrame:
    """Finish a stopped load: keep tables the load log marks complete, reload every other.

    A table written part-way has no log entry, so it is replaced as a whole;
    nothing is appended, so nothing can be doubled. Returns (table_name, rows)
    for every table of the load.
    """
    source_dir = source_dir.rstrip("/")
    load_id = load_id or source_dir
    done = {r["table_name"]: r["rows"] for r in load_log(spark, raw_root, load_id).collect()}
    fresh = ingest_raw_files(
        spark, source_dir, raw_root, include_geolocation, manifest, load_id, skip=done.keys()
    )
    kept = counts_frame(spark, sorted(done.items()), "table_name string, rows bigint")
    return kept.unionByName(fresh.select("table_name", "rows")).orderBy("table_name")
