"""A journal: a folder of one-row Parquet files, each of which appears in a single step.

Jobs note in it which version of a table readers should use, or how far a batch has come. Readers see
an entry whole or not at all, and a job that stops leaves the entries before it as they were.
"""

from __future__ import annotations

from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

from supplyscore.sources.storage import is_missing_path


def entries(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All entries, oldest first; none before the first was noted. A job notes a few each run."""
    try:
        return spark.read.schema(f"entry long, {schema}").parquet(path).orderBy("entry").collect()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return []


def note(spark: SparkSession, path: str, schema: str, *values: Any) -> None:
    """Add an entry after all others."""
    known = entries(spark, path, schema)
    row = (known[-1].entry + 1 if known else 0, *values)
    spark.createDataFrame([row], f"entry long, {schema}").coalesce(1).write.mode("append").parquet(path)
