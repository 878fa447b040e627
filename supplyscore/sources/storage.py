"""Where jobs write, and how they write: shared folders, table replacement, row counts.

Jobs write below the shared folder the cluster names in `spark.checkpoint.dir`,
so every executor sees the same files and a lost executor loses nothing. Each run
gets its own sub-folder. A session that runs on one machine and names no folder gets a
scratch folder there; on a cluster the folder must be named.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="supplyscore-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    The folder is the session's; a local one is made only when none is set.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/supplyscore/{job}-{uuid.uuid4().hex[:12]}"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been stored there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic_partitions: bool = False,
    writer_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> int:
    """Write a table (Parquet by default), replacing the previous copy; return rows written.

    The row count is observed while writing, so the data is read only once. Parquet is compressed
    with zstd, as ids of random digits take little more than half the room that they need with snappy.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(writer_format)
    if writer_format == "parquet":
        writer = writer.option("compression", "zstd")
    if options:
        writer = writer.options(**options)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0))


def counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table of per-table figures gathered by a job."""
    return spark.createDataFrame(rows, schema)
