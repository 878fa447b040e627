"""Mart builds: stored clean tables, stored star schema and the report snapshot.

Builds first stage the parsed items, the review rollup and the shared order core
(orders joined with their worst review); both facts and the quality checks read
those staged tables. That parses each raw table once and cuts the lineage, so a
lost executor never forces a recomputation from raw text.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from supplyscore.operators import star
from supplyscore.operators.quality import dq_score
from supplyscore.plans.model import Model, SnapshotModel
from supplyscore.sources import journal
from supplyscore.sources.storage import counts_frame, run_dir, write_table

CLEAN_TABLES = (
    "clean_orders",
    "clean_order_items",
    "clean_customers",
    "clean_sellers",
    "clean_products",
    "review_rollup",
)

MART_TABLES = (
    "dim_seller",
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_orders",
    "fact_order_items",
    "dq_checks",
)

FACTS = ("fact_orders", "fact_order_items")

# Independent table writes run as concurrent Spark jobs, so small tables fill the
# slots that a large table's last tasks leave idle.
WRITE_THREADS = 4


def write_tables(jobs: list[tuple[str, DataFrame, str, list[str] | None]]) -> dict[str, int]:
    """Write (name, frame, path, partition columns) jobs concurrently; rows per name."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = {
            name: pool.submit(write_table, df, path, partition_by=parts) for name, df, path, parts in jobs
        }
        return {name: f.result() for name, f in futures.items()}


def build_clean_tables(model: Model, out_root: str) -> DataFrame:
    """Write the six clean tables below `out_root`; return rows stored per table."""
    out_root = out_root.rstrip("/")
    written = write_tables([(n, getattr(model, n), f"{out_root}/{n}", None) for n in CLEAN_TABLES])
    return counts_frame(model.spark, [(n, written[n]) for n in CLEAN_TABLES], "table_name string, rows bigint")


class StagedModel(Model):
    """A model whose clean items, review rollup and order core are read from staged tables."""

    def __init__(self, base: Model, stage_root: str):
        super().__init__(base.raw, base.settings)
        self.stage_root = stage_root.rstrip("/")

    def _staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.stage_root}/{name}")

    @cached_property
    def clean_order_items(self) -> DataFrame:
        return self._staged("clean_order_items")

    @cached_property
    def review_rollup(self) -> DataFrame:
        return self._staged("review_rollup")

    @cached_property
    def order_outcomes(self) -> DataFrame:
        return self._staged("order_outcomes")

    @cached_property
    def clean_orders(self) -> DataFrame:
        return self.order_outcomes.select(
            "order_id", "customer_id", "order_status", "purchase_ts", "approved_ts", "carrier_ts",
            "delivered_ts", "estimated_delivery_date",
        )


def stage_inputs(model: Model, stage_root: str) -> StagedModel:
    """Parse the raw items and reviews once and stage them with the order core.

    The item table is the largest; facts, item totals and quality checks all read
    the staged copy instead of parsing the raw text again, and the staged tables
    cut the lineage, so a lost executor never reaches back to raw text.
    """
    stage_root = stage_root.rstrip("/")
    write_tables([
        ("clean_order_items", model.clean_order_items, f"{stage_root}/clean_order_items", None),
        ("review_rollup", model.review_rollup, f"{stage_root}/review_rollup", None),
    ])
    rollup = model.spark.read.parquet(f"{stage_root}/review_rollup")
    write_table(star.order_outcomes(model.clean_orders, rollup), f"{stage_root}/order_outcomes")
    return StagedModel(model, stage_root)


def mart_frames(model: Model, stage_root: str) -> dict[str, DataFrame]:
    """The seven mart tables, built from inputs staged once below `stage_root`."""
    staged = stage_inputs(model, stage_root)
    return {
        "dim_seller": model.dim_seller,
        "dim_customer": model.dim_customer,
        "dim_product": model.dim_product,
        "dim_date": model.dim_date,
        "fact_orders": staged.fact_orders,
        "fact_order_items": staged.fact_order_items,
        "dq_checks": staged.dq_checks,
    }


def build_star_schema(model: Model, out_root: str) -> DataFrame:
    """Write dimensions, calendar, both facts and the check table; return rows per table."""
    out_root = out_root.rstrip("/")
    frames = mart_frames(model, run_dir(model.spark, "mart-inputs"))
    written = write_tables([(n, frames[n], f"{out_root}/{n}", None) for n in MART_TABLES])
    return counts_frame(model.spark, [(n, written[n]) for n in MART_TABLES], "table_name string, rows bigint")


def with_purchase_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("purchase_year", F.year("purchase_date"))


VERSION = "version string, candidate string"


def published(spark: SparkSession, root: str) -> Row | None:
    """The entry (version, candidate) of the snapshot that reports read, or None before the first."""
    return next(reversed(journal.entries(spark, f"{root.rstrip('/')}/published", VERSION)), None)


def publish_snapshot(model: Model, out_root: str, candidate: str = "", least_score: float | None = None) -> Row:
    """Store the mart as a new snapshot, then let reports read it; returns its quality figures and `published`.

    Facts are split by purchase year. Each snapshot has a folder of its own, and a single journal entry
    moves readers from one to the next, so they see the old one whole until then and the new one
    whole afterwards. With `least_score`, a mart whose quality score is lower or unknown is not published:
    only its checks are stored, and reports keep what they have.
    """
    spark, out_root = model.spark, out_root.rstrip("/")
    version = f"{out_root}/versions/{uuid.uuid4().hex[:12]}"
    frames = mart_frames(model, run_dir(spark, "mart-inputs"))
    jobs = [
        (n, with_purchase_year(df), f"{version}/{n}", ["purchase_year"]) if n in FACTS else (n, df, f"{version}/{n}", None)
        for n, df in frames.items()
    ]
    checks = [job for job in jobs if job[0] == "dq_checks"]
    write_tables(jobs if least_score is None else checks)
    score = dq_score(spark.read.parquet(f"{version}/dq_checks")).first()
    good = least_score is None or (score.score is not None and score.score >= least_score)
    if good:
        write_tables([job for job in jobs if least_score is not None and job not in checks])
        journal.note(spark, f"{out_root}/published", VERSION, version, candidate)
    return Row(**score.asDict(), published=good)


def refresh_mart_snapshot(model: Model, out_root: str) -> DataFrame:
    """Store and publish the mart for reports; rows per table and purchase year.

    Counts are read back from the stored snapshot, so they describe what a report will actually read.
    """
    publish_snapshot(model, out_root)
    return snapshot_counts(model.spark, published(model.spark, out_root).version)


def snapshot_counts(spark, root: str) -> DataFrame:
    """Rows per stored table and purchase year (NULL year for dimensions and undated facts)."""
    parts = []
    for name in MART_TABLES:
        df = spark.read.parquet(f"{root}/{name}")
        year = F.col("purchase_year") if name in FACTS else F.lit(None).cast("int")
        parts.append(
            df.groupBy(year.cast("int").alias("purchase_year"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "purchase_year", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", F.col("purchase_year").asc_nulls_first())


def open_snapshot(model: Model, root: str) -> SnapshotModel:
    """A model that reads the published snapshot instead of cleaning raw text.

    It keeps to that snapshot while later ones are published.
    """
    live = published(model.spark, root)
    if live is None:
        raise FileNotFoundError(f"no snapshot has been published below {root}")
    return SnapshotModel(model.spark, live.version, model.raw, model.settings)
