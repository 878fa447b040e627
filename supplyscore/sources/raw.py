"""The raw layer: one text-only table per marketplace export.

Tables are read lazily and only when a job touches them, so a report that needs
two tables never lists the files of the other seven.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Raw table names, in load order. Geolocation is optional.
RAW_TABLES = (
    "purchase_orders",
    "order_items",
    "shop_customers",
    "sellers",
    "products",
    "category_translation",
    "order_reviews",
    "order_payments",
)
OPTIONAL_TABLES = ("geolocation",)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"


class RawTables:
    """Lazy accessors for the raw tables stored under one folder as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "RawTables":
        return cls(spark, "", frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "RawTables":
        """A copy in which some tables are replaced, for example by a filtered slice."""
        merged = {**self._frames, **frames}
        return RawTables(self.spark, self.root, merged)

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def shop_customers(self) -> DataFrame:
        return self.table("shop_customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def category_translation(self) -> DataFrame:
        return self.table("category_translation")

    @cached_property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")
