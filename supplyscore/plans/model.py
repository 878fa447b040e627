"""The semantic model: clean tables, star schema and quality checks in one place.

A `Model` is built either from the raw layer (every table is a lazy plan over the
raw text) or from a stored snapshot of the mart (typed Parquet, facts split by
purchase year, so date filters prune whole years). Reports only use the
attributes below and do not care which of the two they get.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.operators import clean, star
from supplyscore.settings import DEFAULT, Settings
from supplyscore.sources.raw import RawTables


class Model:
    def __init__(self, raw: RawTables, settings: Settings = DEFAULT):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.settings = settings

    @classmethod
    def from_path(cls, spark: SparkSession, raw_root: str, settings: Settings = DEFAULT) -> "Model":
        return cls(RawTables(spark, raw_root), settings)

    # ---- clean layer -------------------------------------------------------------
    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean.clean_orders(self.raw.purchase_orders)

    @cached_property
    def clean_order_items(self) -> DataFrame:
        return clean.clean_order_items(self.raw.order_items)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return clean.clean_customers(self.raw.shop_customers)

    @cached_property
    def clean_sellers(self) -> DataFrame:
        return clean.clean_sellers(self.raw.sellers)

    @cached_property
    def clean_products(self) -> DataFrame:
        return clean.clean_products(self.raw.products, self.raw.category_translation, self.settings)

    @cached_property
    def review_rollup(self) -> DataFrame:
        return clean.review_rollup(self.raw.order_reviews)

    # ---- star schema -------------------------------------------------------------
    @cached_property
    def order_outcomes(self) -> DataFrame:
        return star.order_outcomes(self.clean_orders, self.review_rollup)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.order_outcomes, self.clean_order_items)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.order_outcomes, self.clean_order_items)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return star.dim_seller(self.clean_sellers)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.clean_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.clean_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, settings=self.settings)

    @cached_property
    def dq_checks(self) -> DataFrame:
        from supplyscore.operators.quality import run_quality_checks

        return run_quality_checks(self)

    # ---- lookups used by reports ---------------------------------------------------
    def shared(self, key: tuple, build):
        """A derived table computed once per model and key (a model's data never changes).

        Report pages share such tables, for example the per-seller profile of a
        period, which every visual of the scorecard page starts from.
        """
        memo = self.__dict__.setdefault("_shared", {})
        if key not in memo:
            memo[key] = build()
        return memo[key]

    @cached_property
    def seller_ids(self) -> DataFrame:
        """Distinct known seller ids (the seller table may repeat a row)."""
        return self.raw.sellers.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()

    @cached_property
    def seller_places(self) -> DataFrame:
        """One row per known seller with city and state (repeats of a seller are identical)."""
        return self.dim_seller.where(F.col("seller_id").isNotNull()).dropDuplicates(["seller_id"])

    @cached_property
    def customer_states(self) -> DataFrame:
        return self.clean_customers.select("customer_id", "state")

    @cached_property
    def product_categories(self) -> DataFrame:
        return self.clean_products.select("product_id", "category")


class SnapshotModel(Model):
    """A model whose star schema is read from a stored snapshot instead of raw text."""

    def __init__(self, spark: SparkSession, root: str, raw: RawTables | None = None, settings: Settings = DEFAULT):
        super().__init__(raw or RawTables(spark, ""), settings)
        self.root = root.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._read("fact_orders")

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._read("fact_order_items")

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self._read("dim_seller")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._read("dim_customer")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._read("dim_product")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._read("dim_date")

    @cached_property
    def dq_checks(self) -> DataFrame:
        return self._read("dq_checks")

    @cached_property
    def seller_ids(self) -> DataFrame:
        return self.dim_seller.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()

    @cached_property
    def customer_states(self) -> DataFrame:
        return self.dim_customer.select("customer_id", "state")

    @cached_property
    def product_categories(self) -> DataFrame:
        return self.dim_product.select("product_id", "category")
