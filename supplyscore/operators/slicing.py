"""Slicing the model: dimension filters along the relationships, and row restrictions.

Dimensions filter facts through semi joins on their keys, in one direction only:
a customer filter reaches both facts (each carries customer_id), while seller
and product filters reach only the item fact, because an order has no single
seller or product. A row restriction (such as a regional viewer) narrows the
customers first and both facts through them, so even totals that ignore other
filters obey it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame

from supplyscore.plans.model import Model


class SlicedModel(Model):
    """A model whose facts and dimensions are narrowed by dimension predicates."""

    def __init__(
        self,
        base: Model,
        customers: Column | None = None,
        sellers: Column | None = None,
        products: Column | None = None,
        restrict: bool = False,
    ):
        super().__init__(base.raw, base.settings)
        self.base = base
        self.customer_filter = customers
        self.seller_filter = sellers
        self.product_filter = products
        self.restrict = restrict

    @cached_property
    def _customer_ids(self) -> DataFrame | None:
        if self.customer_filter is None:
            return None
        return self.base.dim_customer.where(self.customer_filter).select("customer_id")

    @cached_property
    def _seller_ids(self) -> DataFrame | None:
        if self.seller_filter is None:
            return None
        return self.base.seller_places.where(self.seller_filter).select("seller_id")

    @cached_property
    def _product_ids(self) -> DataFrame | None:
        if self.product_filter is None:
            return None
        return self.base.dim_product.where(self.product_filter).select("product_id")

    @cached_property
    def fact_orders(self) -> DataFrame:
        f = self.base.fact_orders
        if self._customer_ids is not None:
            f = f.join(self._customer_ids, "customer_id", "left_semi")
        return f

    @cached_property
    def fact_order_items(self) -> DataFrame:
        f = self.base.fact_order_items
        for ids, key in ((self._customer_ids, "customer_id"), (self._seller_ids, "seller_id"),
                         (self._product_ids, "product_id")):
            if ids is not None:
                f = f.join(ids, key, "left_semi")
        return f

    @cached_property
    def dim_customer(self) -> DataFrame:
        d = self.base.dim_customer
        return d.where(self.customer_filter) if self.restrict and self.customer_filter is not None else d

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self.base.dim_seller

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.base.dim_product

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.base.dim_date

    @cached_property
    def dq_checks(self) -> DataFrame:
        # No filter reaches the quality checks.
        return self.base.dq_checks

    @cached_property
    def seller_ids(self) -> DataFrame:
        """Sellers within the filter; rankings run among these."""
        return self._narrowed(self.base.seller_ids, self._seller_ids, "seller_id")

    @cached_property
    def seller_places(self) -> DataFrame:
        return self._narrowed(self.base.seller_places, self._seller_ids, "seller_id")

    @staticmethod
    def _narrowed(table: DataFrame, ids: DataFrame | None, key: str) -> DataFrame:
        return table if ids is None else table.join(ids, key, "left_semi")

    # A row restriction also holds in the clean tables; a slice leaves them as they are.
    @cached_property
    def _visible_orders(self) -> DataFrame | None:
        return self.clean_orders.select("order_id").distinct() if self.restrict else None

    @cached_property
    def clean_customers(self) -> DataFrame:
        return self._narrowed(self.base.clean_customers, self._customer_ids if self.restrict else None, "customer_id")

    @cached_property
    def clean_orders(self) -> DataFrame:
        return self._narrowed(self.base.clean_orders, self._customer_ids if self.restrict else None, "customer_id")

    @cached_property
    def clean_order_items(self) -> DataFrame:
        return self._narrowed(self.base.clean_order_items, self._visible_orders, "order_id")

    @cached_property
    def review_rollup(self) -> DataFrame:
        return self._narrowed(self.base.review_rollup, self._visible_orders, "order_id")

    @cached_property
    def customer_states(self) -> DataFrame:
        return self.dim_customer.select("customer_id", "state")

    @cached_property
    def product_categories(self) -> DataFrame:
        return self.base.product_categories


def slice_model(
    model: Model,
    customers: Column | None = None,
    sellers: Column | None = None,
    products: Column | None = None,
) -> SlicedModel:
    """Apply dimension filters along the relationships (seller and product reach items only)."""
    return SlicedModel(model, customers, sellers, products)


def restrict_rows(model: Model, customers: Column) -> SlicedModel:
    """A viewer who may only see some customers: customers and both facts are narrowed."""
    return SlicedModel(model, customers=customers, restrict=True)
