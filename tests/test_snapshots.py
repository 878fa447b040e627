"""Published snapshots: reports read one whole snapshot, and only marts of good quality replace it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplyscore.plans import mart
from supplyscore.plans.model import Model
from supplyscore.sources.storage import run_dir


@pytest.fixture(scope="module")
def model(spark, sf001):
    return Model.from_path(spark, sf001)


def orders_and_items(snapshot):
    return snapshot.fact_orders.count(), snapshot.fact_order_items.count()


def test_readers_see_one_whole_snapshot(spark, model, monkeypatch):
    root, seen = run_dir(spark, "test-published"), []
    with pytest.raises(FileNotFoundError):
        mart.open_snapshot(model, root)
    mart.publish_snapshot(model, root, "whole")
    reader = mart.open_snapshot(model, root)
    before = orders_and_items(reader)
    half = Model(model.raw.with_tables(purchase_orders=model.raw.purchase_orders.where("order_id < '8'")))

    note = mart.journal.note
    def read_just_before_the_switch(*args):
        seen.append(orders_and_items(mart.open_snapshot(model, root)))  # all new tables are written by now
        note(*args)

    monkeypatch.setattr(mart.journal, "note", read_just_before_the_switch)
    mart.publish_snapshot(half, root, "half")
    after = orders_and_items(mart.open_snapshot(model, root))
    assert seen == [before] and after[0] < before[0] and after[1] < before[1]
    assert orders_and_items(reader) == before  # a report that was open keeps its snapshot


def test_a_poor_mart_is_not_published(spark, model):
    root = run_dir(spark, "test-gate")
    undated = model.raw.purchase_orders.withColumn("order_purchase_timestamp", F.lit(None).cast("string"))
    poor = Model(model.raw.with_tables(purchase_orders=undated))
    assert not mart.publish_snapshot(poor, root, "poor", least_score=0.99).published
    assert mart.published(spark, root) is None
    assert mart.publish_snapshot(model, root, "good", least_score=0.5).published
    assert not mart.publish_snapshot(poor, root, "poor", least_score=0.99).published
    assert mart.published(spark, root).candidate == "good"
    nothing = Model(model.raw.with_tables(**{t: model.raw.table(t).where("false") for t in ("purchase_orders", "order_items", "order_reviews", "products")}))
    result = mart.publish_snapshot(nothing, root, "empty", least_score=0.0)
    assert result.score is None and not result.published
