"""Words of complaints: counted once per review and category, whatever their case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplyscore.plans.complaint_words import complaint_words
from supplyscore.plans.model import Model

# Reviews made up for the test.
REVIEWS = [
    ("o1", "1", "Atrasou", "ATRASOU muito,\nnão chegou!"),
    ("o1", "5", None, "chegou; ótimo 10/10"),
    ("o2", "2", None, "não não"),
    ("o3", "NA", None, "ignored"),
    ("o3", "4", " 😀 ", "123"),
    ("none", "1", "Não", None),
]


def test_counts_by_hand(spark, sf001):
    raw = Model.from_path(spark, sf001).raw
    toy, bed = [r.product_id for r in raw.products.where("product_category_name IS NOT NULL").dropDuplicates(["product_category_name"]).orderBy("product_id").limit(2).collect()]
    reviews = spark.createDataFrame(REVIEWS, "order_id string, review_score string, review_comment_title string, review_comment_message string")
    items = spark.createDataFrame([("o1", toy), ("o1", toy), ("o1", bed), ("o2", toy), ("o2", "unknown"), ("o3", bed)], "order_id string, product_id string")
    model = Model(raw.with_tables(order_reviews=reviews, order_items=items))
    category = {r.product_id: r.category for r in model.product_categories.where(F.col("product_id").isin(toy, bed)).collect()}
    got = {(r.category, r.word): (r.complaints, r.others, r.lift) for r in complaint_words(model).collect()}
    a, b = category[toy], category[bed]
    assert got == {
        (a, "atrasou"): (1, 0, None), (a, "muito"): (1, 0, None), (a, "não"): (2, 0, None), (a, "chegou"): (1, 1, 0.5), (a, "ótimo"): (0, 1, 0.0),
        (b, "atrasou"): (1, 0, None), (b, "muito"): (1, 0, None), (b, "não"): (1, 0, None), (b, "chegou"): (1, 1, 1.0), (b, "ótimo"): (0, 1, 0.0),
        (None, "não"): (2, 0, None),
    }


@pytest.mark.parametrize("change", [F.upper, F.lower])
def test_case_changes_nothing(spark, odd, change):
    raw = Model.from_path(spark, odd).raw
    texts = {c: change(c) for c in ("review_comment_title", "review_comment_message")}
    changed = Model(raw.with_tables(order_reviews=raw.order_reviews.withColumns(texts)))
    assert set(complaint_words(changed).collect()) == set(complaint_words(Model(raw)).collect())
