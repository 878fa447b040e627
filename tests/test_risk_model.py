"""The complaint model separates held-out complaints from the rest when lateness drives them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from supplyscore.operators.risk_model import complaint_risk_model, order_features


def made_up_facts(spark, n=3000, seed=3):
    """Orders made up for the test: late ones complain 60 % of the time, on-time ones 5 %."""
    rnd = random.Random(seed)
    orders, items = [], []
    for i in range(n):
        late = rnd.random() < 0.2
        unknown = rnd.random() < 0.05
        dot = None if unknown else (0 if late else 1)
        complaint = 1 if rnd.random() < (0.6 if late else 0.05) else 0
        days_late = rnd.randint(1, 20) if late else -rnd.randint(0, 10)
        orders.append((f"o{i}", dot, rnd.randint(2, 30), days_late, complaint))
        seller = f"s{i % 40}"
        items.append((f"o{i}", seller, None if unknown else (0 if late and rnd.random() < 0.5 else 1), rnd.randint(0, 5)))
    fo = spark.createDataFrame(orders, "order_id string, delivery_on_time int, lead_time_days int, days_late int, is_complaint int")
    fi = spark.createDataFrame(items, "order_id string, seller_id string, handover_on_time int, seller_processing_days int")
    return fo, fi


def test_held_out_auc_beats_chance(spark):
    fo, fi = made_up_facts(spark)
    report = {(r["section"], r["name"]): r["value"] for r in complaint_risk_model(fo, fi).collect()}
    assert report[("metric", "held_out_auc")] > 0.75
    assert report[("metric", "held_out_orders")] + report[("metric", "training_orders")] == 3000
    assert report[("weight", "is_late")] > 0


def test_features_cover_every_reviewed_order(spark):
    fo, fi = made_up_facts(spark, n=200)
    unreviewed = spark.createDataFrame([("x1", 1, 3, -2, None)], fo.schema)
    rows = order_features(fo.unionByName(unreviewed), fi)
    assert rows.count() == 200
    assert rows.where(F.col("order_id") == "x1").count() == 0
