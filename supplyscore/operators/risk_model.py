"""Complaint risk: the chance that an order draws a 1 or 2 star review.

Features per reviewed order come from the order fact (known delivery outcome,
delay, lead time) and from its sellers' handover record (the worst seller's
on-time handover rate and processing days over the same data). Sellers are
summarised once per seller and joined back by order, so no order-seller pair
list is ever collected. Training is Spark ML's distributed logistic regression;
orders are split into training and held-out sets by a hash of their id, so the
split is stable across runs and machines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.sources.storage import reliable_checkpoint

FEATURES = (
    "is_late",
    "outcome_unknown",
    "days_late_pos",
    "lead_time",
    "lead_time_unknown",
    "seller_otd",
    "seller_processing_days",
)


def order_features(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """One row per reviewed order row: label `is_complaint` and the numeric features."""
    hot = F.col("handover_on_time")
    per_seller = fact_items.groupBy("seller_id").agg(
        F.avg(hot).alias("seller_otd"),
        F.avg("seller_processing_days").alias("seller_processing_days"),
    )
    sellers_of_order = fact_items.select("order_id", "seller_id").distinct()
    worst = (
        sellers_of_order.join(per_seller, "seller_id", "left")
        .groupBy("order_id")
        .agg(F.min("seller_otd").alias("seller_otd"), F.max("seller_processing_days").alias("seller_processing_days"))
    )
    dot = F.col("delivery_on_time")
    labelled = fact_orders.where(F.col("is_complaint").isNotNull())
    joined = labelled.join(worst, "order_id", "left")
    return joined.select(
        "order_id",
        F.col("is_complaint").cast("double").alias("label"),
        F.when(dot == 0, 1.0).otherwise(0.0).alias("is_late"),
        F.when(dot.isNull(), 1.0).otherwise(0.0).alias("outcome_unknown"),
        F.greatest(F.coalesce(F.col("days_late"), F.lit(0)), F.lit(0)).cast("double").alias("days_late_pos"),
        F.coalesce(F.col("lead_time_days"), F.lit(0)).cast("double").alias("lead_time"),
        F.when(F.col("lead_time_days").isNull(), 1.0).otherwise(0.0).alias("lead_time_unknown"),
        F.coalesce(F.col("seller_otd"), F.lit(1.0)).cast("double").alias("seller_otd"),
        F.coalesce(F.col("seller_processing_days"), F.lit(0.0)).cast("double").alias("seller_processing_days"),
    )


def held_out(percent: int = 20) -> F.Column:
    """A stable split: an order is held out when its id hashes into the last `percent`."""
    return F.pmod(F.xxhash64("order_id"), F.lit(100)) < percent


def fit_complaint_model(fact_orders: DataFrame, fact_items: DataFrame, percent_held_out: int = 20):
    """Fit on the training orders; return (fitted pipeline, training rows, held-out rows)."""
    # Training passes over the rows many times: cut the lineage back to the facts once.
    rows = reliable_checkpoint(order_features(fact_orders, fact_items))
    test_flag = held_out(percent_held_out)
    train, test = rows.where(~test_flag), rows.where(test_flag)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train), train, test


def complaint_risk_model(fact_orders: DataFrame, fact_items: DataFrame, percent_held_out: int = 20) -> DataFrame:
    """Model report: held-out quality and the weight of every feature.

    Rows are (section, name, value): 'metric' rows give held-out area under the
    ROC curve, accuracy, the complaint base rate and row counts; 'weight' rows give
    the standardised coefficient of each feature and the intercept.
    """
    model, train, test = fit_complaint_model(fact_orders, fact_items, percent_held_out)
    scaler, lr = model.stages[1], model.stages[-1]
    # Score with a column expression from the fitted numbers (seven weights): it stays in
    # generated code and does not ship the fitted model object to the executors.
    score = F.lit(float(lr.intercept))
    for name, w, mean, std in zip(FEATURES, lr.coefficients.toArray(), scaler.mean.toArray(), scaler.std.toArray()):
        if std > 0:
            score = score + F.lit(float(w / std)) * (F.col(name) - F.lit(float(mean)))
    scored = test.select("label", score.alias("score"))
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="score", metricName="areaUnderROC"
    ).evaluate(scored)
    quality = scored.agg(
        F.avg(((F.col("score") > 0).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("base_rate"),
        F.count(F.lit(1)).cast("double").alias("held_out_orders"),
    ).collect()[0]
    spark = fact_orders.sparkSession
    rows = [
        ("metric", "held_out_auc", float(auc)),
        ("metric", "held_out_accuracy", float(quality["accuracy"] or 0.0)),
        ("metric", "held_out_base_rate", float(quality["base_rate"] or 0.0)),
        ("metric", "held_out_orders", float(quality["held_out_orders"])),
        ("metric", "training_orders", float(train.count())),
    ]
    rows += [("weight", name, float(w)) for name, w in zip(FEATURES, lr.coefficients.toArray())]
    rows.append(("weight", "intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "section string, name string, value double")
