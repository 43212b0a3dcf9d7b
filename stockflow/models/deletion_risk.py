"""Likelihood that a reservation line gets deleted.

A gradient-boosted tree classifier (Spark ML, trained distributed) learns
from labelled lines and scores every line. Features describe the line as
planners see it: how old the reservation is, quantities, dates present or
missing, the movement type, flags and references. Reservations whose ID
ends in 0 or 5 are held out from training so that the model can be evaluated
on lines it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.views import tables_of

FEATURES = [
    "age_days",
    "creation_month",
    "lead_days",
    "log_required",
    "remaining_share",
    "remaining_missing",
    "has_delivery_date",
    "has_required_date",
    "is_final_issue_flag",
    "is_type_201",
    "has_requisition",
    "has_order",
]


def is_held_out() -> F.Column:
    return F.substring(F.rtrim(F.col("reservation_id")), -1, 1).isin("0", "5")


def line_features(lines: DataFrame) -> DataFrame:
    """Numeric features of each line; the reference date is the latest creation date."""
    latest = lines.agg(F.max("creation_date")).scalar()
    effective = F.coalesce("delivery_date", "required_date")
    return lines.select(
        "*",
        F.coalesce(F.datediff(latest, "creation_date"), F.lit(-1)).cast("double").alias("age_days"),
        F.coalesce(F.month("creation_date"), F.lit(0)).cast("double").alias("creation_month"),
        F.coalesce(F.datediff(effective, "creation_date"), F.lit(-1)).cast("double").alias("lead_days"),
        F.log1p(F.greatest(F.coalesce("required_quantity", F.lit(0.0)), F.lit(0.0))).alias("log_required"),
        F.coalesce(F.try_divide("remaining_quantity", "required_quantity"), F.lit(-1.0)).alias("remaining_share"),
        F.col("remaining_quantity").isNull().cast("double").alias("remaining_missing"),
        F.col("delivery_date").isNotNull().cast("double").alias("has_delivery_date"),
        F.col("required_date").isNotNull().cast("double").alias("has_required_date"),
        F.coalesce(F.col("is_final_issue").cast("double"), F.lit(-1.0)).alias("is_final_issue_flag"),
        (F.rtrim("movement_type") == "201").cast("double").alias("is_type_201"),
        F.col("purchase_requisition").isNotNull().cast("double").alias("has_requisition"),
        F.col("maintenance_order").isNotNull().cast("double").alias("has_order"),
    ).fillna(0.0, subset=["is_type_201"])


def train(features: DataFrame, seed: int = 7):
    labelled = features.where(F.col("is_deleted").isNotNull() & ~is_held_out()).withColumn(
        "label", F.col("is_deleted").cast("double")
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.2, seed=seed),
        ]
    )
    return model.fit(labelled)


def score(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("deletion_probability", vector_to_array("probability")[1])


def reservation_deletion_risk(spark: SparkSession, base) -> DataFrame:
    """Every reservation line (identical lines once) with its estimated
    probability of being deleted."""
    lines = tables_of(spark, base).zmb25.distinct()
    features = line_features(lines).cache()
    model = train(features)
    return score(model, features).select("reservation_id", "reservation_item_id", "deletion_probability")


def held_out_auc(spark: SparkSession, base) -> float:
    """Area under the ROC curve on the held-out labelled lines."""
    lines = tables_of(spark, base).zmb25.distinct()
    features = line_features(lines).cache()
    scored = score(train(features), features).where(F.col("is_deleted").isNotNull() & is_held_out())
    scored = scored.withColumn("label", F.col("is_deleted").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="deletion_probability").evaluate(scored)
