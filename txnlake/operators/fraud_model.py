"""A fraud model learned from the transactions that investigators flagged.

It is a logistic regression over what is known when a transaction is made.
Status is left out: it changes later, partly because of the flags themselves.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import risk_tier
from txnlake.operators.relational import distinct_rows, join_dimension

LABELS = ["txn_type", "merchant_category", "category", "device_type", "location_country"]
MEASURES = ["risk", "log_amount", "international", "night"]
HASHED_FEATURES = 1024


def with_model_inputs(txns: DataFrame) -> DataFrame:
    """The model's inputs for each transaction; missing values are 0 or absent, never NULL in a measure."""
    hour = F.hour("created_at")
    return txns.select(
        "transaction_id",
        "created_at",
        F.coalesce(F.col("risk_score").cast("double"), F.lit(0.0)).alias("risk"),
        F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("is_international").cast("double"), F.lit(0.0)).alias("international"),
        ((hour >= 23) | (hour < 6)).cast("double").alias("night"),
        risk_tier("risk_score").alias("tier"),
        *[F.lower(c).alias(c) for c in LABELS],
    )


def train_fraud_model(txns: DataFrame, flags: DataFrame, until: datetime) -> PipelineModel:
    """Learn from transactions and flags created before ``until``.

    Labels are hashed into a fixed number of features, so nothing that grows
    with the data reaches Spark's driver, and unseen values are no special case.
    One neutral example of each kind is added: without flags the model exists
    all the same, and rates all alike.
    """
    early = F.col("created_at") < F.lit(until)
    flagged = flags.filter(early & F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    past = with_model_inputs(distinct_rows(txns.filter(early)))
    labelled = join_dimension(past, flagged.withColumn("label", F.lit(1.0)), "transaction_id", "left").fillna(0.0, ["label"])
    spark = txns.sparkSession
    neutral = spark.range(2).select(F.col("id").cast("double").alias("label"), *[F.lit(0.0).alias(m) for m in MEASURES])
    examples = labelled.select("label", "tier", *MEASURES, *LABELS).unionByName(neutral, allowMissingColumns=True)
    hasher = FeatureHasher(inputCols=["tier", *MEASURES, *LABELS], outputCol="features", numFeatures=HASHED_FEATURES)
    return Pipeline(stages=[hasher, LogisticRegression(regParam=0.01, maxIter=50)]).fit(examples)


def fraud_scores(model: PipelineModel, txns: DataFrame, since: datetime) -> DataFrame:
    """The probability of fraud for each transaction created at or after ``since``."""
    new = with_model_inputs(distinct_rows(txns.filter(F.col("created_at") >= F.lit(since))))
    return model.transform(new).select(
        "transaction_id", vector_to_array("probability")[1].alias("fraud_probability")
    )
