"""Jobs that train, save and apply models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.fraud_model import fraud_scores, train_fraud_model
from txnlake.plans.common import tables
from txnlake.session import scratch_path

TRAINED_UNTIL = datetime(2024, 3, 1, tzinfo=timezone.utc)


def fraud_model_scores(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Train the fraud model on all that was known on 1 March 2024, save it, and score every later transaction.

    The model is saved in ``target``, or in a fresh folder below the checkpoint folder.
    """
    t = tables(spark, tables_dir)
    path = target or scratch_path(spark, "fraud-model")
    train_fraud_model(t.transactions, t.fraud_flags, TRAINED_UNTIL).write().overwrite().save(path)
    return fraud_scores(PipelineModel.load(path), t.transactions, TRAINED_UNTIL)
