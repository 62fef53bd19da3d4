"""The fraud model ranks new transactions, and learns nothing from later flags."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_edge_cases import txn, txns_df
from txnlake import schemas
from txnlake.operators.fraud_model import fraud_scores, train_fraud_model
from txnlake.plans.models import TRAINED_UNTIL, fraud_model_scores
from txnlake.sources.tables import SourceTables


def test_ranks_at_least_as_well_as_the_risk_score(spark):
    d = data_dir("sf0.1")
    source = SourceTables(spark, d)
    flagged = source.fraud_flags.select("transaction_id", F.lit(1.0).alias("label")).distinct()
    risks = source.transactions.select("transaction_id", F.coalesce("risk_score", F.lit(0)).cast("double").alias("risk")).distinct()
    scored = fraud_model_scores(spark, d).join(risks, "transaction_id").join(flagged, "transaction_id", "left").fillna(0.0, ["label"])
    scored = scored.persist()
    area = {c: BinaryClassificationEvaluator(rawPredictionCol=c, numBins=0).evaluate(scored) for c in ("fraud_probability", "risk")}
    late = source.transactions.filter(F.col("created_at") >= F.lit(TRAINED_UNTIL)).select("transaction_id").distinct()
    assert scored.count() == late.count()
    assert scored.filter("fraud_probability is null or not fraud_probability between 0 and 1").count() == 0
    assert area["fraud_probability"] >= area["risk"] - 0.005, area


def test_later_flags_change_nothing_and_none_are_needed(spark):
    source = SourceTables(spark, data_dir("sf0.001"))
    known = source.fraud_flags.filter(F.col("created_at") < F.lit(TRAINED_UNTIL))
    odd = txns_df(spark, [txn(1, amount=None, risk=None, intl=None, device_type="unseen", location_country=None)])
    early = TRAINED_UNTIL.replace(year=2023)
    score = lambda flags: fraud_scores(train_fraud_model(source.transactions, flags, TRAINED_UNTIL), odd, early).first()[1]
    assert abs(score(known) - score(source.fraud_flags)) < 1e-9
    nothing = spark.createDataFrame([], schemas.TRANSACTIONS_SCHEMA)
    untrained = train_fraud_model(nothing, known, TRAINED_UNTIL)
    assert abs(fraud_scores(untrained, odd, early).first()[1] - 0.5) < 1e-6
