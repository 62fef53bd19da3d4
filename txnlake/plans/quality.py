"""Data-quality jobs over the source tables and marts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.operators import quality as q
from txnlake.operators import marts
from txnlake.operators.relational import distinct_rows, orphans
from txnlake.operators import staging
from txnlake.plans.common import tables
from txnlake.session import scratch_path

FRESHNESS_AS_OF = datetime(2024, 3, 25, 0, 3, 0, tzinfo=timezone.utc)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with NULL in a required, tested column (copies count twice)."""
    t = tables(spark, tables_dir)
    txns, accounts = t.transactions, t.accounts
    return _union(
        [
            q.not_null(txns, ["transaction_id", "account_id", "amount", "risk_score"], "txns", "transaction_id"),
            q.not_null(accounts, ["account_id"], "accounts", "account_id"),
        ]
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values held by more than one stored row in a column declared unique."""
    t = tables(spark, tables_dir)
    return _union(
        [
            q.unique(t.transactions, "transaction_id", "txns.transaction_id"),
            q.unique(t.accounts, "account_id", "accounts.account_id"),
            q.unique(t.accounts, "email", "accounts.email"),
            q.unique(t.payments, "reference_id", "payments.reference_id"),
        ]
    )


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the allowed lists of enumerated columns, with their row counts."""
    t = tables(spark, tables_dir)
    return _union(
        [
            q.accepted_values(t.transactions, {"txn_type": schemas.TXN_TYPES, "status": schemas.TXN_STATUSES}, "txns"),
            q.accepted_values(t.accounts, {"account_type": schemas.ACCOUNT_TYPES, "status": schemas.ACCOUNT_STATUSES}, "accounts"),
            q.accepted_values(
                t.payments, {"payment_method": schemas.PAYMENT_METHODS, "status": schemas.PAYMENT_STATUSES}, "payments"
            ),
        ]
    )


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with a risk outside [0, 1] or a non-positive amount."""
    txns = tables(spark, tables_dir).transactions
    return _union(
        [
            q.expression_is_true(
                txns, "risk_score between 0 and 1", F.col("risk_score").between(0, 1), "risk_score", "transaction_id"
            ),
            q.expression_is_true(txns, "amount > 0", F.col("amount") > 0, "amount", "transaction_id"),
        ]
    )


def source_freshness(spark: SparkSession, tables_dir: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Staleness of each source table from its newest timestamp."""
    t = tables(spark, tables_dir)
    return _union(
        [
            q.freshness(t.transactions, "created_at", as_of, "txns"),
            q.freshness(t.accounts, "updated_at", as_of, "accounts"),
        ]
    )


def _parents(t):
    return {"accounts": t.accounts, "transactions": t.transactions}


def _split(spark: SparkSession, table: str, checked: DataFrame) -> DataFrame:
    """Write valid and rejected rows apart; return both, read back."""
    root = scratch_path(spark, f"constraints-{table}")
    q.write_split(checked, f"{root}/valid", f"{root}/rejected")
    return spark.read.parquet(f"{root}/valid").unionByName(spark.read.parquet(f"{root}/rejected"))


def check_constraints_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return _split(spark, "txns", q.check_constraints(t.transactions, "transactions", _parents(t)))


def check_constraints_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return _split(spark, "accounts", q.check_constraints(t.accounts, "accounts", _parents(t)))


def check_constraints_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return _split(spark, "payments", q.check_constraints(t.payments, "payments", _parents(t)))


def check_constraints_fraud_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return _split(spark, "fraud_flags", q.check_constraints(t.fraud_flags, "fraud_flags", _parents(t)))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose non-NULL reference points to a missing account or transaction."""
    t = tables(spark, tables_dir)
    txns = distinct_rows(t.transactions.select("transaction_id", "account_id"))
    refs = [
        ("txns.account_id", txns, "transaction_id", "account_id", t.accounts, "account_id"),
        ("payments.from_account", t.payments, "payment_id", "from_account", t.accounts, "account_id"),
        ("payments.to_account", t.payments, "payment_id", "to_account", t.accounts, "account_id"),
        ("fraud_flags.account_id", t.fraud_flags, "flag_id", "account_id", t.accounts, "account_id"),
        ("fraud_flags.transaction_id", t.fraud_flags, "flag_id", "transaction_id", t.transactions, "transaction_id"),
    ]
    return _union(
        [
            orphans(child.select(cid, fk), fk, parent, pk).select(
                F.lit(name).alias("reference"), F.col(cid).alias("child_id"), F.col(fk).alias("missing_value")
            )
            for name, child, cid, fk, parent, pk in refs
        ]
    )


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty declared tests on the source tables and marts."""
    t = tables(spark, tables_dir)
    accounts = staging.stage_accounts(t.accounts)
    metrics_input = staging.stage_transactions(t.transactions, ["risk_score", "status", "amount", "is_international", "txn_hour"])
    summary = marts.transaction_summary(staging.stage_transactions(t.transactions, marts.SUMMARY_INPUT), accounts)
    return q.run_suite(t.transactions, t.accounts, _fraud_metrics_for_tests(metrics_input), summary)


def _fraud_metrics_for_tests(staged: DataFrame) -> DataFrame:
    """The scored columns the mart tests read (the other mart columns do not change them)."""
    return marts.fraud_metrics(staged.withColumn("day_of_week", F.lit(None)))


def audit_sample(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The newest ``n`` stored transaction rows (copies counted separately)."""
    txns = tables(spark, tables_dir).transactions.select("transaction_id", "created_at", "status", "risk_score")
    return q.audit_sample(txns, n, newest_by="created_at", tie="transaction_id")
