"""Staging, marts, dashboards and alert jobs over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import alerts as al
from txnlake.operators import activity, marts, metrics
from txnlake.operators.relational import distinct_rows, with_account
from txnlake.operators.staging import stage_accounts as _stage_accounts
from txnlake.operators.staging import stage_transactions as _stage_transactions
from txnlake.plans.common import (
    LIVE_CLOCK_LAG_SECONDS,
    REPORT_END,
    REPORT_START,
    STALE_CLOCK_LAG_SECONDS,
    newest_plus,
    tables,
)
from pyspark.sql import functions as F

from txnlake.session import scratch_path
from txnlake.sinks import create_or_overwrite


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view of transactions, registered as ``stg_transactions``."""
    _stage_transactions(tables(spark, tables_dir).transactions).createOrReplaceTempView("stg_transactions")
    return spark.table("stg_transactions")


def stage_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view of accounts, registered as ``stg_accounts``."""
    _stage_accounts(tables(spark, tables_dir).accounts).createOrReplaceTempView("stg_accounts")
    return spark.table("stg_accounts")


def _publish(spark: SparkSession, name: str, df: DataFrame, target: str | None = None) -> DataFrame:
    """Rebuild a table whole in the folder ``target`` (a new one if not given) and read it back."""
    path = target or scratch_path(spark, name)
    create_or_overwrite(df, path)
    return spark.read.parquet(path)


def mart_fraud_metrics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _publish(spark, "mart_fraud_metrics", marts.fraud_metrics(stage_transactions(spark, tables_dir)), target)


def mart_account_risk_profile(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    t = tables(spark, tables_dir)
    staged = _stage_transactions(t.transactions, marts.PROFILE_INPUT)
    return _publish(spark, "mart_account_risk_profile", marts.account_risk_profile(staged, _stage_accounts(t.accounts)), target)


def mart_transaction_summary(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    t = tables(spark, tables_dir)
    staged = _stage_transactions(t.transactions, marts.SUMMARY_INPUT)
    return _publish(spark, "mart_transaction_summary", marts.transaction_summary(staged, _stage_accounts(t.accounts)), target)


def transactions_with_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its holder's attributes; ``has_account`` tells whether one matched."""
    t = tables(spark, tables_dir)
    txns = distinct_rows(t.transactions.select("transaction_id", "account_id"))
    accounts = t.accounts.withColumn("_matched", F.lit(True))
    joined = with_account(
        txns,
        accounts,
        {"full_name": "full_name", "account_type": "account_type", "account_status": "status", "_matched": "_matched"},
        "left",
    )
    return joined.select(
        "transaction_id",
        "account_id",
        "full_name",
        "account_type",
        "account_status",
        F.coalesce("_matched", F.lit(False)).alias("has_account"),
    )


def _range(fn):
    def job(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
        return fn(tables(spark, tables_dir).transactions, start, end)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


dash_total_transactions = _range(metrics.total_transactions)
dash_flagged_transactions = _range(metrics.flagged_transactions)
dash_fraud_rate = _range(metrics.fraud_rate)
dash_average_risk = _range(metrics.average_risk)
dash_flagged_per_minute = _range(metrics.flagged_per_minute)
dash_risk_per_minute = _range(metrics.risk_per_minute)
dash_throughput = _range(metrics.throughput)
dash_status_breakdown = _range(metrics.status_breakdown)
dash_completed_volume = _range(metrics.completed_volume)
dash_by_type = _range(metrics.by_type)
dash_by_device = _range(metrics.by_device)
dash_by_geography = _range(metrics.by_geography)


def dash_high_risk_transactions(spark, tables_dir, start=REPORT_START, end=REPORT_END, k=50) -> DataFrame:
    t = tables(spark, tables_dir)
    return metrics.high_risk_transactions(t.transactions, t.accounts, start, end, k)


def dash_top_risky_accounts(spark, tables_dir, start=REPORT_START, end=REPORT_END, k=10) -> DataFrame:
    t = tables(spark, tables_dir)
    return metrics.top_risky_accounts(t.transactions, t.accounts, start, end, k)


def dash_recent_events(spark, tables_dir) -> DataFrame:
    txns = tables(spark, tables_dir).transactions
    return metrics.recent_events(txns, newest_plus(txns, LIVE_CLOCK_LAG_SECONDS))


def dash_ingest_lag(spark, tables_dir) -> DataFrame:
    txns = tables(spark, tables_dir).transactions
    return metrics.ingest_lag(txns, newest_plus(txns, LIVE_CLOCK_LAG_SECONDS))


def dash_active_accounts(spark, tables_dir) -> DataFrame:
    return metrics.accounts_in_status(tables(spark, tables_dir).accounts, "active")


def dash_frozen_accounts(spark, tables_dir) -> DataFrame:
    return metrics.accounts_in_status(tables(spark, tables_dir).accounts, "frozen")


def detect_alerts(spark, tables_dir) -> DataFrame:
    t = tables(spark, tables_dir)
    return al.detect_alerts(t.transactions, t.accounts)


def alert_pages(spark, tables_dir, cursor_path: str | None = None) -> DataFrame:
    """Pages of the alerts after the cursor stored in ``cursor_path``, which then moves past them.

    Without a path, paging starts before the first alert.
    """
    cursor = al.AlertCursor(spark, cursor_path or scratch_path(spark, "alert-cursor"))
    pages = al.alert_pages(al.alerts_after(detect_alerts(spark, tables_dir), cursor.load(), limit=None))
    last = pages.agg(F.max(F.struct("created_at", "transaction_id")).alias("at")).first()["at"]
    if last is not None:
        cursor.save(tuple(last))
    return pages


def alert_messages(spark, tables_dir) -> DataFrame:
    return al.alert_messages(detect_alerts(spark, tables_dir))


def deliver_alerts(spark, tables_dir, send=al.accept_all, attempts=3, retry_delay=1.0) -> DataFrame:
    """Deliver every alert once and return the stored statuses, so reading them again sends nothing."""
    return _publish(spark, "deliveries", al.deliver_alerts(alert_messages(spark, tables_dir), send, attempts, retry_delay))


def silence_monitor(spark, tables_dir) -> DataFrame:
    txns = tables(spark, tables_dir).transactions
    return al.silence_monitor(txns, newest_plus(txns, STALE_CLOCK_LAG_SECONDS))


def null_rate_monitor(spark, tables_dir) -> DataFrame:
    txns = tables(spark, tables_dir).transactions
    return al.null_rate_monitor(txns, newest_plus(txns, LIVE_CLOCK_LAG_SECONDS))


def payment_account_flows(spark, tables_dir) -> DataFrame:
    """Money sent and received per account, from the payments table."""
    t = tables(spark, tables_dir)
    return activity.payment_flows(t.payments, t.accounts)


def alert_flag_overlap(spark, tables_dir) -> DataFrame:
    """How often each alert clause catches a transaction that carries a fraud flag."""
    t = tables(spark, tables_dir)
    return activity.alert_flag_overlap(t.transactions, t.fraud_flags)


def flag_review_backlog(spark, tables_dir) -> DataFrame:
    """Unreviewed fraud flags per reason and age, aged against the newest flag."""
    flags = tables(spark, tables_dir).fraud_flags
    as_of = flags.select(F.max("created_at")).scalar()
    return activity.flag_review_backlog(flags, as_of)


def merchant_risk_profile(spark, tables_dir) -> DataFrame:
    """Risk of every merchant over account and card transactions, however its name is spelled."""
    t = tables(spark, tables_dir)
    staged = [_stage_transactions(x, marts.MERCHANT_INPUT) for x in (t.transactions, t.card_transactions)]
    return marts.merchant_risk_profile(staged[0].unionByName(staged[1]))


def transaction_bursts(spark, tables_dir) -> DataFrame:
    """Accounts making three or more transactions in quick succession."""
    return activity.transaction_bursts(tables(spark, tables_dir).transactions)
