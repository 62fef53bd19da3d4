"""Marts: per-transaction scoring, per-account risk profile, daily summary.

Marts read staging, never raw tables, and are rebuilt whole on each run.
Aggregates are computed before joining to accounts, so the join sees one row
per account (or per day/type/category/account) instead of one per transaction.
Means and percentages are exact (sum over count in integer arithmetic) and
rounded half up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import (
    CRITICAL_RISK,
    HIGH_RISK,
    decimal_lit,
    exact_mean,
    exact_ratio,
    flag,
    is_after_hours,
    is_large,
    is_status,
    risk_tier,
)
from txnlake.operators.relational import count_if, join_dimension

INTERNATIONAL_SUSPECT_AMOUNT = Decimal("3000")


def fraud_suspect(status="status", risk="risk_score", intl="is_international", amount="amount",
                  large="is_large_transaction", after_hours="is_after_hours"):
    """Any of: flagged; risk >= 0.90; international above 3,000; large after hours;
    risk >= 0.70 and international. A clause with a NULL operand does not hold."""
    r, i = F.col(risk), F.col(intl)
    return (
        is_status("flagged", status)
        | flag(r >= decimal_lit(CRITICAL_RISK))
        | flag(i & (F.col(amount) > F.lit(INTERNATIONAL_SUSPECT_AMOUNT)))
        | flag(F.col(large) & F.col(after_hours))
        | flag((r >= decimal_lit(HIGH_RISK)) & i)
    )


def fraud_metrics(staged: DataFrame) -> DataFrame:
    """One scored row per staged transaction (19 columns)."""
    scored = staged.drop("day_of_week").withColumns(
        {
            "risk_tier": risk_tier("risk_score"),
            "is_large_transaction": is_large("amount"),
            "is_after_hours": is_after_hours("txn_hour"),
        }
    )
    return scored.withColumn("is_fraud_suspect", fraud_suspect())


def _risk_band_counts(risk="risk_score"):
    r = F.col(risk)
    return [
        count_if(r >= decimal_lit(CRITICAL_RISK)).alias("critical_risk_count"),
        count_if((r >= decimal_lit(HIGH_RISK)) & (r < decimal_lit(CRITICAL_RISK))).alias("high_risk_count"),
    ]


def account_risk_profile(staged: DataFrame, staged_accounts: DataFrame, **join_options) -> DataFrame:
    """One row per account that has staged transactions and exists (22 columns)."""
    per_account = staged.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("risk_score").alias("_risk_sum"),
        F.count("risk_score").alias("_risk_n"),
        F.max("risk_score").alias("max_risk_score"),
        F.sum("amount").alias("total_volume"),
        count_if(F.col("status") == "flagged").alias("flagged_count"),
        count_if(F.col("status") == "failed").alias("failed_count"),
        count_if(F.col("is_international")).alias("international_count"),
        *_risk_band_counts(),
        count_if(is_after_hours("txn_hour")).alias("after_hours_count"),
        F.max("txn_timestamp").alias("last_transaction_at"),
        F.min("txn_timestamp").alias("first_transaction_at"),
    )
    avg_risk = exact_mean("_risk_sum", "_risk_n", 3, 3).cast("decimal(4,3)")
    profiled = per_account.select(
        "account_id",
        "total_transactions",
        avg_risk.alias("avg_risk_score"),
        "max_risk_score",
        F.col("total_volume").cast("decimal(25,2)").alias("total_volume"),
        exact_mean("total_volume", "total_transactions", 2, 2).cast("decimal(15,2)").alias("avg_txn_amount"),
        "flagged_count",
        "failed_count",
        "international_count",
        "critical_risk_count",
        "high_risk_count",
        "after_hours_count",
        "last_transaction_at",
        "first_transaction_at",
        F.when(avg_risk >= decimal_lit("0.700"), "high_risk")
        .when(avg_risk >= decimal_lit("0.400"), "medium_risk")
        .otherwise("low_risk")
        .alias("account_risk_tier"),
        exact_ratio(F.col("flagged_count") * 100, "total_transactions", 2).cast("decimal(5,2)").alias("fraud_velocity_pct"),
        exact_ratio(F.col("international_count") * 100, "total_transactions", 2)
        .cast("decimal(5,2)")
        .alias("international_pct"),
    )
    holders = staged_accounts.select(
        "account_id",
        "full_name",
        "email",
        "account_type",
        F.col("status").alias("account_status"),
        F.col("balance").alias("current_balance"),
    )
    return join_dimension(profiled, holders, "account_id", "inner", **join_options)


PROFILE_FIELDS = ["account_risk_tier", "avg_risk_score", "total_transactions"]
TIER_ORDER = ["low_risk", "medium_risk", "high_risk"]


def risk_movement(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each account's risk moved between two risk profiles.

    ``movement`` is ``new`` or ``gone`` for an account in only one of them, else
    ``up``, ``down`` or ``same`` by risk tier.
    """
    old, new = (
        p.select("account_id", F.struct(*PROFILE_FIELDS).alias(name)) for p, name in ((before, "old"), (after, "new"))
    )

    def place(tier):
        return F.array_position(F.array(*map(F.lit, TIER_ORDER)), F.col(tier))

    step = place("new.account_risk_tier") - place("old.account_risk_tier")
    return old.join(new, "account_id", "full_outer").select(
        "account_id",
        F.col("old.account_risk_tier").alias("tier_before"),
        F.col("new.account_risk_tier").alias("tier_after"),
        F.col("old.avg_risk_score").alias("avg_risk_before"),
        F.col("new.avg_risk_score").alias("avg_risk_after"),
        F.coalesce("old.total_transactions", F.lit(0).cast("long")).alias("transactions_before"),
        F.coalesce("new.total_transactions", F.lit(0).cast("long")).alias("transactions_after"),
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "gone")
        .when(step > 0, "up")
        .when(step < 0, "down")
        .otherwise("same")
        .alias("movement"),
    )


MERCHANT_INPUT = ["merchant", "status", "risk_score", "is_international"]


def merchant_risk_profile(staged: DataFrame) -> DataFrame:
    """One row per merchant: transactions, mean risk, flagged and international shares.

    Names that differ only in case or blanks are one merchant; missing and blank
    names are ``unknown``.
    """
    name = F.lower(F.trim(F.regexp_replace("merchant", " +", " ")))
    per_merchant = staged.groupBy(F.coalesce(F.nullif(name, F.lit("")), F.lit("unknown")).alias("merchant")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("risk_score").alias("_risk_sum"),
        F.count("risk_score").alias("_risk_n"),
        count_if(F.col("status") == "flagged").alias("_flagged"),
        count_if(F.col("is_international")).alias("_international"),
    )
    return per_merchant.select(
        "merchant",
        "total_transactions",
        exact_mean("_risk_sum", "_risk_n", 3, 3).cast("decimal(4,3)").alias("avg_risk_score"),
        exact_ratio(F.col("_flagged") * 100, "total_transactions", 2).cast("decimal(5,2)").alias("flagged_pct"),
        exact_ratio(F.col("_international") * 100, "total_transactions", 2).cast("decimal(5,2)").alias("international_pct"),
    )


SUMMARY_KEYS = ["txn_date", "txn_type", "category", "account_type"]
# Staged columns each mart reads.
PROFILE_INPUT = ["account_id", "risk_score", "amount", "status", "is_international", "txn_hour", "txn_timestamp"]
SUMMARY_INPUT = ["txn_date", "txn_type", "category", "account_id", "amount", "status", "risk_score", "is_international"]


def transaction_summary(staged: DataFrame, staged_accounts: DataFrame, **join_options) -> DataFrame:
    """Daily summary per (date, type, category, account type); orphans under NULL type.

    Transactions are first reduced per account within each day/type/category,
    then joined to the account's type, then combined.
    """
    r = F.col("risk_score")
    partial = staged.groupBy("txn_date", "txn_type", "category", "account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("vol"),
        F.max("amount").alias("max_amt"),
        count_if(F.col("status") == "completed").alias("completed"),
        count_if(F.col("status") == "failed").alias("failed"),
        count_if(F.col("status") == "flagged").alias("flagged"),
        count_if(F.col("is_international")).alias("intl"),
        F.sum(r).alias("risk_sum"),
        F.count(r).alias("risk_n"),
        *_risk_band_counts(),
    )
    types = staged_accounts.select("account_id", "account_type")
    joined = join_dimension(partial, types, "account_id", "left", **join_options)
    combined = joined.groupBy(*SUMMARY_KEYS).agg(
        F.sum("n").alias("total_transactions"),
        F.sum("vol").alias("total_volume"),
        F.max("max_amt").alias("max_transaction_amount"),
        F.sum("completed").alias("completed_count"),
        F.sum("failed").alias("failed_count"),
        F.sum("flagged").alias("flagged_count"),
        F.sum("intl").alias("international_count"),
        F.sum("risk_sum").alias("_risk_sum"),
        F.sum("risk_n").alias("_risk_n"),
        F.sum("critical_risk_count").alias("critical_risk_count"),
        F.sum("high_risk_count").alias("high_risk_count"),
    )
    return combined.select(
        *SUMMARY_KEYS,
        F.col("total_transactions").cast("long"),
        F.col("total_volume").cast("decimal(25,2)"),
        (F.col("total_volume").cast("double") / F.col("total_transactions")).alias("avg_transaction_amount"),
        F.col("max_transaction_amount").cast("decimal(15,2)"),
        F.col("completed_count").cast("long"),
        F.col("failed_count").cast("long"),
        F.col("flagged_count").cast("long"),
        F.col("international_count").cast("long"),
        exact_ratio(F.col("failed_count") * 100, "total_transactions", 2).cast("decimal(5,2)").alias("failure_rate_pct"),
        exact_ratio(F.col("flagged_count") * 100, "total_transactions", 2).cast("decimal(5,2)").alias("fraud_rate_pct"),
        exact_mean("_risk_sum", "_risk_n", 3, 3).cast("decimal(4,3)").alias("avg_risk_score"),
        F.col("critical_risk_count").cast("long"),
        F.col("high_risk_count").cast("long"),
    )
