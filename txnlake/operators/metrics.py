"""Dashboard metrics over raw transactions.

Each metric takes a time range (inclusive at both ends; NULL times are outside)
or an ``as_of`` clock and returns a small DataFrame: scalars as one ``value``
column, minute series ordered by ``time`` without empty minutes, and
distributions as ``metric``/``value`` pairs. The range filter is applied to
the scan (it reaches Parquet as a pushed filter) before exported copies are
removed, so only rows in range are shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions import HIGH_RISK, after, decimal_lit, exact_mean, exact_ratio, in_range, is_status
from txnlake.operators.relational import count_if, distinct_rows, per_minute, top_k, with_account


def in_window(txns: DataFrame, start, end, cols) -> DataFrame:
    """Transactions created in ``[start, end]``, copies counted once, with ``cols``."""
    keep = ["transaction_id", "created_at"] + [c for c in cols if c not in ("transaction_id", "created_at")]
    return distinct_rows(txns.filter(in_range("created_at", start, end)).select(keep))


def _flagged() -> Column:
    return is_status("flagged")


def total_transactions(txns, start, end) -> DataFrame:
    return in_window(txns, start, end, []).agg(F.count(F.lit(1)).alias("value"))


def flagged_transactions(txns, start, end) -> DataFrame:
    """Count of flagged rows, banded green below 5, orange below 20, red from 20."""
    v = in_window(txns, start, end, ["status"]).agg(count_if(_flagged()).alias("value"))
    band = F.when(F.col("value") >= 20, "red").when(F.col("value") >= 5, "orange").otherwise("green")
    return v.withColumn("band", band)


def fraud_rate(txns, start, end) -> DataFrame:
    """Flagged percentage, exact and half up to 2 places; 0.00 when empty."""
    agg = in_window(txns, start, end, ["status"]).agg(
        count_if(_flagged()).alias("f"), F.count(F.lit(1)).alias("n")
    )
    pct = F.coalesce(exact_ratio(F.col("f") * 100, "n", 2), F.lit(Decimal("0.00")))
    return agg.select(pct.cast("decimal(5,2)").alias("value"))


def average_risk(txns, start, end) -> DataFrame:
    """Mean of non-NULL risks, exact and half up to 3 places; 0.000 when none."""
    agg = in_window(txns, start, end, ["risk_score"]).agg(
        F.sum("risk_score").alias("s"), F.count("risk_score").alias("n")
    )
    mean = F.coalesce(exact_mean("s", "n", 3, 3), F.lit(Decimal("0.000")))
    return agg.select(mean.cast("decimal(4,3)").alias("value"))


def flagged_per_minute(txns, start, end) -> DataFrame:
    return per_minute(
        in_window(txns, start, end, ["status"]),
        "created_at",
        [F.count(F.lit(1)).alias("total_transactions"), count_if(_flagged()).alias("flagged_transactions")],
    )


def risk_per_minute(txns, start, end) -> DataFrame:
    out = per_minute(
        in_window(txns, start, end, ["risk_score"]),
        "created_at",
        [F.sum("risk_score").alias("s"), F.count("risk_score").alias("n")],
    )
    return out.select("time", exact_mean("s", "n", 3, 3).cast("decimal(4,3)").alias("avg_risk_score"))


HIGH_RISK_COLUMNS = [
    "transaction_id",
    "account_id",
    "full_name",
    "txn_type",
    "amount",
    "merchant",
    "status",
    "risk_score",
    "location_city",
    "is_international",
    "device_type",
    "created_at",
]


def high_risk_transactions(txns, accounts, start, end, k: int = 50) -> DataFrame:
    """The ``k`` riskiest transactions with risk >= 0.700 whose account exists.

    Ordered by risk descending, then id ascending, so ties are stable.
    """
    cols = [c for c in HIGH_RISK_COLUMNS if c != "full_name"]
    risky = in_window(txns.filter(F.col("risk_score") >= decimal_lit(HIGH_RISK)), start, end, cols)
    joined = with_account(risky, accounts, {"full_name": "full_name"}, "inner")
    ranked = top_k(joined, [F.col("risk_score").desc(), F.col("transaction_id").asc()], k)
    return ranked.select(HIGH_RISK_COLUMNS)


def recent_events(txns, as_of, seconds: int = 60) -> DataFrame:
    """Transactions created strictly after ``as_of - seconds`` (no upper bound)."""
    recent = distinct_rows(txns.filter(after("created_at", as_of, seconds)).select("transaction_id"))
    return recent.agg(F.count(F.lit(1)).alias("value"))


def ingest_lag(txns, as_of) -> DataFrame:
    """Whole seconds from the newest transaction to ``as_of``, half up; 0 when none."""
    newest = txns.agg(F.max("created_at").alias("newest"))
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    micros = F.unix_micros(as_of_col) - F.unix_micros(F.col("newest"))
    seconds = exact_ratio(micros, F.lit(1_000_000), 0).cast("long")
    return newest.select(F.coalesce(seconds, F.lit(0).cast("long")).alias("value"))


def accounts_in_status(accounts, status: str) -> DataFrame:
    """Accounts whose status equals ``status`` exactly (no time range)."""
    return accounts.agg(count_if(F.col("status") == status).alias("value"))


def throughput(txns, start, end) -> DataFrame:
    return per_minute(in_window(txns, start, end, []), "created_at", [F.count(F.lit(1)).alias("transactions")])


STATUS_COLUMNS = ["completed", "pending", "failed", "flagged"]


def status_breakdown(txns, start, end) -> DataFrame:
    """Per minute, rows per exact status; other statuses still make the minute appear."""
    return per_minute(
        in_window(txns, start, end, ["status"]),
        "created_at",
        [count_if(F.col("status") == s).alias(s) for s in STATUS_COLUMNS],
    )


def completed_volume(txns, start, end) -> DataFrame:
    done = in_window(txns.filter(F.col("status") == "completed"), start, end, ["amount"])
    return per_minute(done, "created_at", [F.sum("amount").cast("decimal(25,2)").alias("volume")])


def _distribution(df: DataFrame, label: Column) -> DataFrame:
    return df.groupBy(label.alias("metric")).agg(F.count(F.lit(1)).alias("value"))


def by_type(txns, start, end) -> DataFrame:
    return _distribution(in_window(txns, start, end, ["txn_type"]), F.col("txn_type"))


def by_device(txns, start, end) -> DataFrame:
    """Grouped by the label, so a stored 'unknown' and a NULL share one row."""
    return _distribution(in_window(txns, start, end, ["device_type"]), F.coalesce("device_type", F.lit("unknown")))


def by_geography(txns, start, end) -> DataFrame:
    """International when the flag is true; false and NULL are both domestic."""
    label = F.when(F.col("is_international"), "International").otherwise("Domestic")
    return _distribution(in_window(txns, start, end, ["is_international"]), label)


def top_risky_accounts(txns, accounts, start, end, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest mean risk in range, aggregated before the join."""
    per_account = in_window(txns, start, end, ["account_id", "status", "risk_score", "amount"]).groupBy(
        "account_id"
    ).agg(
        F.count(F.lit(1)).alias("total_txns"),
        count_if(_flagged()).alias("flagged_txns"),
        F.sum("risk_score").alias("_s"),
        F.count("risk_score").alias("_n"),
        F.sum("amount").cast("decimal(25,2)").alias("total_volume"),
    )
    scored = per_account.withColumn("avg_risk_score", exact_mean("_s", "_n", 3, 3).cast("decimal(4,3)"))
    joined = with_account(
        scored,
        accounts,
        {"full_name": "full_name", "account_type": "account_type", "status": "status"},
        "inner",
    )
    ranked = top_k(joined, [F.col("avg_risk_score").desc_nulls_last(), F.col("account_id").asc()], k)
    return ranked.select(
        "account_id",
        "full_name",
        "account_type",
        "status",
        "total_txns",
        "flagged_txns",
        "avg_risk_score",
        "total_volume",
    )
