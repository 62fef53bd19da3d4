"""Staging views over the raw source tables.

Staging keeps only rows a downstream model can trust (ids present, amount in
range), fills missing labels with the same defaults every report uses, and
normalises case, so marts read clean columns and never raw ones.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import day_of_week
from txnlake.operators.relational import distinct_rows

MAX_STAGED_AMOUNT = Decimal("1000000")


STAGED_TRANSACTION_COLUMNS = [
    "transaction_id",
    "account_id",
    "txn_type",
    "amount",
    "merchant",
    "category",
    "status",
    "risk_score",
    "device_type",
    "location_city",
    "location_country",
    "is_international",
    "txn_timestamp",
    "txn_date",
    "txn_hour",
    "day_of_week",
]


def stage_transactions(txns: DataFrame, columns=None, copies: bool = True) -> DataFrame:
    """One row per valid transaction (copies counted once).

    Keeps rows with both ids and ``0 < amount < 1,000,000``; fills merchant,
    city, device, country and category; lower-cases category and status; adds
    the timestamp's date, hour and weekday (Sunday 0). ``columns`` narrows the
    view to what a consumer reads, before copies are removed, so the shuffle
    that removes them carries only those columns. Say ``copies=False`` of a table
    that holds each transaction once: its rows then stay where they are.
    """
    valid = txns.filter(
        F.col("transaction_id").isNotNull()
        & F.col("account_id").isNotNull()
        & (F.col("amount") > 0)
        & (F.col("amount") < F.lit(MAX_STAGED_AMOUNT))
    )
    ts = F.col("created_at")
    exprs = {
        "transaction_id": F.col("transaction_id"),
        "account_id": F.col("account_id"),
        "txn_type": F.col("txn_type"),
        "amount": F.round("amount", 2).cast("decimal(15,2)"),
        "merchant": F.coalesce("merchant", F.lit("Unknown")),
        "category": F.lower(F.coalesce("category", F.lit("uncategorized"))),
        "status": F.lower("status"),
        "risk_score": F.round("risk_score", 3).cast("decimal(4,3)"),
        "device_type": F.coalesce("device_type", F.lit("unknown")),
        "location_city": F.coalesce("location_city", F.lit("Unknown")),
        "location_country": F.coalesce("location_country", F.lit("USA")),
        "is_international": F.col("is_international"),
        "txn_timestamp": ts,
        "txn_date": F.to_date(ts),
        "txn_hour": F.hour(ts),
        "day_of_week": day_of_week(ts),
    }
    wanted = STAGED_TRANSACTION_COLUMNS if columns is None else ["transaction_id"] + [
        c for c in STAGED_TRANSACTION_COLUMNS if c in columns and c != "transaction_id"
    ]
    staged = valid.select([exprs[c].alias(c) for c in wanted])
    return distinct_rows(staged) if copies else staged


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account with an id; money rounded to cents, no credit limit is 0."""
    return accounts.filter(F.col("account_id").isNotNull()).select(
        "account_id",
        "user_id",
        "full_name",
        "email",
        "account_type",
        F.round("balance", 2).cast("decimal(15,2)").alias("balance"),
        F.coalesce(F.round("credit_limit", 2), F.lit(Decimal("0.00"))).cast("decimal(15,2)").alias("credit_limit"),
        "currency",
        "status",
        "country",
        "created_at",
        "updated_at",
    )
