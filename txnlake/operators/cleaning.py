"""Cleaning and enrichment of transaction rows (the Silver projection).

Two cleaning rule sets exist because the two Silver tables answer different
questions: the streaming change log keeps every positive-amount change even
when its time is unreadable, while the batch state needs a usable time and
keeps refunds and zero amounts as they are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import day_of_week, is_after_hours, is_large, is_weekend, parse_utc, risk_tier


def clean_stream_rows(changes: DataFrame) -> DataFrame:
    """Keep amount > 0 (NULL dropped); NULL risk becomes 0; ``txn_timestamp`` parsed leniently."""
    return changes.filter(F.col("amount") > 0).withColumns(
        {
            "risk_score": F.coalesce("risk_score", F.lit(Decimal("0.000"))).cast("decimal(4,3)"),
            "txn_timestamp": parse_utc("created_at"),
        }
    )


def clean_backfill_rows(changes: DataFrame) -> DataFrame:
    """Keep rows whose time parses; NULL amount and risk become 0; other amounts stay."""
    return (
        changes.withColumn("txn_timestamp", parse_utc("created_at"))
        .filter(F.col("txn_timestamp").isNotNull())
        .withColumns(
            {
                "amount": F.coalesce("amount", F.lit(Decimal("0.00"))).cast("decimal(15,2)"),
                "risk_score": F.coalesce("risk_score", F.lit(Decimal("0.000"))).cast("decimal(4,3)"),
            }
        )
    )


def enrich(df: DataFrame, ts: str = "txn_timestamp", now=None, weekend: bool = False, weekday: bool = False) -> DataFrame:
    """Risk tier, large flag and time features from ``ts`` (UTC); ``processed_at`` when ``now`` is given."""
    t = F.col(ts)
    cols = {
        "risk_tier": risk_tier("risk_score"),
        "is_large_transaction": is_large("amount"),
        "txn_hour": F.hour(t),
        "txn_date": F.to_date(t),
    }
    out = df.withColumns(cols).withColumn("is_after_hours", is_after_hours("txn_hour"))
    if weekday:
        out = out.withColumn("day_of_week", day_of_week(t))
    if weekend:
        out = out.withColumn("is_weekend", is_weekend(t))
    if now is not None:
        out = out.withColumn("processed_at", now if not isinstance(now, str) else F.lit(now).cast("timestamp"))
    return out
