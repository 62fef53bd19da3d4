"""Shared pieces of the job layer: inputs, clocks and report ranges."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.session import configure
from txnlake.sources.tables import SourceTables

# Default dashboard range, inclusive at both ends.
REPORT_START = datetime(2024, 3, 1, 0, 0, 0, tzinfo=timezone.utc)
REPORT_END = datetime(2024, 3, 8, 0, 0, 0, tzinfo=timezone.utc)
LIVE_CLOCK_LAG_SECONDS = 30
STALE_CLOCK_LAG_SECONDS = 600


def tables(spark: SparkSession, tables_dir: str) -> SourceTables:
    configure(spark)
    return SourceTables(spark, tables_dir)


def newest_plus(txns: DataFrame, seconds: int) -> Column:
    """A clock ``seconds`` after the newest transaction, as a scalar subquery."""
    newest = txns.select(F.max("created_at")).scalar()
    return newest + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
