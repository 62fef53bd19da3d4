"""Change-feed jobs: decoding, replay removal, merges and schema evolution."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.operators import activity, cdc, cleaning, evolution, history, marts
from txnlake.operators.relational import distinct_rows
from txnlake.operators.staging import stage_accounts, stage_transactions
from txnlake.plans.common import tables
from txnlake.session import checkpoint_root, scratch_path
from txnlake.sinks import complete_versions, read_latest, write_version
from txnlake.sources import changes as ch

SNAPSHOT_AS_OF = datetime(2024, 3, 25, 0, 0, 0, tzinfo=timezone.utc)
ACCOUNTS_RUN_AT = datetime(2024, 4, 1, 0, 0, 0, tzinfo=timezone.utc)
EVOLUTION_CUTOVER = datetime(2024, 3, 28, 12, 0, 0, tzinfo=timezone.utc)
TXN_FIELDS = [n for n, _ in schemas.TRANSACTION_FIELDS]


def _records(spark, tables_dir) -> DataFrame:
    return tables(spark, tables_dir).change_records


def _txn_changes(spark, tables_dir) -> DataFrame:
    """Parsed, non-corrupt transaction changes."""
    return ch.valid_changes(ch.transaction_changes(_records(spark, tables_dir)))


def unwrap_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.unwrap_messages(_records(spark, tables_dir))


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.route_changes(_records(spark, tables_dir)).select(
        "table_name", "topic", "kafka_partition", "kafka_offset", "kafka_ts"
    )


def parse_account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = ch.parse_changes(_records(spark, tables_dir), "accounts")
    return cdc.typed_changes(parsed, "accounts")


def snapshot_as_changes(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return cdc.snapshot_as_changes(tables(spark, tables_dir).transactions, as_of)


def drop_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = cdc.drop_replays(_txn_changes(spark, tables_dir), "transaction_id")
    return kept.select("kafka_partition", "kafka_offset", "transaction_id", "__op", "__source_ts_ms")


def filter_ops(spark: SparkSession, tables_dir: str, ops=cdc.LOG_OPS) -> DataFrame:
    return cdc.filter_ops(_txn_changes(spark, tables_dir), ops).select(
        "kafka_partition", "kafka_offset", "transaction_id", "__op"
    )


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = cdc.filter_ops(_txn_changes(spark, tables_dir), cdc.ALL_OPS)
    latest = cdc.latest_per_key(changes, "transaction_id", ["kafka_partition", "__op", "status", "risk_score"])
    return latest.select(
        "transaction_id", "kafka_partition", "kafka_offset", "__op", "__source_ts_ms", "status", "risk_score"
    )


def _merge_and_version(spark, name, target, changes, key, fields) -> DataFrame:
    """Merge, write the result as a new table version and read that version back."""
    merged = cdc.apply_changes(target, changes, key, fields)
    path = scratch_path(spark, name)
    write_version(merged, path, 1)
    return read_latest(spark, path)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All captured transaction changes merged into the transaction table."""
    t = tables(spark, tables_dir)
    target = distinct_rows(t.transactions)
    changes = cdc.typed_changes(cdc.filter_ops(_txn_changes(spark, tables_dir), cdc.ALL_OPS), "transactions")
    return _merge_and_version(spark, "transactions-state", target, changes, "transaction_id", TXN_FIELDS)


def payments_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every payment after its change topic."""
    t = tables(spark, tables_dir)
    parsed = ch.valid_changes(ch.parse_changes(t.change_records, "payments"))
    changes = cdc.typed_changes(cdc.filter_ops(parsed, cdc.ALL_OPS), "payments")
    fields = [n for n, _ in schemas.PAYMENT_FIELDS]
    return _merge_and_version(spark, "payments-state", t.payments, changes, "payment_id", fields)


def touch_updated_at(spark: SparkSession, tables_dir: str, now=ACCOUNTS_RUN_AT) -> DataFrame:
    """Accounts upserted from their change topic, updated rows stamped with the run time."""
    t = tables(spark, tables_dir)
    parsed = ch.valid_changes(ch.parse_changes(t.change_records, "accounts"))
    changes = cdc.typed_changes(parsed, "accounts")
    updated = cdc.touch_updated_at(t.accounts, changes, now)
    path = scratch_path(spark, "accounts-state")
    write_version(updated, path, 1)
    return read_latest(spark, path)


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = evolution.with_defaults(_txn_changes(spark, tables_dir), schemas.TRANSACTION_DEFAULTS)
    return filled.select(
        "kafka_partition",
        "kafka_offset",
        "transaction_id",
        "status",
        "risk_score",
        "location_country",
        "is_international",
        "txn_channel",
    )


def evolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    widened = evolution.with_defaults(_txn_changes(spark, tables_dir), {"txn_channel": "app"})
    return widened.select("kafka_partition", "kafka_offset", "transaction_id", "__op", "device_fingerprint", "txn_channel")


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evolution.schema_drift(_records(spark, tables_dir))


def schema_diff(spark: SparkSession, tables_dir: str, cutover=EVOLUTION_CUTOVER) -> DataFrame:
    cutover_ms = int(cutover.replace(tzinfo=timezone.utc).timestamp() * 1000)
    return evolution.fields_before_after(_txn_changes(spark, tables_dir), cutover_ms)


def clean_stream_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaning.clean_stream_rows(_txn_changes(spark, tables_dir))
    return cleaned.select("kafka_partition", "kafka_offset", "transaction_id", "__op", "amount", "risk_score", "txn_timestamp")


def clean_backfill_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaning.clean_backfill_rows(_txn_changes(spark, tables_dir))
    return cleaned.select("kafka_partition", "kafka_offset", "transaction_id", "__op", "amount", "risk_score", "txn_timestamp")


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = distinct_rows(
        tables(spark, tables_dir).transactions.select("transaction_id", "risk_score", "amount", "created_at")
    )
    out = cleaning.enrich(txns, ts="created_at", weekend=True, weekday=True)
    return out.select(
        "transaction_id", "risk_tier", "is_large_transaction", "txn_hour", "txn_date", "day_of_week", "is_weekend", "is_after_hours"
    )


def capture_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from commit to broker per subscribed table and commit hour."""
    routed = ch.with_row_json(ch.route_changes(_records(spark, tables_dir).filter(F.col("value").isNotNull())))
    meta = F.from_json("row_json", "__source_ts_ms long")
    parsed = routed.filter(~F.col("is_corrupt")).withColumn("__source_ts_ms", meta["__source_ts_ms"])
    return activity.capture_lag(parsed)


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every account with the time in which it held."""
    t = tables(spark, tables_dir)
    parsed = ch.valid_changes(ch.parse_changes(t.change_records, "accounts"))
    changes = cdc.typed_changes(cdc.filter_ops(parsed, cdc.ALL_OPS), "accounts")
    return history.versions(t.accounts, changes, "account_id", [n for n, _ in schemas.ACCOUNT_FIELDS])


def blocked_account_activity(spark: SparkSession, tables_dir: str, since=SNAPSHOT_AS_OF) -> DataFrame:
    """Transactions made while their account was frozen or closed, from the start of capture on."""
    recent = apply_changes(spark, tables_dir).filter(F.col("created_at") >= F.lit(since).cast("timestamp"))
    txns = recent.select("transaction_id", "account_id", "txn_type", "amount", "status", "created_at")
    found = history.activity_while(txns, account_history(spark, tables_dir), ["frozen", "closed"])
    return found.select(*txns.columns, "account_status", "status_from")


def unreadable_changes(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine unreadable change records; list the rows that they leave out of date.

    The records are written whole to the folder ``quarantine`` (a new one if not given).
    """
    path = quarantine or scratch_path(spark, "quarantine")
    records = ch.route_changes(_records(spark, tables_dir))
    unreadable = ch.with_row_json(records.filter(F.col("value").isNotNull())).filter("is_corrupt")
    unreadable.select(*records.columns).write.mode("overwrite").parquet(path)
    return history.outdated_rows(records, spark.read.parquet(path))


def refresh_risk_profiles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the account risk mart from the current tables and show how each account's risk moved.

    The mart is a table of numbered versions in the folder ``target``; each run
    replaces the newest. Without ``target`` it lasts as long as the session's checkpoint folder.
    """
    t = tables(spark, tables_dir)
    path = target or f"{checkpoint_root(spark)}/txnlake/marts/account_risk_profile"

    def profile(txns, accounts, copies=True):
        staged = stage_transactions(txns, marts.PROFILE_INPUT, copies)
        return marts.account_risk_profile(staged, stage_accounts(accounts))

    after = profile(apply_changes(spark, tables_dir), touch_updated_at(spark, tables_dir), copies=False)
    write_version(after, path, max(complete_versions(spark, path), default=0) + 1)
    return marts.risk_movement(profile(t.transactions, t.accounts), read_latest(spark, path))
