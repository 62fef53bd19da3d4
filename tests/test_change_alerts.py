"""Alerts from changes, merges into keyed tables and re-exported input. All rows are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from tests.test_edge_cases import accounts_df, change, txn, txns_df
from txnlake import schemas
from txnlake.plans import streams

HOUR = dt.datetime(2024, 3, 25)


def account(aid, op, ms, name):
    return f'{{"account_id": {aid}, "full_name": "{name}", "__op": "{op}", "__source_ts_ms": {ms}}}'


# Table, message; each arrives a minute after the one before.
MESSAGES = [
    ("transactions", change(1, "c", 1000, risk_score=0.2)),
    ("transactions", change(2, "c", 1000, account_id=77, status="flagged")),  # its account comes later
    ("accounts", account(10, "u", 1500, "renamed")),
    ("transactions", change(1, "u", 2000, risk_score=0.95)),  # turns risky later
    ("transactions", change(1, "u", 2000, risk_score=0.95)),  # a replay
    ("accounts", account(10, "u", 2500, "renamed again")),
    ("transactions", change(3, "u", 2600, account_id=10, status="flagged", created_at="soon")),
    ("accounts", account(10, "u", 1500, "renamed")),  # a replay must not bring the old name back
    ("transactions", change(4, "u", 2700, account_id=10, status="flagged")),
    ("accounts", account(77, "c", 3000, "late")),
    ("accounts", account(77, "u", 3100, "later")),
    ("transactions", change(2, "u", 4000, account_id=77, status="flagged", risk_score=0.99)),
    ("transactions", change(5, "c", 5000, account_id=88, status="flagged")),  # its account never comes
    ("transactions", '{"transaction_id": 1, "__op": "d", "__source_ts_ms": 6000}'),
    ("transactions", "not json"),
    ("transactions", None),
]
EXPECTED = {(1, "renamed", 2000), (2, "late", 1000), (3, "renamed again", 2600), (4, "renamed again", 2700)}


def land(spark, folder, cuts):
    rows = [(f"bank.{t}", 0, i, HOUR + dt.timedelta(minutes=i), None, None if v is None else bytearray(v.encode()))
            for i, (t, v) in enumerate(MESSAGES)]
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[a:b], schemas.CHANGE_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{n}")
        for name in os.listdir(f"{folder}/{n}"):  # streams take files in order of their times
            os.utime(f"{folder}/{n}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))


def files_of(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs}


def test_models_replace_those_of_the_last_run(spark, tmp_path):
    for n in (2, 1):
        txns_df(spark, [txn(i) for i in range(n)]).write.mode("overwrite").parquet(f"{tmp_path}/txns.parquet")
        accounts_df(spark, [10]).write.mode("overwrite").parquet(f"{tmp_path}/accounts.parquet")
        rows = {r.model: r.row_count for r in streams.publish_models(spark, str(tmp_path), f"{tmp_path}/marts").collect()}
        assert rows["mart_fraud_metrics"] == rows["stg_transactions"] == n
        assert spark.read.parquet(f"{tmp_path}/marts/mart_fraud_metrics").count() == n


def test_a_file_exported_again_is_read_again(spark):
    root = tempfile.mkdtemp(prefix="export-")
    txns_df(spark, [txn(1)]).write.parquet(f"{root}/txns.parquet")
    accounts_df(spark, [10]).write.parquet(f"{root}/accounts.parquet")

    def export(ids):
        rows = [("bank.transactions", 0, i, HOUR, None, bytearray(change(i, "c", 1000).encode())) for i in ids]
        frame = spark.createDataFrame(rows, schemas.CHANGE_RECORD_SCHEMA)
        frame.toPandas().to_parquet(f"{root}/cdc_messages.parquet", coerce_timestamps="us")

    export([1, 2])
    assert streams.bronze_ingest(spark, root).count() == 2
    export([1, 2, 3, 4, 5])
    assert streams.bronze_ingest(spark, root).count() == 5
    assert streams.silver_current_backfill(spark, root).count() == 5
