"""Streams give the batch answer however the input is split, and survive restarts."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_edge_cases import change, records_df, txn, txns_df
from txnlake import schemas
from txnlake.sources import changes as ch
from txnlake.sources.tables import SourceTables, read_table_stream
from txnlake.sinks import append_batch
from txnlake.streaming import bronze, silver


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def landed(spark):
    """The sf0.001 change topic landed as four files in broker-time order."""
    path = tempfile.mkdtemp(prefix="landing-") + "/topic"
    SourceTables(spark, data_dir("sf0.001")).change_records.repartitionByRange(4, "kafka_ts").write.parquet(path)
    return path


def _stream(spark, path, per_trigger=1):
    return read_table_stream(spark, path, schemas.CHANGE_RECORD_SCHEMA, options={"maxFilesPerTrigger": per_trigger})


def test_repeated_batch_id_replaces(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    df = txns_df(spark, [txn(1), txn(2)]).withColumn("event_date", F.to_date("created_at"))
    append_batch(df, path, 7, ["event_date"])
    append_batch(df, path, 8, ["event_date"])
    append_batch(df, path, 7, ["event_date"])
    assert spark.read.parquet(path).count() == 4


def test_unusable_newest_change_shows_the_start_row(spark):
    start = txns_df(spark, [txn(1, status="completed")])
    parse = lambda vals: ch.valid_changes(ch.transaction_changes(records_df(spark, vals)))
    path = tempfile.mkdtemp(prefix="current-") + "/state"
    silver.backfill_silver_current(spark, start, parse([change(1, "u", 1000, status="flagged")]), path, 1)
    later = silver.backfill_silver_current(spark, start, parse([change(1, "u", 2000, created_at="")]), path, 2)
    assert [r.status for r in later.collect()] == ["completed"]


def test_incremental_state_equals_full_backfill(spark):
    start = txns_df(spark, [txn(1), txn(2), txn(3, ts=None)])
    first = [change(1, "u", 1000, status="flagged"), change(4, "c", 1000)]
    second = [json.dumps({"transaction_id": 2, "__op": "d", "__source_ts_ms": 3000}),
              change(2, "u", 2000, status="reversed"), change(1, "u", 500, status="pending"),
              change(4, "u", 4000, status="flagged", created_at="yesterday")]
    parse = lambda vals: ch.valid_changes(ch.transaction_changes(records_df(spark, vals)))
    path = tempfile.mkdtemp(prefix="current-") + "/state"
    silver.backfill_silver_current(spark, start, parse(first), path, 1)
    incremental = silver.backfill_silver_current(spark, start, parse(second), path, 2)
    full = silver.backfill_silver_current(spark, start, parse(first + second), tempfile.mkdtemp() + "/s", 1)
    cols = [c for c in silver.CURRENT_COLUMNS if c != "processed_at"]
    assert _rows(incremental, cols) == _rows(full, cols)
    got = {r.transaction_id: r.status for r in full.collect()}
    # 4's newest change has no usable time and 4 has no pre-capture row: it is absent
    assert got == {1: "flagged"}


def test_alert_stream_restart_alerts_once(spark):
    from tests.test_edge_cases import accounts_df
    from txnlake.operators.alerts import accept_all
    from txnlake.streaming import alerts as alert_stage

    root = tempfile.mkdtemp(prefix="alerts-")
    txns_df(spark, [txn(1, risk="0.950"), txn(2), txn(1, risk="0.950")]).write.parquet(f"{root}/in/a")
    stream = lambda: spark.readStream.schema(schemas.TRANSACTIONS_SCHEMA).parquet(f"{root}/in/*")
    accounts = accounts_df(spark, [10])
    for _ in range(2):  # the second run restarts from the checkpoint
        alert_stage.start_alerts(stream(), accounts, f"{root}/out", f"{root}/cp", send=accept_all,
                                 monitored=lambda: txns_df(spark, [txn(1)])).awaitTermination()
    txns_df(spark, [txn(1, risk="0.950"), txn(3, status="flagged")]).write.parquet(f"{root}/in/b")  # a re-read of 1
    alert_stage.start_alerts(stream(), accounts, f"{root}/out", f"{root}/cp", send=accept_all).awaitTermination()
    assert sorted(r.transaction_id for r in alert_stage.read_alerts(spark, f"{root}/out").collect()) == [1, 3]
    assert spark.read.parquet(f"{root}/out/deliveries").filter("delivered").count() == 2
    assert spark.read.parquet(f"{root}/out/monitors").count() == 2
