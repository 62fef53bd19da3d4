"""Striped scans, schema widening, the persisted alert cursor and table versions."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from tests.test_edge_cases import accounts_df, txn, txns_df
from txnlake import schemas
from txnlake.operators import alerts
from txnlake.operators.evolution import SchemaChangeError, schema_diff, widen
from txnlake.sinks import read_latest, upsert, write_version
from txnlake.sources.ranged import even_bounds, read_in_stripes, stripe_bounds, stripe_predicates
from txnlake.sources.tables import SourceTables


def test_stripes_cover_every_row_once(spark):
    txns = SourceTables(spark, data_dir("sf0.001")).transactions
    base = sorted(map(tuple, txns.collect()), key=str)
    for n in (1, 3, 8):
        assert sorted(map(tuple, read_in_stripes(txns, "transaction_id", n).collect()), key=str) == base
    assert stripe_predicates("k", stripe_bounds(0, 9, 3))[0] == "k < 3 OR k IS NULL"


def test_widen_old_rows_and_reject_type_changes(spark):
    old = txns_df(spark, [txn(1)])
    target = T.StructType(schemas.TRANSACTIONS_SCHEMA.fields + [T.StructField(n, t) for n, t in schemas.EVOLVED_TRANSACTION_FIELDS])
    row = widen(old, target, {"txn_channel": "app"}).first()
    assert row.device_fingerprint is None and row.txn_channel == "app"
    changed = T.StructType([T.StructField("transaction_id", T.StringType())])
    with pytest.raises(SchemaChangeError):
        widen(old.select("transaction_id"), changed)
    assert schema_diff(old.schema, target) == {"added": ["device_fingerprint", "txn_channel"], "removed": []}


def test_alert_cursor_resumes_after_restart(spark):
    rows = [txn(i, risk="0.950", ts=dt.datetime(2024, 3, 4, 12, 0, i % 2)) for i in range(1, 8)]
    al = alerts.detect_alerts(txns_df(spark, rows), accounts_df(spark, [10]))
    path = tempfile.mkdtemp(prefix="cursor-") + "/cursor"
    seen = [r.transaction_id for r in alerts.next_page(al, alerts.AlertCursor(spark, path), 3)]
    # a new cursor object over the same folder, as after a restart
    seen += [r.transaction_id for r in alerts.next_page(al, alerts.AlertCursor(spark, path), 3)]
    seen += [r.transaction_id for r in alerts.next_page(al, alerts.AlertCursor(spark, path), 3)]
    assert alerts.next_page(al, alerts.AlertCursor(spark, path), 3) == []
    assert seen == [2, 4, 6, 1, 3, 5, 7]


def test_versions_never_overwrite_the_one_being_read(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/t"
    write_version(txns_df(spark, [txn(1), txn(2)]), path, 1)
    current = read_latest(spark, path)
    updated = upsert(current, txns_df(spark, [txn(2, status="failed"), txn(3)]), "transaction_id")
    write_version(updated, path, 2)
    got = {r.transaction_id: r.status for r in read_latest(spark, path).collect()}
    assert got == {1: "completed", 2: "failed", 3: "completed"}
    assert current.count() == 2  # version 1 is still intact


def test_stripes_stay_even_with_clustered_ids(spark):
    ids = [*range(9000), *range(10**9, 10**9 + 900), *range(10**12, 10**12 + 100)]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    predicates = stripe_predicates("id", even_bounds(df, "id", 8))
    counts = [df.filter(p).count() for p in predicates]
    assert sum(counts) == len(ids) and max(counts) <= 2 * len(ids) / 8
