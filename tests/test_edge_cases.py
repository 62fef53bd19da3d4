"""Hand-built rows at every threshold and trap the jobs must get right."""

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions import exact_mean, exact_ratio, is_after_hours, is_large, risk_tier
from txnlake.operators import alerts, cdc, marts, metrics
from txnlake.operators.staging import stage_accounts, stage_transactions
from txnlake.sources import changes as ch

TS = dt.datetime(2024, 3, 4, 12, 0, 0)


def txn(tid, account=10, amount="100.00", risk="0.100", status="completed", intl=False, ts=TS, **kw):
    row = {
        "transaction_id": tid,
        "account_id": account,
        "txn_type": "payment",
        "amount": None if amount is None else D(amount),
        "merchant": "m",
        "merchant_category": "c",
        "category": "Retail",
        "status": status,
        "risk_score": None if risk is None else D(risk),
        "ip_address": "192.0.2.1",
        "device_type": "web",
        "location_city": "x",
        "location_country": "USA",
        "is_international": intl,
        "created_at": ts,
    }
    row.update(kw)
    return tuple(row[n] for n, _ in schemas.TRANSACTION_FIELDS)


def txns_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSACTIONS_SCHEMA)


def accounts_df(spark, ids):
    rows = [
        (i, i, f"holder {i}", f"u{i}@example.com", "checking", D("1.00"), None, "USD", "active", "USA",
         dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1))
        for i in ids
    ]
    return spark.createDataFrame(rows, schemas.ACCOUNTS_SCHEMA)


def test_risk_tiers_large_and_after_hours(spark):
    df = spark.createDataFrame(
        [(D(x),) for x in ["0.399", "0.400", "0.699", "0.700", "0.899", "0.900"]] + [(None,)], "r decimal(4,3)"
    )
    assert [r[0] for r in df.select(risk_tier("r")).collect()] == [
        "low", "medium", "medium", "high", "high", "critical", "low"
    ]
    amounts = spark.createDataFrame([(D("4999.99"),), (D("5000.00"),), (None,)], "a decimal(15,2)")
    assert [r[0] for r in amounts.select(is_large("a")).collect()] == [False, True, None]
    hours = spark.createDataFrame([(5,), (6,), (22,), (23,), (None,)], "h int")
    assert [r[0] for r in hours.select(is_after_hours("h")).collect()] == [True, False, False, True, None]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(23, 160)], "n long, d long")
    assert df.select(exact_ratio(F.col("n") * 100, "d", 2)).first()[0] == D("14.38")
    # 10,000 risks of 0.700 and 10,001 of 0.699: the true mean is 0.699499..., so 0.699
    total = D("0.700") * 10000 + D("0.699") * 10001
    m = spark.createDataFrame([(total, 20001)], "s decimal(20,3), c long").select(exact_mean("s", "c", 3, 3)).first()[0]
    assert m == D("0.699")
    # exactly half way (0.6995) rounds up, and away from zero when negative
    halves = spark.createDataFrame([(D("1.399"), 2), (D("-1.399"), 2)], "s decimal(20,3), c long")
    assert [r[0] for r in halves.select(exact_mean("s", "c", 3, 3)).collect()] == [D("0.700"), D("-0.700")]


def test_staging_amount_bounds_and_weekday(spark):
    sunday = dt.datetime(2024, 1, 7, 10, 0, 0)
    rows = [txn(1, amount="0"), txn(2, amount="0.01", ts=sunday), txn(3, amount="999999.99"), txn(4, amount="1000000"),
            txn(5, amount=None), txn(2, amount="0.01", ts=sunday)]
    staged = stage_transactions(txns_df(spark, rows)).orderBy("transaction_id").collect()
    assert [r.transaction_id for r in staged] == [2, 3]
    assert staged[0].day_of_week == 0 and staged[0].category == "retail"


def test_fraud_suspect_rules(spark):
    rows = [
        txn(1),  # low risk in daytime
        txn(2, amount="3000.00", intl=True),
        txn(3, amount="3000.01", intl=True),
        txn(4, amount="9000.00", intl=None),
        txn(5, amount="5000.00", ts=dt.datetime(2024, 3, 4, 23, 30)),
        txn(6, risk="0.700", intl=True),
        txn(7, status="Flagged"),
        txn(8, status="flagged"),
    ]
    got = {r.transaction_id: r.is_fraud_suspect for r in marts.fraud_metrics(stage_transactions(txns_df(spark, rows))).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: True, 6: True, 7: True, 8: True}


def test_alert_thresholds_and_orphans(spark):
    rows = [
        txn(1, risk="0.849"), txn(2, risk="0.850"), txn(3, amount="5000.00", risk="0.599"),
        txn(4, amount="5000.00", risk="0.600"), txn(5, status="flagged", risk=None), txn(6, risk="0.990", account=99),
        txn(2, risk="0.850"),
    ]
    got = alerts.detect_alerts(txns_df(spark, rows), accounts_df(spark, [10])).select("transaction_id").collect()
    assert sorted(r[0] for r in got) == [2, 4, 5]


def test_account_profile_excludes_orphans_and_summary_keeps_them(spark):
    staged = stage_transactions(txns_df(spark, [txn(1, account=10), txn(2, account=99)]))
    accts = stage_accounts(accounts_df(spark, [10]))
    assert [r.account_id for r in marts.account_risk_profile(staged, accts).collect()] == [10]
    types = sorted((r.account_type or "") for r in marts.transaction_summary(staged, accts).collect())
    assert types == ["", "checking"]


def test_empty_range_metrics_are_zero(spark):
    empty = txns_df(spark, [])
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8)
    assert metrics.fraud_rate(empty, start, end).first()[0] == D("0.00")
    assert metrics.average_risk(empty, start, end).first()[0] == D("0.000")
    assert metrics.ingest_lag(empty, dt.datetime(2024, 3, 8)).first()[0] == 0
    out = alerts.null_rate_monitor(empty, dt.datetime(2024, 3, 8)).first()
    assert (out.window_rows, out.null_rate_pct, out.fired) == (0, 0.0, False)


def test_range_is_inclusive_and_copies_count_once(spark):
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8)
    rows = [txn(1, ts=start), txn(2, ts=end), txn(3, ts=end + dt.timedelta(microseconds=1)), txn(4, ts=None), txn(1, ts=start)]
    assert metrics.total_transactions(txns_df(spark, rows), start, end).first()[0] == 2


def test_paging_with_shared_timestamps(spark):
    rows = [txn(i, risk="0.950") for i in range(1, 61)]
    al = alerts.detect_alerts(txns_df(spark, rows), accounts_df(spark, [10]))
    pages = alerts.alert_pages(al).collect()
    sizes = {}
    for r in pages:
        sizes[r.page_no] = sizes.get(r.page_no, 0) + 1
    assert sizes == {1: 50, 2: 10}
    ordered = sorted(pages, key=lambda r: (r.page_no, r.page_pos))
    assert [r.transaction_id for r in ordered] == list(range(1, 61))
    # the cursor form gives the same pages
    first = alerts.alerts_after(al, None, 50).collect()
    second = alerts.alerts_after(al, (first[-1].created_at, first[-1].transaction_id), 50).collect()
    assert [r.transaction_id for r in first + second] == list(range(1, 61))


def test_alert_message_and_payload(spark):
    al = alerts.detect_alerts(
        txns_df(spark, [txn(17, risk="0.912", merchant=None), txn(18, status="flagged", risk=None)]), accounts_df(spark, [10])
    )
    msgs = {r.transaction_id: r for r in alerts.alert_messages(al).collect()}
    assert msgs[17].message == "[ALERT] TXN#17 | risk=0.912"
    assert msgs[18].message == "[ALERT] TXN#18 | risk=NULL"
    payload = json.loads(msgs[17].payload)
    assert list(payload) == alerts.ALERT_FIELDS and payload["merchant"] is None and payload["full_name"] == "holder 10"


def test_delivery_retries_and_reports_failures(spark):
    al = alerts.detect_alerts(txns_df(spark, [txn(i, risk="0.950") for i in (1, 2, 3)]), accounts_df(spark, [10]))

    def flaky(tid, message, payload):
        # transaction 2 always fails; the others succeed at once
        if tid == 2:
            raise ConnectionError("refused")

    out = {r.transaction_id: r for r in alerts.deliver_alerts(alerts.alert_messages(al), flaky, 3, 0.0).collect()}
    assert out[1].delivered and out[1].attempts == 1
    assert not out[2].delivered and out[2].attempts == 3 and "refused" in out[2].error


def records_df(spark, values, topic="corebank.public.transactions"):
    rows = [
        (topic, 0, i, dt.datetime(2024, 3, 26, 0, 0, i), b"{}", None if v is None else v.encode("utf-8"))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.CHANGE_RECORD_SCHEMA)


def change(tid, op="c", ts=1711411200000, **fields):
    row = {"transaction_id": tid, "account_id": 10, "txn_type": "payment", "amount": 12.5, "status": "completed",
           "risk_score": 0.5, "created_at": "2024-03-26T00:00:00.000000Z"}
    row.update(fields)
    row.update({"__op": op, "__source_ts_ms": ts, "__table": "transactions", "__db": "ledger", "__deleted": "false"})
    return json.dumps(row, separators=(",", ":"))


def test_bad_messages_wrapped_and_bad_timestamps(spark):
    # made-up change records: one broken, one wrapped, one with an impossible timestamp, one tombstone
    values = [
        change(1),
        '{"transaction_id":2,"amount":',
        json.dumps({"schema": {"type": "struct"}, "payload": json.loads(change(3))}),
        change(4, created_at="2024-02-30T25:61:00Z"),
        None,
    ]
    parsed = ch.transaction_changes(records_df(spark, values)).orderBy("kafka_offset").collect()
    assert [r.kafka_offset for r in parsed] == [0, 1, 2, 3]
    assert [r.is_corrupt for r in parsed] == [False, True, False, False]
    assert parsed[2].transaction_id == 3 and parsed[1].transaction_id is None
    unwrapped = ch.unwrap_messages(records_df(spark, values)).orderBy("kafka_offset").collect()
    assert json.loads(unwrapped[2].row_json) == {k: v for k, v in json.loads(change(3)).items() if not k.startswith("__")}
    from txnlake.operators.cleaning import clean_stream_rows

    cleaned = clean_stream_rows(ch.valid_changes(ch.transaction_changes(records_df(spark, values))))
    assert {r.transaction_id: r.txn_timestamp for r in cleaned.collect()}[4] is None


def test_same_millisecond_tie_goes_to_later_offset_and_deletes_stick(spark):
    values = [
        change(1, "c", 1000, status="pending"),
        change(1, "u", 1000, status="completed"),  # same commit millisecond, later offset
        change(2, "c", 1000),
        json.dumps({"transaction_id": 2, "__op": "d", "__source_ts_ms": 3000}),  # key-only delete
        change(2, "u", 2000, status="reversed"),  # older than the delete, delivered after it
    ]
    parsed = cdc.typed_changes(ch.valid_changes(ch.transaction_changes(records_df(spark, values))), "transactions")
    target = txns_df(spark, [txn(2), txn(3)])
    fields = [n for n, _ in schemas.TRANSACTION_FIELDS]
    state = {r.transaction_id: r for r in cdc.apply_changes(target, parsed, "transaction_id", fields).collect()}
    assert set(state) == {1, 3}
    assert state[1].status == "completed"


def test_replays_collapse_but_distinct_changes_stay(spark):
    values = [change(1), change(1), change(1, status="flagged")]
    parsed = ch.valid_changes(ch.transaction_changes(records_df(spark, values)))
    kept = sorted(r.kafka_offset for r in cdc.drop_replays(parsed).collect())
    assert kept == [0, 2]


def test_envelope_takes_before_for_deletes(spark):
    # made-up connector events in the before/after envelope
    after = {"transaction_id": 5, "account_id": 10, "amount": 10.5, "status": "completed"}
    values = [
        json.dumps({"before": None, "after": after, "op": "c", "source": {"ts_ms": 100, "table": "transactions", "db": "ledger"}}),
        json.dumps({"before": after, "after": None, "op": "d", "source": {"ts_ms": 200, "table": "transactions", "db": "ledger"}}),
        json.dumps({"schema": {}, "payload": {"before": None, "after": after, "op": "u", "source": {"ts_ms": 150}}}),
        "{broken",
        None,
    ]
    rows = ch.flatten_envelope(records_df(spark, values), "transactions").orderBy("kafka_offset").collect()
    assert [(r.transaction_id, r["__op"], r["__source_ts_ms"], r["__deleted"], r.is_corrupt) for r in rows] == [
        (5, "c", 100, "false", False),
        (5, "d", 200, "true", False),
        (5, "u", 150, "false", False),
        (None, None, None, None, True),
    ]


def test_capture_lag_percentiles_match_brute_force(spark):
    import numpy as np

    from tests.conftest import data_dir
    from txnlake.plans import changes as change_jobs

    got = {(r.table_name, r.commit_hour): r for r in change_jobs.capture_lag(spark, data_dir("sf0.001")).collect()}
    records = ch.with_row_json(ch.route_changes(spark.read.parquet(f"{data_dir('sf0.001')}/cdc_messages.parquet")))
    rows = records.filter(~F.col("is_corrupt")).select(
        "table_name", "kafka_ts", F.get_json_object("row_json", "$.__source_ts_ms").cast("long").alias("ms")
    ).collect()
    groups = {}
    for r in rows:
        lag = (r.kafka_ts - dt.datetime(1970, 1, 1)).total_seconds() - r.ms / 1000
        hour = dt.datetime.fromtimestamp(r.ms // 3_600_000 * 3600, dt.timezone.utc).replace(tzinfo=None)
        groups.setdefault((r.table_name, hour), []).append(lag)
    assert set(groups) == set(got)
    for key, lags in groups.items():
        lags = np.sort(np.array(lags))
        assert got[key].records == len(lags)
        assert abs(got[key].max_lag_seconds - lags[-1]) < 1e-3
        # the reported median is a value whose rank is within one of the true median's
        rank = np.searchsorted(lags, got[key].median_lag_seconds - 1e-6)
        assert abs(rank - (len(lags) - 1) / 2) <= 1


def test_unwrapped_rows_are_compact_without_metadata(spark):
    # a made-up bare message with loose spacing and metadata in the middle
    value = '{ "transaction_id": 9,  "__op" : "u", "amount": 12.50, "__source_ts_ms": 5, "status": null }'
    row = ch.unwrap_messages(records_df(spark, [value])).first()
    assert row.row_json == '{"transaction_id":9,"amount":12.5,"status":null}'
    assert (row.op, row.commit_ms, row.is_deleted, row.is_corrupt) == ("u", 5, False, False)


def test_unwrap_round_trip_over_a_whole_export(spark):
    from tests.conftest import data_dir

    records = spark.read.parquet(f"{data_dir('sf0.001')}/cdc_messages.parquet")
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in ch.unwrap_messages(records).collect()}
    expected = {}
    for r in records.filter(F.col("value").isNotNull()).collect():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except ValueError:
            obj = None
        if isinstance(obj, dict) and isinstance(obj.get("payload"), dict) and "schema" in obj:
            obj = obj["payload"]
        expected[(r.topic, r.kafka_partition, r.kafka_offset)] = obj if isinstance(obj, dict) else None
    assert set(got) == set(expected)
    for k, obj in expected.items():
        if obj is None:
            assert got[k].is_corrupt
            continue
        assert not got[k].is_corrupt
        assert json.loads(got[k].row_json) == {f: v for f, v in obj.items() if not f.startswith("__")}
        assert got[k].op == obj.get("__op") and got[k].commit_ms == obj.get("__source_ts_ms")
