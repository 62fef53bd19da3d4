"""Folder exports, NULL places in change fingerprints, odd times and shorter retries; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions import parse_utc
from txnlake.operators.alerts import AlertCursor, next_page
from txnlake.operators.cdc import payload_fingerprint
from txnlake.operators.quality import check_constraints
from txnlake.sinks import append_batch, append_batches
from txnlake.sources.changes import parse_changes
from txnlake.sources.tables import SourceTables
from txnlake.streaming import silver
from tests.conftest import data_dir


def test_fingerprint_tells_where_the_null_is(spark):
    rows = spark.createDataFrame([("food", None), (None, "food"), ("food", None)], "a string, b string")
    assert rows.select(payload_fingerprint(["a", "b"])).distinct().count() == 2


def test_only_whole_timestamps_parse(spark):
    rows = spark.createDataFrame([("12:30",), ("2024",), ("2024-03-01T10:00:00Z",), ("2024-03-01 10:00:00.5+01:00",)], "t string")
    assert [r.ok for r in rows.select(parse_utc("t").isNotNull().alias("ok")).collect()] == [False, False, True, True]


def test_a_retry_with_fewer_partitions_replaces_the_batch(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string")
    append_batch(rows, path, 0, ["day"])
    append_batch(rows, path, 1, ["day"])
    append_batch(rows.filter("n = 1"), path, 1, ["day"])
    assert sorted((r.batch_id, r.n) for r in spark.read.parquet(path).collect()) == [(0, 1), (0, 2), (1, 1)]


def test_a_folder_export_is_streamed_whole(spark, tmp_path):
    records = spark.read.parquet(f"{data_dir('sf0.001')}/cdc_messages.parquet")
    records.repartition(3).write.parquet(str(tmp_path / "cdc_messages.parquet"))
    stream = SourceTables(spark, str(tmp_path)).change_records_stream()
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start(str(tmp_path / "out"))
    )
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).agg(F.count("*")).first()[0] == records.count()


def test_retried_batches_with_fewer_rows_leave_nothing_old(spark, tmp_path):
    path = str(tmp_path / "batches")
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "a", 1)], "n int, day string, batch_id int")
    append_batches(rows, path, ["day"])
    append_batches(rows.filter("n = 2"), path, ["day"])
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [2, 3]
    append_batches(rows.withColumn("batch_id", F.col("batch_id") + 1), path, ["day"])  # one batch is new, one known
    assert sorted((r.batch_id, r.n) for r in spark.read.parquet(path).collect()) == [(0, 2), (1, 1), (1, 2), (2, 3)]
    folders = {tuple(p.relative_to(path).parts[:2]) for p in (tmp_path / "batches").rglob("*.parquet")}
    assert folders == {("batch_id=0", "day=b"), ("batch_id=1", "day=a"), ("batch_id=1", "day=b"), ("batch_id=2", "day=a")}


def test_a_repeated_primary_key_is_marked_once(spark):
    fields = [(n, t.simpleString()) for n, t in schemas.TABLE_FIELDS["accounts"]]
    rows = spark.createDataFrame([(7, "a@x"), (7, "b@x"), (8, "b@x")], "account_id long, email string")
    rows = rows.select(*[F.col(n) if n in rows.columns else F.lit(None).cast(t).alias(n) for n, t in fields])
    got = check_constraints(rows, "accounts", {}).select("account_id", F.filter("reasons", lambda r: r.startswith("dup")))
    assert sorted(map(tuple, got.collect())) == [(7, []), (7, ["duplicate:account_id"]), (8, ["duplicate:email"])]


def test_text_fields_with_other_values_are_null(spark):
    value = '{"account_id": 1, "full_name": 12, "email": "\\"status\\": 3", "status": null, "country": {"a": 1}}'
    row = spark.createDataFrame([("x.accounts", 0, 1, None, value)], "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    got = parse_changes(row.withColumn("value", F.col("value").cast("binary")), "accounts").first()
    assert (got.account_id, got.full_name, got.email, got.status, got.country) == (1, None, '"status": 3', None, None)


def test_changes_that_differ_in_an_added_field_stay_apart(spark):
    def message(channel):
        return '{"payload": {"txn_channel": "%s"}}' % channel

    rows = spark.createDataFrame([(message("app"),), (message("web"),), (message("web"),)], "raw_json string")
    rows = rows.withColumns({n: F.lit(None).cast("string") for n in silver.PAYLOAD})
    assert silver.with_change_identity(rows).select("_change_fp").distinct().count() == 2


def test_a_page_that_fails_to_deliver_comes_again(spark, tmp_path):
    alerts = spark.sql("select timestamp'2024-01-01' as created_at, id as transaction_id from range(3)")
    cursor = AlertCursor(spark, str(tmp_path / "cursor"))

    def broken(page):
        raise OSError("no route")

    with pytest.raises(OSError):
        next_page(alerts, cursor, 2, broken)
    assert [r.transaction_id for r in next_page(alerts, cursor, 2)] == [0, 1]
    assert [r.transaction_id for r in next_page(alerts, cursor, 2)] == [2]
