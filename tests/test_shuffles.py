"""What jobs over large tables send between tasks and hold in them, read from their plans."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnlake.operators import cdc, relational
from txnlake.operators.copies import copy_differences
from txnlake.operators.relational import distinct_rows
from txnlake.plans import changes, models, quality, reports, streams
from txnlake.plans.common import tables
from txnlake.streaming import silver

BY_ID = "Exchange hashpartitioning(transaction_id#"
KEYED_BY_ID = r"HashAggregate\(keys=\[[^\]]*transaction_id#"


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        quality.check_constraints_txns,
        changes.snapshot_as_changes,
        reports.mart_fraud_metrics,
        reports.stage_transactions,
        models.fraud_model_scores,
    ],
)
def test_scans_hold_no_rows_to_look_for_copies(spark, monkeypatch, job):
    monkeypatch.setattr(reports, "_publish", lambda spark, name, df, target=None: df)
    frame, stored = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, eager=True: stored.append(plan(df)) or checkpoint(df, eager))
    lines = "\n".join([plan(job(spark, data_dir("sf0.001"))), *stored]).splitlines()
    below = [after for line, after in zip(lines, lines[1:]) if re.search(KEYED_BY_ID, line)]
    assert below
    assert all("HashAggregate" in line or BY_ID in line for line in below)


def test_parts_of_large_tables_hold_a_fixed_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "LARGE_TABLE_ROWS", 1000, raising=False)
    monkeypatch.setattr(relational, "ROWS_PER_PART", 100, raising=False)
    ids = spark.range(2000).withColumnRenamed("id", "transaction_id")
    once = distinct_rows(ids.union(ids))
    assert once.count() == 2000
    assert once.rdd.getNumPartitions() == 40


def test_refreshed_profiles_send_no_merged_transactions_by_id(spark, monkeypatch):
    written, write = [], changes.write_version
    monkeypatch.setattr(changes, "write_version", lambda df, *args: written.append(plan(df)) or write(df, *args))
    changes.refresh_risk_profiles(spark, data_dir("sf0.001"))
    assert BY_ID not in written[-1]


def test_comparing_copies_groups_by_no_wide_column(spark):
    source = spark.range(50).withColumn("note", F.lit("made up for the test"))
    copy = source.filter("id <> 7").withColumn("note", F.when(F.col("id") == 9, "other").otherwise(F.col("note")))
    found = copy_differences(source, copy, "id")
    assert {tuple(r) for r in found.collect()} == {(7, "missing"), (9, "changed")}
    assert not [keys for keys in re.findall(r"Aggregate\(keys=\[(.*?)\]", plan(found)) if "note" in keys]


def test_published_models_remove_copies_once(spark, monkeypatch):
    written, write = [], streams.create_or_overwrite
    monkeypatch.setattr(streams, "create_or_overwrite", lambda df, path: written.append(plan(df)) or write(df, path))
    streams.publish_models(spark, data_dir("sf0.001"))
    assert sum(BY_ID in p for p in written) == 1


def test_merging_the_current_state_shuffles_rows_once(spark):
    start = silver._start_rows(tables(spark, data_dir("sf0.001")).transactions)
    assert plan(silver.merge_state(start, start)).count("Exchange") == 1


def test_storing_the_current_state_shuffles_rows_once(spark, monkeypatch, tmp_path):
    frame, written = type(spark.range(1)), []
    write = frame.write
    monkeypatch.setattr(frame, "write", property(lambda df: written.append(plan(df)) or write.fget(df)))
    txns = tables(spark, data_dir("sf0.001")).transactions
    silver.advance_state(spark, txns, changes._txn_changes(spark, data_dir("sf0.001")), str(tmp_path), 1)
    rows, _ = written  # the second is the index
    assert rows.split("InMemoryTableScan")[0].count("Exchange") == 1


def test_applying_changes_shuffles_the_table_once(spark):
    t = tables(spark, data_dir("sf0.001")).transactions
    news = t.withColumns({"__op": F.lit("u"), "__source_ts_ms": F.lit(1), "kafka_offset": F.lit(1)})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = plan(cdc.apply_changes(distinct_rows(t), news, "transaction_id", t.columns))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert merged.count("Exchange") == 3  # the table, and the newest changes to leave out and to add


@pytest.mark.parametrize(
    "job",
    [
        reports.mart_fraud_metrics,
        reports.stage_transactions,
        models.fraud_model_scores,
    ],
)
def test_large_tables_are_searched_for_copies_in_fixed_parts(spark, monkeypatch, job):
    monkeypatch.setattr(relational, "LARGE_TABLE_ROWS", 10)
    monkeypatch.setattr(reports, "_publish", lambda spark, name, df, target=None: df)
    assert "REPARTITION_BY_NUM" in plan(job(spark, data_dir("sf0.001")))
