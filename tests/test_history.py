"""Versions of rows, blocked accounts, bursts and moved risk over made-up rows."""

from pyspark.sql import functions as F

from txnlake.operators.activity import transaction_bursts
from txnlake.operators.history import activity_while, versions
from txnlake.operators.marts import risk_movement

DAY = 86_400_000


def test_versions_number_through_days_and_deletes(spark):
    stored = spark.createDataFrame([(1, "active")], "account_id long, status string")
    sent = [
        (1, "frozen", "u", DAY, 5),
        (1, "replayed", "u", DAY, 4),
        (1, None, "d", DAY + 10, 6),
        (1, "active", "c", 3 * DAY, 7),
        (2, "closed", "c", 5, 8),
    ]
    changes = spark.createDataFrame(sent, "account_id long, status string, __op string, __source_ts_ms long, kafka_offset long")
    got = versions(stored, changes, "account_id", ["account_id", "status"]).select(
        "account_id", "version_no", "status", F.unix_millis("valid_from"), F.unix_millis("valid_to"), "is_current"
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "active", None, DAY, False),
        (1, 2, "frozen", DAY, DAY + 10, False),
        (1, 3, "active", 3 * DAY, None, True),
        (2, 1, "closed", 5, None, True),
    ]


def test_only_the_status_of_the_moment_counts(spark):
    txns = spark.sql("select id transaction_id, 1L account_id, timestamp_seconds(id * 10) created_at from range(4)")
    accounts = spark.sql(
        "select 1L account_id, 'frozen' status, timestamp_seconds(10) valid_from, timestamp_seconds(20) valid_to"
        " union all select 1L, 'active', timestamp_seconds(20), null"
    )
    for options in ({}, {"max_broadcast_rows": 0, "hot_key_rows": 2}):
        assert [r.transaction_id for r in activity_while(txns, accounts, ["frozen"], **options).collect()] == [1]


def test_a_gap_of_exactly_the_limit_stays_in_the_burst(spark):
    rows = [(1, 0), (1, 0), (2, 600), (3, 1200), (4, 1801), (5, 1802)]
    txns = spark.createDataFrame(rows, "transaction_id long, at long").select(
        "transaction_id",
        F.lit(7).alias("account_id"),
        F.timestamp_seconds("at").alias("created_at"),
        F.lit("1.00").cast("decimal(15,2)").alias("amount"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("location_country"),
    )
    burst = transaction_bursts(txns).first()
    assert (burst.txn_count, str(burst.total_amount), burst.country_count) == (3, "3.00", 0)


def test_risk_movement_names_every_case(spark):
    fields = "account_id long, account_risk_tier string, avg_risk_score decimal(4,3), total_transactions long"
    before = spark.createDataFrame([(1, "low_risk", None, 1), (2, "high_risk", None, 1), (3, "low_risk", None, 1)], fields)
    after = spark.createDataFrame([(1, "medium_risk", None, 1), (2, "low_risk", None, 2), (4, "low_risk", None, 1)], fields)
    got = {r.account_id: r.movement for r in risk_movement(before, after).collect()}
    assert got == {1: "up", 2: "down", 3: "gone", 4: "new"}
