"""Physical plans: filters reach the scan, no cartesian products, Python only for delivery,
and the skew-safe join paths agree with a plain join."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_edge_cases import accounts_df, txn, txns_df
from txnlake.operators import quality
from txnlake.operators.relational import join_dimension, salted_join
from txnlake.plans import changes, quality as quality_jobs, reports, streams

START, END = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_range_filter_and_columns_reach_the_scan(spark):
    text = plan(reports.dash_total_transactions(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "ReadSchema: struct<transaction_id:bigint,created_at:timestamp>" in text


BATCH_JOBS = [
    reports.mart_account_risk_profile,
    reports.mart_transaction_summary,
    reports.dash_high_risk_transactions,
    reports.dash_top_risky_accounts,
    reports.detect_alerts,
    quality_jobs.check_constraints_txns,
    quality_jobs.check_constraints_accounts,
    quality_jobs.orphan_references,
    quality_jobs.run_data_tests,
    changes.apply_changes,
    changes.drop_replays,
    changes.schema_drift,
    streams.audit_silver,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_and_no_python(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in text, bad


def test_salted_join_matches_plain_join(spark):
    # account 10 is hot: most rows point to it
    rows = [txn(i, account=10) for i in range(1, 40)] + [txn(100 + i, account=i % 3 + 11) for i in range(9)] + [txn(200, account=99)]
    fact = txns_df(spark, rows).select("transaction_id", "account_id")
    dim = accounts_df(spark, [10, 11, 12, 13]).select("account_id", "full_name")
    for how in ("inner", "left", "left_anti", "left_semi"):
        want = sorted(map(tuple, fact.join(dim, "account_id", how).collect()), key=str)
        got = sorted(map(tuple, salted_join(fact, dim, "account_id", how, min_rows=5, buckets=4).collect()), key=str)
        assert got == want, how
        forced = join_dimension(fact, dim, "account_id", how, max_broadcast_rows=1, hot_key_rows=5)
        assert sorted(map(tuple, forced.collect()), key=str) == want, how


def test_copies_are_marked_after_the_first(spark):
    rows = [txn(1)] * 4 + [txn(2, risk="1.500", account=99)] + [txn(None)]
    parents = {"accounts": accounts_df(spark, [10]), "transactions": txns_df(spark, rows)}
    out = quality.check_constraints(txns_df(spark, rows), "transactions", parents).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.transaction_id, []).append(tuple(r.reasons))
    assert sorted(by_id[1]) == [(), ("duplicate:transaction_id",), ("duplicate:transaction_id",), ("duplicate:transaction_id",)]
    assert by_id[2] == [("check:risk_score", "fk:account_id")]
    assert by_id[None] == [("null:transaction_id",)]


def test_email_duplicates_keep_the_smallest_id(spark):
    acc = accounts_df(spark, [5, 3, 9]).withColumn("email", F.lit("same@example.com"))
    out = {r.account_id: list(r.reasons) for r in quality.check_constraints(acc, "accounts", {}).collect()}
    assert out == {3: [], 5: ["duplicate:email"], 9: ["duplicate:email"]}


def test_marts_and_alerts_agree_on_the_salted_path(spark):
    """With the broadcast bound forced to one row, the joins take the salted shuffle path."""
    from txnlake.operators import alerts, marts
    from txnlake.operators.staging import stage_accounts, stage_transactions
    from txnlake.sources.tables import SourceTables

    t = SourceTables(spark, data_dir("sf0.01"))
    accounts = stage_accounts(t.accounts)
    forced = {"max_broadcast_rows": 1, "hot_key_rows": 50}
    key = lambda r: tuple(str(x) for x in r)
    for build in (marts.account_risk_profile, marts.transaction_summary):
        staged = stage_transactions(t.transactions)
        plain = sorted(build(staged, accounts).collect(), key=key)
        salted = sorted(build(staged, accounts, **forced).collect(), key=key)
        assert plain == salted, build.__name__
    plain = sorted(alerts.detect_alerts(t.transactions, t.accounts).collect(), key=key)
    salted = sorted(alerts.detect_alerts(t.transactions, t.accounts, **forced).collect(), key=key)
    assert plain == salted


def test_required_columns_are_checked_in_one_scan(spark):
    text = plan(quality_jobs.check_not_null(spark, data_dir("sf0.001")))
    assert text.count("FileScan") == 2  # transactions and accounts
