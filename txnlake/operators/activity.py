"""Account and rule analytics beyond the dashboards.

* :func:`payment_flows` - money sent and received per account from the
  payments table, where the house accounts sit on a large share of both sides.
* :func:`alert_flag_overlap` - how often each alert clause catches a
  transaction that investigators flagged, and how many flags no clause caught.
* :func:`capture_lag` - how long change records take from commit to the broker.
* :func:`flag_review_backlog` - flags still waiting for review, by reason and age.
* :func:`transaction_bursts` - accounts making several transactions in quick succession.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions import decimal_lit, exact_ratio, flag, is_status
from txnlake.operators.alerts import ALERT_RISK, LARGE_ALERT_AMOUNT, LARGE_ALERT_RISK
from txnlake.operators.relational import count_if, distinct_rows, join_dimension


def payment_flows(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account on either side of a payment: counts and sums sent and received,
    fees paid, failed payments, payments to itself, and whether the account exists.

    Each payment becomes one row per side (a narrow ``explode``), then a single
    partial aggregate per account: a hot account is combined in every task
    before the shuffle.
    """
    sides = F.array(
        F.struct(F.col("from_account").alias("account_id"), F.lit("out").alias("dir")),
        F.struct(F.col("to_account").alias("account_id"), F.lit("in").alias("dir")),
    )
    legs = payments.select(
        F.explode(sides).alias("leg"), "amount", "fee", "status", (F.col("from_account") == F.col("to_account")).alias("self")
    ).select("leg.account_id", "leg.dir", "amount", "fee", "status", "self")
    out, inc = F.col("dir") == "out", F.col("dir") == "in"
    per_account = legs.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        count_if(out).alias("sent_count"),
        F.coalesce(F.sum(F.when(out, F.col("amount"))), decimal_lit("0.00")).cast("decimal(25,2)").alias("sent_amount"),
        count_if(inc).alias("received_count"),
        F.coalesce(F.sum(F.when(inc, F.col("amount"))), decimal_lit("0.00")).cast("decimal(25,2)").alias("received_amount"),
        F.coalesce(F.sum(F.when(out, F.col("fee"))), decimal_lit("0.00")).cast("decimal(25,2)").alias("fees_paid"),
        count_if(out & is_status("failed")).alias("failed_sent"),
        count_if(out & flag(F.col("self"))).alias("self_payments"),
    )
    known = accounts.select("account_id").distinct().withColumn("known_account", F.lit(True))
    joined = join_dimension(per_account, known, "account_id", "left")
    return joined.withColumn("known_account", F.coalesce("known_account", F.lit(False)))


ALERT_CLAUSES = {
    "high_risk": lambda: flag(F.col("risk_score") >= decimal_lit(ALERT_RISK)),
    "large_and_risky": lambda: flag(
        (F.col("amount") >= decimal_lit(LARGE_ALERT_AMOUNT)) & (F.col("risk_score") >= decimal_lit(LARGE_ALERT_RISK))
    ),
    "flagged_status": lambda: is_status("flagged"),
}


def alert_flag_overlap(txns: DataFrame, fraud_flags: DataFrame) -> DataFrame:
    """Per alert clause (and for any clause, and for no clause): transactions
    matched, how many of them carry at least one fraud flag, and that share.

    The flagged ids are reduced to a distinct list and joined with a
    size-checked broadcast; the clause counts are one aggregate.
    """
    tx = distinct_rows(txns.select("transaction_id", "risk_score", "amount", "status"))
    flagged_ids = fraud_flags.filter(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    marked = join_dimension(tx, flagged_ids.withColumn("_flag", F.lit(True)), "transaction_id", "left")
    has_flag = F.col("_flag").isNotNull()
    clauses = {name: make() for name, make in ALERT_CLAUSES.items()}
    any_clause = F.lit(False)
    for c in clauses.values():
        any_clause = any_clause | c
    clauses["any_rule"] = any_clause
    clauses["no_rule"] = ~any_clause
    aggs = []
    for name, cond in clauses.items():
        aggs += [count_if(cond).alias(f"{name}__n"), count_if(cond & has_flag).alias(f"{name}__f")]
    wide = marked.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(f"{name}__n").alias("matched"), F.col(f"{name}__f").alias("flagged"))
                for name in clauses
            ]
        )
    )
    return wide.select(rows.alias("r")).select(
        "r.rule",
        "r.matched",
        "r.flagged",
        exact_ratio(F.col("r.flagged") * 100, F.col("r.matched"), 2).cast("decimal(5,2)").alias("flagged_pct"),
    )


def capture_lag(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per table and commit hour: records, median, 95th percentile and maximum
    seconds from commit to the broker.

    Percentiles are approximate (``percentile_approx``): an exact percentile
    would need every value of an hour in one task, the approximate one merges
    per-task sketches. With ``accuracy`` a, the rank error is at most 1/a.
    """
    lag = (F.unix_micros("kafka_ts") - F.col("__source_ts_ms") * 1000) / F.lit(1_000_000.0)
    timed = changes.filter(F.col("__source_ts_ms").isNotNull()).select(
        "table_name", F.date_trunc("hour", F.timestamp_millis("__source_ts_ms")).alias("commit_hour"), lag.alias("lag")
    )
    return timed.groupBy("table_name", "commit_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", 0.5, accuracy).alias("median_lag_seconds"),
        F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


AGE_BANDS = [(1, "under 1 day"), (7, "1 to 7 days"), (30, "7 to 30 days")]


def flag_review_backlog(fraud_flags: DataFrame, as_of) -> DataFrame:
    """Fraud flags not yet reviewed (``reviewed`` false or NULL), per reason and age band.

    Age is ``as_of`` minus the flag's ``created_at``: under 1 day, 1 to 7 days,
    7 to 30 days, over 30 days, or unknown without a time. Per group: open
    flags, distinct accounts affected and the oldest flag's time.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    age_days = (F.unix_micros(as_of_col) - F.unix_micros("created_at")) / F.lit(86_400_000_000.0)
    band = F.when(F.col("created_at").isNull(), "unknown")
    for limit, name in AGE_BANDS:
        band = band.when(age_days < limit, name)
    band = band.otherwise("over 30 days")
    open_flags = fraud_flags.filter(~F.coalesce(F.col("reviewed"), F.lit(False)))
    return open_flags.groupBy("flag_reason", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("open_flags"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("created_at").alias("oldest_flag"),
    )


def transaction_bursts(txns: DataFrame, gap: str = "10 minutes", least: int = 3) -> DataFrame:
    """Runs of at least ``least`` transactions of an account, each within ``gap`` of the one before.

    A burst is a session window. Its countries are gathered as a set, which the
    number of countries bounds. Rows without a time are left out.
    """
    fields = ["transaction_id", "account_id", "created_at", "amount", "status", "location_country"]
    timed = distinct_rows(txns.filter(F.col("created_at").isNotNull() & F.col("account_id").isNotNull()).select(fields))
    bursts = timed.groupBy("account_id", F.session_window("created_at", gap)).agg(
        F.min("created_at").alias("burst_start"),
        F.max("created_at").alias("burst_end"),
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        count_if(is_status("flagged")).alias("flagged_count"),
        F.size(F.collect_set("location_country")).cast("long").alias("country_count"),
    )
    return bursts.filter(F.col("txn_count") >= least).drop("session_window")
