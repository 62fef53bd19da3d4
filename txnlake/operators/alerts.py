"""Fraud alerts: detection, paging, rendering, delivery and health monitors.

An alert is a risky transaction joined to its account holder. Alerts are paged
in (created_at, transaction_id) order with a cursor on both columns, so alerts
that share a timestamp are neither skipped nor repeated. Delivery hands each
rendered alert to a caller-supplied sender on the executors.
"""

from __future__ import annotations

import json
import time
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions import after, decimal_lit, flag, is_status
from txnlake.operators.relational import count_if, distinct_rows, with_account
from txnlake.session import checkpoint_root
from txnlake.sinks.tables import filesystem

ALERT_RISK = Decimal("0.850")
LARGE_ALERT_AMOUNT = Decimal("5000.00")
LARGE_ALERT_RISK = Decimal("0.600")
PAGE_SIZE = 50

ALERT_FIELDS = [
    "transaction_id",
    "account_id",
    "full_name",
    "txn_type",
    "amount",
    "merchant",
    "status",
    "risk_score",
    "is_international",
    "location_city",
    "location_country",
    "device_type",
    "created_at",
]


def alert_rule(risk=ALERT_RISK, large=LARGE_ALERT_AMOUNT, large_risk=LARGE_ALERT_RISK) -> Column:
    """risk >= ``risk``; or amount >= ``large`` with risk >= ``large_risk``; or flagged."""
    r, a = F.col("risk_score"), F.col("amount")
    return (
        flag(r >= decimal_lit(risk))
        | flag((a >= decimal_lit(large)) & (r >= decimal_lit(large_risk)))
        | is_status("flagged")
    )


def detect_alerts(txns: DataFrame, accounts: DataFrame, risk=ALERT_RISK, large=LARGE_ALERT_AMOUNT,
                  large_risk=LARGE_ALERT_RISK, **join_options) -> DataFrame:
    """One row per alerting transaction whose account exists, with the holder's name."""
    fields = [c for c in ALERT_FIELDS if c != "full_name"]
    risky = distinct_rows(txns.filter(alert_rule(risk, large, large_risk)).select(fields))
    return with_account(risky, accounts, {"full_name": "full_name"}, "inner", **join_options).select(ALERT_FIELDS)


def ordered_positions(df: DataFrame, order: list, partitions: int = None) -> DataFrame:
    """Add ``position`` (1, 2, ...) following a global order, without one-task sorting.

    Rows are range-partitioned and sorted within each range; a row's position is
    its place inside its range plus the number of rows in all earlier ranges.
    Only the per-range counts (one row per range) are combined globally. The
    partitioned data is checkpointed so both passes see the same ranges.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn("position", F.col("_offset") + F.col("_local") + 1)
        .drop("_range", "_local", "_offset")
    )


def alert_pages(alerts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Number every alert with its page and place, oldest first, ``page_size`` a page.

    Equal to repeatedly taking the first ``page_size`` alerts strictly after a
    (created_at, transaction_id) cursor. Alerts without a timestamp never page.
    """
    timed = alerts.filter(F.col("created_at").isNotNull()).select("transaction_id", "created_at")
    pos = ordered_positions(timed, [F.col("created_at").asc(), F.col("transaction_id").asc()])
    return pos.select(
        "transaction_id",
        "created_at",
        (F.floor((F.col("position") - 1) / page_size) + 1).cast("int").alias("page_no"),
        (F.pmod(F.col("position") - 1, F.lit(page_size)) + 1).cast("int").alias("page_pos"),
    )


def alerts_after(alerts: DataFrame, cursor=None, limit: int | None = PAGE_SIZE) -> DataFrame:
    """The first ``limit`` alerts strictly after ``cursor`` = (created_at, transaction_id); all, unordered, if None."""
    timed = alerts.filter(F.col("created_at").isNotNull())
    if cursor is not None:
        ts, tid = cursor
        ts_col = F.lit(ts).cast("timestamp")
        timed = timed.filter(
            (F.col("created_at") > ts_col) | ((F.col("created_at") == ts_col) & (F.col("transaction_id") > tid))
        )
    if limit is None:
        return timed
    return timed.orderBy(F.col("created_at").asc(), F.col("transaction_id").asc()).limit(limit)


class AlertCursor:
    """A paging cursor kept in a small JSON table so a restart resumes after the last page.

    Each move adds a row and the furthest one counts, so a crash while saving
    leaves the previous cursor in place.
    """

    SCHEMA = "created_at timestamp, transaction_id long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self):
        files, path = filesystem(self.spark, self.path)
        if not files.exists(path):
            return None
        moves = self.spark.read.schema(self.SCHEMA).json(self.path).filter("created_at is not null")
        furthest = moves.agg(F.max(F.struct("created_at", "transaction_id")).alias("at")).first()["at"]
        return None if furthest is None else tuple(furthest)

    def save(self, cursor) -> None:
        self.spark.createDataFrame([cursor], self.SCHEMA).coalesce(1).write.mode("append").json(self.path)


def next_page(alerts: DataFrame, cursor: AlertCursor, limit: int = PAGE_SIZE, deliver=None) -> list:
    """Fetch the next page after the stored cursor, hand it to ``deliver``, then move the cursor past it.

    If ``deliver`` raises or the job dies in it, the same page comes again.
    """
    page = alerts_after(alerts, cursor.load(), limit).collect()
    if page:
        if deliver is not None:
            deliver(page)
        last = page[-1]
        cursor.save((last.created_at, last.transaction_id))
    return page


def alert_message(tid="transaction_id", risk="risk_score") -> Column:
    """'[ALERT] TXN#<id> | risk=<risk to 3 places>', with 'NULL' for a missing risk."""
    risk_text = F.coalesce(F.col(risk).cast("decimal(38,3)").cast("string"), F.lit("NULL"))
    return F.concat(F.lit("[ALERT] TXN#"), F.col(tid).cast("string"), F.lit(" | risk="), risk_text)


def alert_payload(fields=ALERT_FIELDS) -> Column:
    """A JSON object of the alert fields; NULLs are written as JSON null."""
    return F.to_json(
        F.struct(*[F.col(c) for c in fields]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    return alerts.select("transaction_id", alert_message().alias("message"), alert_payload().alias("payload"))


DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("delivered", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def deliver_alerts(messages: DataFrame, send, attempts: int = 3, retry_delay: float = 1.0) -> DataFrame:
    """Hand each message to ``send(transaction_id, message, payload)`` on the executors.

    Up to ``attempts`` tries, ``retry_delay`` seconds apart. A failure is
    reported in the status row and does not stop the other alerts. A task may
    be retried after sending, so delivery is at least once: senders should use
    the transaction id as an idempotency key.
    """

    def run(batches):
        for pdf in batches:
            out = []
            for tid, message, payload in zip(pdf["transaction_id"], pdf["message"], pdf["payload"]):
                error = None
                delivered = False
                tries = 0
                while tries < attempts and not delivered:
                    tries += 1
                    try:
                        send(int(tid), message, payload)
                        delivered = True
                    except Exception as exc:  # the sender's failure is the alert's status
                        error = f"{type(exc).__name__}: {exc}"
                        if tries < attempts:
                            time.sleep(retry_delay)
                out.append((int(tid), tries, delivered, None if delivered else error))
            yield pd.DataFrame(out, columns=["transaction_id", "attempts", "delivered", "error"])

    _ship_by_value()
    return messages.select("transaction_id", "message", "payload").mapInPandas(run, DELIVERY_SCHEMA)


def _ship_by_value() -> None:
    """Send this module's functions to executors by value, so delivery works
    where the package is not installed on the workers."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def accept_all(transaction_id: int, message: str, payload: str) -> None:
    """A sender that accepts every alert (a dry run of delivery)."""
    json.loads(payload)


def http_post_sender(url: str, timeout: float = 10.0):
    """A sender that posts ``{"text": message, "alert": payload}`` to a webhook URL."""

    def send(transaction_id: int, message: str, payload: str) -> None:
        import urllib.request

        body = json.dumps({"text": message, "alert": json.loads(payload)}).encode("utf-8")
        req = urllib.request.Request(
            url,
            data=body,
            headers={"Content-Type": "application/json", "Idempotency-Key": str(transaction_id)},
        )
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            if resp.status >= 300:
                raise RuntimeError(f"HTTP {resp.status}")

    return send


def silence_monitor(txns: DataFrame, as_of, seconds: int = 60) -> DataFrame:
    """Fires when no transaction was created in the ``seconds`` before ``as_of``."""
    recent = distinct_rows(txns.filter(after("created_at", as_of, seconds)).select("transaction_id"))
    return recent.agg(F.count(F.lit(1)).alias("recent_count")).withColumn("fired", F.col("recent_count") == 0)


def null_rate_monitor(txns: DataFrame, as_of, minutes: int = 5, threshold_pct: float = 10.0) -> DataFrame:
    """Fires when more than ``threshold_pct`` % of the trailing window lacks a risk score."""
    window = distinct_rows(
        txns.filter(after("created_at", as_of, minutes * 60)).select("transaction_id", "risk_score")
    )
    agg = window.agg(
        F.count(F.lit(1)).alias("window_rows"), count_if(F.col("risk_score").isNull()).alias("_nulls")
    )
    pct = F.coalesce(F.try_divide(F.col("_nulls") * 100.0, F.col("window_rows")), F.lit(0.0))
    return agg.select("window_rows", pct.alias("null_rate_pct")).withColumn("fired", F.col("null_rate_pct") > threshold_pct)
