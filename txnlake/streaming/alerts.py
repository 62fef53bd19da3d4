"""Continuous alerting: one alert per risky transaction, never twice.

Transactions stream in, the alert rule filters them, a stateful deduplication
on ``transaction_id`` (checkpointed) keeps re-reads and copies from alerting
again, and a stream-static join adds the account holder. Each trigger writes
its alerts under the batch id (a retried batch replaces itself), optionally
hands them to a sender, and records the silence and null-rate monitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.operators import alerts as al
from txnlake.sinks import append_batch
from txnlake.sinks.tables import filesystem
from txnlake.streaming.bronze import _with_trigger

ALERT_COLUMNS = al.ALERT_FIELDS + ["message", "payload"]


def alert_candidates(txn_stream: DataFrame, accounts: DataFrame) -> DataFrame:
    fields = [c for c in al.ALERT_FIELDS if c != "full_name"]
    risky = txn_stream.filter(al.alert_rule()).select(fields)
    holders = accounts.select("account_id", "full_name")
    # Joined first: a transaction whose account is still missing may alert when it is read again.
    return risky.join(holders, "account_id", "inner").select(al.ALERT_FIELDS).dropDuplicates(["transaction_id"])


def render(alerts: DataFrame) -> DataFrame:
    return alerts.select(*al.ALERT_FIELDS, al.alert_message().alias("message"), al.alert_payload().alias("payload"))


def start_alerts(
    txn_stream: DataFrame,
    accounts: DataFrame,
    path: str,
    checkpoint: str,
    trigger=None,
    send=None,
    monitored=None,
    attempts: int = 3,
    retry_delay: float = 1.0,
) -> StreamingQuery:
    """Raise alerts continuously into ``path``/alerts.

    ``send`` (optional) receives every new alert; delivery statuses go to
    ``path``/deliveries. ``monitored`` (optional) opens the
    transactions table; each trigger calls it, so the silence and null-rate
    monitors see rows added since, and writes to ``path``/monitors.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rendered = render(batch).persist()
        try:
            append_batch(rendered, f"{path}/alerts", batch_id)
            if send is not None:
                statuses = al.deliver_alerts(rendered, send, attempts, retry_delay)
                append_batch(statuses, f"{path}/deliveries", batch_id)
        finally:
            rendered.unpersist()
        if monitored is not None:
            now, txns = F.current_timestamp(), monitored()
            silence = al.silence_monitor(txns, now).select(
                F.lit("silence").alias("monitor"), F.col("fired"), F.col("recent_count").cast("double").alias("measure")
            )
            nulls = al.null_rate_monitor(txns, now).select(
                F.lit("null_rate").alias("monitor"), F.col("fired"), F.col("null_rate_pct").alias("measure")
            )
            append_batch(silence.unionByName(nulls).withColumn("checked_at", now), f"{path}/monitors", batch_id)

    writer = alert_candidates(txn_stream, accounts).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def read_alerts(spark, path: str) -> DataFrame:
    """All alerts raised so far; an empty table before the first."""
    types = {n: t.simpleString() for n, t in schemas.TRANSACTION_FIELDS}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in ALERT_COLUMNS)
    files, folder = filesystem(spark, f"{path}/alerts")
    if not files.exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/alerts").select(ALERT_COLUMNS)
