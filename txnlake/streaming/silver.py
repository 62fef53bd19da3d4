"""Silver: the cleaned change log and the current transaction state.

``silver_log`` is append-only: one enriched row per kept change (ops c, u, r
with a positive amount), replays removed however far apart they arrive.
``silver_current`` holds one row per live transaction, rebuilt or merged from
the change log with deletes kept as hidden markers so that a late, older
update cannot bring a deleted row back.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.functions import parse_utc
from txnlake.operators import cdc
from txnlake.operators.cleaning import clean_stream_rows, enrich
from txnlake.operators.evolution import with_defaults
from txnlake.operators.relational import distinct_rows, join_dimension
from txnlake.sinks import KeyedTable
from txnlake.streaming.bronze import TXN_WIRE_FIELDS, _with_trigger

LOG_COLUMNS = (
    [n for n, _ in TXN_WIRE_FIELDS]
    + ["__op", "__source_ts_ms", "txn_timestamp", "risk_tier", "is_large_transaction", "txn_hour", "txn_date",
       "is_after_hours", "processed_at"]
)
PAYLOAD = [n for n, _ in TXN_WIRE_FIELDS if n != "transaction_id"]
REPLAY_KEY = ["transaction_id", "__source_ts_ms", "__op", "_change_fp"]


ADDED = [n for n, _ in schemas.EVOLVED_TRANSACTION_FIELDS]


def with_added_fields(bronze: DataFrame) -> DataFrame:
    """Add the fields that transactions gained later, read from the kept message text."""
    row = ", ".join(f"{n}: string" for n in ADDED)
    message = F.from_json("raw_json", f"struct<{row}, payload: struct<{row}>>")
    return bronze.withColumns({n: F.coalesce(message["payload"][n], message[n]) for n in ADDED})


def with_change_identity(changes: DataFrame) -> DataFrame:
    """Add ``_change_fp``: with id, commit time and op it identifies a change."""
    return with_added_fields(changes).withColumn("_change_fp", cdc.payload_fingerprint(PAYLOAD + ADDED)).drop(*ADDED)


def log_candidates(bronze: DataFrame) -> DataFrame:
    """Changes that belong in the log: ops c, u, r with a positive amount."""
    return with_change_identity(cdc.filter_ops(bronze, cdc.LOG_OPS).filter(F.col("amount") > 0))


def log_rows(changes: DataFrame, now=None) -> DataFrame:
    """Clean and enrich deduplicated changes into change-log rows."""
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return enrich(clean_stream_rows(changes), now=stamp).select(LOG_COLUMNS)


def silver_log_batch(bronze: DataFrame, now=None) -> DataFrame:
    """The whole change log computed in one batch job from all of Bronze.

    Removing rows that are identical in id, commit time, op and the whole
    payload is replay removal; it runs as a hash aggregate.
    """
    candidates = cdc.filter_ops(bronze, cdc.LOG_OPS).filter(F.col("amount") > 0)
    identity = [n for n, _ in TXN_WIRE_FIELDS] + ["__op", "__source_ts_ms"] + ADDED
    return log_rows(with_added_fields(candidates).select(identity).distinct(), now)


def start_silver_log(bronze_stream: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Stream Bronze into the change log, partitioned by ``txn_date``.

    Replays are dropped by a stateful deduplication on the change identity,
    checkpointed with the query, so copies in different batches are caught.
    The file sink commits each batch once through its log: a retried batch is
    not written twice, and a downstream stream reading ``path`` sees every
    committed file exactly once.
    """
    deduped = log_candidates(bronze_stream).dropDuplicates(REPLAY_KEY)
    writer = (
        log_rows(deduped)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("txn_date")
    )
    return _with_trigger(writer, trigger).start(path)


def log_schema(spark: SparkSession):
    """Schema of the change log (derived from the projection, never inferred from files)."""
    from txnlake.streaming.bronze import BRONZE_SCHEMA

    return log_rows(spark.createDataFrame([], BRONZE_SCHEMA).withColumn("_change_fp", F.lit(""))).schema


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(log_schema(spark)).parquet(path).select(LOG_COLUMNS)


def read_log_stream(spark: SparkSession, path: str, options=None) -> DataFrame:
    reader = spark.readStream.schema(log_schema(spark))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(path)


# ------------------------------------------------------------ current state

TXN_FIELDS = [n for n, _ in schemas.TRANSACTION_FIELDS]
CURRENT_COLUMNS = (
    [n for n in TXN_FIELDS if n != "created_at"]
    + ["device_fingerprint", "txn_channel", "txn_timestamp", "risk_tier", "is_large_transaction", "txn_hour",
       "txn_date", "is_after_hours", "is_weekend", "processed_at"]
)
STATE_EXTRA_FIELDS = [
    *(T.StructField(n, t) for n, t in schemas.EVOLVED_TRANSACTION_FIELDS),
    T.StructField("__op", T.StringType()),
    T.StructField("__source_ts_ms", T.LongType()),
    T.StructField("kafka_offset", T.LongType()),
]
STATE_EXTRA = [f.name for f in STATE_EXTRA_FIELDS]
# State op of a newest change whose time does not parse: the pre-capture row shows through.
UNUSABLE = "_unusable"


def _start_rows(txns: DataFrame) -> DataFrame:
    """The pre-capture table as state rows, copies included: older than every change (no version)."""
    return txns.select(
        *TXN_FIELDS,
        F.lit(None).cast("string").alias("device_fingerprint"),
        F.lit("app").alias("txn_channel"),
        F.lit("r").alias("__op"),
        F.lit(None).cast("long").alias("__source_ts_ms"),
        F.lit(None).cast("long").alias("kafka_offset"),
    )


def changes_from_bronze(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows as parsed changes, with the evolved fields read from the kept message text."""
    keys = F.json_object_keys("row_json")
    evolved = F.from_json("row_json", "device_fingerprint string, txn_channel string")
    return (
        bronze_rows.filter(~F.col("is_corrupt"))
        .withColumn(
            "row_json",
            F.when(
                F.coalesce(F.array_contains(F.json_object_keys("raw_json"), "payload"), F.lit(False)),
                F.get_json_object("raw_json", "$.payload"),
            ).otherwise(F.col("raw_json")),
        )
        .withColumn("row_keys", keys)
        .withColumn("_ev", evolved)
        .withColumn("device_fingerprint", F.col("_ev.device_fingerprint"))
        .withColumn("txn_channel", F.col("_ev.txn_channel"))
        .drop("_ev")
    )


def change_state_rows(changes: DataFrame) -> DataFrame:
    """The newest change per transaction as a state row.

    A newest non-delete change whose time does not parse becomes an
    ``_unusable`` marker: it still outranks older changes, and the pre-capture
    row (if any) is what shows.
    """
    latest = cdc.latest_per_key(
        cdc.filter_ops(changes, cdc.ALL_OPS),
        "transaction_id",
        ["__op"] + [n for n in TXN_FIELDS if n != "transaction_id"] + ["device_fingerprint", "txn_channel", "row_keys"],
    )
    latest = with_defaults(latest, {"txn_channel": "app"}).withColumn("created_at", parse_utc("created_at"))
    unusable = (F.col("__op") != "d") & F.col("created_at").isNull()
    return latest.withColumn("__op", F.when(unusable, F.lit(UNUSABLE)).otherwise(F.col("__op"))).select(
        *TXN_FIELDS, *STATE_EXTRA
    )


def merge_state(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """State rows (delete and unusable markers included) after newer ones came in.

    Per id the row with the greatest (commit time, offset) wins, so an older
    change never replaces a newer one, whatever order batches arrive in. If the
    rows' buckets are given in ``_bucket``, each task ends up with those of few buckets.
    """
    keys = [c for c in ("_bucket", "transaction_id") if c in state.columns]
    columns = [*keys, *[c for c in TXN_FIELDS + STATE_EXTRA if c not in keys]]
    both = state.select(columns).unionByName(incoming.select(columns))
    # Hardly any id has several rows here, so they are sent to their id's task before anything is sorted.
    newest = cdc.latest_per_key(both.repartitionByRange(*keys), keys, columns)
    return newest.withColumn("txn_date", F.to_date("created_at"))


def visible_rows(state: DataFrame, txns: DataFrame, now=None) -> DataFrame:
    """Live rows of the state, cleaned and enriched; markers hidden.

    Ids whose newest change was unusable show their pre-capture row. Rows
    without a time are dropped; NULL amount and risk become 0.
    """
    shown = state.filter(~F.col("__op").isin("d", UNUSABLE))
    fallback_ids = state.filter(F.col("__op") == UNUSABLE).select("transaction_id")
    fallback = _start_rows(distinct_rows(join_dimension(txns, fallback_ids, "transaction_id", "left_semi")))
    live = shown.select(*TXN_FIELDS, *STATE_EXTRA).unionByName(fallback).filter(F.col("created_at").isNotNull())
    cleaned = live.withColumns(
        {
            "txn_timestamp": F.col("created_at"),
            "amount": F.coalesce("amount", F.lit(Decimal("0.00"))).cast("decimal(15,2)"),
            "risk_score": F.coalesce("risk_score", F.lit(Decimal("0.000"))).cast("decimal(4,3)"),
        }
    )
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return enrich(cleaned, now=stamp, weekend=True).select(CURRENT_COLUMNS)


def current_state(spark: SparkSession, path: str) -> KeyedTable:
    """The stored state: one row per transaction, markers included, in files divided by ``txn_date``."""
    wide = T.StructType([*schemas.struct_of(schemas.TRANSACTION_FIELDS).fields, *STATE_EXTRA_FIELDS])
    return KeyedTable(spark, path, "transaction_id", wide.add("txn_date", T.DateType()), partition_by="txn_date")


def advance_state(spark: SparkSession, txns: DataFrame, changes: DataFrame, path: str, version: int) -> None:
    """Write state ``version`` = the version before it (or the pre-capture table) merged with ``changes``.

    Only buckets that hold a changed transaction are read and rewritten.
    """
    table = current_state(spark, path)
    table.merge(version, change_state_rows(changes), merge_state, start=_start_rows(txns), arranged=True)


def read_current(spark: SparkSession, path: str, txns: DataFrame):
    """Live rows of the newest complete state version (``None`` before the first)."""
    state = current_state(spark, path).read()
    return None if state is None else visible_rows(state.drop("txn_date"), txns)


def backfill_silver_current(spark: SparkSession, txns: DataFrame, changes: DataFrame, path: str, version: int) -> DataFrame:
    """Create or advance ``silver_current`` in one batch job and return its live rows.

    The state keeps delete and unusable markers with their change versions and
    is partitioned by ``txn_date`` (markers without a time fall in the NULL
    partition).
    """
    advance_state(spark, txns, changes, path, version)
    return read_current(spark, path, txns)


def start_current_state(
    bronze_stream: DataFrame, txns: DataFrame, path: str, checkpoint: str, trigger=None, follow=None
) -> StreamingQuery:
    """Keep ``silver_current`` up to date from the Bronze stream, one version per batch.

    ``follow(before, after, batch_id)`` is called after each merge with the live
    rows of the rewritten buckets as they were and as they are. A retried batch
    calls it again with the same rows.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        advance_state(spark, txns, changes_from_bronze(batch), path, version)
        if follow is not None:
            before, after = current_state(spark, path).rewritten(version)
            follow(visible_rows(before.drop("txn_date"), txns), visible_rows(after.drop("txn_date"), txns), batch_id)

    writer = bronze_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def drop_replays_within(changes_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Bounded-state replay removal for a stream.

    The watermark is on commit time (an update to an old row has an old
    ``created_at`` but a new commit time). State is kept only while the
    watermark allows, and a copy later than the watermark is discarded, so this
    trades completeness for bounded state; ``start_silver_log`` keeps all.
    """
    valid = changes_stream.filter(~F.col("is_corrupt")).withColumn("commit_ts", F.timestamp_millis("__source_ts_ms"))
    return (
        with_change_identity(valid)
        .withWatermark("commit_ts", delay)
        .dropDuplicatesWithinWatermark(REPLAY_KEY)
        .select("kafka_partition", "kafka_offset", "transaction_id", "__op", "__source_ts_ms", "commit_ts")
    )
