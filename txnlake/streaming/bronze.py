"""Bronze: the raw transaction change table.

Every record of the transactions topic with a value becomes one row: the
declared fields typed (a missing or mistyped field is NULL), the original
``created_at`` text, the change metadata, the full message text (so fields the
schema does not know yet are kept) and ``is_corrupt`` for unparsable messages.
Replays are kept; Silver removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.functions import parse_utc
from txnlake.sources import changes as ch

TXN_WIRE_FIELDS = schemas.wire_fields(schemas.TRANSACTION_FIELDS)
BRONZE_SCHEMA = T.StructType(
    [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())]
    + [T.StructField(n, t) for n, t in TXN_WIRE_FIELDS]
    + [
        T.StructField("__op", T.StringType()),
        T.StructField("__source_ts_ms", T.LongType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("is_corrupt", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()


def bronze_rows(records: DataFrame, now=None) -> DataFrame:
    """The Bronze projection of change records (batch or stream)."""
    parsed = ch.parse_changes(records, "transactions", keep=["kafka_partition", "kafka_offset"])
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        *[n for n, _ in TXN_WIRE_FIELDS],
        "__op",
        "__source_ts_ms",
        "raw_json",
        "is_corrupt",
        stamp.alias("ingested_at"),
        F.to_date(parse_utc("created_at")).alias("event_date"),
    )


def start_bronze(records: DataFrame, path: str, checkpoint: str, trigger=None, format: str = "parquet") -> StreamingQuery:
    """Append parsed changes to Bronze, partitioned by ``event_date``.

    The file sink commits each batch once through its own log, so a batch
    retried after a failure is not written twice, and readers of ``path`` see
    only committed files.
    """
    writer = (
        bronze_rows(records)
        .writeStream.format(format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
    )
    writer = _with_trigger(writer, trigger)
    return writer.start(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(BRONZE_COLUMNS)


def read_bronze_stream(spark: SparkSession, path: str, options=None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(path)


def _with_trigger(writer, trigger):
    """``trigger`` is None (run what is available, then stop) or a dict for ``DataStreamWriter.trigger``."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(**trigger)
