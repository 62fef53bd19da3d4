"""Change-data-capture feeds: routing, unwrapping and typed parsing.

A change record carries one row change of a source table as UTF-8 JSON: either
the flat row plus the connector's metadata fields (``__op``, ``__source_ts_ms``,
``__table``, ``__db``, ``__deleted``), or the same row wrapped as
``{"schema": ..., "payload": row}``. Tombstones (NULL value) follow deletes and
carry nothing. Everything here is a projection or filter, so it runs the same
on a batch DataFrame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake import schemas

RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]

# Matches one metadata field and its scalar value inside a compact JSON object.
_METADATA_FIELD = r'"__(?:op|source_ts_ms|table|db|deleted)"\s*:\s*(?:"(?:[^"\\]|\\.)*"|[^,}]*)'


def read_change_stream(spark: SparkSession, format: str = "kafka", options=None) -> DataFrame:
    """Subscribe to the change topics from the earliest offset.

    With Kafka the records arrive with ``topic``, ``partition``, ``offset``,
    ``timestamp``, ``key`` and ``value``; they are renamed to the record columns
    used everywhere else. Lost offsets (retention) do not fail the query.
    """
    reader = spark.readStream.format(format)
    opts = {"startingOffsets": "earliest", "failOnDataLoss": "false"} if format == "kafka" else {}
    opts.update(options or {})
    for k, v in opts.items():
        reader = reader.option(k, v)
    df = reader.load()
    if format == "kafka":
        df = df.select(
            F.col("topic"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"),
            F.col("key").alias("msg_key"),
            F.col("value"),
        )
    return df


def table_of(topic="topic") -> Column:
    """The source table of a record: the last dot-separated part of its topic."""
    return F.substring_index(F.col(topic) if isinstance(topic, str) else topic, ".", -1)


def route_changes(records: DataFrame, tables=None) -> DataFrame:
    """Keep the records of subscribed tables (tombstones included) and name the table."""
    tables = list(tables or schemas.SUBSCRIBED_TABLES)
    return records.withColumn("table_name", table_of()).filter(F.col("table_name").isin(tables))


def split_by_table(records: DataFrame, tables=None) -> dict:
    """One DataFrame per subscribed table; together they hold each subscribed record once."""
    routed = route_changes(records, tables)
    return {t: routed.filter(F.col("table_name") == t) for t in (tables or schemas.SUBSCRIBED_TABLES)}


def for_table(records: DataFrame, table: str) -> DataFrame:
    """Records of one table's topic that carry a value (tombstones dropped)."""
    return records.filter(F.col("topic").endswith("." + table) & F.col("value").isNotNull())


def with_row_json(records: DataFrame) -> DataFrame:
    """Add ``raw_json`` (the value text), ``row_json`` (the row, unwrapped from a
    schema/payload envelope), ``row_keys`` (its top-level field names) and
    ``is_corrupt`` (the value is not a JSON object)."""
    return (
        records.withColumn("raw_json", F.col("value").cast("string"))
        .withColumn("_top_keys", F.json_object_keys("raw_json"))
        .withColumn(
            "_wrapped",
            F.coalesce(
                F.array_contains("_top_keys", "schema")
                & F.array_contains("_top_keys", "payload")
                & F.ltrim(F.get_json_object("raw_json", "$.payload")).startswith("{"),
                F.lit(False),
            ),
        )
        .withColumn(
            "row_json",
            F.when(F.col("_wrapped"), F.get_json_object("raw_json", "$.payload")).when(
                F.col("_top_keys").isNotNull(), F.col("raw_json")
            ),
        )
        .withColumn("row_keys", F.when(F.col("_wrapped"), F.json_object_keys("row_json")).otherwise(F.col("_top_keys")))
        .withColumn("is_corrupt", F.col("_top_keys").isNull())
        .drop("_top_keys", "_wrapped")
    )


def strip_metadata(row_json) -> Column:
    """The row's JSON without the connector's metadata fields, order and values kept."""
    c = F.col(row_json) if isinstance(row_json, str) else row_json
    without_inner = F.regexp_replace(c, r"\s*,\s*" + _METADATA_FIELD, "")
    return F.regexp_replace(without_inner, r"(\{)\s*" + _METADATA_FIELD + r"\s*,?\s*", "$1")


def unwrap_messages(records: DataFrame) -> DataFrame:
    """Flatten change records into rows with change metadata.

    ``row_json`` is the row as compact JSON (field order and values kept)
    without the metadata fields. Tombstones are dropped; a value that is not a
    JSON object is kept and marked ``is_corrupt`` with NULL derived columns.
    """
    meta = T.StructType([T.StructField(n, t) for n, t in schemas.CHANGE_METADATA_FIELDS])
    df = with_row_json(records.filter(F.col("value").isNotNull()))
    m = F.from_json("row_json", meta)
    op = m["__op"]
    return df.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        strip_metadata(F.get_json_object("row_json", "$")).alias("row_json"),
        op.alias("op"),
        m["__table"].alias("table_name"),
        m["__db"].alias("db"),
        m["__source_ts_ms"].alias("commit_ms"),
        F.when(~F.col("is_corrupt"), F.coalesce((m["__deleted"] == "true") | (op == "d"), F.lit(False))).alias(
            "is_deleted"
        ),
        "is_corrupt",
    )


def _other_than_text(names) -> Column:
    """Whether one of these fields of ``row_json`` holds a number, boolean, array or object."""
    return F.col("row_json").rlike(rf'"(?:{"|".join(names)})"\s*+:\s*+(?!"|null)')


def parse_changes(records: DataFrame, table: str, evolved: bool = False, keep=RECORD_COLUMNS) -> DataFrame:
    """Typed change rows of one table from its topic's records.

    Each declared field takes the JSON field of the same name; a missing or
    mistyped field is NULL and never fails the job. Timestamps stay text here
    (as sent) so the caller decides how strictly to parse them. Columns:
    ``keep`` + the table's fields (+ the evolved fields) + metadata +
    ``raw_json``, ``row_json``, ``row_keys``, ``is_corrupt``.
    """
    fields = schemas.wire_fields(schemas.TABLE_FIELDS[table])
    if evolved and table == "transactions":
        fields = fields + schemas.EVOLVED_TRANSACTION_FIELDS
    fields = fields + schemas.CHANGE_METADATA_FIELDS
    row_schema = T.StructType([T.StructField(n, t) for n, t in fields])
    texts = [n for n, t in fields if isinstance(t, T.StringType)]
    # The JSON reader turns any value into text, so other values of text fields are looked for apart.
    df = with_row_json(for_table(records, table)).withColumn("_mistyped", _other_than_text(texts))
    parsed = F.from_json("row_json", row_schema)

    def field(name: str) -> Column:
        if name not in texts:
            return parsed[name]
        return F.when(F.col("_mistyped") & _other_than_text([name]), None).otherwise(parsed[name])

    return df.select(
        *keep,
        *[field(n).alias(n) for n, _ in fields],
        "raw_json",
        "row_json",
        "row_keys",
        "is_corrupt",
    )


def transaction_changes(records: DataFrame, evolved: bool = True) -> DataFrame:
    """Parsed transaction changes, corrupt records included (flagged)."""
    return parse_changes(records, "transactions", evolved=evolved)


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col("is_corrupt"))


def flatten_envelope(records: DataFrame, table: str) -> DataFrame:
    """Flatten change events still in the capture connector's before/after envelope.

    An event carries ``before``, ``after``, ``op`` and ``source`` (``ts_ms``,
    ``table``, ``db``); the row is ``after``, or ``before`` for a delete. The
    result has the same flat columns as an unwrapped feed: the table's fields
    plus ``__op``, ``__source_ts_ms``, ``__table``, ``__db`` and ``__deleted``.
    Tombstones (NULL value) are dropped; unparsable events are kept with
    ``is_corrupt``.
    """
    row = T.StructType([T.StructField(n, t) for n, t in schemas.wire_fields(schemas.TABLE_FIELDS[table])])
    envelope = T.StructType(
        [
            T.StructField("before", row),
            T.StructField("after", row),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField(
                "source",
                T.StructType(
                    [
                        T.StructField("ts_ms", T.LongType()),
                        T.StructField("table", T.StringType()),
                        T.StructField("db", T.StringType()),
                    ]
                ),
            ),
        ]
    )
    text = F.col("value").cast("string")
    payload = F.coalesce(F.get_json_object(text, "$.payload"), text)
    e = F.from_json(payload, envelope)
    op = e["op"]
    chosen = F.when(op == "d", e["before"]).otherwise(e["after"])
    return (
        records.filter(F.col("value").isNotNull())
        .select(
            *RECORD_COLUMNS,
            chosen.alias("_row"),
            op.alias("__op"),
            F.coalesce(e["source"]["ts_ms"], e["ts_ms"]).alias("__source_ts_ms"),
            e["source"]["table"].alias("__table"),
            e["source"]["db"].alias("__db"),
            F.when(op.isNotNull(), F.when(op == "d", "true").otherwise("false")).alias("__deleted"),
            F.json_object_keys(text).isNull().alias("is_corrupt"),
        )
        .select(*RECORD_COLUMNS, "_row.*", "__op", "__source_ts_ms", "__table", "__db", "__deleted", "is_corrupt")
    )
