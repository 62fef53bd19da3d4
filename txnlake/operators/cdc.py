"""Change-log operators: replay removal, op filtering, newest change per key
and merging changes into a keyed state.

Every per-key step is an aggregate (``max`` of a struct ordered by commit time
and offset), not a window: aggregates are combined inside each task before the
shuffle, so a key with a huge number of changes never lands whole in one task.
The result of a merge is the same for any order or repetition of the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions import parse_utc
from txnlake.operators.relational import distinct_rows

VERSION = ["__source_ts_ms", "kafka_offset"]
ALL_OPS = ["c", "u", "d", "r"]
LOG_OPS = ["c", "u", "r"]


def filter_ops(changes: DataFrame, ops=LOG_OPS) -> DataFrame:
    """Changes whose ``__op`` is in ``ops`` (exact); NULL ops never pass."""
    return changes.filter(F.col("__op").isin(list(ops)))


def payload_fingerprint(fields) -> Column:
    """A 96-bit fingerprint of the payload fields (NULL equals NULL).

    Used with the key, commit time and op to tell replays from distinct
    changes: two distinct changes of one row committed in the same millisecond
    with the same op collide only with probability about 2^-96.
    """
    cols = [F.col(c) for c in fields]
    cols += [c.isNull() for c in cols]  # the hashes skip NULLs, so their places are hashed as well
    return F.concat_ws(":", F.xxhash64(*cols).cast("string"), F.hash(*cols).cast("string"))


def drop_replays(changes: DataFrame, key: str = "transaction_id", fields=None) -> DataFrame:
    """One row per distinct change: (key, commit time, op, partition, first offset).

    Two changes are the same when key, commit time, op and every payload field
    are equal; replays of a change share its partition. A hash aggregate keyed
    on the identity keeps the smallest offset, collapsing copies inside each
    task before the shuffle, which carries only the identity and the offset.
    """
    fields = fields or payload_columns(changes, key)
    return changes.groupBy(key, "__source_ts_ms", "__op", payload_fingerprint(fields).alias("_fp"), "kafka_partition").agg(
        F.min("kafka_offset").alias("kafka_offset")
    ).drop("_fp")


def payload_columns(changes: DataFrame, key: str) -> list:
    """Payload fields of a parsed change table (everything but record and metadata columns)."""
    skip = {"topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value", "raw_json", "row_json",
            "row_keys", "is_corrupt", key} | set(schemas.CHANGE_METADATA)
    return [c for c in changes.columns if c not in skip]


def latest_per_key(changes: DataFrame, key: str | list[str], cols=None, order=VERSION) -> DataFrame:
    """The newest change of every key (one column or several): greatest (commit time, offset).

    Returns ``key`` plus ``order`` plus ``cols`` of the chosen change. Deletes
    can be the newest change and are returned. Rows with a NULL key are dropped.
    """
    keys = [key] if isinstance(key, str) else key
    cols = [c for c in (cols or []) if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols])).alias("_best")
    for k in keys:
        changes = changes.filter(F.col(k).isNotNull())
    return (
        changes.groupBy(*keys)
        .agg(best)
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + cols])
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: str, fields) -> DataFrame:
    """Merge changes into a table: the newest change per key decides.

    A delete removes the key; any other op replaces the row whole or inserts
    it; an unmatched delete does nothing; keys without changes stay. The target
    is older than every change. ``fields`` are the table's columns, already
    typed in ``changes``.
    """
    latest = latest_per_key(changes, key, ["__op"] + [f for f in fields if f != key])
    upserts = latest.filter(F.col("__op") != "d").select(*fields)
    kept = target.join(latest.select(key), key, "left_anti").select(*fields)
    return kept.unionByName(upserts)


def typed_changes(parsed: DataFrame, table: str, extra=()) -> DataFrame:
    """Parsed changes with the table's declared types (timestamps parsed as UTC)."""
    cols = []
    for name, dtype in schemas.TABLE_FIELDS[table]:
        cols.append(parse_utc(name).alias(name) if dtype.typeName() == "timestamp" else F.col(name))
    return parsed.select("kafka_partition", "kafka_offset", *cols, "__op", "__source_ts_ms", *extra)


def snapshot_as_changes(table: DataFrame, as_of, key: str = "transaction_id") -> DataFrame:
    """Existing rows as snapshot-read (``r``) changes committed at ``as_of``."""
    ts = F.lit(as_of).cast("timestamp")
    return distinct_rows(table, key).withColumns({"__op": F.lit("r"), "__source_ts_ms": F.unix_millis(ts)})


def touch_updated_at(target: DataFrame, changes: DataFrame, now, key: str = "account_id", fields=None) -> DataFrame:
    """Upsert account changes, stamping every matched account's ``updated_at`` with ``now``.

    This is what the source's update trigger does. Unmatched changes are
    inserted with their own ``updated_at``.
    """
    fields = fields or [n for n, _ in schemas.ACCOUNT_FIELDS]
    latest = latest_per_key(filter_ops(changes, LOG_OPS), key, [f for f in fields if f != key])
    matched = target.select(key).withColumn("_matched", F.lit(True))
    stamped = latest.join(matched, key, "left").withColumn(
        "updated_at", F.when(F.col("_matched"), F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))
    )
    kept = target.join(latest.select(key), key, "left_anti")
    return kept.select(*fields).unionByName(stamped.select(*fields))
