"""Past states: every version of a keyed row, activity judged by the state of its moment, and records that can't be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.relational import broadcast_if_small, count_if, join_dimension
from txnlake.sources.changes import with_row_json

DAY_MS = 86_400_000


def versions(stored: DataFrame, changes: DataFrame, key: str, fields) -> DataFrame:
    """Every version of every row, with the time in which it held (``valid_from``, ``valid_to``).

    The stored row is a key's first version and has no ``valid_from``. Each
    change ends the version before it and, unless it is a delete, starts a new
    one. Of a key's changes with equal commit times the last delivered counts.

    Changes are ordered within days, and days within a key, so a key that
    changes all the time is spread over as many tasks as it has days.
    """
    values = F.struct("__op", *fields)
    sent = (
        changes.filter(F.col(key).isNotNull() & F.col("__source_ts_ms").isNotNull())
        .groupBy(F.col(key).alias("_key"), F.col("__source_ts_ms").alias("_at"))
        .agg(F.max(F.struct("kafka_offset", values.alias("row")))["row"].alias("_row"))
        .withColumn("_day", F.floor(F.col("_at") / DAY_MS))
    )
    first = stored.withColumn("__op", F.lit("r")).select(
        F.col(key).alias("_key"), F.lit(None).cast("long").alias("_at"), values.alias("_row"), F.lit(None).cast("long").alias("_day")
    )
    steps = first.unionByName(sent).withColumn("_new", (F.col("_row.__op") != "d").cast("int"))
    in_day = Window.partitionBy("_key", "_day").orderBy("_at")
    steps = steps.withColumns(
        {"_next": F.lead("_at").over(in_day), "_no": F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0))}
    )
    of_key = Window.partitionBy("_key").orderBy(F.col("_day").asc_nulls_first())
    days = (
        steps.groupBy("_key", "_day")
        .agg(F.sum("_new").alias("_n"), F.min("_at").alias("_first"))
        .select(
            F.col("_key").alias("_k"),
            F.col("_day").alias("_d"),
            F.lead("_first").over(of_key).alias("_later"),
            F.coalesce(F.sum("_n").over(of_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        )
    )
    joined = steps.filter("_new = 1").join(days, (F.col("_key") == F.col("_k")) & F.equal_null("_day", "_d"))
    until = F.coalesce("_next", "_later")
    return joined.select(
        F.col("_key").alias(key),
        (F.col("_before") + F.col("_no")).cast("int").alias("version_no"),
        *[F.col(f"_row.{f}").alias(f) for f in fields if f != key],
        F.timestamp_millis("_at").alias("valid_from"),
        F.timestamp_millis(until).alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def activity_while(txns: DataFrame, accounts: DataFrame, statuses, **join_options) -> DataFrame:
    """Transactions made while their account had one of ``statuses``, by the account's versions."""
    held = accounts.filter(F.col("status").isin(list(statuses))).select(
        "account_id", F.col("status").alias("account_status"), F.col("valid_from").alias("status_from"), "valid_to"
    )
    in_time = (F.col("status_from").isNull() | (F.col("created_at") >= F.col("status_from"))) & (
        F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))
    )
    timed = txns.filter(F.col("created_at").isNotNull())
    return join_dimension(timed, held, "account_id", "inner", **join_options).filter(in_time).drop("valid_to")


def outdated_rows(records: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Per row with unreadable change records: how many, the latest, and whether no later record mended it.

    A record that repeats an earlier value of its key is a replay and does not
    count. Only records of the keys in ``unreadable`` are parsed.
    """
    row = ["topic", "msg_key"]
    keys, _ = broadcast_if_small(unreadable.select(row).distinct())
    related = with_row_json(records.filter(F.col("value").isNotNull()).join(keys, row, "left_semi"))
    counted = related.groupBy(*row, "table_name", "is_corrupt", F.sha2("value", 256)).agg(
        F.min("kafka_offset").alias("at"), F.min_by("kafka_ts", "kafka_offset").alias("time")
    )
    bad = F.col("is_corrupt")
    per_row = counted.groupBy(*row, "table_name").agg(
        count_if(bad).alias("unreadable_records"),
        F.max(F.when(bad, F.col("time"))).alias("last_unreadable"),
        F.max(F.when(bad, F.col("at"))).alias("_bad"),
        F.max(F.when(~bad, F.col("at"))).alias("_good"),
    )
    return per_row.select(
        "table_name",
        F.col("msg_key").cast("string").alias("row_key"),
        "unreadable_records",
        "last_unreadable",
        (~F.coalesce(F.col("_good") > F.col("_bad"), F.lit(False))).alias("is_outdated"),
    )
