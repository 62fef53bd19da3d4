"""Schema evolution of the change feed.

Messages are parsed against a declared schema, and the raw message text is
kept beside the typed columns, so fields that the schema does not know yet are
not lost. Added columns widen the stored tables (old rows get NULL or the
column's declared default); a changed type is an error, never a silent cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake import schemas
from txnlake.sources.changes import route_changes, with_row_json


class SchemaChangeError(ValueError):
    """A column changed its type between two versions of a schema."""


def present(field: str, keys: str = "row_keys"):
    """True when the message carries ``field`` (even as JSON null)."""
    return F.coalesce(F.array_contains(F.col(keys), field), F.lit(False))


def with_defaults(changes: DataFrame, defaults: dict) -> DataFrame:
    """Fill each column of ``defaults`` whose key is absent from the message.

    A key present with JSON null stays NULL. Defaults are given as Python
    values and cast to the column's type.
    """
    cols = {}
    for name, value in defaults.items():
        dtype = changes.schema[name].dataType
        cols[name] = F.when(present(name), F.col(name)).otherwise(F.lit(value).cast(dtype))
    return changes.withColumns(cols)


def schema_diff(before: T.StructType, after: T.StructType) -> dict:
    """Added and removed columns between two versions; raises on a type change."""
    old = {f.name: f.dataType for f in before.fields}
    new = {f.name: f.dataType for f in after.fields}
    changed = [n for n in old if n in new and old[n] != new[n]]
    if changed:
        raise SchemaChangeError(f"type changed for {changed}")
    return {"added": [n for n in new if n not in old], "removed": [n for n in old if n not in new]}


def widen(df: DataFrame, target: T.StructType, defaults=None) -> DataFrame:
    """Bring stored rows to a wider schema: missing columns get their default or NULL."""
    defaults = defaults or {}
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            if df.schema[f.name].dataType != f.dataType:
                raise SchemaChangeError(f"type changed for {f.name}")
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(cols)


def declared_fields(table: str) -> list:
    return [n for n, _ in schemas.TABLE_FIELDS[table]] + schemas.CHANGE_METADATA


def schema_drift(records: DataFrame, tables=None) -> DataFrame:
    """Fields that arrive in messages but are not declared for their table.

    Per (table_name, field_name): how many messages carry it and the first and
    last broker time seen. Only undeclared keys are exploded, so the shuffle
    carries one row per drifting field occurrence, pre-aggregated per task.
    """
    tables = list(tables or schemas.SUBSCRIBED_TABLES)
    routed = with_row_json(route_changes(records.filter(F.col("value").isNotNull()), tables)).filter(~F.col("is_corrupt"))
    declared = F.create_map(
        *[x for t in tables for x in (F.lit(t), F.array(*[F.lit(n) for n in declared_fields(t)]))]
    )
    known = F.element_at(declared, F.col("table_name"))
    extra = F.filter("row_keys", lambda k: ~F.array_contains(known, k))
    return (
        routed.select("table_name", "kafka_ts", F.explode(F.array_distinct(extra)).alias("field_name"))
        .groupBy("table_name", "field_name")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.min("kafka_ts").alias("first_seen"),
            F.max("kafka_ts").alias("last_seen"),
        )
    )


# How the variant reader names the JSON types; every other name is a number.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def type_changes(records: DataFrame, tables=None) -> DataFrame:
    """Fields that were sent with more than one JSON type, with the use of each type.

    A field that turns from number to text would be read as NULL from then on.
    Per (table_name, field_name, json_type): how many messages carry it and the
    first and last commit. Nulls have no type. Declared and unknown fields both
    count. The types of all fields are counted in one aggregate that tasks
    combine before the shuffle.
    """
    routed = with_row_json(route_changes(records.filter(F.col("value").isNotNull()), tables)).filter(~F.col("is_corrupt"))
    commit = F.from_json("row_json", "__source_ts_ms long")["__source_ts_ms"]
    rows = routed.select("table_name", commit.alias("ms"), F.try_parse_json("row_json").alias("row"))
    fields = rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("row").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in JSON_TYPES.items()], F.lit("number"))
    seen = (
        fields.filter(kind != "VOID")
        .groupBy("table_name", F.col("key").alias("field_name"), named.alias("json_type"))
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.timestamp_millis(F.min("ms")).alias("first_commit"),
            F.timestamp_millis(F.max("ms")).alias("last_commit"),
        )
    )
    types = F.count(F.lit(1)).over(Window.partitionBy("table_name", "field_name"))  # at most five rows each
    return seen.withColumn("_types", types).filter("_types > 1").drop("_types")


def fields_before_after(changes: DataFrame, cutover_ms) -> DataFrame:
    """Fields present only before or only after a cut-over commit time.

    Each message contributes its top-level field names with a side flag; the
    per-field aggregate is partial, so the shuffle holds one row per field and
    task.
    """
    side = F.when(F.col("__source_ts_ms") < F.lit(cutover_ms), "before").when(
        F.col("__source_ts_ms") >= F.lit(cutover_ms), "after"
    )
    names = changes.select(side.alias("side"), F.explode("row_keys").alias("field_name")).filter(F.col("side").isNotNull())
    seen = names.groupBy("field_name").agg(
        F.max(F.col("side") == "before").alias("_b"), F.max(F.col("side") == "after").alias("_a")
    )
    return seen.filter(F.col("_a") != F.col("_b")).select(
        "field_name", F.when(F.col("_a"), "added").otherwise("removed").alias("change_kind")
    )
