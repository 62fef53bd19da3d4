"""Rows that omit fields, loaded as the source database would insert them.

A row arrives as a JSON object. A field that it leaves out takes the default
that the source declares, or NULL where none is declared. A field sent as null stays NULL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas


def column_defaults(table: str, loaded_at: datetime | Column) -> dict[str, Column]:
    """The declared default of every column that has one, typed; times default to the load time."""
    types = dict(schemas.TABLE_FIELDS[table])
    values = {n: F.lit(v) for n, v in schemas.COLUMN_DEFAULTS[table].items()}
    values |= {n: loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at) for n in schemas.LOAD_TIMES[table]}
    return {n: v.cast(types[n]) for n, v in values.items() if n in types}


def complete_rows(rows: DataFrame, table: str, loaded_at: datetime | Column, json_col: str = "row_json") -> DataFrame:
    """The table's columns for each JSON object in ``json_col``, and ``defaulted``, the fields that a default filled.

    As with an insert, a text that isn't a JSON object, or a value that its
    column can't hold, fails the load; nothing is lost or changed silently.
    """
    fields = schemas.TABLE_FIELDS[table]
    defaults = column_defaults(table, loaded_at)
    wire = schemas.struct_of(schemas.wire_fields(fields))
    parsed = rows.select(
        F.from_json(json_col, wire, {"mode": "FAILFAST"}).alias("row"),
        F.coalesce(F.json_object_keys(json_col), F.raise_error(F.lit(f"a {table} row is not a JSON object"))).alias("sent"),
    )

    def omitted(name: str) -> Column:
        return ~F.array_contains("sent", name)

    columns = []
    for name, dtype in fields:
        value = F.col("row")[name].cast(dtype)
        columns.append((F.when(omitted(name), defaults[name]).otherwise(value) if name in defaults else value).alias(name))
    filled = F.array_compact(F.array(*[F.when(omitted(n), F.lit(n)) for n in defaults]))
    return parsed.select(*columns, filled.alias("defaulted"))


def default_uses(completed: DataFrame, table: str) -> DataFrame:
    """One row per field that a default filled: ``table_name``, ``row_id``, ``field_name`` and ``value`` as text."""
    names = [n for n in [*schemas.COLUMN_DEFAULTS[table], *schemas.LOAD_TIMES[table]] if n in completed.columns]
    texts = F.create_map(*[x for n in names for x in (F.lit(n), F.col(n).cast("string"))])
    return completed.select(
        F.lit(table).alias("table_name"),
        F.col(schemas.TABLE_KEYS[table]).alias("row_id"),
        F.explode("defaulted").alias("field_name"),
        texts.alias("texts"),
    ).select("table_name", "row_id", "field_name", F.col("texts")[F.col("field_name")].alias("value"))
