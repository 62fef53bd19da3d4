"""Parallel scans of a relational source split on a numeric key.

The key range is cut into ``n`` stripes; the first also takes NULL keys and
everything below the lower bound, the last everything above the upper bound,
so no row is lost or read twice whatever the bounds. Each stripe is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stripe_bounds(lower: int, upper: int, n: int) -> list:
    """Inner boundaries of ``n`` stripes over ``[lower, upper]``."""
    n = max(1, min(n, upper - lower + 1)) if upper >= lower else 1
    step = (upper - lower + 1) / n
    return sorted({lower + int(step * i) for i in range(1, n)})


def stripe_predicates(column: str, bounds: list) -> list:
    """SQL predicates covering every value of ``column`` exactly once (NULL in the first)."""
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def even_bounds(df: DataFrame, column: str, n: int) -> list:
    """Inner boundaries of ``n`` stripes with about equally many rows each, however the keys are clustered."""
    cuts = df.approxQuantile(column, [i / n for i in range(1, n)], 1 / (8 * n)) if n > 1 else []
    return sorted({int(cut) for cut in cuts})


def read_source_table(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int, properties=None
) -> DataFrame:
    """Scan a JDBC table in ``num_partitions`` parallel stripes of ``column``.

    The bounds come from a ``min``/``max`` query that the database answers; the
    stripes are pushed down as WHERE clauses, one connection per task.
    """
    props = dict(properties or {})
    bounds_df = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props)
    row = bounds_df.first()
    if row is None or row[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    preds = stripe_predicates(column, stripe_bounds(int(row[0]), int(row[1]), num_partitions))
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def read_in_stripes(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """The same striped scan over a table Spark reads directly (e.g. an export).

    Each stripe is a filtered scan whose predicate reaches the file reader, so
    row groups outside the stripe are skipped.
    """
    preds = stripe_predicates(column, even_bounds(df, column, num_partitions))
    parts = [df.filter(F.expr(p)) for p in preds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
