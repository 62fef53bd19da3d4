"""Joins, copy removal and ordered limits that hold up under skew.

Transactions are heavily skewed by account (a house account can carry a large
share of all rows), so joins to the account dimension never rely on the key
spreading evenly: a dimension is broadcast only after its row count has been
checked against a bound, and beyond that bound the hot keys are salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension shipped to every task, in estimated bytes after projection.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Conservative bytes per value when estimating a row's size (strings are padded generously).
_VALUE_BYTES = {"string": 64, "binary": 64, "decimal": 16, "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4}
# A join key with at least this many fact rows is split over several tasks.
HOT_KEY_ROWS = 1_000_000
SALT_BUCKETS = 32
# Tables with more rows than this are looked through for copies in parts of a fixed number of rows.
LARGE_TABLE_ROWS = 4_000_000
ROWS_PER_PART = 250_000


def distinct_rows(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Drop exported copies of rows: copies are identical, so identical rows go.

    ``df`` must still hold ``key`` (rows equal in the key are copies). Removing
    identical rows plans as a hash aggregate keyed on the projected columns, so
    nothing is sorted (keeping the first row per key instead would need a
    sort-based aggregate). Rows are sent to the task of their key first: copies
    are rare, and merging them inside the scan would hold nearly every row of a
    file split in memory. Large tables are sent in parts of about
    ``ROWS_PER_PART`` rows, since parts sized by their bytes as sent can be many
    times larger in memory. Apply filters and projections first; they
    give the same answer on every copy, so the shuffle carries only the
    surviving columns and rows.
    """
    if key not in df.columns:
        raise ValueError(f"{key} must be kept to tell copies apart")
    rows = df.count()
    if rows <= LARGE_TABLE_ROWS:
        return df.repartition(key).distinct()
    # With fewer parts than other shuffles have, a join on the key would send the rows again.
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, rows // ROWS_PER_PART), key).distinct()


def estimated_row_bytes(df: DataFrame) -> int:
    """A generous per-row size estimate from the schema (nested types count 256 bytes)."""
    total = 16
    for f in df.schema.fields:
        name = f.dataType.typeName()
        total += _VALUE_BYTES.get(name, 8 if name in ("long", "double", "float", "timestamp", "timestamp_ntz") else 256)
    return total


def broadcast_if_small(dim: DataFrame, max_rows: int = None, max_bytes: int = BROADCAST_BYTE_LIMIT):
    """``(broadcast(dim), True)`` when ``dim`` provably fits the broadcast bound, else ``(dim, False)``.

    The bound is ``max_bytes`` over the estimated row size (or ``max_rows``
    when given). The check scans at most one row past the bound, so it stays
    cheap even for a huge dimension.
    """
    if max_rows is None:
        max_rows = max(1, max_bytes // estimated_row_bytes(dim))
    n = dim.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(dim), True
    return dim, False


def hot_keys(fact: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys holding at least ``min_rows`` rows; at most ``rows / min_rows`` of them."""
    return fact.groupBy(key).count().filter(F.col("count") >= min_rows).select(key)


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    min_rows: int = HOT_KEY_ROWS,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Shuffle join in which every hot key is spread over ``buckets`` tasks.

    Fact rows of a hot key get a salt from a hash of the row; the matching
    dimension rows are repeated once per salt. Cold keys keep salt 0, so they
    cost nothing extra. The hot-key list is bounded by construction and is
    broadcast.
    """
    hot = F.broadcast(hot_keys(fact, key, min_rows).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = (
        fact.join(hot, key, "left")
        .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
        .drop("_hot")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join a (possibly skewed) fact to a dimension on ``key``.

    Broadcast when the dimension is provably small, otherwise a salted shuffle
    join. ``how`` is one of inner, left, left_semi, left_anti.
    """
    small, ok = broadcast_if_small(dim, max_broadcast_rows)
    if ok:
        return fact.join(small, key, how)
    return salted_join(fact, dim, key, how, min_rows=hot_key_rows)


def with_account(
    df: DataFrame,
    accounts: DataFrame,
    cols: dict,
    how: str = "inner",
    **kwargs,
) -> DataFrame:
    """Attach account attributes (``{output_name: account_column}``) on ``account_id``.

    ``inner`` drops transactions whose account is missing; ``left`` keeps them
    with NULL attributes.
    """
    dim = accounts.select("account_id", *[F.col(src).alias(dst) for dst, src in cols.items()])
    return join_dimension(df, dim, "account_id", how, **kwargs)


def orphans(child: DataFrame, fk: str, parent_keys: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent with that ``pk``.

    Parents may repeat. A reference that a large share of the rows has in common is spread over tasks.
    """
    return join_dimension(child.filter(F.col(fk).isNotNull()), parent_keys.select(F.col(pk).alias(fk)), fk, "left_anti")


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """An ordered limit; planned as a per-task top-k merged once (no full sort)."""
    return df.orderBy(*order).limit(k)


def per_minute(df: DataFrame, ts: str, aggs: list, name: str = "time") -> DataFrame:
    """Aggregate per minute of ``ts``; empty minutes are absent; ordered by time."""
    return df.groupBy(F.date_trunc("minute", F.col(ts)).alias(name)).agg(*aggs).orderBy(name)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 (not NULL) for a group with none."""
    return F.count(F.when(cond, F.lit(1)))
