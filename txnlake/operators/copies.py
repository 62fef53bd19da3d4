"""Comparing a stored copy of a table with its source, and repairing it.

Both tables are first reduced to one checksum for each range of keys. Only
ranges whose checksums differ are compared row by row, so a nearly right copy
costs two aggregates and a look at a few rows, however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.relational import count_if, join_dimension
from txnlake.session import checkpoint_root

KEYS_PER_RANGE = 1024


def _range_of(key: str, width: int) -> Column:
    return F.floor(F.col(key) / width).alias("_range")


def _row_hash(df: DataFrame, *seed: Column) -> Column:
    """A hash of all columns by name."""
    values = [F.col(c) for c in sorted(df.columns)]
    return F.xxhash64(*seed, *values, *[v.isNull() for v in values])  # the hash skips NULLs, so their places are hashed as well


def range_checksums(df: DataFrame, key: str, width: int = KEYS_PER_RANGE) -> DataFrame:
    """Rows and a checksum for each range of ``width`` keys, whatever order the rows are stored in."""
    row_hash = _row_hash(df).cast("decimal(20,0)")
    return df.groupBy(_range_of(key, width)).agg(F.count(F.lit(1)).alias("_rows"), F.sum(row_hash).alias("_sum"))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, width: int = KEYS_PER_RANGE) -> DataFrame:
    """The ranges of keys (``_range``) in which the tables don't hold the same rows."""
    other = range_checksums(copy, key, width).withColumnsRenamed({"_rows": "_copied", "_sum": "_copied_sum"})
    both = range_checksums(source, key, width).join(other, "_range", "full_outer")
    same = F.equal_null("_rows", "_copied") & F.equal_null("_sum", "_copied_sum")
    return both.filter(~same).select("_range")


def copy_differences(source: DataFrame, copy: DataFrame, key: str, width: int = KEYS_PER_RANGE) -> DataFrame:
    """Every key on which ``copy`` departs from ``source``, and how.

    ``missing``: only the source has it; ``extra``: only the copy has it;
    ``repeated``: the copy has it more than once; ``changed``: a column differs,
    NULL being equal to NULL. ``key`` is an integer column without NULLs, and
    the source holds each key once.

    Rows of suspect ranges are compared by two 64-bit hashes, so the shuffle
    carries a few numbers for each row, however wide the table is.
    """
    checkpoint_root(source.sparkSession)
    ranges = differing_ranges(source, copy, key, width).checkpoint()
    sides = []
    for df, in_copy in ((source, 0), (copy.select(source.columns), 1)):
        suspects = join_dimension(df.withColumn("_range", _range_of(key, width)), ranges, "_range", "left_semi")
        hashes = [_row_hash(df).alias("_h1"), _row_hash(df, F.lit(1)).alias("_h2")]
        sides.append(suspects.select(key, *hashes, F.lit(in_copy).alias("_in_copy")))
    # The hashes of two equal rows cancel out.
    per_key = sides[0].unionByName(sides[1]).groupBy(key).agg(
        count_if(F.col("_in_copy") == 0).alias("_s"),
        count_if(F.col("_in_copy") == 1).alias("_c"),
        F.bit_xor("_h1").alias("_h1"),
        F.bit_xor("_h2").alias("_h2"),
    )
    difference = (
        F.when(F.col("_c") == 0, "missing")
        .when(F.col("_s") == 0, "extra")
        .when(F.col("_c") > 1, "repeated")
        .when((F.col("_h1") != 0) | (F.col("_h2") != 0), "changed")
    )
    return per_key.select(key, difference.alias("difference")).filter("difference is not null")


def repaired(source: DataFrame, copy: DataFrame, differences: DataFrame, key: str) -> DataFrame:
    """``copy`` with the rows of every differing key taken from ``source``."""
    keys = differences.select(key)
    kept = join_dimension(copy.select(source.columns), keys, key, "left_anti")
    return kept.unionByName(join_dimension(source, keys, key, "left_semi"))
