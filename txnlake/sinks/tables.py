"""Table writers that stay correct when a task, a batch or a whole job is retried.

* :func:`append_batch` writes one micro-batch to the folder of its batch id:
  writing the same batch id again replaces all of that batch, also where the
  retry has rows for fewer partitions.
* :func:`write_version` writes a keyed state table as a new numbered version
  and :func:`read_latest` reads the newest complete one, so a merge never
  overwrites the files it is reading. Formats with ``MERGE INTO`` (Delta,
  Iceberg) make this unnecessary at scale; plain Parquet needs it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by=(), format: str = "parquet") -> None:
    """Append ``df`` as batch ``batch_id``; repeating a batch id replaces the whole batch, never duplicates."""
    (
        df.drop("batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .format(format)
        .save(f"{path}/batch_id={int(batch_id)}")
    )


def append_batches(df: DataFrame, path: str, partition_by=(), format: str = "parquet") -> None:
    """Append several batches at once; ``df`` carries a ``batch_id`` column.

    Each batch id present replaces all its earlier rows, so re-sending any
    subset of batches leaves the table as if each was written once. The table is
    partitioned by batch and, within it, by ``partition_by``. New batches are
    written together; a batch that the table has is replaced whole, so that no
    partition outlives a retry that lacks it.
    """
    files, folder = filesystem(df.sparkSession, path)
    stored = {s.getPath().getName() for s in files.listStatus(folder)} if files.exists(folder) else set()
    sent = [r.batch_id for r in df.select("batch_id").distinct().collect()] if stored else []
    again = [b for b in sent if f"batch_id={b}" in stored]
    for batch_id in again:
        append_batch(df.filter(F.col("batch_id") == batch_id), path, batch_id, partition_by, format)
    if not stored or len(sent) > len(again):
        parts = ["batch_id", *partition_by]
        (
            df.filter(~F.col("batch_id").isin(again))
            .hint("rebalance", *parts)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .format(format)
            .save(path)
        )


def create_or_overwrite(df: DataFrame, path: str, partition_by=(), format: str = "parquet") -> None:
    """Write a table whole (a mart rebuilt on each run).

    A partitioned write is rebalanced on the partition columns first: adaptive
    execution then splits hot partitions (a busy day) and merges small ones,
    so files are neither tiny nor one per task and partition value.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").format(format).partitionBy(*partition_by).save(path)
    else:
        df.write.mode("overwrite").format(format).save(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_versions(spark: SparkSession, table_path: str) -> list:
    """Numbers of the versions whose write committed (they hold ``_SUCCESS``)."""
    fs, root = filesystem(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def write_version(df: DataFrame, table_path: str, version: int, partition_by=(), format: str = "parquet") -> str:
    """Write ``df`` as version ``version`` of a table and return its path.

    Rewriting the same version (a retried batch) replaces only that version's
    own folder; readers keep using the previous complete version meanwhile.
    """
    path = f"{table_path.rstrip('/')}/v={int(version):012d}"
    create_or_overwrite(df, path, partition_by, format)
    return path


def read_latest(spark: SparkSession, table_path: str, format: str = "parquet", schema=None):
    """The newest complete version of a table, or ``None`` when there is none."""
    versions = complete_versions(spark, table_path)
    if not versions:
        return None
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table_path.rstrip('/')}/v={versions[-1]:012d}")


def upsert(target: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Replace matched rows whole and insert the rest (keyed by ``keys``)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*target.columns))
