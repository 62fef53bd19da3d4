"""Batch and streaming scans of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnlake import schemas

# File stem of each source table inside an export folder.
EXPORT_NAMES = {
    "transactions": "txns",
    "accounts": "accounts",
    "payments": "payments",
    "fraud_flags": "fraud_flags",
    "cdc_messages": "cdc_messages",
}


def read_table(spark: SparkSession, path: str, format: str = "parquet", schema=None, options=None) -> DataFrame:
    """Batch scan of a lake table. Filters and projections applied later reach the scan."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, format: str = "parquet", options=None
) -> DataFrame:
    """Tail a table (or a folder of exported files) as a stream, with a declared schema."""
    reader = spark.readStream.format(format).schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def spread(df: DataFrame, min_partitions: int = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when its scan yields fewer; large inputs already
    have many splits and are returned unchanged, with no shuffle added."""
    try:
        n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access: leave the scan as it is
        return df
    return df.repartition(n) if have < n else df


def export_path(base_dir: str, table: str) -> str:
    """Path of one table in an export folder holding ``<name>.parquet`` files."""
    return f"{base_dir.rstrip('/')}/{EXPORT_NAMES.get(table, table)}.parquet"


class SourceTables:
    """The core-banking tables of one export folder, read with their declared columns."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, table: str, fields) -> DataFrame:
        df = read_table(self.spark, export_path(self.base_dir, table))
        return df.select([n for n, _ in fields])

    @property
    def transactions(self) -> DataFrame:
        return self._read("transactions", schemas.TRANSACTION_FIELDS)

    @property
    def card_transactions(self) -> DataFrame:
        """Card transactions cleared by a second processor, in the same columns."""
        return self._read("card_txns", schemas.TRANSACTION_FIELDS)

    @property
    def accounts(self) -> DataFrame:
        return self._read("accounts", schemas.ACCOUNT_FIELDS)

    @property
    def payments(self) -> DataFrame:
        return self._read("payments", schemas.PAYMENT_FIELDS)

    @property
    def fraud_flags(self) -> DataFrame:
        return self._read("fraud_flags", schemas.FRAUD_FLAG_FIELDS)

    @property
    def change_records(self) -> DataFrame:
        """Change records; parsing them is CPU-heavy, so a scan that yields fewer
        tasks than there are cores (one small file) is spread first."""
        records = read_table(self.spark, export_path(self.base_dir, "cdc_messages")).select(
            schemas.CHANGE_RECORD_SCHEMA.fieldNames()
        )
        return spread(records)

    def change_records_stream(self, options=None) -> DataFrame:
        """The exported change topics replayed as a file stream, oldest files first.

        An export may be one file, several, or a folder of part files.
        """
        opts = {"latestFirst": "false"}
        opts.update(options or {})
        path = f"{self.base_dir.rstrip('/')}/cdc_messages*.parquet"
        return read_table_stream(self.spark, path, schemas.CHANGE_RECORD_SCHEMA, options=opts)

    def export_files(self) -> dict:
        """Size and time of every file of the export that streams or stored states start from."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        found = {}
        for name in ("cdc_messages*", "txns*", "accounts*"):
            pattern = jvm.org.apache.hadoop.fs.Path(f"{self.base_dir.rstrip('/')}/{name}.parquet")
            files = pattern.getFileSystem(conf)
            for entry in files.globStatus(pattern) or []:
                for status in files.listStatus(entry.getPath()):
                    found[status.getPath().toString()] = (status.getLen(), status.getModificationTime())
        return found

    def transactions_stream(self, options=None) -> DataFrame:
        path = f"{self.base_dir.rstrip('/')}/txns*.parquet"
        return read_table_stream(self.spark, path, schemas.TRANSACTIONS_SCHEMA, options=options)
