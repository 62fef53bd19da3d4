"""Jobs built on the streaming stages, the current state and the published models.

Stream jobs replay the exported change topics as a file stream into a fresh
folder under the checkpoint root, run until the input is exhausted, and return
the table they wrote.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators import alerts as al
from txnlake.operators import marts, quality
from txnlake.operators import staging
from txnlake.plans.common import tables
from txnlake.session import checkpoint_root, scratch_path
from txnlake.sinks import create_or_overwrite
from txnlake.sources import changes as ch
from txnlake.sources.ranged import read_in_stripes
from txnlake.streaming import alerts as alert_stage
from txnlake.streaming import bronze, gold, silver
from txnlake.streaming.pipeline import Pipeline, _raise_if_failed


def _run(q) -> None:
    q.awaitTermination()
    _raise_if_failed(q)


# One lake per session and export folder: every call brings it up to date with
# the input (each stage processes only what its checkpoint has not seen) and
# then reads the table asked for, as jobs on a deployed lake would. A file stream
# reads every path once, so a lake is built anew when a file it has read has changed.
_LAKES = {}
_LAKE_LOCK = threading.Lock()


def _caught_up(spark: SparkSession, tables_dir: str, catch_up) -> Pipeline:
    """The session's pipeline over ``tables_dir`` after ``catch_up(pipeline, tables)``.

    Catch-up runs are serialised: two streams must never share a checkpoint.
    """
    key = (spark.sparkContext.applicationId, tables_dir)
    source = tables(spark, tables_dir)
    with _LAKE_LOCK:
        files = source.export_files()
        known, p = _LAKES.get(key, ({}, None))
        if p is None or not known.items() <= files.items():
            p = Pipeline(spark, scratch_path(spark, "lake"))
        _LAKES[key] = files, p
        catch_up(p, source)
    return p


def lake(spark: SparkSession, tables_dir: str) -> Pipeline:
    """The session's pipeline over ``tables_dir``, caught up with its change topic."""
    return _caught_up(spark, tables_dir, lambda p, source: p.run_available(source.change_records_stream()))


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions change topic ingested as a stream into the raw change table."""
    return lake(spark, tables_dir).bronze()


def silver_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw changes streamed into the cleaned, enriched, replay-free change log."""
    return lake(spark, tables_dir).log()


def _gold(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return lake(spark, tables_dir).gold(table)


def gold_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "fraud_summary")


def gold_volume_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "volume_by_minute")


def gold_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "account_activity")


def _bronze_batch(spark, tables_dir) -> DataFrame:
    """The raw change table's content, computed as one batch job (same projection as the stream)."""
    return bronze.bronze_rows(tables(spark, tables_dir).change_records)


def _log_batch(spark, tables_dir) -> DataFrame:
    return silver.silver_log_batch(_bronze_batch(spark, tables_dir))


def audit_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_bronze(_bronze_batch(spark, tables_dir))


def op_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.op_distribution(_bronze_batch(spark, tables_dir))


def audit_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_silver(_log_batch(spark, tables_dir))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.tier_distribution(_log_batch(spark, tables_dir))


def large_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.large_ratio(_log_batch(spark, tables_dir))


def _current_lake(spark: SparkSession, tables_dir: str) -> Pipeline:
    """The session's pipeline with the live transaction state caught up."""

    def catch_up(p, source):
        _run(p.start_bronze(source.change_records_stream()))
        _run(p.start_current(source.transactions))

    return _caught_up(spark, tables_dir, catch_up)


def silver_current_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cleaned state of every live transaction: the pre-capture table
    plus every captured change, brought up to date with the change topic."""
    txns = tables(spark, tables_dir).transactions
    return _current_lake(spark, tables_dir).current(txns)


def gold_over_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute and risk tier over the live state (updated transactions count once).

    The summary is stored: each merge of changes corrects only the keys whose transactions it moved.
    """
    return _current_lake(spark, tables_dir).current_summary()


def alerts_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per transaction that a captured change made risky, from the whole pipeline over the change topic."""

    def catch_up(p, source):
        p.run_available(source.change_records_stream(), source.transactions, source.accounts)

    return _caught_up(spark, tables_dir, catch_up).alerts()


def alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions streamed through the alert rule into the alerts table."""
    t = tables(spark, tables_dir)
    root = scratch_path(spark, "alerts")
    q = alert_stage.start_alerts(
        t.transactions_stream(), t.accounts, root, f"{root}/_checkpoint", send=al.accept_all, monitored=lambda: tables(spark, tables_dir).transactions
    )
    _run(q)
    return alert_stage.read_alerts(spark, root)


def reconcile_source_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records against the raw change table after a stop and restart of the ingest."""
    t = tables(spark, tables_dir)
    p = Pipeline(spark, scratch_path(spark, "reconcile"))
    _run(p.start_bronze(t.change_records_stream()))
    _run(p.start_bronze(t.change_records_stream()))  # restart from the checkpoint: nothing is read twice
    source = ch.valid_changes(ch.transaction_changes(t.change_records)).select("transaction_id")
    sink = p.bronze().filter(~F.col("is_corrupt")).select("transaction_id")
    return quality.reconcile(source, sink, "transaction_id")


def replay_dedup_watermark(spark: SparkSession, tables_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Replays dropped with bounded state: a watermark on commit time, late rows discarded."""
    t = tables(spark, tables_dir)
    root = scratch_path(spark, "replay-watermark")
    p = Pipeline(spark, root)
    _run(p.start_bronze(t.change_records_stream()))
    stream = bronze.read_bronze_stream(spark, p.bronze_path, {"maxFilesPerTrigger": 50})
    deduped = silver.drop_replays_within(stream, delay)
    q = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/replays")
        .trigger(availableNow=True)
        .start(f"{root}/replays")
    )
    _run(q)
    return spark.read.schema(deduped.schema).parquet(f"{root}/replays")


def publish_models(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Register the staging views and rebuild the three mart tables; one row per model.

    The marts are folders of ``target`` named after them, and each run replaces
    them. Without ``target`` they last as long as the session's checkpoint folder.
    """
    t = tables(spark, tables_dir)
    staging.stage_transactions(t.transactions).createOrReplaceTempView("stg_transactions")
    staging.stage_accounts(t.accounts).createOrReplaceTempView("stg_accounts")
    # Stored once, so that copies are removed once for the view's row count and the three marts.
    path, accounts = scratch_path(spark, "stg_transactions"), spark.table("stg_accounts")
    create_or_overwrite(spark.table("stg_transactions"), path)
    staged = spark.read.parquet(path)
    root = target or f"{checkpoint_root(spark)}/txnlake/models"
    built = {
        "mart_fraud_metrics": marts.fraud_metrics(staged),
        "mart_account_risk_profile": marts.account_risk_profile(staged, accounts),
        "mart_transaction_summary": marts.transaction_summary(staged, accounts),
    }
    counts = [df.agg(F.lit(v).alias("model"), F.lit("view").alias("materialization"), F.count(F.lit(1)).alias("row_count"))
              for v, df in (("stg_transactions", staged), ("stg_accounts", accounts))]
    for name, df in built.items():
        create_or_overwrite(df, f"{root}/{name}")
        counts.append(
            spark.read.parquet(f"{root}/{name}").agg(
                F.lit(name).alias("model"), F.lit("table").alias("materialization"), F.count(F.lit(1)).alias("row_count")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_source_table(spark: SparkSession, tables_dir: str, stripes: int = 8) -> DataFrame:
    """The transactions source scanned in parallel stripes of ``transaction_id``."""
    return read_in_stripes(tables(spark, tables_dir).transactions, "transaction_id", stripes)
