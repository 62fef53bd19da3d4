"""Data-quality checks and audits.

Row checks return the failing rows; the suite and audits return one summary
row per test. The source database would reject rows that break its rules; here
the rows are already loaded, so :func:`check_constraints` splits them into
valid and rejected with every broken rule named.

Skew: a duplicated key, a shared e-mail or a group of exported copies may hold
a large share of the rows, so nothing here sends all rows of one key to one
task: duplicates are found with partial aggregates, and copies are collapsed
to one row with a count before any per-row work.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.operators.relational import broadcast_if_small, count_if, join_dimension, orphans
from txnlake.session import checkpoint_root

# ---------------------------------------------------------------- row checks


def not_null(df: DataFrame, columns, table: str, id_col: str) -> DataFrame:
    """Every NULL in ``columns``, found in one scan: (check_name ``<table>.<column>``, row_id)."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{table}.{c}")) for c in columns]))
    return df.select(F.explode(missing).alias("check_name"), F.col(id_col).cast("long").alias("row_id"))


def unique(df: DataFrame, col: str, name: str) -> DataFrame:
    """Non-NULL values held by more than one row: (check_name, value, occurrences)."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(name).alias("check_name"), "value", "occurrences")
    )


def accepted_values(df: DataFrame, allowed: dict, table: str) -> DataFrame:
    """Non-NULL values outside each column's ``allowed`` list (exact match) with their row counts, in one scan."""
    offending = [
        F.when(
            F.col(c).isNotNull() & ~F.col(c).isin(list(values)),
            F.struct(F.lit(f"{table}.{c}").alias("check_name"), F.col(c).cast("string").alias("value")),
        )
        for c, values in allowed.items()
    ]
    found = df.select(F.explode(F.array_compact(F.array(*offending))).alias("found")).select("found.*")
    return found.groupBy("check_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def expression_is_true(df: DataFrame, rule: str, predicate: Column, tested: str, id_col: str) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL tested value passes."""
    return df.filter(F.col(tested).isNotNull() & ~F.coalesce(predicate, F.lit(True))).select(
        F.lit(rule).alias("rule"), F.col(id_col).alias(id_col), F.col(tested).cast("string").alias("value")
    )


def relationships(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``col`` has no parent row."""
    return orphans(df, col, parent, key)


def freshness(df: DataFrame, ts: str, as_of, name: str, warn_after: int = 120, error_after: int = 300) -> DataFrame:
    """Age of the newest row: 'error' beyond ``error_after`` s, 'warn' beyond ``warn_after``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    newest = df.agg(F.max(ts).alias("newest"))
    age = (F.unix_micros(as_of_col) - F.unix_micros("newest")) / F.lit(1_000_000.0)
    return newest.select(
        F.lit(name).alias("table_name"),
        "newest",
        age.alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("age_seconds").isNull() | (F.col("age_seconds") > error_after), "error")
        .when(F.col("age_seconds") > warn_after, "warn")
        .otherwise("pass"),
    )


# ------------------------------------------------------------- constraints


def _rule_checks(rules: schemas.TableRules, columns) -> list:
    """One ``when(broken, code)`` per declared rule (NULL when the rule holds)."""
    checks = []
    for c in rules.required:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
    for c, values in rules.allowed.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.lit(f"check:{c}")))
    for c, (low, high, low_inc, high_inc) in rules.ranges.items():
        bad = F.lit(False)
        if low is not None:
            lo = F.lit(Decimal(str(low)))
            bad = bad | ((F.col(c) < lo) if low_inc else (F.col(c) <= lo))
        if high is not None:
            hi = F.lit(Decimal(str(high)))
            bad = bad | ((F.col(c) > hi) if high_inc else (F.col(c) >= hi))
        checks.append(F.when(F.col(c).isNotNull() & bad, F.lit(f"check:{c}")))
    for c, n in rules.lengths.items():
        if c in columns:
            checks.append(F.when(F.char_length(F.col(c)) > n, F.lit(f"length:{c}")))
    return checks


def _with_fk_flags(df: DataFrame, rules: schemas.TableRules, parents: dict) -> DataFrame:
    """Add ``_fk_<col>`` (true when a non-NULL reference has no parent)."""
    for col, parent_table in rules.references.items():
        parent_key = schemas.TABLE_KEYS[parent_table]
        keys = parents[parent_table].select(F.col(parent_key).alias(col)).filter(F.col(col).isNotNull()).distinct()
        keys = keys.withColumn(f"_has_{col}", F.lit(True))
        df = join_dimension(df, keys, col, "left").withColumn(
            f"_fk_{col}", F.col(col).isNotNull() & F.col(f"_has_{col}").isNull()
        ).drop(f"_has_{col}")
    return df


def _reasons(checks: list, extra: list) -> Column:
    return F.array_sort(F.filter(F.array(*checks, *extra), lambda x: x.isNotNull()))


def _first_holder_flags(df: DataFrame, col: str, tie: str) -> DataFrame:
    """``_dup_<col>``: another row holds the same value with a smaller ``tie``, or
    with the same ``tie`` at an earlier place (``_place``) of the stored table.

    Only values held by more than one row are shipped to the join; if that set
    is small enough it is broadcast, otherwise adaptive execution splits any
    skewed partition.
    """
    rank = F.col("_place") if tie == col else F.struct(F.col(tie).isNull(), F.col(tie), F.col("_place"))
    shared = (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(rank).alias(f"_min_{col}"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    shared, _ = broadcast_if_small(shared)
    return (
        df.join(shared, col, "left")
        .withColumn(f"_dup_{col}", F.coalesce(rank > F.col(f"_min_{col}"), F.lit(False)))
        .drop(f"_min_{col}")
    )


def check_constraints(df: DataFrame, table: str, parents: dict) -> DataFrame:
    """One row per stored row: ``<key>``, ``is_valid``, sorted ``reasons``.

    Reason codes: ``null:<col>``, ``check:<col>``, ``length:<col>``,
    ``fk:<col>`` and ``duplicate:<col>``. For a unique column the row with the
    smallest tie-break value keeps its value; every later holder is marked. Of
    rows that repeat a primary key, the first stored one is not marked.
    """
    rules = schemas.RULES[table]
    key = rules.key
    if table == "transactions":
        return _check_copies(df, rules, parents)
    df = df.withColumn("_place", F.monotonically_increasing_id())
    for col, tie in rules.unique.items():
        df = _first_holder_flags(df, col, tie)
    df = _with_fk_flags(df, rules, parents)
    extra = [F.when(F.col(f"_dup_{c}"), F.lit(f"duplicate:{c}")) for c in rules.unique]
    extra += [F.when(F.col(f"_fk_{c}"), F.lit(f"fk:{c}")) for c in rules.references]
    reasons = _reasons(_rule_checks(rules, df.columns), extra)
    return df.select(F.col(key), reasons.alias("reasons")).select(
        key, (F.size("reasons") == 0).alias("is_valid"), "reasons"
    )


# Copies of one key are expanded in chunks of this many rows per generated row.
_COPY_CHUNK = 100_000


def _check_copies(df: DataFrame, rules: schemas.TableRules, parents: dict) -> DataFrame:
    """Constraint check for a table whose rows equal in the key are identical copies.

    Copies are collapsed to one row with a count: grouping by every column is
    a hash aggregate, which holds one row however many copies a key has. Rows
    go to the task of their key first, since merging copies inside the scan
    would hold nearly every row of a file split in memory. Rules are
    evaluated once per distinct row and the result is checkpointed; the first
    copy keeps the result and the remaining ``n - 1`` copies also get
    ``duplicate:<key>``, generated in bounded chunks spread over tasks. Rows
    with a NULL key are not copies of each other and are checked one by one.
    """
    key = rules.key
    keyed = df.filter(F.col(key).isNotNull()).repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    unkeyed = df.filter(F.col(key).isNull()).withColumn("_copies", F.lit(1).cast("long"))
    rows = _with_fk_flags(keyed.unionByName(unkeyed), rules, parents)
    extra = [F.when(F.col(f"_fk_{c}"), F.lit(f"fk:{c}")) for c in rules.references]
    base = rows.select(key, "_copies", _reasons(_rule_checks(rules, df.columns), extra).alias("reasons"))
    checkpoint_root(df.sparkSession)
    base = base.checkpoint(eager=True)
    first = base.select(key, "reasons")
    dup_reasons = F.array_sort(F.array_union("reasons", F.array(F.lit(f"duplicate:{key}"))))
    surplus = (
        base.filter(F.col("_copies") > 1)
        .withColumn("_surplus", F.col("_copies") - 1)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_surplus") - 1) / _COPY_CHUNK))))
        .withColumn(
            "_size", F.least(F.lit(_COPY_CHUNK).cast("long"), F.col("_surplus") - F.col("_chunk") * _COPY_CHUNK)
        )
        .repartition("_chunk", key)
        .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
        .select(key, dup_reasons.alias("reasons"))
    )
    return first.unionByName(surplus).select(key, (F.size("reasons") == 0).alias("is_valid"), "reasons")


def split_valid(checked: DataFrame):
    """(valid rows, rejected rows) of a constraint check, for writing apart."""
    return checked.filter("is_valid"), checked.filter(~F.col("is_valid"))


def write_split(checked: DataFrame, valid_path: str, rejected_path: str, format: str = "parquet") -> None:
    """Write valid rows and rejected rows (with their reasons) to two tables.

    The check is computed once and cut from its lineage with a reliable
    checkpoint (in the folder named by ``spark.checkpoint.dir``), so the two
    writes do not repeat the joins and aggregates.
    """
    checkpoint_root(checked.sparkSession)
    valid, rejected = split_valid(checked.checkpoint(eager=True))
    valid.write.mode("overwrite").format(format).save(valid_path)
    rejected.write.mode("overwrite").format(format).save(rejected_path)


# ---------------------------------------------------------------- the suite


def suite_row(name: str, failures: Column) -> list:
    return [F.lit(name).alias("test_name"), failures.cast("long").alias("failures")]


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def distinct_values_failing(df: DataFrame, col: str, cond: Column) -> Column:
    return F.count_distinct(F.when(cond, F.col(col)))


def run_suite(txns: DataFrame, accounts: DataFrame, fraud_metrics: DataFrame, summary: DataFrame) -> DataFrame:
    """The twenty declared data tests, one row each with its number of failures.

    Row-level tests of a table are fused into one aggregate per table;
    ``unique`` counts distinct values held by more than one row and
    ``accepted_values`` counts distinct offending values.
    """
    risk_bad = F.col("risk_score").isNotNull() & ~F.col("risk_score").between(0, 1)
    txn_status_bad = F.col("status").isNotNull() & ~F.col("status").isin(schemas.TXN_STATUSES)
    t = txns.agg(
        count_if(F.col("transaction_id").isNull()).alias("txns.transaction_id.not_null"),
        count_if(F.col("account_id").isNull()).alias("txns.account_id.not_null"),
        count_if(F.col("amount").isNull()).alias("txns.amount.not_null"),
        count_if(F.col("risk_score").isNull()).alias("txns.risk_score.not_null"),
        count_if(risk_bad).alias("txns.risk_score.expression"),
        distinct_values_failing(txns, "status", txn_status_bad).alias("txns.status.accepted_values"),
    )
    t_unique = _unique_count(txns, "transaction_id", "txns.transaction_id.unique")
    t_rel = relationships(txns.select("account_id"), "account_id", accounts, "account_id").agg(
        F.count(F.lit(1)).alias("txns.account_id.relationships")
    )
    acc_status_bad = F.col("status").isNotNull() & ~F.col("status").isin(schemas.ACCOUNT_STATUSES)
    a = accounts.agg(
        count_if(F.col("account_id").isNull()).alias("accounts.account_id.not_null"),
        distinct_values_failing(accounts, "status", acc_status_bad).alias("accounts.status.accepted_values"),
    )
    a_unique = _unique_count(accounts, "account_id", "accounts.account_id.unique")
    tiers = ["low", "medium", "high", "critical"]
    tier_bad = F.col("risk_tier").isNotNull() & ~F.col("risk_tier").isin(tiers)
    m = fraud_metrics.agg(
        count_if(F.col("transaction_id").isNull()).alias("mart_fraud_metrics.transaction_id.not_null"),
        count_if(F.col("risk_score").isNull()).alias("mart_fraud_metrics.risk_score.not_null"),
        count_if(risk_bad).alias("mart_fraud_metrics.risk_score.expression"),
        distinct_values_failing(fraud_metrics, "risk_tier", tier_bad).alias("mart_fraud_metrics.risk_tier.accepted_values"),
        count_if(F.col("is_fraud_suspect").isNull()).alias("mart_fraud_metrics.is_fraud_suspect.not_null"),
    )
    m_unique = _unique_count(fraud_metrics, "transaction_id", "mart_fraud_metrics.transaction_id.unique")
    s = summary.agg(
        count_if(F.col("txn_date").isNull()).alias("mart_transaction_summary.txn_date.not_null"),
        count_if(F.col("total_transactions").isNull()).alias("mart_transaction_summary.total_transactions.not_null"),
        count_if(F.col("total_transactions").isNotNull() & (F.col("total_transactions") < 0)).alias(
            "mart_transaction_summary.total_transactions.expression"
        ),
    )
    parts = [t, t_unique, t_rel, a, a_unique, m, m_unique, s]
    rows = None
    for p in parts:
        stacked = p.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("test_name"), F.col(f"`{c}`").cast("long").alias("failures")) for c in p.columns])
            ).alias("r")
        ).select("r.*")
        rows = stacked if rows is None else rows.unionByName(stacked)
    return _finish(rows)


def _unique_count(df: DataFrame, col: str, name: str) -> DataFrame:
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(count_if(F.col("_n") > 1).alias(name))
    )


# ---------------------------------------------------------------- audits


def reconcile(source: DataFrame, sink: DataFrame, key: str) -> DataFrame:
    """Source-to-sink comparison by key: row counts, missing, extra and repeated keys.

    Each side is reduced to one row per key before the full outer join, so the
    join is as wide as the number of distinct keys, whatever the skew.
    """
    src = source.groupBy(key).agg(F.count(F.lit(1)).alias("_s"))
    snk = sink.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    both = src.join(snk, key, "full_outer")
    is_key = F.col(key).isNotNull()
    return both.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("sink_rows"),
        count_if(is_key & F.col("_s").isNotNull() & F.col("_k").isNull()).alias("missing_keys"),
        count_if(is_key & F.col("_k").isNotNull() & F.col("_s").isNull()).alias("extra_keys"),
        count_if(is_key & (F.col("_s") > 1)).alias("repeated_source_keys"),
        count_if(is_key & (F.col("_k") > 1)).alias("repeated_sink_keys"),
    )


def audit_sample(df: DataFrame, n: int = 1000, newest_by=None, tie=None) -> DataFrame:
    """Any ``n`` rows, or the newest ``n`` by ``newest_by`` (NULL last) then ``tie`` descending."""
    if newest_by is None:
        return df.limit(n)
    order = [F.col(newest_by).desc_nulls_last()]
    if tie:
        order.append(F.col(tie).desc_nulls_last())
    return df.orderBy(*order).limit(n)


def audit_bronze(bronze: DataFrame) -> DataFrame:
    """One row: change columns present, rows, NULL ids, negative amounts, deletes, newest commit."""
    has_cdc = "__op" in bronze.columns and "__source_ts_ms" in bronze.columns
    return bronze.agg(
        F.lit(has_cdc).alias("has_cdc_columns"),
        F.count(F.lit(1)).alias("total_rows"),
        count_if(F.col("transaction_id").isNull()).alias("null_ids"),
        count_if(F.col("amount") < 0).alias("negative_amounts"),
        count_if(F.col("__op") == "d").alias("delete_count"),
        F.max("__source_ts_ms").alias("newest_commit_ms"),
    )


def op_distribution(bronze: DataFrame) -> DataFrame:
    """Rows per operation code; NULL (corrupt records) is a row of its own."""
    return bronze.groupBy(F.col("__op").alias("op")).agg(F.count(F.lit(1)).alias("row_count"))


def audit_silver(log: DataFrame) -> DataFrame:
    """One row: rows, ids held by more than one row, leftover deletes, NULL risk, newest time.

    Reduced per id first (partial aggregates), then once more globally.
    """
    per_id = log.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("__op") == "d").alias("d"),
        count_if(F.col("risk_score").isNull()).alias("nr"),
        F.max("txn_timestamp").alias("newest"),
    )
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        count_if(F.col("transaction_id").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("delete_rows"),
        F.coalesce(F.sum("nr"), F.lit(0)).cast("long").alias("null_risk"),
        F.max("newest").alias("newest_txn"),
    )


def tier_distribution(log: DataFrame) -> DataFrame:
    return log.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("row_count"))


def large_ratio(log: DataFrame) -> DataFrame:
    """Share of large transactions among all rows; NULL when there are none."""
    agg = log.agg(count_if(F.col("is_large_transaction")).alias("large_rows"), F.count(F.lit(1)).alias("total_rows"))
    return agg.withColumn("large_ratio", F.try_divide(F.col("large_rows").cast("double"), F.col("total_rows")))
