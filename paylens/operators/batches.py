"""Batch-wise loading: each delivery batch is cleaned with its own fence.

``clean_by_batch`` runs the standard cleaning for many batches in one
plan: per-batch exact percentiles (no batch is gathered in one task, see
``quantiles.grouped_exact_quantiles``), a join of each row to its batch's
bounds, then the usual filter, conversion and drop.

``append_batches`` loads batches into a table partitioned by batch, in
batch order, and records each completed batch in a ledger table.  A batch
is written with dynamic partition overwrite, so running it again (after a
stop during its write, or after it succeeded) replaces its rows instead of
adding to them; on restart only batches missing from the ledger load.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paylens.operators.cleaning import (CLEAN_COLUMNS, CORE_COLUMNS, DEFAULT_RATE, FENCE_K,
                                        LOWER_Q, UPPER_Q, convert_currency, drop_missing,
                                        prepare_staged)
from paylens.operators.quantiles import grouped_exact_quantiles

log = logging.getLogger("paylens")


def batch_bounds(prepared: DataFrame, key: str = "batch_id", column: str = "salary_in_usd",
                 lower: float = LOWER_Q, upper: float = UPPER_Q, k: float = FENCE_K) -> DataFrame:
    """key, lower, upper: the percentile fence of each batch."""
    q = grouped_exact_quantiles(prepared, [key], column, [lower, upper])
    d = F.col("q1") - F.col("q0")
    return q.select(key, (F.col("q0") - k * d).alias("lower"), (F.col("q1") + k * d).alias("upper"))


def rejection_reason(raw_amount: Column, amount: Column, title: Column,
                     lower: Column, upper: Column) -> Column:
    """Why a row is dropped (first reason that applies), or null if kept."""
    return (F.when(raw_amount.isNull(), F.lit("missing_salary"))
            .when(amount.isNull(), F.lit("unparsable_salary"))
            .when(lower.isNull() | ~amount.between(lower, upper), F.lit("outlier"))
            .when(title.isNull(), F.lit("missing_title")))


def with_batch_bounds(raw: DataFrame, key: str = "batch_id", keep: Sequence[str] = (),
                      stage_path: str | None = None) -> DataFrame:
    """Prepared rows (tokens null, text cleaned, amount parsed) with their batch's bounds.

    The raw dollar text is kept as ``raw_salary_in_usd``.
    """
    frame = raw.select(key, *keep, *CORE_COLUMNS).withColumn("raw_salary_in_usd", F.col("salary_in_usd"))
    prepared = prepare_staged(frame, stage_path)
    bounds = batch_bounds(prepared, key)
    return prepared.join(bounds, key, "left")


def clean_by_batch(raw: DataFrame, key: str = "batch_id", rate=DEFAULT_RATE,
                   stage_path: str | None = None) -> DataFrame:
    """The standard cleaning run separately for every batch: key + clean columns."""
    bounded = with_batch_bounds(raw, key, stage_path=stage_path)
    kept = bounded.where(F.col("salary_in_usd").between(F.col("lower"), F.col("upper")))
    return drop_missing(convert_currency(kept, rate)).select(key, *CLEAN_COLUMNS)


def audit_batches(raw: DataFrame, key: str = "batch_id", id_column: str = "row_id",
                  stage_path: str | None = None) -> DataFrame:
    """Per batch: raw rows, kept rows, drops by first reason, repeated rows."""
    bounded = with_batch_bounds(raw, key, keep=[id_column], stage_path=stage_path)
    reason = rejection_reason(F.col("raw_salary_in_usd"), F.col("salary_in_usd"), F.col("job_title"),
                              F.col("lower"), F.col("upper"))
    tagged = bounded.withColumn("reason", reason)
    reasons = ("missing_salary", "unparsable_salary", "outlier", "missing_title")
    return tagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("reason").isNull()).alias("kept_rows"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons],
        (F.count(F.lit(1)) - F.count_distinct(id_column)).alias("repeated_rows"))


def completed_batches(spark: SparkSession, ledger: str) -> set:
    """Batch keys recorded in the ledger (empty when it does not exist yet)."""
    try:
        return {r[0] for r in spark.read.parquet(ledger).select("batch").distinct().collect()}
    except AnalysisException:
        return set()


def commit_groups(sizes: dict, pending: Sequence, rows_per_commit: int,
                  batches_per_commit: int | None = None) -> list[list]:
    """Split pending batches, in order, into commits of about ``rows_per_commit`` rows.

    A batch larger than the target gets a commit of its own; a commit never
    holds more than ``batches_per_commit`` batches when that is given.
    """
    groups, current, rows = [], [], 0
    for b in pending:
        full = batches_per_commit is not None and len(current) >= batches_per_commit
        if current and (rows + sizes.get(b, 0) > rows_per_commit or full):
            groups.append(current)
            current, rows = [], 0
        current.append(b)
        rows += sizes.get(b, 0)
    if current:
        groups.append(current)
    return groups


def clear_batches(stored: DataFrame, target: str, key: str, batches: Sequence) -> None:
    """Empty the partitions of ``batches`` that ``stored``, the table at ``target``, still has rows of.

    Dynamic partition overwrite leaves a partition alone when no new row
    belongs to it, so a batch that keeps nothing is overwritten by itself.
    """
    nothing = stored.sparkSession.createDataFrame([], stored.drop(key).schema)
    for row in stored.where(F.col(key).isin(list(batches))).select(key).distinct().collect():
        nothing.write.mode("overwrite").parquet(f"{target}/{key}={row[0]}")


def append_batches(raw: DataFrame, target: str, ledger: str, key: str = "batch_id",
                   rate=DEFAULT_RATE, batches_per_commit: int | None = None,
                   only: Sequence | None = None, stage_dir: str | None = None,
                   rows_per_commit: int = 50_000_000) -> list:
    """Load pending batches, in key order, into ``target``; returns those loaded.

    ``target`` is partitioned by ``key``.  Each commit writes a group of
    batches (about ``rows_per_commit`` rows; see ``commit_groups``) with
    dynamic partition overwrite and then appends their keys to
    ``ledger``, so a stop loses at most one commit's work.  ``only``
    restricts the run to some batches (for instance to re-run one batch).
    With ``stage_dir`` the source is read once, however many commits follow.
    """
    spark = raw.sparkSession
    done = completed_batches(spark, ledger)
    # One row per batch: the batch count, not the data, bounds this list.
    sizes = {r[0]: r[1] for r in raw.groupBy(key).agg(F.count(F.lit(1))).collect()}
    pending = [b for b in sorted(sizes) if b not in done] if only is None else sorted(only)
    if not pending:
        return []
    # All pending batches are prepared in one pass over the source.
    waiting = raw if only is None and not done else raw.where(F.col(key).isin(pending))
    clean = clean_by_batch(waiting, key, rate, f"{stage_dir}/prepared" if stage_dir else None)
    if stage_dir:
        clean.hint("rebalance", key).write.partitionBy(key).parquet(f"{stage_dir}/clean")
        clean = spark.read.schema(clean.schema).parquet(f"{stage_dir}/clean")
    kept = {r[0] for r in clean.select(key).distinct().collect()}
    loaded = []
    for group in commit_groups(sizes, pending, rows_per_commit, batches_per_commit):
        part = clean.where(F.col(key).isin(group))
        # Rebalancing on the key writes few files per batch; adaptive
        # execution still splits a very large batch over several tasks.
        (part.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(key).parquet(target))
        if emptied := [b for b in group if b not in kept]:
            clear_batches(spark.read.schema(clean.schema).parquet(target), target, key, emptied)
        stamp = F.current_timestamp()
        spark.createDataFrame([(b,) for b in group], f"batch {raw.schema[key].dataType.simpleString()}") \
            .withColumn("completed_at", stamp).write.mode("append").parquet(ledger)
        loaded += group
        log.info("loaded batches %s..%s", group[0], group[-1])
    return loaded
