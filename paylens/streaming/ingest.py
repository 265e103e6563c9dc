"""Structured Streaming: clean survey lines as they arrive.

The ingest stream cleans each line on its own (no percentile fence: that
needs the whole input), drops lines without a title or a parsable amount
into a quarantine sink, and emits each ``row_id`` once however late a copy
arrives (streaming de-duplication keeps the seen ids in the state store).
Sinks are file sinks with checkpoints, so a restart resumes from the last
committed offsets without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.cleaning import CORE_COLUMNS, DEFAULT_RATE, convert_currency, prepare_answers

STREAM_COLUMNS = ("row_id", "received_at", "reported_at")
CLEAN_STREAM_COLUMNS = ("row_id", "received_at", "reported_at", "job_title", "salary_in_usd",
                        "experience_level", "work_setting", "salary_in_eur")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files at ``path`` (a folder, a file or a glob).

    A single file is read through a one-file glob, since a file stream
    lists a folder or a pattern.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pattern = path if path.endswith("/") or any(ch in path for ch in "*?[") else f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(pattern)


def event_time(ts: Column) -> Column:
    """A TIMESTAMP for a wall-clock TIMESTAMP_NTZ, read as UTC (watermarks need one)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ts))


def wall_clock(ts: Column) -> Column:
    """Back from ``event_time`` to the TIMESTAMP_NTZ wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def clean_stream(stream: DataFrame, rate=DEFAULT_RATE) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped) streams: cleaned rows once per row_id, and quarantined rows."""
    prepared = prepare_answers(stream.select(*STREAM_COLUMNS, *CORE_COLUMNS))
    converted = convert_currency(prepared, rate)
    good = F.col("job_title").isNotNull() & F.col("salary_in_usd").isNotNull()
    kept = converted.where(good).dropDuplicates(["row_id"]).select(*CLEAN_STREAM_COLUMNS)
    reason = F.when(F.col("job_title").isNull(), F.lit("missing_title")).otherwise(F.lit("missing_salary"))
    dropped = converted.where(~good).select("row_id", "received_at", reason.alias("reason"))
    return kept, dropped


def run_to_sink(stream: DataFrame, path: str, checkpoint: str, once: bool = True,
                mode: str = "append"):
    """Start ``stream`` into a Parquet file sink (exactly once via its checkpoint)."""
    writer = stream.writeStream.format("parquet").outputMode(mode) \
        .option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_batches(stream: DataFrame, handler, checkpoint: str, mode: str, once: bool = True):
    """Start ``stream`` with a foreachBatch ``handler(df, epoch_id)``."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
