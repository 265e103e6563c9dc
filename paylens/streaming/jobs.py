"""Streaming jobs over the survey stream, run until the input is drained.

Each job starts its streams with an ``availableNow`` trigger (process all
that has arrived, then stop) and returns its final result read back from
its sinks.  With a processing-time trigger the same queries run
continuously; their checkpoints carry offsets and state across restarts.
Give a job the ``run_dir`` of an earlier run to go on where that one stopped.

The aggregate jobs read the cleaned stream written by
``streaming_clean_ingest`` as their own streaming source, so each query
holds at most one stateful operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.operators import lookups, reports
from paylens.plans.sql_cleaning import INTERVALS, PREPARED, money as sql_money
from paylens.session import new_run_dir
from paylens.sources.tables import table_path
from paylens.streaming.ingest import (CLEAN_STREAM_COLUMNS, clean_stream, event_time, file_stream,
                                      run_batches, run_to_sink, wall_clock)

LATE_AFTER = "7 days"


def _ingest(spark: SparkSession, tables_dir: str, run: str) -> str:
    """Run the cleaning ingest into ``run``; returns the cleaned sink's folder.

    The path ends in a slash, so readers take the folder as a sink and see
    only the files its commit log names.
    """
    kept, dropped = clean_stream(file_stream(spark, table_path(tables_dir, "pay_records")))
    q1 = run_to_sink(kept, f"{run}/clean", f"{run}/checkpoints/clean")
    q2 = run_to_sink(dropped, f"{run}/quarantine", f"{run}/checkpoints/quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    return f"{run}/clean/"


def _write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one epoch's rows to ``path/epoch=N``, in folders by ``partition_by``.

    A micro-batch that runs again after a failure replaces its own folder,
    so the log never holds an epoch twice.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/epoch={epoch}")


def _append_epoch(path: str):
    """A foreachBatch handler logging each micro-batch under its epoch id."""
    def handle(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, path, epoch)
    return handle


def _latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest version (highest epoch) of each key in an update log."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "epoch")


def _latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the last epoch of a log of complete snapshots."""
    log = spark.read.parquet(path)
    last = log.agg(F.max("epoch").alias("epoch"))
    return log.join(last, "epoch", "left_semi").drop("epoch")


def streaming_clean_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Cleaned survey lines, each row_id once, appended to a sink table."""
    run = run_dir or new_run_dir(spark, "stream-ingest")
    return spark.read.parquet(_ingest(spark, tables_dir, run)).select(*CLEAN_STREAM_COLUMNS)


def streaming_setting_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running count and mean euro salary per stored work setting."""
    run = run_dir or new_run_dir(spark, "stream-setting-counts")
    clean = file_stream(spark, _ingest(spark, tables_dir, run))
    counts = clean.groupBy("work_setting").agg(F.count(F.lit(1)).alias("count"),
                                               F.avg("salary_in_eur").alias("avg_salary_eur"))
    run_batches(counts, _append_epoch(f"{run}/setting_counts"), f"{run}/checkpoints/counts",
                "complete").awaitTermination()
    return _latest_snapshot(spark, f"{run}/setting_counts")


def streaming_top_titles(spark: SparkSession, tables_dir: str, k: int = 10,
                         run_dir: str | None = None) -> DataFrame:
    """The ten best-paid titles over the cleaned stream (no fence), kept current."""
    run = run_dir or new_run_dir(spark, "stream-top-titles")
    clean = file_stream(spark, _ingest(spark, tables_dir, run))
    # Ranked in a wide decimal: an extreme mean still ranks, but is published
    # as null when it does not fit the result's decimal(10,2).
    per_title = clean.groupBy("job_title").agg(F.avg("salary_in_eur").try_cast("decimal(38,2)").alias("avg_salary_eur"),
                                               F.count(F.lit(1)).alias("total"))
    path = f"{run}/rankings"

    def publish(batch: DataFrame, epoch: int) -> None:
        ranking = reports.top_k(batch, "job_title", "avg_salary_eur", k)
        _write_epoch(ranking.select("position", "job_title", F.col("avg_salary_eur").try_cast("decimal(10,2)")
                                    .alias("avg_salary_eur"), "total"), path, epoch)

    run_batches(per_title, publish, f"{run}/checkpoints/titles", "complete").awaitTermination()
    return _latest_snapshot(spark, path)


def streaming_daily_pay(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily pay per level by reporting day, lines over 7 days late set aside.

    Three queries share the cleaned stream: closed days in append mode,
    running updates of every day, and per-day counts of late lines.  A line is
    late when it arrived more than 7 days after it was reported.  A day is
    closed, and emitted to ``closed_days``, once a line has arrived more than
    7 days after its end.  The days still open when the input is drained are
    added to ``open_days`` with the time of the run.
    """
    run = run_dir or new_run_dir(spark, "stream-daily-pay")
    clean = file_stream(spark, _ingest(spark, tables_dir, run))
    timed = clean.withColumns({
        "late": F.col("received_at") > F.col("reported_at") + F.expr(f"INTERVAL {LATE_AFTER}"),
        "event_time": event_time(F.col("reported_at")), "arrival": event_time(F.col("received_at"))})
    # Every line also stands for the time of its arrival, which moves the watermark but counts for no day.
    counted = F.struct(F.col("event_time").alias("at"), F.col("salary_in_eur").alias("pay"))
    arrived = F.struct(F.col("arrival").alias("at"), F.lit(None).cast("double").alias("pay"))
    moments = timed.select("experience_level", F.explode(
        F.when(F.col("late") | F.col("event_time").isNull(), F.array(arrived)).otherwise(F.array(counted, arrived))
    ).alias("moment")).select("experience_level", "moment.*")

    def daily() -> DataFrame:
        return moments.withWatermark("at", LATE_AFTER).groupBy(
            F.window("at", "1 day").alias("w"), "experience_level").agg(
            F.count("pay").alias("count"), F.avg("pay").alias("avg_salary_eur")).where("count > 0").select(
            wall_clock(F.col("w.start")).alias("window_start"), wall_clock(F.col("w.end")).alias("window_end"),
            "experience_level", "count", "avg_salary_eur")

    closed = run_to_sink(daily(), f"{run}/closed_days", f"{run}/checkpoints/closed")
    updates = run_batches(daily(), _append_epoch(f"{run}/day_updates"), f"{run}/checkpoints/updates",
                          "update")
    late = timed.where("late").groupBy(  # no watermark: it would drop the latest lines
        F.window("event_time", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("late_rows")).select(
        wall_clock(F.col("w.start")).alias("day"), "late_rows")
    late_q = run_batches(late, _append_epoch(f"{run}/late_days"), f"{run}/checkpoints/late", "update")
    for q in (closed, updates, late_q):
        q.awaitTermination()
    days = _latest(spark, f"{run}/day_updates", ["window_start", "experience_level"])
    done = spark.read.schema(days.schema).parquet(f"{run}/closed_days/").select("window_start").distinct()
    (days.join(done, "window_start", "left_anti").withColumn("published_at", F.current_timestamp())
     .write.mode("append").parquet(f"{run}/open_days"))
    return days


def asof_stream(spark: SparkSession, replies: DataFrame, rows: DataFrame, run: str, once: bool = True):
    """Convert a stream of rows at the rate in force, as replies stream in too.

    ``replies`` carries response_id, fetched_at, status_code and body;
    ``rows`` carries row_id, reported_at and salary_in_usd.  Both arrive on
    one tagged stream.  Each epoch stores its new replies and rows,
    converts the new rows with intervals from the replies stored so far,
    and re-converts stored rows reported in the hours a new reply can
    change (a reply moves the end of the previous interval and starts its
    own, both within an hour).  What is stored lies in folders by day, and an
    epoch reads only the days next to those of its own rows and replies.
    ``latest_conversions(spark, run)`` reads the
    latest conversion of each row, whatever order its inputs came in.
    """
    tagged = replies.select(F.lit("reply").alias("kind"), "response_id", "fetched_at", "status_code", "body") \
        .unionByName(rows.select(F.lit("row").alias("kind"), "row_id", "reported_at", "salary_in_usd"),
                     allowMissingColumns=True)
    reply_log, row_log, out_log = f"{run}/replies", f"{run}/rows", f"{run}/converted"
    hour = 3600 * 1_000_000

    def bucket(c):
        return F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
                       / hour)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        new_replies = batch.where(F.col("kind") == "reply").select("response_id", "fetched_at",
                                                                   "status_code", "body")
        new_rows = batch.where(F.col("kind") == "row").select("row_id", "reported_at", "salary_in_usd")
        _write_epoch(new_replies.withColumn("day", F.to_date("fetched_at")), reply_log, epoch, ("day",))
        _write_epoch(new_rows.withColumn("day", F.to_date("reported_at")), row_log, epoch, ("day",))
        # One date per day that the epoch touches, and the days before and after it.
        at = F.coalesce("fetched_at", "reported_at")
        days = [r.day for r in batch.select(F.explode(F.array(*(F.date_add(F.to_date(at), n) for n in (-1, 0, 1))))
                                            .alias("day")).where("day IS NOT NULL").distinct().collect()]

        def stored(log: str, kind: DataFrame) -> DataFrame:
            schema = f"{', '.join(f'{name} {of}' for name, of in kind.dtypes)}, epoch long, day date"
            return spark.read.schema(schema).parquet(log).where(F.col("day").isin(days)).select(*kind.columns)

        todo = new_rows
        touched = new_replies.select(F.explode(F.array(
            bucket(F.col("fetched_at")) - 1, bucket(F.col("fetched_at")), bucket(F.col("fetched_at")) + 1))
            .alias("b")).distinct()
        if not touched.isEmpty():
            todo = stored(row_log, new_rows).join(touched, bucket(F.col("reported_at")) == F.col("b"), "left_semi") \
                .unionByName(new_rows).dropDuplicates(["row_id"])
        intervals = lookups.rate_validity_intervals(stored(reply_log, new_replies))
        _write_epoch(lookups.convert_asof(todo, intervals), out_log, epoch)
        batch.unpersist()

    return run_batches(tagged, handle, f"{run}/checkpoints/asof", "append", once)


def latest_conversions(spark: SparkSession, run: str) -> DataFrame:
    """The latest conversion of each row written by ``asof_stream``."""
    return _latest(spark, f"{run}/converted", ["row_id"]).select(
        "row_id", "reported_at", "salary_in_usd", "rate", "salary_in_eur")


def streaming_asof_conversion(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The cleaned stream converted at the rate in force when each row was reported."""
    run = run_dir or new_run_dir(spark, "stream-asof")
    clean_path = _ingest(spark, tables_dir, run)
    replies = file_stream(spark, table_path(tables_dir, "rate_responses"))
    asof_stream(spark, replies, file_stream(spark, clean_path), run).awaitTermination()
    return latest_conversions(spark, run)


# Reference SQL (DuckDB) for the final results of the streaming jobs.
_STREAM_CLEAN = PREPARED + """,
sclean AS (
  SELECT DISTINCT row_id, received_at, reported_at, job_title, salary_in_usd, experience_level, work_setting,
         salary_in_usd * 0.94::DOUBLE AS salary_in_eur
  FROM prep WHERE job_title IS NOT NULL AND salary_in_usd IS NOT NULL)"""

STREAMING_CLEAN_INGEST_SQL = "WITH " + _STREAM_CLEAN + " SELECT * FROM sclean"

STREAMING_SETTING_COUNTS_SQL = "WITH " + _STREAM_CLEAN + """
SELECT work_setting, count(*) AS count, avg(salary_in_eur) AS avg_salary_eur FROM sclean GROUP BY work_setting"""

STREAMING_TOP_TITLES_SQL = "WITH " + _STREAM_CLEAN + f"""
SELECT CAST(row_number() OVER (ORDER BY avg_salary_eur DESC, job_title) AS INTEGER) AS position,
       job_title, avg_salary_eur, total
FROM (SELECT job_title, {sql_money('avg(salary_in_eur)')} AS avg_salary_eur, count(*) AS total
      FROM sclean GROUP BY job_title)
ORDER BY avg_salary_eur DESC, job_title LIMIT 10"""

STREAMING_DAILY_PAY_SQL = "WITH " + _STREAM_CLEAN + """
SELECT date_trunc('day', reported_at) AS window_start, date_trunc('day', reported_at) + INTERVAL 1 DAY AS window_end,
       experience_level, count(*) AS count, avg(salary_in_eur) AS avg_salary_eur
FROM sclean
WHERE reported_at IS NOT NULL AND NOT (received_at > reported_at + INTERVAL 7 DAY)
GROUP BY 1, 2, 3"""

STREAMING_ASOF_CONVERSION_SQL = "WITH " + INTERVALS + "," + _STREAM_CLEAN + """
SELECT c.row_id, c.reported_at, c.salary_in_usd, coalesce(i.rate, 0.94::DOUBLE) AS rate,
       c.salary_in_usd * coalesce(i.rate, 0.94::DOUBLE) AS salary_in_eur
FROM sclean c LEFT JOIN intervals i ON c.reported_at >= i.valid_from AND c.reported_at < i.valid_to"""
