"""Streaming ingest: exactly once per row_id across restarts and late copies."""

from datetime import datetime, timedelta

import pytest

from pyspark.sql import functions as F

from paylens.streaming.ingest import clean_stream, file_stream, run_to_sink

SCHEMA = ("row_id long, received_at timestamp_ntz, reported_at timestamp_ntz, job_title string, "
          "salary_in_usd string, experience_level string, work_setting string")
T = datetime(2024, 5, 1)


def drop_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_resumes_without_loss_or_repeats(spark, scratch):
    src, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    # Made-up survey lines; row 2 arrives again later, row 3 has no amount.
    first = [(1, T, T, " Data Engineer", "100", "Mid", "Remote"), (2, T, T, "Analyst", "50", "Entry", "Hybrid"),
             (3, T, T, "Analyst", "n/a", "Entry", "Hybrid")]
    drop_file(spark, src, first)

    def run():
        kept, _ = clean_stream(file_stream(spark, src + "/"))
        run_to_sink(kept, out, chk).awaitTermination()

    run()
    later = T + timedelta(days=40)
    drop_file(spark, src, [(2, later, T, "Analyst", "50", "Entry", "Hybrid"),
                           (4, later, later, "Lead", "1e9", "Senior", "Remote")])
    run()
    got = sorted((r.row_id, r.job_title, r.salary_in_eur) for r in spark.read.parquet(out).collect())
    assert got == [(1, "data engineer", 94.0), (2, "analyst", 47.0), (4, "lead", 940000000.0)]
    assert spark.read.parquet(out).groupBy("row_id").count().where(F.col("count") > 1).count() == 0


def test_asof_stream_settles_whatever_arrives_first(spark, scratch):
    from paylens.streaming.jobs import asof_stream, latest_conversions

    replies_dir, rows_dir, run = f"{scratch}/replies", f"{scratch}/rows", f"{scratch}/run"
    reply_schema = "response_id long, fetched_at timestamp_ntz, status_code int, body string"
    row_schema = "row_id long, reported_at timestamp_ntz, salary_in_usd double"
    # Made-up rows first: no reply yet, so they fall back to 0.94.
    spark.createDataFrame([(1, T + timedelta(minutes=30), 100.0), (2, T + timedelta(hours=5), 100.0), (3, None, 100.0)],
                          row_schema).coalesce(1).write.parquet(rows_dir)
    spark.createDataFrame([], reply_schema).write.parquet(replies_dir)

    def run_once():
        asof_stream(spark, file_stream(spark, replies_dir + "/"), file_stream(spark, rows_dir + "/"),
                    run).awaitTermination()

    run_once()
    assert sorted((r.row_id, r.rate) for r in latest_conversions(spark, run).collect()) == [(1, 0.94), (2, 0.94), (3, 0.94)]
    # A reply from before row 1, on the day before, arrives late; row 1 is converted again.
    spark.createDataFrame([(7, T - timedelta(minutes=10), 200, '{"conversion_rate":0.9}')], reply_schema) \
        .coalesce(1).write.mode("append").parquet(replies_dir)
    run_once()
    got = sorted((r.row_id, r.rate, r.salary_in_eur) for r in latest_conversions(spark, run).collect())
    assert got == [(1, 0.9, 90.0), (2, 0.94, 94.0), (3, 0.94, 94.0)]
    # A row that arrives last still finds the reply of an earlier run.
    spark.createDataFrame([(4, T + timedelta(minutes=40), 100.0)], row_schema).coalesce(1).write.mode("append").parquet(rows_dir)
    run_once()
    assert {r.row_id: r.rate for r in latest_conversions(spark, run).collect()} == {1: 0.9, 2: 0.94, 3: 0.94, 4: 0.9}


def test_daily_pay_sets_late_lines_aside(spark, scratch):
    from paylens.streaming.jobs import streaming_daily_pay
    tables = f"{scratch}/tables"
    cols = ("row_id long, batch_id long, received_at timestamp_ntz, reported_at timestamp_ntz, work_year string, "
            "job_title string, job_category string, experience_level string, employment_type string, "
            "salary string, salary_currency string, salary_in_usd string, employee_residence string, "
            "work_setting string, company_location string, company_size string")

    def line(i, reported, late_days, level="Mid", amount="1000"):
        received = reported + timedelta(days=late_days, seconds=1) if reported else T
        return (i, 1, received, reported, "2024", "Analyst", None, level, None, amount, "USD", amount,
                None, "Remote", None, "M")

    # Made-up lines: on time, 6 days late (counted), 8 days late (set aside), no time.
    rows = [line(1, T, 0), line(2, T + timedelta(hours=5), 6, amount="3000"), line(3, T, 8, amount="9000"),
            line(4, T + timedelta(days=1), 0, level="Senior"), line(5, None, 0)]
    spark.createDataFrame(rows, cols).write.parquet(f"{tables}/pay_records.parquet")
    got = sorted((r.window_start, r.window_end, r.experience_level, r["count"], r.avg_salary_eur)
                 for r in streaming_daily_pay(spark, tables, f"{scratch}/run").collect())
    assert got == [(T, T + timedelta(days=1), "mid", 2, pytest.approx(1880.0)),
                   (T + timedelta(days=1), T + timedelta(days=2), "senior", 1, pytest.approx(940.0))]
    # The late line arrived more than 7 days after the first day's end, but not after the second's.
    published = {name: [r.window_start for r in spark.read.parquet(f"{scratch}/run/{name}/").collect()]
                 for name in ("closed_days", "open_days")}
    assert published == {"closed_days": [T], "open_days": [T + timedelta(days=1)]}
