"""Run rate, as-of conversion and label lookups on small made-up reply logs."""

from datetime import datetime, timedelta

import pytest

from paylens.operators.lookups import (convert_asof, rate_validity_intervals, resolve_current_rate,
                                       translate_labels)

T = datetime(2024, 3, 1, 10, 0, 0)
SCHEMA = "response_id long, fetched_at timestamp_ntz, status_code int, body string"


def replies(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ok(rate):
    return f'{{"result":"success","conversion_rate":{rate}}}'


@pytest.mark.parametrize("latest", [
    (9, T, 503, ok(0.9)), (9, T, 200, "oops"), (9, T, 200, '{"base_code":"USD"}'),
    (9, T, 200, '{"conversion_rate":null}')])
def test_current_rate_falls_back(spark, latest):
    df = replies(spark, [(1, T - timedelta(hours=1), 200, ok(0.91)), latest])
    r = resolve_current_rate(df).first()
    assert (r.response_id, r.rate, r.source) == (9, 0.94, "fallback")


def test_current_rate_live_and_ties(spark):
    df = replies(spark, [(1, T, 200, ok(0.91)), (2, T, 200, ok(0.92)), (0, T - timedelta(1), 200, ok(0.5))])
    r = resolve_current_rate(df).first()
    assert (r.response_id, r.rate, r.source) == (2, 0.92, "live")


def test_current_rate_without_replies(spark):
    r = resolve_current_rate(replies(spark, [])).collect()
    assert [(x.response_id, x.fetched_at, x.rate, x.source) for x in r] == [(None, None, 0.94, "fallback")]


def convert(spark, reply_rows, times):
    rows = spark.createDataFrame([(i, t, 1000.0) for i, t in enumerate(times)],
                                 "row_id long, reported_at timestamp_ntz, salary_in_usd double")
    out = convert_asof(rows, rate_validity_intervals(replies(spark, reply_rows))).orderBy("row_id")
    return [r.rate for r in out.collect()]


def test_asof_boundaries(spark):
    s = timedelta(seconds=1)
    got = convert(spark, [(1, T, 200, ok(0.9))], [T - s, T, T + 3599 * s, T + 3600 * s, None])
    assert got == [0.94, 0.9, 0.9, 0.94, 0.94]


def test_failures_neither_end_nor_refresh(spark):
    s = timedelta(seconds=1)
    log = [(1, T, 200, ok(0.9)), (2, T + 10 * s, 503, ok(0.5)), (3, T + 50 * s, 200, "oops")]
    assert convert(spark, log, [T + 20 * s, T + 60 * s, T + 3600 * s]) == [0.9, 0.9, 0.94]


def test_next_reply_ends_interval_across_hours(spark):
    log = [(1, T + timedelta(minutes=59), 200, ok(0.91)), (2, T + timedelta(minutes=70), 200, ok(0.92)),
           (3, T + timedelta(minutes=70), 200, ok(0.93))]
    iv = {r.response_id: (r.valid_from, r.valid_to)
          for r in rate_validity_intervals(replies(spark, log)).collect()}
    assert iv == {1: (T + timedelta(minutes=59), T + timedelta(minutes=70)),
                  3: (T + timedelta(minutes=70), T + timedelta(minutes=130))}
    times = [T + timedelta(minutes=69), T + timedelta(minutes=71)]
    assert convert(spark, log, times) == [0.91, 0.93]


def test_translate_labels(spark):
    labels = spark.createDataFrame([
        ("fr", "remote", "Télétravail"), ("fr", "in_person", "Présentiel"), ("fr", "hybrid", "Hybride"),
        ("fr", "hybrid", "Hybride"), ("de", "In_Person", "Präsenz"), ("es", "remote ", "A distancia")],
        "locale string, key string, label string")
    rows = spark.createDataFrame([(1, "In-person"), (2, "remote"), (3, "other"), (4, "Hybrid"), (5, None),
                                  (6, "NA")], "row_id long, work_setting string")
    out = translate_labels(rows, labels, "fr").orderBy("row_id").collect()
    assert [(r.setting_key, r.label) for r in out] == [
        ("in_person", "Présentiel"), ("remote", "Télétravail"), ("other", None), ("hybrid", "Hybride"),
        (None, None), (None, None)]


def test_asof_with_fine_buckets(spark):
    s = timedelta(seconds=1)
    log = [(1, T, 200, ok(0.9)), (2, T + 100 * s, 200, ok(0.8)), (3, T + 7200 * s, 200, ok(0.7))]
    rows = spark.createDataFrame([(i, t, 1000.0) for i, t in enumerate(
        [T - s, T + 50 * s, T + 100 * s, T + 3699 * s, T + 3700 * s, T + 7300 * s, None])],
        "row_id long, reported_at timestamp_ntz, salary_in_usd double")
    iv = rate_validity_intervals(replies(spark, log))
    for width in (7 * 1_000_000, 3_600_000_000, 1_000_000):
        out = convert_asof(rows, iv, bucket_us=width).orderBy("row_id")
        assert [r.rate for r in out.collect()] == [0.94, 0.9, 0.8, 0.8, 0.94, 0.7, 0.94]


def test_large_lookup_side_is_not_broadcast(spark):
    from paylens.operators.joins import small_side
    big = spark.range(50)
    plan = spark.range(10).join(small_side(big, max_rows=10), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    plan = spark.range(10).join(small_side(big, max_rows=100), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_localised_setting_report_keeps_spellings_apart(spark):
    from paylens.operators.reports import salary_by_work_setting_localised
    labels = spark.createDataFrame([
        ("fr", "remote", "Télétravail"), ("es", "remote", "Remoto"), ("es", "remote ", "A distancia"),
        ("de", "in_person", "Vor Ort"), ("de", "In_Person", "Präsenz")], "locale string, key string, label string")
    # Made-up cleaned rows with two spellings of one setting and an unknown one.
    clean = spark.createDataFrame([("a", 100.0, "mid", "Remote", 94.0), ("b", 200.0, "mid", "Remote ", 188.0),
                                   ("c", 300.0, "mid", "In-Person", 282.0), ("d", 50.0, "mid", "Onsite", 47.0)],
                                  "job_title string, salary_in_usd double, experience_level string, "
                                  "work_setting string, salary_in_eur double")
    settings = clean.select("work_setting").distinct()

    def labelled(locale):
        report = salary_by_work_setting_localised(clean, translate_labels(settings, labels, locale))
        return {r.work_setting: r.mode_travail for r in report.collect()}

    assert labelled("fr") == {"Remote": "Télétravail", "Remote ": "Télétravail", "In-Person": None, "Onsite": None}
    assert labelled("es")["Remote "] == "Remoto"
    assert labelled("de")["In-Person"] == "Vor Ort"
