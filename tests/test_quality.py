"""Validation verdicts and profiles, including empty, all-null and NaN inputs."""

from paylens.operators.quality import (missing_counts, schema_profile, small_domains, text_cardinality,
                                       validate)

SCHEMA = "job_title string, salary_in_usd double, experience_level string"


def verdict(spark, rows, schema=SCHEMA):
    return tuple(validate(spark.createDataFrame(rows, schema)).first())


def test_validate(spark):
    assert verdict(spark, []) == (0, 0, 0, True)
    assert verdict(spark, [("a", 1.0, "mid")]) == (1, 0, 0, True)
    assert verdict(spark, [("a", 0.0, "mid"), ("b", -5.0, "mid")]) == (2, 0, 2, False)
    assert verdict(spark, [(None, 1.0, "mid"), ("b", None, "mid")]) == (2, 2, 1, False)
    assert verdict(spark, [("a", float("nan"), "mid")]) == (1, 1, 1, False)
    assert verdict(spark, [("a", 1.0)], "job_title string, salary_in_usd double")[3] is False


def test_missing_counts_and_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), "x"), ("a", 1.0, None), ("b", 2.0, "y")], SCHEMA)
    assert sorted(map(tuple, missing_counts(df).collect())) == [
        ("experience_level", 1), ("job_title", 1), ("salary_in_usd", 1)]
    assert missing_counts(spark.createDataFrame([("a", 1.0, "b")], SCHEMA)).count() == 0


def test_cardinality_and_small_domains(spark):
    rows = [(f"t{i}", "Mid" if i % 2 else "mid", None) for i in range(12)] + [("t0", " Mid", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    assert sorted(map(tuple, text_cardinality(df, ["a", "b", "c"]).collect())) == [("a", 12), ("b", 3), ("c", 0)]
    approx = dict(map(tuple, text_cardinality(df, ["a", "b"], exact=False).collect()))
    assert abs(approx["a"] - 12) <= 1 and approx["b"] == 3
    got = {r.column_name: r["values"] for r in small_domains(df, ["a", "b", "c"]).collect()}
    assert got == {"b": [" Mid", "Mid", "mid"]}


def test_schema_profile(spark):
    df = spark.createDataFrame([], "row_id bigint, at timestamp_ntz, s string")
    assert [tuple(r) for r in schema_profile(df).collect()] == [
        (1, "row_id", "bigint"), (2, "at", "timestamp_ntz"), (3, "s", "string")]
