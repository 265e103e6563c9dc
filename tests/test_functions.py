"""Column functions: text cleaning, number parsing, money, labels, rate replies."""

from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.errors import ArithmeticException, PySparkException
from pyspark.sql import functions as F

from paylens.functions import (MISSING_TOKENS, WHITESPACE, clean_text, map_labels, money,
                               null_missing, parse_number, parse_rate, parse_whole_number,
                               round_whole, setting_key, share_percent, show_amount)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_whitespace_set_is_pythons():
    every = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert set(WHITESPACE) == every and len(WHITESPACE) == 29


def test_missing_tokens_become_null(spark):
    rows = [(t,) for t in MISSING_TOKENS] + [(" NA",), ("na",), ("x",)]
    out = spark.createDataFrame(rows, "v string").select(null_missing("v").alias("o")).collect()
    assert [r.o for r in out] == [None] * len(MISSING_TOKENS) + [" NA", "na", "x"]


# Made-up titles padded with assorted whitespace and non-Latin capitals.
@pytest.mark.parametrize("raw,expected", [
    ("\t Data Engineer \n", "data engineer"), ("\xa0ML　", "ml"), ("   ", ""), (None, None),
    ("İstatistik Uzmanı", "İstatistik Uzmanı".lower()), ("ΑΝΑΛΥΤΗΣ ΔΕΔΟΜΕΝΩΝ", "αναλυτης δεδομενων"),
    ("Data  Engineer", "data  engineer"),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


# Made-up text mixing scripts and whitespace, for the idempotence property.
text = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("aZ-İΣσßé日 ")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(text, min_size=1, max_size=8))
def test_clean_text_matches_python_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(clean_text("v").alias("a"), clean_text(clean_text("v")).alias("b")).collect()
    assert [r.a for r in out] == [v.strip().lower() for v in values]
    assert [r.a for r in out] == [r.b for r in out]


@pytest.mark.parametrize("raw,expected", [
    (" 12 ", 12.0), ("1e5", 100000.0), ("1.2346e+05", 123460.0), ("-3", -3.0), ("+4.5", 4.5),
    (".5", 0.5), ("7.", 7.0), ("abc", None), ("1,000", None), ("1_000", None), ("1d", None),
    ("0x1p3", None), ("NaN", None), ("inf", None), ("-Infinity", None), ("1e400", None),
    ("$123456", None), ("120k", None), ("", None), (None, None),
])
def test_parse_number(spark, raw, expected):
    assert one(spark, parse_number, raw) == expected


def test_parse_whole_number(spark):
    df = spark.createDataFrame([("2023",), ("2023.0",), (" 2024 ",), ("unknown",), (None,)], "v string")
    assert [r.o for r in df.select(parse_whole_number("v").alias("o")).collect()] == [2023, 2023, 2024, None, None]
    with pytest.raises(PySparkException):
        one(spark, parse_whole_number, "2023.5")


def test_money_rounding(spark):
    assert one(spark, money, 1.005, "double") == Decimal("1.01")
    assert one(spark, money, 0.125, "double") == Decimal("0.13")
    assert one(spark, money, -0.125, "double") == Decimal("-0.13")
    with pytest.raises((ArithmeticException, PySparkException)):
        one(spark, money, 99999999.995, "double")
    assert one(spark, round_whole, 2.5, "double") == 3
    assert one(spark, round_whole, -2.5, "double") == -3


def test_show_amount(spark):
    assert one(spark, show_amount, Decimal("48566.67"), "decimal(10,2)") == " 48566€"
    assert one(spark, show_amount, Decimal("0.00"), "decimal(10,2)") == " 0€"
    assert one(spark, show_amount, Decimal("-12.50"), "decimal(10,2)") == "-12€"
    assert one(spark, show_amount, None, "decimal(10,2)") is None


def test_share_percent(spark):
    df = spark.createDataFrame([(1, 12), (3, 12), (4, 12), (1, 3), (2, 3)], "n long, t long")
    got = [r.p for r in df.select(share_percent("n", "t").alias("p")).collect()]
    assert got == [Decimal("8.33"), Decimal("25.00"), Decimal("33.33"), Decimal("33.33"), Decimal("66.67")]


def test_map_labels_and_setting_key(spark):
    df = spark.createDataFrame([("Remote",), ("In-person",), ("Hybrid",), ("remote",), (None,)], "v string")
    assert [r.o for r in df.select(map_labels("v").alias("o")).collect()] == [
        "Télétravail", "Présentiel", "Hybride", None, None]
    df = spark.createDataFrame([("In-person",), (" Remote\t",), ("NA",), ("In-Person",)], "v string")
    assert [r.o for r in df.select(setting_key("v").alias("o")).collect()] == [
        "in_person", "remote", None, "in_person"]


# Made-up service replies: good, quoted, failed, cut off and malformed bodies.
@pytest.mark.parametrize("status,body,expected", [
    (200, '{"result":"success","conversion_rate":0.9263}', 0.9263),
    (200, '{\n  "conversion_rate": "0.93",\n  "base_code": "USD"\n}', 0.93),
    (200, '{"conversion_rate": 9.3e-1}', 0.93),
    (503, '{"conversion_rate":0.9}', None),
    (200, None, None), (200, "oops", None), (200, '{"conversion_rate":0.93,"x":', None),
    (200, '{"conversion_rate":null}', None), (200, '{"base_code":"USD"}', None),
    (200, '{"conversion_rate":"n/a"}', None), (200, '<html>busy</html>', None),
    (200, '[{"conversion_rate":0.9}]', None), (200, '{"conversion_rate":0.93} trailing', None),
])
def test_parse_rate(spark, status, body, expected):
    df = spark.createDataFrame([(status, body)], "s int, b string")
    assert df.select(parse_rate("s", "b").alias("r")).first()["r"] == expected


def test_rate_needs_one_whole_json_object(spark):
    # Made-up replies, damaged on purpose.
    bodies = ["{'conversion_rate':0.93}", '{"conversion_rate":0.93}}', '{"conversion_rate":0.93}{"a":1}',
              '{"conversion_rate":0.93} junk }', '{"conversion_rate":0.93}, {"conversion_rate":0.5}']
    rows = spark.createDataFrame([(b,) for b in bodies] + [(' {"conversion_rate": 0.93,\n "x": {"y": [1]}} ',)], "body string")
    got = [r[0] for r in rows.select(parse_rate(F.lit(200), "body")).collect()]
    assert got == [None] * len(bodies) + [0.93]
