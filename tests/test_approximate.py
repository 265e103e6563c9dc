"""Approximate percentiles, fences and distinct counts stay within their stated bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.plans import loads, profiles


def sorted_amounts(spark, tables):
    from paylens.functions.numbers import parse_number
    rows = spark.read.parquet(f"{tables}/pay_records.parquet").select(
        parse_number("salary_in_usd").alias("x")).where("x IS NOT NULL").collect()
    return np.sort(np.array([r.x for r in rows]))


def acceptable(xs, p):
    """Smallest and largest value an approximate p-quantile may take (rank slack 0.001 n)."""
    n = len(xs)
    lo = min(max(math.floor(p * n - 0.001 * n), 1), n)
    hi = min(max(math.ceil(p * n + 0.001 * n) + 1, 1), n)
    return xs[lo - 1], xs[hi - 1]


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_approximate_bounds_and_quartiles(spark, tables):
    xs = sorted_amounts(spark, tables)
    b = profiles.outlier_bounds_approx(spark, tables).first()
    for p, q in ((0.05, b.p05), (0.95, b.p95)):
        a, z = acceptable(xs, p)
        assert a <= q <= z
    assert b.lower == pytest.approx(b.p05 - 1.5 * (b.p95 - b.p05))
    d = profiles.describe_salary_approx(spark, tables).first()
    for p, q in ((0.25, d.p25), (0.5, d.p50), (0.75, d.p75)):
        a, z = acceptable(xs, p)
        assert a <= q <= z
    assert d["count"] == len(xs) and d["min"] == xs[0] and d["max"] == xs[-1]


def test_approximate_fence_keeps_what_it_must(spark, tables):
    xs = sorted_amounts(spark, tables)
    a05, b05 = acceptable(xs, 0.05)
    a95, b95 = acceptable(xs, 0.95)
    must_lo, must_hi = 2.5 * b05 - 1.5 * a95, 2.5 * a95 - 1.5 * b05
    may_lo, may_hi = 2.5 * a05 - 1.5 * b95, 2.5 * b95 - 1.5 * a05
    approx = loads.salary_clean_load_approx_fence(spark, tables)
    exact = loads.salary_clean_load(spark, tables)
    assert approx.where((F.col("salary_in_usd") < may_lo) | (F.col("salary_in_usd") > may_hi)).count() == 0
    inner = F.col("salary_in_usd").between(must_lo, must_hi)
    assert approx.where(inner).count() == exact.where(inner).count()
    assert approx.columns == exact.columns


def test_approximate_distinct_counts(spark, tables):
    exact = dict(map(tuple, profiles.text_cardinality(spark, tables).collect()))
    approx = dict(map(tuple, profiles.text_cardinality_approx(spark, tables).collect()))
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
