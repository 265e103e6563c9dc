"""Exact percentiles agree with NumPy's linear method."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from paylens.operators.quantiles import exact_quantiles, grouped_exact_quantiles

PROBS = [0.05, 0.25, 0.5, 0.95]


def frame(spark, values, groups=None):
    rows = [(float(v) if v is not None else None, g) for v, g in zip(values, groups or [0] * len(values))]
    return spark.createDataFrame(rows, "x double, g long")


def expected(values):
    vals = np.array([v for v in values if v is not None], dtype=float)
    return [float(np.quantile(vals, p)) for p in PROBS]


amounts = st.lists(st.one_of(st.none(), st.integers(-1000, 1000), st.sampled_from([5.5, 7.25, 1e6])),
                   min_size=1, max_size=300)


@settings(max_examples=12, deadline=None)
@given(amounts)
def test_matches_numpy(spark, values):
    got = exact_quantiles(frame(spark, values), "x", PROBS)
    if all(v is None for v in values):
        assert got == [None] * len(PROBS)
    else:
        assert got == pytest.approx(expected(values), rel=1e-12, abs=1e-9)


def test_repeated_and_extreme_values(spark):
    values = [50000.0] * 400 + [50000.01, -3.5, 0.0, 1e300, -1e300, 7.0]
    assert exact_quantiles(frame(spark, values), "x", PROBS) == pytest.approx(expected(values), rel=1e-12)


def test_infinite_and_crowded_values(spark):
    values = [float("inf")] * 3 + [float("-inf")] * 40 + [1 + i * 2.0 ** -50 for i in range(500)] + [5e-324, -5e-324]
    spots = [0.0, 0.05, 0.5, 0.9, 1.0]
    ordered = sorted(values)
    assert exact_quantiles(frame(spark, values), "x", spots)[::4] == [ordered[0], ordered[-1]]
    assert exact_quantiles(frame(spark, values), "x", [0.5]) == [float(np.quantile(values, 0.5))]


def jobs_run(spark, values, tag):
    df = frame(spark, values)
    spark.sparkContext.setJobGroup(tag, tag)
    exact_quantiles(df, "x", PROBS)
    spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(tag))


def test_repeated_values_need_no_more_jobs_than_distinct_ones(spark):
    assert jobs_run(spark, [100, 200] * 300, "repeated") <= jobs_run(spark, range(1, 601), "distinct")


def test_counts_and_empty(spark):
    q, rows, n = exact_quantiles(frame(spark, [None, 3, None, 5]), "x", [0.5], with_counts=True)
    assert (q, rows, n) == ([4.0], 4, 2)
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(empty, "x", [0.5]) == [None]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-100, 100)), min_size=1, max_size=300))
def test_grouped_matches_numpy(spark, pairs):
    groups = [g for g, _ in pairs]
    values = [v for _, v in pairs]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(PROBS))] for r in grouped_exact_quantiles(
        frame(spark, values, groups), ["g"], "x", PROBS).collect()}
    for g in set(groups):
        assert got[g] == pytest.approx(expected([v for gg, v in pairs if gg == g]), rel=1e-12, abs=1e-9)
