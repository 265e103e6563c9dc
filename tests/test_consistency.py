"""Drift of batches and contradictory pay, on small made-up tables."""

import pytest

from paylens.operators.currencies import currency_mismatches, paid_answers
from paylens.operators.drift import batch_drift
from paylens.plans.loads import salary_load_in_currency


def test_drift_of_equal_shifted_and_empty_batches(spark):
    rows = [(1, 10.0), (1, 20.0), (2, 10.0), (2, 20.0), (3, None), (4, 1000.0)]
    found = {r.batch_id: (r.salary_count, r.drift)
             for r in batch_drift(spark.createDataFrame(rows, "batch_id long, salary_in_usd double")).collect()}
    assert found[3] == (0, None)
    assert found[1] == found[2] == (2, pytest.approx(0.2))
    assert found[4] == (1, pytest.approx(0.8))
    alone = batch_drift(spark.createDataFrame(rows[:2], "batch_id long, salary_in_usd double")).collect()
    assert [(r.salary_count, r.drift) for r in alone] == [(2, 0.0)]


def test_amount_typed_too_large_is_found_once(spark):
    rows = [(i, "GBP", "1000", "1250") for i in range(5)] + [(9, "GBP", "1000", "125000")] * 2 + [
        (10, None, "1", "9"), (11, "GBP", "0", "5"), (12, "gbp", "1", "50")]
    answers = spark.createDataFrame(rows, "row_id long, salary_currency string, salary string, salary_in_usd string")
    assert [(r.row_id, r.usd_per_unit) for r in currency_mismatches(paid_answers(answers)).collect()] == [(9, 1.25)]


def test_unknown_currency_fails_before_the_table_is_replaced(spark, data_dir, scratch):
    tables, target = f"{data_dir}/sf0.001", f"{scratch}/salaries"
    before = salary_load_in_currency(spark, tables, "EUR", target).count()
    with pytest.raises(ValueError, match="no answer gives a rate"):
        salary_load_in_currency(spark, tables, "no such currency", target)
    assert spark.read.parquet(target).where("currency = 'EUR'").count() == before > 0
