"""Jobs that look for faulty deliveries and contradictory answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.cleaning import prepare_staged, stage
from paylens.operators.currencies import PAID_COLUMNS, currency_mismatches, paid_answers
from paylens.operators.drift import batch_drift
from paylens.plans.sql_cleaning import IMPLIED_RATES, PREPARED
from paylens.session import new_run_dir
from paylens.sources.tables import read_answers


def batch_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each delivery batch's dollar salaries depart from those of the whole table."""
    answers = read_answers(spark, tables_dir, ["batch_id", "salary_in_usd"])
    return batch_drift(prepare_staged(answers, f"{new_run_dir(spark, 'prepared-drift')}/rows"))


def currency_mismatch_report(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """Answers whose dollar pay contradicts their local pay by more than ``factor``."""
    paid = paid_answers(read_answers(spark, tables_dir, PAID_COLUMNS))
    return currency_mismatches(stage(paid, f"{new_run_dir(spark, 'paid-answers')}/rows"), factor)


# Reference SQL (DuckDB), used by the test suite.  The drift compares every batch at every amount.
BATCH_DRIFT_CHECK_SQL = "WITH " + PREPARED + """,
amounts AS (SELECT salary_in_usd AS x, count(*) AS held FROM prep WHERE salary_in_usd IS NOT NULL GROUP BY x),
own AS (SELECT batch_id, salary_in_usd AS x, count(*) AS held FROM prep GROUP BY batch_id, x),
grid AS (
  SELECT b.batch_id, a.x, a.held AS all_held, coalesce(o.held, 0) AS own_held
  FROM (SELECT DISTINCT batch_id FROM prep) b CROSS JOIN amounts a
  LEFT JOIN own o ON o.batch_id IS NOT DISTINCT FROM b.batch_id AND o.x = a.x),
shares AS (
  SELECT batch_id, sum(own_held) OVER upto / nullif(sum(own_held) OVER whole, 0)
                   - sum(all_held) OVER upto / sum(all_held) OVER whole AS gap
  FROM grid WINDOW upto AS (PARTITION BY batch_id ORDER BY x), whole AS (PARTITION BY batch_id))
SELECT p.batch_id, p.n AS salary_count, s.drift
FROM (SELECT batch_id, count(salary_in_usd) AS n FROM prep GROUP BY batch_id) p
LEFT JOIN (SELECT batch_id, max(abs(gap)) AS drift FROM shares GROUP BY batch_id) s
  ON s.batch_id IS NOT DISTINCT FROM p.batch_id"""

CURRENCY_MISMATCH_REPORT_SQL = "WITH " + IMPLIED_RATES + """
SELECT row_id, salary_currency, salary, salary_in_usd, usd_per_unit
FROM paid JOIN implied USING (salary_currency)
WHERE salary_in_usd / salary > usd_per_unit * 2 OR salary_in_usd / salary < usd_per_unit / 2"""
