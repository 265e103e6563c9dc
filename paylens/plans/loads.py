"""Loading jobs: raw survey rows -> the stored salary table.

Every job takes the Spark session and the folder holding the survey's
tables, runs, and returns its result as a DataFrame.  Jobs that store
tables write them under a new run folder in the session's shared folder
(``spark.checkpoint.dir``) unless a ``target`` path is given, and return
what they wrote read back from storage, so the result does not carry the
cleaning plan's lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.operators import quality
from paylens.operators.batches import append_batches, audit_batches, completed_batches, rejection_reason
from paylens.operators.cleaning import (ANSWER_COLUMNS, CLEAN_COLUMNS, CORE_COLUMNS, DEFAULT_RATE,
                                        LOWER_Q, UPPER_Q, Fence, clean_salaries, clean_salaries_wide,
                                        convert_currency, drop_missing, filter_outliers, lowercase_columns, outlier_fence,
                                        prepare_counted, prepare_staged)
from paylens.operators.currencies import PAID_COLUMNS, paid_answers, usd_per_unit
from paylens.operators.quantiles import exact_quantiles
from paylens.operators.lookups import resolve_current_rate
from paylens.operators.reports import (salary_by_experience, salary_by_title,
                                       salary_by_work_setting)
from paylens.plans.sql_cleaning import IMPLIED_RATES, KEPT, PREPARED, WIDE_KEPT, parsed_rate
from paylens.session import new_run_dir
from paylens.sources.csv import read_csv
from paylens.sources.store import STORED_TABLE, conform_table, query_table, read_stored, \
    table_columns, write_jdbc, write_table
from paylens.sources.tables import read_answers, read_table

log = logging.getLogger("paylens")


def _target(spark: SparkSession, job: str, target: str | None, name: str = "salaries") -> str:
    return target or f"{new_run_dir(spark, job)}/{name}"


def store_clean(spark: SparkSession, clean: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Write the cleaned rows (logging how many), then read them back."""
    obs = Observation("stored_rows")
    write_table(clean.observe(obs, F.count(F.lit(1)).alias("rows")), target, mode)
    log.info("rows after cleaning: %s (stored at %s)", obs.get["rows"], target)
    return read_stored(spark, target)


def clean_rows(spark: SparkSession, tables_dir: str, rate=DEFAULT_RATE, exact: bool = True,
               keep=()) -> DataFrame:
    """The rows the standard load keeps (the fence is computed, the rest is lazy).

    The prepared rows are staged once under a new run folder.
    """
    return clean_salaries(read_answers(spark, tables_dir, [*keep, *CORE_COLUMNS]), rate,
                          exact=exact, keep=keep, stage_path=f"{new_run_dir(spark, 'prepared')}/rows")


def wide_rows(spark: SparkSession, tables_dir: str, rate=DEFAULT_RATE) -> DataFrame:
    """The rows the wide load keeps, prepared rows staged once."""
    return clean_salaries_wide(read_answers(spark, tables_dir, ANSWER_COLUMNS), rate,
                               stage_path=f"{new_run_dir(spark, 'prepared-wide')}/rows")


def salary_clean_load(spark: SparkSession, tables_dir: str, target: str | None = None,
                      rate=DEFAULT_RATE) -> DataFrame:
    """Raw survey rows -> the stored five-column euro salary table, replaced."""
    return store_clean(spark, clean_rows(spark, tables_dir, rate), _target(spark, "clean-load", target))


def salary_clean_load_wide(spark: SparkSession, tables_dir: str, target: str | None = None,
                           rate=DEFAULT_RATE) -> DataFrame:
    """The load over every answer column, local-currency fence first."""
    return store_clean(spark, wide_rows(spark, tables_dir, rate), _target(spark, "clean-load-wide", target))


def salary_clean_load_approx_fence(spark: SparkSession, tables_dir: str, target: str | None = None,
                                   rate=DEFAULT_RATE) -> DataFrame:
    """The load with the fence from approximate percentiles (one pass, no ranking)."""
    clean = clean_rows(spark, tables_dir, rate, exact=False)
    return store_clean(spark, clean, _target(spark, "clean-load-approx", target))


def validated_clean_load(spark: SparkSession, tables_dir: str, target: str | None = None,
                         rate=DEFAULT_RATE) -> DataFrame:
    """Clean, validate, and write the stored table only when validation passes.

    The cleaned rows are written to a staging folder of this run first, so
    validation reads them once from storage; the stored table is replaced
    only when they pass, and is otherwise left untouched.
    """
    run = new_run_dir(spark, "validated-load")
    staged = store_clean(spark, clean_rows(spark, tables_dir, rate), f"{run}/staged")
    verdict = quality.validate(staged)
    if verdict.first()["is_valid"]:
        write_table(staged, target or f"{run}/salaries")
        log.info("validation passed; stored table replaced")
    else:
        log.warning("validation failed; stored table left as it was")
    return verdict


def conform_documented_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Cleaned rows shaped to the documented table; over-long rows quarantined."""
    run = new_run_dir(spark, "conform")
    conformed, quarantined = conform_table(clean_rows(spark, tables_dir))
    write_table(quarantined, f"{run}/quarantine")
    path = target or f"{run}/documented"
    write_table(conformed, path)
    return read_stored(spark, path)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row the standard load drops, with the first reason that applies."""
    raw = read_answers(spark, tables_dir, ["row_id", *CORE_COLUMNS])
    prepared = prepare_staged(raw.withColumn("raw_salary_in_usd", F.col("salary_in_usd")),
                              f"{new_run_dir(spark, 'prepared-rejects')}/rows")
    lo, hi = outlier_fence(prepared, "salary_in_usd").bounds()
    bound = (lambda v: F.lit(v).cast("double"))
    reason = rejection_reason(F.col("raw_salary_in_usd"), F.col("salary_in_usd"), F.col("job_title"),
                              bound(lo), bound(hi))
    return prepared.select("row_id", "raw_salary_in_usd", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def rejected_rows_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rejected rows, written as a quarantine table."""
    path = _target(spark, "rejected-rows", target, "quarantine")
    write_table(rejected_rows(spark, tables_dir), path)
    return read_stored(spark, path)


def csv_file_load(spark: SparkSession, csv_path: str, target: str | None = None, rate=DEFAULT_RATE,
                  jdbc_url: str | None = None, jdbc_table: str = STORED_TABLE,
                  jdbc_properties: dict | None = None) -> DataFrame:
    """Headed CSV files at ``csv_path`` -> the stored salary table, replaced.

    The needed columns are found by exact header name, then lower-cased.
    With ``jdbc_url`` the rows go to the database table ``jdbc_table`` instead.
    A missing path, a missing column or a failed write fails the job.
    """
    answers = lowercase_columns(read_csv(spark, csv_path, multi_line=True))
    clean = clean_salaries(answers, rate, stage_path=f"{new_run_dir(spark, 'prepared-csv')}/rows")
    if jdbc_url is None:
        return store_clean(spark, clean, _target(spark, "csv-load", target))
    write_jdbc(clean, jdbc_url, jdbc_table, properties=jdbc_properties)
    return spark.read.jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {})


def salary_load_in_currency(spark: SparkSession, tables_dir: str, currency: str = "GBP",
                            target: str | None = None) -> DataFrame:
    """The cleaning load with pay in ``currency``, replacing the stored table.

    Dollars and euros have fixed rates; any other currency is converted at the
    median rate that the answers given in it imply.  Without such an answer the
    job fails before the stored table is touched, unless there is no row to convert.
    """
    clean = clean_rows(spark, tables_dir)
    rate = {"USD": 1.0, "EUR": DEFAULT_RATE}.get(currency)
    if rate is None:
        paid = paid_answers(read_answers(spark, tables_dir, PAID_COLUMNS)).where(F.col("salary_currency") == currency)
        implied = usd_per_unit(paid).first()
        if implied is not None:
            rate = 1 / implied["usd_per_unit"]
        elif not clean.isEmpty():
            raise ValueError(f"no answer gives a rate for the currency {currency!r}")
    converted = clean.select("job_title", "salary_in_usd", "experience_level", "work_setting",
                             F.lit(currency).alias("currency"),
                             (F.col("salary_in_usd") * F.lit(rate).cast("double")).alias("salary_converted"))
    return store_clean(spark, converted, _target(spark, "currency-load", target))


def append_batch_load(spark: SparkSession, tables_dir: str, target: str | None = None,
                      ledger: str | None = None, rate=DEFAULT_RATE,
                      batches_per_commit: int | None = None) -> DataFrame:
    """Load pay_records batch by batch, each with its own fence, restart-safe."""
    run = None if target and ledger else new_run_dir(spark, "batch-load")
    target = target or f"{run}/salaries"
    ledger = ledger or f"{run}/completed_batches"
    raw = read_table(spark, tables_dir, "pay_records")
    columns = clean_salaries(raw.limit(0), keep=["batch_id"]).select("batch_id", *CLEAN_COLUMNS)
    append_batches(raw, target, ledger, "batch_id", rate, batches_per_commit,
                   stage_dir=new_run_dir(spark, "prepared-batches"))
    if not completed_batches(spark, ledger):  # no batch has ever arrived
        return columns
    return spark.read.schema(columns.schema).parquet(target).select(*columns.columns)


def batch_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: rows in, rows kept, drops by reason, repeated rows."""
    return audit_batches(read_table(spark, tables_dir, "pay_records"),
                         stage_path=f"{new_run_dir(spark, 'prepared-audit')}/rows")


def salary_etl_run(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The whole scheduled run.

    1. Settle the rate once from the latest captured reply (else 0.94).
    2. Profile the raw input: rows, types, numeric summary, missing counts,
       first rows.
    3. Clean with that rate and replace the stored table; a failed write
       raises here, before any report.
    4. List the stored table's columns and write the three reports from
       the stored table.
    Returns the stored table with the run's rate on every row.
    """
    run = run_dir or new_run_dir(spark, "etl-run")
    settled = resolve_current_rate(read_table(spark, tables_dir, "rate_responses")).first()
    rate = float(settled["rate"])
    log.info("USD->EUR rate %s (%s)", rate, settled["source"])

    raw = read_answers(spark, tables_dir, ["received_at", "row_id", *CORE_COLUMNS])
    log.info("column types: %s", raw.select(*CORE_COLUMNS).dtypes)
    log.info("first rows: %s", [r.asDict() for r in quality.preview(raw, ["received_at", "row_id"]).collect()])
    prepared, counts = prepare_counted(raw.withColumn("raw_salary_in_usd", F.col("salary_in_usd")),
                                       f"{run}/prepared")
    log.info("raw rows: %s", counts["rows"])
    # One exact pass gives the fence percentiles and the quartiles of the summary.
    p05, p95, p25, p50, p75 = exact_quantiles(prepared, "salary_in_usd", [LOWER_Q, UPPER_Q, 0.25, 0.5, 0.75])
    x = F.col("salary_in_usd")
    profile = prepared.agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        *[F.count_if(F.col(src).isNull()).alias(f"missing_{name}") for name, src in (
            ("job_title", "job_title"), ("salary_in_usd", "raw_salary_in_usd"),
            ("experience_level", "experience_level"), ("work_setting", "work_setting"))]).first().asDict()
    log.info("summary: %s; quartiles %s", profile, (p25, p50, p75))

    fence = Fence("salary_in_usd", p05, p95, counts["rows"], counts["salary_in_usd"])
    clean = drop_missing(convert_currency(filter_outliers(prepared, fence), rate)).select(*CLEAN_COLUMNS)
    stored = store_clean(spark, clean, f"{run}/salaries")
    log.info("stored table columns: %s", [r["column_name"] for r in
                                          table_columns(spark, f"{run}/salaries").collect()])
    for name, report in (("salary_by_title", salary_by_title(stored)),
                         ("salary_by_experience", salary_by_experience(stored)),
                         ("salary_by_work_setting", salary_by_work_setting(stored))):
        write_table(report.coalesce(1), f"{run}/reports/{name}")
    return stored.withColumn("rate", F.lit(rate))


def stored_table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the stored table, in order, after the load wrote it."""
    path = _target(spark, "stored-columns", None)
    salary_clean_load(spark, tables_dir, path)
    return table_columns(spark, path)


# A sample statement: how far apart remote pay lies within each level.
SAMPLE_STATEMENT = f"""
SELECT experience_level, MAX(salary_in_eur) - MIN(salary_in_eur) AS pay_range
FROM {STORED_TABLE} WHERE lower(work_setting) = 'remote' GROUP BY experience_level"""


def stored_table_query(spark: SparkSession, tables_dir: str, sql: str = SAMPLE_STATEMENT) -> DataFrame:
    """Answer a SQL statement against the freshly stored salary table."""
    path = _target(spark, "stored-query", None)
    salary_clean_load(spark, tables_dir, path)
    return query_table(spark, path, sql)


# Reference SQL (DuckDB) for the loads, used by the test suite.
SALARY_CLEAN_LOAD_SQL = "WITH " + KEPT + """
SELECT job_title, salary_in_usd, experience_level, work_setting, salary_in_eur FROM kept"""

SALARY_CLEAN_LOAD_WIDE_SQL = "WITH " + WIDE_KEPT + " SELECT * FROM wide"

REJECTED_ROWS_REPORT_SQL = "WITH " + PREPARED + """,
f AS (SELECT quantile_cont(salary_in_usd, 0.05) AS p05, quantile_cont(salary_in_usd, 0.95) AS p95 FROM prep),
r AS (
  SELECT p.row_id, p.raw_salary_in_usd,
    CASE WHEN p.raw_salary_in_usd IS NULL THEN 'missing_salary'
         WHEN p.salary_in_usd IS NULL THEN 'unparsable_salary'
         WHEN NOT (p.salary_in_usd BETWEEN f.p05 - 1.5 * (f.p95 - f.p05) AND f.p95 + 1.5 * (f.p95 - f.p05))
           THEN 'outlier'
         WHEN p.job_title IS NULL THEN 'missing_title' END AS reason
  FROM prep p, f)
SELECT * FROM r WHERE reason IS NOT NULL"""

_BATCH_FENCE = """,
bf AS (SELECT batch_id, quantile_cont(salary_in_usd, 0.05) AS p05, quantile_cont(salary_in_usd, 0.95) AS p95
       FROM prep GROUP BY batch_id),
tagged AS (
  SELECT p.*, CASE WHEN p.raw_salary_in_usd IS NULL THEN 'missing_salary'
         WHEN p.salary_in_usd IS NULL THEN 'unparsable_salary'
         WHEN b.p05 IS NULL OR NOT (p.salary_in_usd BETWEEN b.p05 - 1.5 * (b.p95 - b.p05)
                                    AND b.p95 + 1.5 * (b.p95 - b.p05)) THEN 'outlier'
         WHEN p.job_title IS NULL THEN 'missing_title' END AS reason
  FROM prep p LEFT JOIN bf b USING (batch_id))"""

BATCH_LOAD_AUDIT_SQL = "WITH " + PREPARED + _BATCH_FENCE + """
SELECT batch_id, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS kept_rows,
       count(*) FILTER (WHERE reason = 'missing_salary') AS missing_salary,
       count(*) FILTER (WHERE reason = 'unparsable_salary') AS unparsable_salary,
       count(*) FILTER (WHERE reason = 'outlier') AS outlier,
       count(*) FILTER (WHERE reason = 'missing_title') AS missing_title,
       count(*) - count(DISTINCT row_id) AS repeated_rows
FROM tagged GROUP BY batch_id"""

APPEND_BATCH_LOAD_SQL = "WITH " + PREPARED + _BATCH_FENCE + """
SELECT batch_id, job_title, salary_in_usd, experience_level, work_setting,
       salary_in_usd * 0.94::DOUBLE AS salary_in_eur
FROM tagged WHERE reason IS NULL"""

SALARY_LOAD_IN_CURRENCY_SQL = "WITH " + KEPT + "," + IMPLIED_RATES + """
SELECT job_title, salary_in_usd, experience_level, work_setting, 'GBP' AS currency,
       salary_in_usd * (SELECT 1 / usd_per_unit FROM implied WHERE salary_currency = 'GBP') AS salary_converted
FROM kept"""

VALIDATED_CLEAN_LOAD_SQL = "WITH " + KEPT + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE job_title IS NULL OR salary_in_usd IS NULL OR experience_level IS NULL)
         AS null_violations,
       count(*) FILTER (WHERE salary_in_usd <= 0) AS nonpositive_violations,
       (count(*) FILTER (WHERE job_title IS NULL OR salary_in_usd IS NULL OR experience_level IS NULL) = 0
        AND count(*) FILTER (WHERE salary_in_usd <= 0) = 0) AS is_valid
FROM kept"""

STORED_TABLE_COLUMNS_SQL = """
SELECT * FROM (VALUES (1, 'job_title'), (2, 'salary_in_usd'), (3, 'experience_level'),
                      (4, 'work_setting'), (5, 'salary_in_eur')) AS t(position, column_name)"""

SALARY_ETL_RUN_SQL = "WITH " + KEPT + f""",
latest AS (SELECT * FROM rate_responses ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
settled AS (SELECT coalesce(max({parsed_rate()}), 0.94::DOUBLE) AS rate FROM latest)
SELECT k.job_title, k.salary_in_usd, k.experience_level, k.work_setting, k.salary_in_usd * s.rate AS salary_in_eur,
       s.rate
FROM kept k, settled s"""
