"""Profiling and validation jobs over the raw survey rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.functions.numbers import parse_number
from paylens.operators import quality
from paylens.operators.cleaning import (CLEAN_COLUMNS, CORE_COLUMNS, PRESET_TEXT_COLUMNS,
                                        clean_dataframe, coerce_year,
                                        convert_currency, filter_outliers, outlier_fence,
                                        prepare_staged)
from paylens.operators.dedupe import redelivery_dedupe as dedupe
from paylens.plans.loads import clean_rows
from paylens.plans.sql_cleaning import KEPT, PREPARED, clean as _c, nz as _nz, num as _num
from paylens.session import new_run_dir
from paylens.sources.tables import read_answers, read_table

ARRIVAL = ["received_at", "row_id"]
RAW_TEXT = ["job_title", "experience_level", "work_setting"]


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed dollar amounts, staged once for the multi-pass statistics."""
    return prepare_staged(read_answers(spark, tables_dir, ["salary_in_usd"]),
                          f"{new_run_dir(spark, 'parsed-amounts')}/rows", text_columns=())


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw input and of the cleaned table."""
    return quality.row_counts({"raw": read_table(spark, tables_dir, "pay_records"),
                               "clean": clean_rows(spark, tables_dir)})


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and Spark SQL types of the raw table, in order."""
    return quality.schema_profile(read_table(spark, tables_dir, "pay_records"))


def describe_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the parsed dollar salary with exact quartiles."""
    return quality.describe_numeric(_parsed(spark, tables_dir), "salary_in_usd")


def describe_salary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the parsed dollar salary with approximate quartiles."""
    return quality.describe_numeric(_parsed(spark, tables_dir), "salary_in_usd", exact=False)


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the raw four-column read (tokens already null)."""
    return quality.missing_counts(read_answers(spark, tables_dir, CORE_COLUMNS))


def missing_counts_after_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column after parsing, fencing and conversion, before the drop."""
    prepared = prepare_staged(read_answers(spark, tables_dir, CORE_COLUMNS),
                              f"{new_run_dir(spark, 'prepared-missing')}/rows")
    fenced = filter_outliers(prepared, outlier_fence(prepared, "salary_in_usd"))
    return quality.missing_counts(convert_currency(fenced).select(*CLEAN_COLUMNS))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three raw rows in arrival order."""
    raw = read_answers(spark, tables_dir, [*ARRIVAL, *CORE_COLUMNS])
    return quality.preview(raw, ARRIVAL).select("position", *CORE_COLUMNS)


def preview_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three cleaned rows in arrival order."""
    return quality.preview(clean_rows(spark, tables_dir, keep=ARRIVAL), ARRIVAL) \
        .select("position", *CLEAN_COLUMNS)


def text_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values per raw text column."""
    return quality.text_cardinality(read_answers(spark, tables_dir, RAW_TEXT), RAW_TEXT)


def text_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per raw text column (HyperLogLog++)."""
    return quality.text_cardinality(read_answers(spark, tables_dir, RAW_TEXT), RAW_TEXT, exact=False)


def small_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct values of raw text columns with fewer than ten."""
    return quality.small_domains(read_answers(spark, tables_dir, RAW_TEXT), RAW_TEXT)


def validate_raw_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and violation counts on the raw input; nothing is changed."""
    raw = read_answers(spark, tables_dir, CORE_COLUMNS)
    return quality.validate(raw.withColumn("salary_in_usd", parse_number("salary_in_usd")))


def _bounds(fence) -> tuple:
    lo, hi = fence.bounds()
    return (fence.p_low, fence.p_high, lo, hi)


def outlier_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact percentile fence on dollar salaries."""
    fence = outlier_fence(_parsed(spark, tables_dir), "salary_in_usd")
    return spark.createDataFrame([_bounds(fence)], "p05 double, p95 double, lower double, upper double")


def outlier_bounds_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fence from approximate percentiles (one pass)."""
    fence = outlier_fence(_parsed(spark, tables_dir), "salary_in_usd", exact=False)
    return spark.createDataFrame([_bounds(fence)], "p05 double, p95 double, lower double, upper double")


def coerce_work_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw work year of every row as a nullable whole number."""
    return coerce_year(read_answers(spark, tables_dir, ["row_id", "work_year"]))


def clean_dataframe_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alternative preset: title, category, level and work setting cleaned."""
    return clean_dataframe(read_answers(spark, tables_dir, ["row_id", *PRESET_TEXT_COLUMNS]))


def redelivery_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pay_records with lines delivered twice removed (one row per row_id)."""
    return dedupe(read_table(spark, tables_dir, "pay_records"))


# Reference SQL (DuckDB) for the profiles, used by the test suite.

ROW_COUNTS_SQL = "WITH " + KEPT + """
SELECT 'raw' AS stage, count(*) AS rows FROM pay_records
UNION ALL SELECT 'clean', count(*) FROM kept"""

DESCRIBE_SALARY_SQL = "WITH " + PREPARED + """
SELECT 'salary_in_usd' AS column_name, count(salary_in_usd) AS count, avg(salary_in_usd) AS mean,
       stddev_samp(salary_in_usd) AS stddev, min(salary_in_usd) AS min,
       quantile_cont(salary_in_usd, 0.25) AS p25, quantile_cont(salary_in_usd, 0.5) AS p50,
       quantile_cont(salary_in_usd, 0.75) AS p75, max(salary_in_usd) AS max
FROM prep"""

_RAW4 = "WITH " + PREPARED.split("),\nprep AS")[0] + ")"
MISSING_COUNTS_SQL = _RAW4 + """
SELECT * FROM (
  SELECT 'job_title' AS column_name, count(*) FILTER (WHERE job_title IS NULL) AS missing FROM raw
  UNION ALL SELECT 'salary_in_usd', count(*) FILTER (WHERE salary_in_usd IS NULL) FROM raw
  UNION ALL SELECT 'experience_level', count(*) FILTER (WHERE experience_level IS NULL) FROM raw
  UNION ALL SELECT 'work_setting', count(*) FILTER (WHERE work_setting IS NULL) FROM raw)
WHERE missing > 0"""

MISSING_COUNTS_AFTER_CLEAN_SQL = "WITH " + PREPARED + """,
fence AS (SELECT quantile_cont(salary_in_usd, 0.05) AS p05, quantile_cont(salary_in_usd, 0.95) AS p95 FROM prep),
fenced AS (SELECT p.*, p.salary_in_usd * 0.94::DOUBLE AS salary_in_eur FROM prep p, fence f
           WHERE p.salary_in_usd BETWEEN f.p05 - 1.5 * (f.p95 - f.p05) AND f.p95 + 1.5 * (f.p95 - f.p05))
SELECT * FROM (
  SELECT 'job_title' AS column_name, count(*) FILTER (WHERE job_title IS NULL) AS missing FROM fenced
  UNION ALL SELECT 'salary_in_usd', count(*) FILTER (WHERE salary_in_usd IS NULL) FROM fenced
  UNION ALL SELECT 'experience_level', count(*) FILTER (WHERE experience_level IS NULL) FROM fenced
  UNION ALL SELECT 'work_setting', count(*) FILTER (WHERE work_setting IS NULL) FROM fenced
  UNION ALL SELECT 'salary_in_eur', count(*) FILTER (WHERE salary_in_eur IS NULL) FROM fenced)
WHERE missing > 0"""

PREVIEW_ROWS_SQL = _RAW4 + """
SELECT CAST(row_number() OVER (ORDER BY received_at, row_id) AS INTEGER) AS position,
       job_title, salary_in_usd, experience_level, work_setting
FROM raw ORDER BY received_at, row_id LIMIT 3"""

PREVIEW_CLEAN_SQL = "WITH " + KEPT + """
SELECT CAST(row_number() OVER (ORDER BY received_at, row_id) AS INTEGER) AS position,
       job_title, salary_in_usd, experience_level, work_setting, salary_in_eur
FROM kept ORDER BY received_at, row_id LIMIT 3"""

TEXT_CARDINALITY_SQL = _RAW4 + """
SELECT 'job_title' AS column_name, count(DISTINCT job_title) AS distinct_values FROM raw
UNION ALL SELECT 'experience_level', count(DISTINCT experience_level) FROM raw
UNION ALL SELECT 'work_setting', count(DISTINCT work_setting) FROM raw"""

SMALL_DOMAINS_SQL = _RAW4 + """,
pairs AS (
  SELECT DISTINCT 'job_title' AS column_name, job_title AS value FROM raw WHERE job_title IS NOT NULL
  UNION SELECT DISTINCT 'experience_level', experience_level FROM raw WHERE experience_level IS NOT NULL
  UNION SELECT DISTINCT 'work_setting', work_setting FROM raw WHERE work_setting IS NOT NULL)
SELECT column_name, list_sort(list(value)) AS "values" FROM pairs
GROUP BY column_name HAVING count(*) < 10"""

VALIDATE_RAW_INPUT_SQL = _RAW4 + f""",
v AS (SELECT job_title, experience_level, {_num('salary_in_usd')} AS s FROM raw)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE job_title IS NULL OR s IS NULL OR experience_level IS NULL) AS null_violations,
       count(*) FILTER (WHERE s IS NULL OR s <= 0) AS nonpositive_violations,
       (count(*) FILTER (WHERE job_title IS NULL OR s IS NULL OR experience_level IS NULL) = 0
        AND count(*) FILTER (WHERE s IS NULL OR s <= 0) = 0) AS is_valid
FROM v"""

OUTLIER_BOUNDS_SQL = "WITH " + PREPARED + """,
f AS (SELECT quantile_cont(salary_in_usd, 0.05) AS p05, quantile_cont(salary_in_usd, 0.95) AS p95 FROM prep)
SELECT p05, p95, p05 - 1.5 * (p95 - p05) AS lower, p95 + 1.5 * (p95 - p05) AS upper FROM f"""

_YEAR = _num(_nz("work_year"))
COERCE_WORK_YEAR_SQL = f"""
SELECT row_id, CASE WHEN {_YEAR} = floor({_YEAR}) THEN CAST({_YEAR} AS BIGINT) END AS work_year
FROM pay_records"""

CLEAN_DATAFRAME_PRESET_SQL = f"""
SELECT row_id, {_c(_nz('job_title'))} AS job_title, {_c(_nz('job_category'))} AS job_category,
       {_c(_nz('experience_level'))} AS experience_level, {_c(_nz('work_setting'))} AS work_setting
FROM pay_records"""

REDELIVERY_DEDUPE_SQL = "SELECT DISTINCT * FROM pay_records"
