"""Exchange-rate and label jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.numbers import parse_number
from paylens.functions.rates import parse_rate
from paylens.operators import lookups, outages, reports
from paylens.plans.loads import clean_rows
from paylens.plans.reports import _SETTING_STATS
from paylens.plans.sql_cleaning import INTERVALS, KEPT, clean, money, num, nz, parsed_rate
from paylens.sources.tables import read_answers, read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_responses")


def parse_rate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable rate, if any, of each captured reply."""
    return lookups.parse_rate_responses(_responses(spark, tables_dir))


def resolve_current_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's single rate: the latest reply's if usable, else 0.94."""
    return lookups.resolve_current_rate(_responses(spark, tables_dir))


def rate_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each usable reply is the rate in force."""
    return lookups.rate_validity_intervals(_responses(spark, tables_dir))


def rate_reply_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: replies, usable replies, failed statuses and failed bodies."""
    parsed = _responses(spark, tables_dir).select(
        "fetched_at", "status_code", parse_rate("status_code", "body").alias("rate"))
    return parsed.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"), F.count_if(F.col("rate").isNotNull()).alias("successful"),
        F.count_if(F.col("status_code") != 200).alias("failed_status"),
        F.count_if((F.col("status_code") == 200) & F.col("rate").isNull()).alias("failed_body")) \
        .orderBy("day")


def rate_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the rate service was down: every unbroken run of failed replies."""
    return outages.rate_outages(_responses(spark, tables_dir))


def convert_asof_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's dollar salary at the rate in force when it was reported."""
    rows = read_answers(spark, tables_dir, ["row_id", "reported_at", "salary_in_usd"]) \
        .withColumn("salary_in_usd", parse_number("salary_in_usd"))
    intervals = lookups.rate_validity_intervals(_responses(spark, tables_dir))
    return lookups.convert_asof(rows, intervals).select(
        "row_id", "reported_at", "salary_in_usd", "rate", "salary_in_eur")


def asof_rate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows found a fresh rate at their reporting time."""
    rows = read_table(spark, tables_dir, "pay_records").select("reported_at", F.lit(None).cast("double")
                                                               .alias("salary_in_usd"))
    intervals = lookups.rate_validity_intervals(_responses(spark, tables_dir))
    tagged = lookups.convert_asof(rows, intervals, fresh="fresh")
    return tagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if("fresh").alias("fresh_rows"),
                      F.count_if(~F.col("fresh")).alias("fallback_rows"),
                      F.count_if(F.col("reported_at").isNull()).alias("null_time_rows"))


def salary_by_title_asof(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Best-paid titles when each salary is converted at its as-of rate."""
    kept = clean_rows(spark, tables_dir, keep=["reported_at"]).drop("salary_in_eur")
    intervals = lookups.rate_validity_intervals(_responses(spark, tables_dir))
    return reports.salary_by_title(lookups.convert_asof(kept, intervals), k)


def rate_gap_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting day: what converting at the fixed 0.94 costs against the rate in force.

    Over the rows the standard load keeps: rows, fresh_rows (a captured
    rate was in force), avg_rate (as-of rate, 0.94 when none),
    avg_eur_fixed and avg_eur_asof (mean euro salary at 0.94 and at the
    as-of rate) and gap = avg_eur_asof - avg_eur_fixed.  Rows without a
    reporting time form the null day.
    """
    kept = clean_rows(spark, tables_dir, keep=["reported_at"]).withColumnRenamed("salary_in_eur", "eur_fixed")
    intervals = lookups.rate_validity_intervals(_responses(spark, tables_dir))
    conv = lookups.convert_asof(kept, intervals, fresh="fresh")
    per_day = conv.groupBy(F.to_date("reported_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("fresh").alias("fresh_rows"),
        F.avg("rate").alias("avg_rate"), F.avg("eur_fixed").alias("avg_eur_fixed"),
        F.avg("salary_in_eur").alias("avg_eur_asof"))
    return per_day.withColumn("gap", F.col("avg_eur_asof") - F.col("avg_eur_fixed")).orderBy("day")


def translate_setting_labels(spark: SparkSession, tables_dir: str, locale: str = "fr") -> DataFrame:
    """Each row's work setting with its localised label from the dictionary."""
    rows = read_table(spark, tables_dir, "pay_records").select("row_id", "work_setting")
    labels = read_table(spark, tables_dir, "label_translations")
    return lookups.translate_labels(rows, labels, locale).select("row_id", "work_setting", "setting_key", "label")


def salary_by_work_setting_localised(spark: SparkSession, tables_dir: str, locale: str = "fr") -> DataFrame:
    """The per-setting report with dictionary labels for ``locale``."""
    clean = clean_rows(spark, tables_dir)
    labels = read_table(spark, tables_dir, "label_translations")
    settings = clean.select("work_setting").distinct()
    labelled = lookups.translate_labels(settings, labels, locale)
    return reports.salary_by_work_setting_localised(clean, labelled)


# Reference SQL (DuckDB) for the rate and label jobs, used by the test suite.
PARSE_RATE_RESPONSES_SQL = f"SELECT response_id, fetched_at, {parsed_rate()} AS rate FROM rate_responses"

RESOLVE_CURRENT_RATE_SQL = f"""
WITH latest AS (SELECT * FROM rate_responses ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
one AS (SELECT 1 AS k)
SELECT l.response_id, l.fetched_at, coalesce({parsed_rate('l.status_code', 'l.body')}, 0.94::DOUBLE) AS rate,
       CASE WHEN {parsed_rate('l.status_code', 'l.body')} IS NOT NULL THEN 'live' ELSE 'fallback' END AS source
FROM one LEFT JOIN latest l ON true"""

RATE_VALIDITY_INTERVALS_SQL = "WITH " + INTERVALS + " SELECT * FROM intervals"

RATE_REPLY_HEALTH_SQL = f"""
WITH p AS (SELECT fetched_at, status_code, {parsed_rate()} AS rate FROM rate_responses)
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS replies, count(rate) AS successful,
       count(*) FILTER (WHERE status_code <> 200) AS failed_status,
       count(*) FILTER (WHERE status_code = 200 AND rate IS NULL) AS failed_body
FROM p GROUP BY 1 ORDER BY 1"""

_ASOF_ROWS = f"""
rows_ AS (SELECT row_id, reported_at, {num(nz('salary_in_usd'))} AS salary_in_usd FROM pay_records),
conv AS (
  SELECT r.row_id, r.reported_at, r.salary_in_usd, coalesce(i.rate, 0.94::DOUBLE) AS rate,
         i.rate IS NOT NULL AS fresh
  FROM rows_ r LEFT JOIN intervals i ON r.reported_at >= i.valid_from AND r.reported_at < i.valid_to)"""

CONVERT_ASOF_RATE_SQL = "WITH " + INTERVALS + "," + _ASOF_ROWS + """
SELECT row_id, reported_at, salary_in_usd, rate, salary_in_usd * rate AS salary_in_eur FROM conv"""

ASOF_RATE_COVERAGE_SQL = "WITH " + INTERVALS + "," + _ASOF_ROWS + """
SELECT count(*) AS rows, count(*) FILTER (WHERE fresh) AS fresh_rows,
       count(*) FILTER (WHERE NOT fresh) AS fallback_rows,
       count(*) FILTER (WHERE reported_at IS NULL) AS null_time_rows
FROM conv"""

SALARY_BY_TITLE_ASOF_SQL = "WITH " + INTERVALS + "," + KEPT + f""",
kc AS (SELECT k.job_title, k.salary_in_usd * coalesce(i.rate, 0.94::DOUBLE) AS salary_in_eur
       FROM kept k LEFT JOIN intervals i ON k.reported_at >= i.valid_from AND k.reported_at < i.valid_to)
SELECT CAST(row_number() OVER (ORDER BY avg_salary_eur DESC, job_title) AS INTEGER) AS position,
       job_title, avg_salary_eur, total
FROM (SELECT job_title, {money('avg(salary_in_eur)')} AS avg_salary_eur, count(*) AS total
      FROM kc GROUP BY job_title)
ORDER BY avg_salary_eur DESC, job_title LIMIT 10"""

_SETTING_KEY = f"replace({clean(nz('work_setting'))}, '-', '_')"
_DICT = "dict AS (SELECT key, min(label) AS label FROM label_translations WHERE locale = 'fr' GROUP BY key)"

TRANSLATE_SETTING_LABELS_SQL = f"""
WITH {_DICT}, r AS (SELECT row_id, work_setting, {_SETTING_KEY} AS setting_key FROM pay_records)
SELECT r.row_id, r.work_setting, r.setting_key, d.label FROM r LEFT JOIN dict d ON r.setting_key = d.key"""

SALARY_BY_WORK_SETTING_LOCALISED_SQL = "WITH " + KEPT + _SETTING_STATS + f""",
{_DICT}
SELECT st.work_setting, d.label AS mode_travail, salaire_moyen, salaire_min, salaire_max, ecart_type,
       nombre_postes, moy_senior, moy_mid, moy_entry, pourcentage_postes
FROM st LEFT JOIN dict d ON replace({clean(nz('st.work_setting'))}, '-', '_') = d.key
ORDER BY salaire_moyen DESC"""

RATE_GAP_BY_DAY_SQL = "WITH " + INTERVALS + "," + KEPT + """,
kc AS (SELECT k.reported_at, k.salary_in_eur AS eur_fixed, coalesce(i.rate, 0.94::DOUBLE) AS rate,
              i.rate IS NOT NULL AS fresh, k.salary_in_usd * coalesce(i.rate, 0.94::DOUBLE) AS eur_asof
       FROM kept k LEFT JOIN intervals i ON k.reported_at >= i.valid_from AND k.reported_at < i.valid_to)
SELECT CAST(reported_at AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE fresh) AS fresh_rows,
       avg(rate) AS avg_rate, avg(eur_fixed) AS avg_eur_fixed, avg(eur_asof) AS avg_eur_asof,
       avg(eur_asof) - avg(eur_fixed) AS gap
FROM kc GROUP BY 1 ORDER BY 1"""

RATE_OUTAGES_SQL = f"""
WITH parsed AS (SELECT response_id, fetched_at, {parsed_rate()} IS NULL AS failed FROM rate_responses),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER (ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING) AS run,
         lead(fetched_at) OVER (ORDER BY fetched_at, response_id) AS next_at
  FROM parsed)
SELECT first(response_id ORDER BY fetched_at, response_id), min(fetched_at), max(fetched_at),
       last(next_at ORDER BY fetched_at, response_id), count(*)
FROM numbered WHERE failed GROUP BY run"""
