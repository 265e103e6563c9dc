"""Report jobs over the rows the standard (or wide) load keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import reports
from paylens.plans.loads import clean_rows, wide_rows
from paylens.plans.sql_cleaning import KEPT, WIDE_KEPT, WS, money as _m, whole as _w


def salary_by_title(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten best-paid job titles by mean euro salary, with row counts."""
    return reports.salary_by_title(clean_rows(spark, tables_dir), k)


def salary_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay statistics per experience level, in career order."""
    return reports.salary_by_experience(clean_rows(spark, tables_dir))


def salary_by_work_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay statistics per stored work setting with French labels, best paid first."""
    return reports.salary_by_work_setting(clean_rows(spark, tables_dir))


def experience_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-euro mean and count per level, best paid first."""
    return reports.experience_summary(clean_rows(spark, tables_dir))


def work_setting_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and whole-euro mean per stored work setting."""
    return reports.work_setting_distribution(clean_rows(spark, tables_dir))


def format_title_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display lines of the best-paid titles report."""
    return reports.format_title_report(salary_by_title(spark, tables_dir))


def format_experience_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display fields of the per-level report."""
    return reports.format_experience_report(salary_by_experience(spark, tables_dir))


def format_setting_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display fields of the per-setting report."""
    return reports.format_setting_report(salary_by_work_setting(spark, tables_dir))


def top_titles_per_setting(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten best-paid titles within each stored work setting."""
    return reports.top_titles_per_setting(clean_rows(spark, tables_dir), k)


def level_setting_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean for every (stored setting, level) pair."""
    return reports.level_setting_matrix(clean_rows(spark, tables_dir))


def title_normalisation_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro pay per group of titles that differ only in seniority prefixes."""
    return reports.title_families(clean_rows(spark, tables_dir))


def salary_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What low, typical and high earners get per job title and experience level."""
    return reports.pay_bands(clean_rows(spark, tables_dir))


def pay_by_year_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro pay per work year and level over the wide cleaned rows."""
    return reports.pay_by(wide_rows(spark, tables_dir), ["work_year", "experience_level"])


def salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro pay per company country over the wide cleaned rows, best paid first."""
    return reports.pay_by(wide_rows(spark, tables_dir), ["company_location"], best_first=True)


def salary_by_company_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro pay per company size over the wide cleaned rows."""
    return reports.pay_by(wide_rows(spark, tables_dir), ["company_size"])


def salary_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro pay per job family over the wide cleaned rows, best paid first."""
    return reports.pay_by(wide_rows(spark, tables_dir), ["job_category"], best_first=True)


def salary_by_employment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro pay per employment type over the wide cleaned rows, best paid first."""
    return reports.pay_by(wide_rows(spark, tables_dir), ["employment_type"], best_first=True)


def salary_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro pay per currency the salary was quoted in (as stored), best paid first."""
    return reports.pay_by(wide_rows(spark, tables_dir), ["salary_currency"], best_first=True)


def salary_by_residence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro pay per employee residence and company country over the wide cleaned rows.

    Residence is kept as stored, company country as cleaned; comparing the
    two shows what people living in one country earn from companies in
    another.
    """
    return reports.pay_by(wide_rows(spark, tables_dir), ["employee_residence", "company_location"])


def level_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cleaned experience level per work year over the wide cleaned rows."""
    return reports.level_mix(wide_rows(spark, tables_dir), "work_year")


def salary_by_title_wide(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten best-paid titles after the wide cleaning."""
    return reports.salary_by_title(wide_rows(spark, tables_dir), k)


# Reference SQL (DuckDB) for the reports, used by the test suite.

_TOP = """
SELECT CAST(row_number() OVER (ORDER BY avg_salary_eur DESC, job_title) AS INTEGER) AS position,
       job_title, avg_salary_eur, total
FROM (SELECT job_title, {avg} AS avg_salary_eur, count(*) AS total FROM {src} GROUP BY job_title)
ORDER BY avg_salary_eur DESC, job_title LIMIT 10"""

SALARY_BY_TITLE_SQL = "WITH " + KEPT + _TOP.format(avg=_m("avg(salary_in_eur)"), src="kept")
SALARY_BY_TITLE_WIDE_SQL = "WITH " + WIDE_KEPT + _TOP.format(avg=_m("avg(salary_in_eur)"), src="wide")

TITLE_NORMALISATION_GROUPS_SQL = "WITH " + KEPT + f"""
SELECT regexp_replace(job_title, '^((senior|lead|junior){WS}+)+', '') AS base_title,
       list_sort(list(DISTINCT job_title)) AS titles, count(*) AS count, {_m('avg(salary_in_eur)')} AS avg_salary_eur,
       {_m('min(salary_in_eur)')} AS min_salary_eur, {_m('max(salary_in_eur)')} AS max_salary_eur
FROM kept GROUP BY base_title"""

SALARY_BANDS_SQL = "WITH " + KEPT + "SELECT job_title, experience_level, count(*) AS count, " + ", ".join(
    f"quantile_cont(salary_in_eur, {p / 100}) AS p{p}" for p in (10, 25, 50, 75, 90)
) + " FROM kept GROUP BY job_title, experience_level"

_SPREAD = (f"{_m('avg(salary_in_eur)')} AS salaire_moyen, {_m('min(salary_in_eur)')} AS salaire_min, "
           f"{_m('max(salary_in_eur)')} AS salaire_max, {_m('stddev_samp(salary_in_eur)')} AS ecart_type, "
           f"count(*) AS nombre_postes")
_RANK = ("CAST(CASE experience_level WHEN 'entry' THEN 1 WHEN 'mid' THEN 2 WHEN 'senior' THEN 3 "
         "WHEN 'executive' THEN 4 ELSE 5 END AS INTEGER)")

SALARY_BY_EXPERIENCE_SQL = "WITH " + KEPT + f"""
SELECT experience_level, {_SPREAD}, {_RANK} AS sort_rank
FROM kept GROUP BY experience_level ORDER BY sort_rank, experience_level"""

_SETTING_STATS = f""",
s AS (
  SELECT work_setting, {_SPREAD},
    {_m("avg(CASE WHEN experience_level = 'senior' THEN salary_in_eur END)")} AS moy_senior,
    {_m("avg(CASE WHEN experience_level = 'mid' THEN salary_in_eur END)")} AS moy_mid,
    {_m("avg(CASE WHEN experience_level = 'entry' THEN salary_in_eur END)")} AS moy_entry
  FROM kept GROUP BY work_setting),
t AS (SELECT sum(nombre_postes) AS total FROM s),
st AS (SELECT s.*, CAST(CAST((20000 * s.nombre_postes + t.total) // (2 * t.total) AS DECIMAL(18,0)) / 100
                      AS DECIMAL(5,2)) AS pourcentage_postes FROM s, t)"""

SALARY_BY_WORK_SETTING_SQL = "WITH " + KEPT + _SETTING_STATS + """
SELECT CASE work_setting WHEN 'Remote' THEN 'Télétravail' WHEN 'In-person' THEN 'Présentiel'
            WHEN 'Hybrid' THEN 'Hybride' END AS mode_travail,
       salaire_moyen, salaire_min, salaire_max, ecart_type, nombre_postes, moy_senior, moy_mid, moy_entry,
       pourcentage_postes
FROM st ORDER BY salaire_moyen DESC"""

EXPERIENCE_SUMMARY_SQL = "WITH " + KEPT + f"""
SELECT experience_level, {_w('avg(salary_in_eur)')} AS avg_salary, count(*) AS count
FROM kept GROUP BY experience_level ORDER BY avg_salary DESC"""

WORK_SETTING_DISTRIBUTION_SQL = "WITH " + KEPT + f"""
SELECT work_setting, count(*) AS count, {_w('avg(salary_in_eur)')} AS avg_salary
FROM kept GROUP BY work_setting"""

TOP_TITLES_PER_SETTING_SQL = "WITH " + KEPT + f""",
g AS (SELECT work_setting, job_title, {_m('avg(salary_in_eur)')} AS avg_salary_eur, count(*) AS total
      FROM kept GROUP BY work_setting, job_title),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY work_setting ORDER BY avg_salary_eur DESC, job_title)
                     AS INTEGER) AS position FROM g)
SELECT work_setting, position, job_title, avg_salary_eur, total FROM r WHERE position <= 10"""

LEVEL_SETTING_MATRIX_SQL = "WITH " + KEPT + f"""
SELECT work_setting, experience_level, count(*) AS count, {_m('avg(salary_in_eur)')} AS avg_salary_eur
FROM kept GROUP BY work_setting, experience_level"""


def _pay_by_sql(keys: str, ordered: bool) -> str:
    order = " ORDER BY avg_salary_eur DESC" if ordered else ""
    return "WITH " + WIDE_KEPT + f"""
SELECT {keys}, count(*) AS count, {_m('avg(salary_in_eur)')} AS avg_salary_eur,
       {_m('min(salary_in_eur)')} AS min_salary_eur, {_m('max(salary_in_eur)')} AS max_salary_eur
FROM wide GROUP BY {keys}{order}"""


PAY_BY_YEAR_LEVEL_SQL = _pay_by_sql("work_year, experience_level", False)
SALARY_BY_LOCATION_SQL = _pay_by_sql("company_location", True)
SALARY_BY_COMPANY_SIZE_SQL = _pay_by_sql("company_size", False)
SALARY_BY_CATEGORY_SQL = _pay_by_sql("job_category", True)
SALARY_BY_EMPLOYMENT_TYPE_SQL = _pay_by_sql("employment_type", True)
SALARY_BY_CURRENCY_SQL = _pay_by_sql("salary_currency", True)
SALARY_BY_RESIDENCE_SQL = _pay_by_sql("employee_residence, company_location", False)
LEVEL_MIX_BY_YEAR_SQL = "WITH " + WIDE_KEPT + """,
p AS (SELECT work_year, experience_level, count(*) AS count FROM wide GROUP BY work_year, experience_level),
t AS (SELECT p.*, sum(count) OVER (PARTITION BY work_year) AS total FROM p)
SELECT work_year, experience_level, count,
       CAST(CAST((20000 * count + total) // (2 * total) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS share_pct
FROM t"""


def _show(e: str) -> str:
    t = f"CAST(trunc({e}) AS BIGINT)"
    return f"(CASE WHEN {t} >= 0 THEN ' ' ELSE '' END || CAST({t} AS VARCHAR) || '€')"


FORMAT_TITLE_REPORT_SQL = f"""
SELECT position, '📊 ' || job_title || ': ' || {_show('avg_salary_eur')} || ' (Nombre de postes: '
       || CAST(total AS VARCHAR) || ')' AS line
FROM ({SALARY_BY_TITLE_SQL}) ORDER BY position"""

FORMAT_EXPERIENCE_REPORT_SQL = f"""
SELECT upper(experience_level) AS niveau, {_show('salaire_moyen')} AS salaire_moyen,
       {_show('salaire_min')} || ' - ' || {_show('salaire_max')} AS fourchette,
       {_show('ecart_type')} AS ecart_type, nombre_postes, sort_rank
FROM ({SALARY_BY_EXPERIENCE_SQL})"""
