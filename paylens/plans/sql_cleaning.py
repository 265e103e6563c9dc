"""The cleaning rules written as plain SQL (DuckDB dialect).

These fragments state what the Spark jobs compute in a second, independent
form: the test suite runs the SQL in DuckDB over the same tables and
compares the answers.  They are not used by the jobs themselves.
"""

from __future__ import annotations

from paylens.functions.text import MISSING_TOKENS

TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"
# Edge whitespace: Unicode White_Space plus U+001C..U+001F.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def nz(c: str) -> str:
    """Null for missing-value tokens."""
    return f"(CASE WHEN {c} IN {TOKENS} THEN NULL ELSE {c} END)"


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def lower(e: str) -> str:
    """Full Unicode lower-casing: dotted capital I and word-final sigma as Python does."""
    return (f"regexp_replace(lower(replace({e}, 'İ', 'i' || chr(775))), "
            r"'(\pL)σ(\PL|$)', '\1ς\2', 'g')")


def clean(c: str) -> str:
    return lower(strip(c))


def num(e: str) -> str:
    """Strict decimal parse; non-finite values are null."""
    s = strip(e)
    v = f"(CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def money(e: str, p: int = 10, s: int = 2) -> str:
    """Round a double to cents the way a shortest decimal rendering does."""
    return f"CAST(CAST({e} AS VARCHAR) AS DECIMAL({p},{s}))"


def whole(e: str) -> str:
    return f"CAST(round(CAST(CAST({e} AS VARCHAR) AS DECIMAL(38,6))) AS BIGINT)"


def fence_bounds(col: str, source: str) -> str:
    return (f"(SELECT quantile_cont({col}, 0.05) AS p05, quantile_cont({col}, 0.95) AS p95 "
            f"FROM {source})")


def inside(col: str, f: str = "f") -> str:
    return (f"{col} BETWEEN {f}.p05 - 1.5 * ({f}.p95 - {f}.p05) "
            f"AND {f}.p95 + 1.5 * ({f}.p95 - {f}.p05)")


# Raw rows with tokens null, then prepared (text cleaned, amount parsed).
PREPARED = f"""
raw AS (
  SELECT row_id, batch_id, received_at, reported_at,
         {nz('job_title')} AS job_title, {nz('salary_in_usd')} AS salary_in_usd,
         {nz('experience_level')} AS experience_level, {nz('work_setting')} AS work_setting
  FROM pay_records),
prep AS (
  SELECT row_id, batch_id, received_at, reported_at, salary_in_usd AS raw_salary_in_usd,
         {clean('job_title')} AS job_title, {num('salary_in_usd')} AS salary_in_usd,
         {clean('experience_level')} AS experience_level, work_setting
  FROM raw)"""

# The rows the standard load keeps.
KEPT = PREPARED + f""",
fence AS {fence_bounds('salary_in_usd', 'prep')},
kept AS (
  SELECT p.row_id, p.batch_id, p.received_at, p.reported_at, p.job_title, p.salary_in_usd,
         p.experience_level, p.work_setting, p.salary_in_usd * 0.94::DOUBLE AS salary_in_eur
  FROM prep p, fence f
  WHERE {inside('p.salary_in_usd')} AND p.job_title IS NOT NULL)"""

ANSWERS = ("work_year", "job_title", "job_category", "experience_level", "employment_type", "salary",
           "salary_currency", "salary_in_usd", "employee_residence", "work_setting",
           "company_location", "company_size")
_LOAD_TEXT = ("job_title", "job_category", "experience_level", "employment_type", "company_location",
              "company_size")


def _wide_expr(c: str) -> str:
    if c in _LOAD_TEXT:
        return f"{clean(nz(c))} AS {c}"
    if c in ("salary", "salary_in_usd"):
        return f"{num(nz(c))} AS {c}"
    if c == "work_year":
        v = num(nz(c))
        return f"CASE WHEN {v} = floor({v}) THEN CAST({v} AS BIGINT) END AS work_year"
    return f"{nz(c)} AS {c}"


# The rows the wide load keeps: local-currency fence first, then dollars.
WIDE_KEPT = f"""
wprep AS (SELECT {', '.join(_wide_expr(c) for c in ANSWERS)} FROM pay_records),
f1 AS {fence_bounds('salary', 'wprep')},
after_salary AS (SELECT w.* FROM wprep w, f1 f WHERE {inside('w.salary')}),
f2 AS {fence_bounds('salary_in_usd', 'after_salary')},
wide AS (
  SELECT a.*, a.salary_in_usd * 0.94::DOUBLE AS salary_in_eur FROM after_salary a, f2 f
  WHERE {inside('a.salary_in_usd')} AND a.job_title IS NOT NULL)"""

# Dollars per unit of each currency, as the answers given in it imply.
IMPLIED_RATES = f"""
paid AS (
  SELECT * FROM (
    SELECT DISTINCT ON (row_id) row_id, {nz('salary_currency')} AS salary_currency, {num(nz('salary'))} AS salary,
           {num(nz('salary_in_usd'))} AS salary_in_usd FROM pay_records)
  WHERE salary_currency IS NOT NULL AND salary > 0 AND salary_in_usd > 0),
implied AS (SELECT salary_currency, median(salary_in_usd / salary) AS usd_per_unit FROM paid GROUP BY salary_currency)"""


def parsed_rate(status: str = "status_code", body: str = "body") -> str:
    """The usable rate of a reply, or null."""
    t = f"json_type({body}, '$.conversion_rate')"
    as_text = num(f"json_extract_string({body}, '$.conversion_rate')")
    return (f"(CASE WHEN {status} = 200 AND json_valid({body}) AND json_type({body}) = 'OBJECT' THEN "
            f"CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract({body}, '$.conversion_rate') AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' THEN {as_text} END END)")


# Validity interval of each usable reply: [valid_from, valid_to).
INTERVALS = f"""
parsed AS (SELECT response_id, fetched_at, {parsed_rate()} AS rate FROM rate_responses),
ok AS (
  SELECT response_id, fetched_at, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY fetched_at ORDER BY response_id DESC) AS r
    FROM parsed WHERE rate IS NOT NULL) WHERE r = 1),
intervals AS (
  SELECT response_id, rate, fetched_at AS valid_from,
         least(coalesce(lead(fetched_at) OVER (ORDER BY fetched_at), fetched_at + INTERVAL 3600 SECOND),
               fetched_at + INTERVAL 3600 SECOND) AS valid_to
  FROM ok)"""
