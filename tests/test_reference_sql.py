"""Every job that has reference SQL agrees with it, run by DuckDB on the same tables."""

import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from paylens.plans import consistency, loads, profiles, rates, reports
from paylens.streaming import jobs as streaming

PAIRS = {
    "salary_clean_load": (loads.salary_clean_load, loads.SALARY_CLEAN_LOAD_SQL),
    "salary_clean_load_wide": (loads.salary_clean_load_wide, loads.SALARY_CLEAN_LOAD_WIDE_SQL),
    "validated_clean_load": (loads.validated_clean_load, loads.VALIDATED_CLEAN_LOAD_SQL),
    "rejected_rows_report": (loads.rejected_rows_report, loads.REJECTED_ROWS_REPORT_SQL),
    "append_batch_load": (loads.append_batch_load, loads.APPEND_BATCH_LOAD_SQL),
    "batch_load_audit": (loads.batch_load_audit, loads.BATCH_LOAD_AUDIT_SQL),
    "salary_etl_run": (loads.salary_etl_run, loads.SALARY_ETL_RUN_SQL),
    "stored_table_columns": (loads.stored_table_columns, loads.STORED_TABLE_COLUMNS_SQL),
    "salary_by_title": (reports.salary_by_title, reports.SALARY_BY_TITLE_SQL),
    "salary_by_experience": (reports.salary_by_experience, reports.SALARY_BY_EXPERIENCE_SQL),
    "salary_by_work_setting": (reports.salary_by_work_setting, reports.SALARY_BY_WORK_SETTING_SQL),
    "experience_summary": (reports.experience_summary, reports.EXPERIENCE_SUMMARY_SQL),
    "work_setting_distribution": (reports.work_setting_distribution, reports.WORK_SETTING_DISTRIBUTION_SQL),
    "format_title_report": (reports.format_title_report, reports.FORMAT_TITLE_REPORT_SQL),
    "format_experience_report": (reports.format_experience_report, reports.FORMAT_EXPERIENCE_REPORT_SQL),
    "top_titles_per_setting": (reports.top_titles_per_setting, reports.TOP_TITLES_PER_SETTING_SQL),
    "level_setting_matrix": (reports.level_setting_matrix, reports.LEVEL_SETTING_MATRIX_SQL),
    "pay_by_year_level": (reports.pay_by_year_level, reports.PAY_BY_YEAR_LEVEL_SQL),
    "salary_by_location": (reports.salary_by_location, reports.SALARY_BY_LOCATION_SQL),
    "salary_by_company_size": (reports.salary_by_company_size, reports.SALARY_BY_COMPANY_SIZE_SQL),
    "salary_by_category": (reports.salary_by_category, reports.SALARY_BY_CATEGORY_SQL),
    "salary_by_title_wide": (reports.salary_by_title_wide, reports.SALARY_BY_TITLE_WIDE_SQL),
    "salary_by_employment_type": (reports.salary_by_employment_type, reports.SALARY_BY_EMPLOYMENT_TYPE_SQL),
    "salary_by_currency": (reports.salary_by_currency, reports.SALARY_BY_CURRENCY_SQL),
    "salary_by_residence": (reports.salary_by_residence, reports.SALARY_BY_RESIDENCE_SQL),
    "level_mix_by_year": (reports.level_mix_by_year, reports.LEVEL_MIX_BY_YEAR_SQL),
    "salary_load_in_currency": (loads.salary_load_in_currency, loads.SALARY_LOAD_IN_CURRENCY_SQL),
    "title_normalisation_groups": (reports.title_normalisation_groups, reports.TITLE_NORMALISATION_GROUPS_SQL),
    "salary_bands": (reports.salary_bands, reports.SALARY_BANDS_SQL),
    "batch_drift_check": (consistency.batch_drift_check, consistency.BATCH_DRIFT_CHECK_SQL),
    "currency_mismatch_report": (consistency.currency_mismatch_report, consistency.CURRENCY_MISMATCH_REPORT_SQL),
    "row_counts": (profiles.row_counts, profiles.ROW_COUNTS_SQL),
    "describe_salary": (profiles.describe_salary, profiles.DESCRIBE_SALARY_SQL),
    "missing_counts": (profiles.missing_counts, profiles.MISSING_COUNTS_SQL),
    "missing_counts_after_clean": (profiles.missing_counts_after_clean, profiles.MISSING_COUNTS_AFTER_CLEAN_SQL),
    "preview_rows": (profiles.preview_rows, profiles.PREVIEW_ROWS_SQL),
    "preview_clean": (profiles.preview_clean, profiles.PREVIEW_CLEAN_SQL),
    "text_cardinality": (profiles.text_cardinality, profiles.TEXT_CARDINALITY_SQL),
    "small_domains": (profiles.small_domains, profiles.SMALL_DOMAINS_SQL),
    "validate_raw_input": (profiles.validate_raw_input, profiles.VALIDATE_RAW_INPUT_SQL),
    "outlier_bounds": (profiles.outlier_bounds, profiles.OUTLIER_BOUNDS_SQL),
    "coerce_work_year": (profiles.coerce_work_year, profiles.COERCE_WORK_YEAR_SQL),
    "clean_dataframe_preset": (profiles.clean_dataframe_preset, profiles.CLEAN_DATAFRAME_PRESET_SQL),
    "redelivery_dedupe": (profiles.redelivery_dedupe, profiles.REDELIVERY_DEDUPE_SQL),
    "parse_rate_responses": (rates.parse_rate_responses, rates.PARSE_RATE_RESPONSES_SQL),
    "resolve_current_rate": (rates.resolve_current_rate, rates.RESOLVE_CURRENT_RATE_SQL),
    "rate_validity_intervals": (rates.rate_validity_intervals, rates.RATE_VALIDITY_INTERVALS_SQL),
    "rate_outages": (rates.rate_outages, rates.RATE_OUTAGES_SQL),
    "rate_reply_health": (rates.rate_reply_health, rates.RATE_REPLY_HEALTH_SQL),
    "convert_asof_rate": (rates.convert_asof_rate, rates.CONVERT_ASOF_RATE_SQL),
    "asof_rate_coverage": (rates.asof_rate_coverage, rates.ASOF_RATE_COVERAGE_SQL),
    "salary_by_title_asof": (rates.salary_by_title_asof, rates.SALARY_BY_TITLE_ASOF_SQL),
    "rate_gap_by_day": (rates.rate_gap_by_day, rates.RATE_GAP_BY_DAY_SQL),
    "translate_setting_labels": (rates.translate_setting_labels, rates.TRANSLATE_SETTING_LABELS_SQL),
    "salary_by_work_setting_localised": (rates.salary_by_work_setting_localised,
                                         rates.SALARY_BY_WORK_SETTING_LOCALISED_SQL),
    "streaming_clean_ingest": (streaming.streaming_clean_ingest, streaming.STREAMING_CLEAN_INGEST_SQL),
    "streaming_setting_counts": (streaming.streaming_setting_counts, streaming.STREAMING_SETTING_COUNTS_SQL),
    "streaming_daily_pay": (streaming.streaming_daily_pay, streaming.STREAMING_DAILY_PAY_SQL),
    "streaming_asof_conversion": (streaming.streaming_asof_conversion, streaming.STREAMING_ASOF_CONVERSION_SQL),
    "streaming_top_titles": (streaming.streaming_top_titles, streaming.STREAMING_TOP_TITLES_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def near(a, b):
    """Equal, floats to 1e-9 relative; decimals, which are rounded amounts, may differ by one cent (half-cent ties)."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(abs(a), abs(b), 1)
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return abs(a - b) <= decimal.Decimal("0.01")
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(near(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want):
    a = Counter(tuple(norm(v) for v in r) for r in got)
    b = Counter(tuple(norm(v) for v in r) for r in want)
    left, right = list((a - b).elements()), list((b - a).elements())
    for r in left:
        match = next((i for i, s in enumerate(right) if near(r, s)), None)
        if match is None:
            return False
        right.pop(match)
    return not right


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = PAIRS[name]
    assert same_rows(job(spark, folder).collect(), con.execute(sql).fetchall())
