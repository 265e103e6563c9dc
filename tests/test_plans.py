"""Physical plans: no Python evaluation, pushed-down fences, distributed top-k."""

import pytest

from paylens.operators import reports
from paylens.operators.cleaning import CORE_COLUMNS, clean_salaries
from paylens.sources.tables import read_answers


@pytest.fixture(scope="module")
def clean(spark, data_dir, tmp_path_factory):
    raw = read_answers(spark, f"{data_dir}/sf0.001", CORE_COLUMNS)
    return clean_salaries(raw, stage_path=str(tmp_path_factory.mktemp("stage") / "rows"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_fence_reaches_the_scan(clean):
    p = plan(clean)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "PushedFilters: [IsNotNull(salary_in_usd), GreaterThanOrEqual(salary_in_usd" in p


def test_title_report_is_a_top_k(clean):
    assert "TakeOrderedAndProject" in plan(reports.salary_by_title(clean))


def test_per_setting_top_k_limits_before_the_shuffle(clean):
    optimized = reports.top_titles_per_setting(clean)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_other_operators_stay_in_the_jvm(spark, data_dir):
    from paylens.operators.classify import infer_categories
    from paylens.operators.cleaning import clean_text_columns
    from paylens.operators.lookups import convert_asof, rate_validity_intervals
    from paylens.sources.landing import scan_landing
    from paylens.sources.tables import read_table
    tables = f"{data_dir}/sf0.001"
    frames = [
        scan_landing(read_table(spark, tables, "landing_lines")).accepted,
        convert_asof(read_answers(spark, tables, ["reported_at", "salary_in_usd"]),
                     rate_validity_intervals(read_table(spark, tables, "rate_responses"))),
        infer_categories(clean_text_columns(read_answers(spark, tables), ["job_title", "job_category"])),
    ]
    for df in frames:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_hot_keys_are_pre_aggregated(clean, spark, data_dir):
    from paylens.operators.batches import audit_batches
    from paylens.sources.tables import read_table
    for df in (reports.salary_by_title(clean), audit_batches(read_table(spark, f"{data_dir}/sf0.001", "pay_records"))):
        physical = df._jdf.queryExecution().sparkPlan().toString()
        assert "partial_" in physical
