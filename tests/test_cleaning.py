"""Cleaning steps on small made-up tables: fence edges, presets, years, the wide load."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paylens.operators.cleaning import (ANSWER_COLUMNS, Fence, clean_dataframe, clean_salaries, clean_salaries_wide, coerce_year,
                                        filter_outliers, lowercase_columns, outlier_fence)
from paylens.operators.lookups import convert_with_fallback
from paylens.operators.quality import check_not_null, check_positive, check_required
from paylens.operators.quantiles import exact_quantiles
from paylens.operators.reports import group_stats
from paylens.sources.tables import read_answers

SCHEMA = "job_title string, salary_in_usd string, experience_level string, work_setting string"


def raw(spark, amounts):
    return spark.createDataFrame([("t", a, "mid", "Remote") for a in amounts], SCHEMA)


@pytest.mark.parametrize("amounts,kept", [
    (["100"] * 5, 5), (["100"], 1), ([None, None], 0), ([], 0), (["abc", "x"], 0)])
def test_fence_edges(spark, amounts, kept):
    assert clean_salaries(raw(spark, amounts)).count() == kept


def test_value_on_the_fence_is_kept(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 10, 20)], "salary_in_usd double")
    fence = Fence("salary_in_usd", 0.0, 10.0)
    assert filter_outliers(df, fence, k=1.0).count() == 3
    assert filter_outliers(df, Fence("salary_in_usd", 0.0, 9.0), k=1.0).count() == 2


def test_presets_and_names(spark):
    df = spark.createDataFrame([(" Data ", " Eng ", "Senior ", "Remote ")],
                               "job_title string, job_category string, experience_level string, work_setting string")
    assert tuple(clean_dataframe(df).first()) == ("data", "eng", "senior", "remote")
    assert lowercase_columns(df.toDF("Job_Title", "A", "B", "C")).columns == ["job_title", "a", "b", "c"]
    with pytest.raises(ValueError):
        lowercase_columns(df.toDF("a", "A", "b", "c"))


def test_coerce_year(spark):
    df = spark.createDataFrame([("2023",), ("2023.0",), ("unknown",), (None,)], "work_year string")
    assert [r.work_year for r in coerce_year(df).collect()] == [2023, 2023, None, None]
    with pytest.raises(PySparkException):
        coerce_year(spark.createDataFrame([("2023.5",)], "work_year string")).collect()


def test_checks_and_fallback_conversion(spark):
    df = spark.createDataFrame([("a", 10.0, "mid"), ("b", 0.0, None)],
                               "job_title string, salary_in_usd double, experience_level string")
    assert check_required(df) and not check_required(df.drop("experience_level"))
    assert not check_not_null(df) and not check_positive(df)
    replies = spark.createDataFrame([], "response_id long, fetched_at timestamp_ntz, status_code int, body string")
    out, rate = convert_with_fallback(df, replies)
    assert rate == 0.94 and [r.salary_in_eur for r in out.collect()] == pytest.approx([9.4, 0.0])
    stats = group_stats(df, ["experience_level"], "salary_in_usd").orderBy("experience_level").collect()
    assert [(r.experience_level, r["count"], r.stddev) for r in stats] == [(None, 1, None), ("mid", 1, None)]


def test_fence_on_real_amounts(spark, data_dir):
    amounts = read_answers(spark, f"{data_dir}/sf0.01", ["salary_in_usd"]).select(
        F.col("salary_in_usd")).withColumn("salary_in_usd", F.expr("try_cast(salary_in_usd as double)"))
    ranked = exact_quantiles(amounts, "salary_in_usd", [0.05, 0.95])
    built_in = amounts.agg(F.percentile("salary_in_usd", [0.05, 0.95])).first()[0]
    assert ranked == pytest.approx(built_in, rel=1e-12)
    fence = outlier_fence(amounts)
    assert (fence.p_low, fence.p_high) == pytest.approx(ranked)


def test_fractional_year_fails_jobs_that_ignore_the_year(spark, scratch):
    answer = dict.fromkeys(ANSWER_COLUMNS, "a") | {"salary": "10", "salary_in_usd": "10", "work_year": "2023.5"}
    raw = spark.createDataFrame([answer], ", ".join(f"{c} string" for c in ANSWER_COLUMNS))
    with pytest.raises(Exception, match="not a whole number"):
        clean_salaries_wide(raw, stage_path=f"{scratch}/rows").select("company_location").collect()
