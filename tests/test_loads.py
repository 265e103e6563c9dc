"""Load jobs: replacing, validating before writing, failing on a missing column."""

import os

import pytest
from pyspark.sql import functions as F

from paylens.plans import loads


def test_clean_load_replaces_previous_table(spark, data_dir, scratch):
    target = f"{scratch}/salaries"
    spark.range(3).write.parquet(target)
    stored = loads.salary_clean_load(spark, f"{data_dir}/sf0.001", target)
    assert stored.columns == ["job_title", "salary_in_usd", "experience_level", "work_setting", "salary_in_eur"]
    assert spark.read.parquet(target).count() == stored.count() > 0


def test_validated_load_leaves_table_when_invalid(spark, data_dir, scratch):
    target = f"{scratch}/salaries"
    spark.range(3).write.parquet(target)
    verdict = loads.validated_clean_load(spark, f"{data_dir}/sf0.001", target).first()
    assert verdict.is_valid is False and verdict.nonpositive_violations > 0
    assert spark.read.parquet(target).columns == ["id"] and spark.read.parquet(target).count() == 3


def test_missing_column_fails(spark, scratch):
    tables = f"{scratch}/tables"
    # A made-up table without the work_setting column.
    spark.createDataFrame([("a", "1", "mid")], "job_title string, salary_in_usd string, experience_level string") \
        .write.parquet(f"{tables}/pay_records.parquet")
    with pytest.raises(ValueError):
        loads.salary_clean_load(spark, tables, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_etl_run_writes_reports(spark, data_dir, scratch):
    run = f"{scratch}/run"
    os.makedirs(run)
    out = loads.salary_etl_run(spark, f"{data_dir}/sf0.001", run_dir=run)
    assert out.select(F.countDistinct("rate")).first()[0] == 1
    for name in ("salary_by_title", "salary_by_experience", "salary_by_work_setting"):
        assert spark.read.parquet(f"{run}/reports/{name}").count() > 0
