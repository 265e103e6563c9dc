"""The command line runs a job and writes its result."""

from paylens.__main__ import main


def test_cli_writes_result(spark, data_dir, scratch):
    out = f"{scratch}/titles"
    main(["plans.reports.salary_by_title", f"{data_dir}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() == 10
