"""Batch-wise loading survives restarts and re-runs without losing or doubling rows."""

from pyspark.sql import functions as F

from paylens.operators.batches import append_batches, audit_batches, clean_by_batch
from paylens.operators.cleaning import clean_salaries


def survey(spark):
    # Made-up batches: one with an outlier and junk, one with a repeated line.
    rows = []
    for b in (1, 2, 3):
        for i in range(20):
            rows.append((b * 100 + i, b, f"Title {i % 3}", str(50000 + 1000 * i + b), "Mid", "Remote"))
    rows += [(150, 1, "Title 0", "99999999", "Mid", "Remote"), (151, 1, "Title 1", "abc", "Mid", "Remote"),
             (152, 1, None, "51000", "Mid", "Remote"), (153, 1, "Title 2", None, "Mid", "Remote"),
             (201, 2, "Title 1", "51002", "Mid", "Remote")]
    return spark.createDataFrame(rows, "row_id long, batch_id long, job_title string, salary_in_usd string, "
                                       "experience_level string, work_setting string")


def batch_alone(df, b):
    return sorted(map(tuple, clean_salaries(df.where(F.col("batch_id") == b)).collect()))


def test_each_batch_is_cleaned_alone(spark):
    df = survey(spark)
    together = clean_by_batch(df)
    for b in (1, 2, 3):
        got = sorted(map(tuple, together.where(F.col("batch_id") == b).drop("batch_id").collect()))
        assert got == batch_alone(df, b)


def test_restart_and_rerun_keep_one_copy(spark, scratch):
    df = survey(spark)
    target, ledger = f"{scratch}/table", f"{scratch}/ledger"
    assert append_batches(df, target, ledger, only=[1]) == [1]
    # A stop after writing batch 2 but before recording it: batch 2 runs again.
    clean_by_batch(df.where("batch_id = 2")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target)
    assert append_batches(df, target, ledger, batches_per_commit=1) == [2, 3]
    assert append_batches(df, target, ledger) == []
    append_batches(df, target, ledger, only=[1])
    stored = spark.read.parquet(target)
    for b in (1, 2, 3):
        got = sorted(map(tuple, stored.where(F.col("batch_id") == b).drop("batch_id")
                         .select("job_title", "salary_in_usd", "experience_level", "work_setting",
                                 "salary_in_eur").collect()))
        assert got == batch_alone(df, b)


def test_audit_adds_up(spark):
    audit = {r.batch_id: r for r in audit_batches(survey(spark)).collect()}
    one = audit[1]
    assert (one.raw_rows, one.missing_salary, one.unparsable_salary, one.outlier, one.missing_title) == (
        24, 1, 1, 1, 1)
    assert one.kept_rows == 20 and audit[2].repeated_rows == 1
    for r in audit.values():
        assert r.kept_rows + r.missing_salary + r.unparsable_salary + r.outlier + r.missing_title == r.raw_rows


def test_commit_groups():
    from paylens.operators.batches import commit_groups
    sizes = {1: 5, 2: 5, 3: 20, 4: 1, 5: 1}
    assert commit_groups(sizes, [1, 2, 3, 4, 5], 10) == [[1, 2], [3], [4, 5]]
    assert commit_groups(sizes, [1, 2, 3, 4, 5], 100, batches_per_commit=2) == [[1, 2], [3, 4], [5]]


def test_rerun_that_keeps_nothing_clears_the_old_rows(spark, scratch):
    df = survey(spark)
    target, ledger = f"{scratch}/table", f"{scratch}/ledger"
    append_batches(df, target, ledger)
    junk = df.withColumn("salary_in_usd", F.when(F.col("batch_id") != 2, F.col("salary_in_usd")))
    append_batches(junk, target, ledger, only=[2])
    stored = spark.read.parquet(target)
    assert {r.batch_id for r in stored.select("batch_id").distinct().collect()} == {1, 3}
    append_batches(df, target, ledger, only=[2])
    assert spark.read.parquet(target).where("batch_id = 2").count() == len(batch_alone(df, 2))


def test_first_load_that_keeps_nothing(spark, scratch):
    junk = survey(spark).withColumn("salary_in_usd", F.lit("unknown"))
    assert append_batches(junk, f"{scratch}/table", f"{scratch}/ledger") == [1, 2, 3]
