"""Job-family inference reproduces each well-labelled title's majority family."""

from pyspark.sql import functions as F

from paylens.operators.classify import fill_categories, infer_categories
from paylens.operators.cleaning import clean_text_columns
from paylens.sources.tables import read_answers


def test_majority_quality_and_fill(spark, data_dir):
    answers = clean_text_columns(read_answers(spark, f"{data_dir}/sf0.01"), ["job_title", "job_category"])
    predicted = infer_categories(answers).cache()
    titles = answers.where(F.col("job_title").isNotNull()).select("job_title").distinct().count()
    assert predicted.count() == titles == predicted.select("job_title").distinct().count()

    training = answers.where(F.col("job_title").isNotNull() & F.col("job_category").isNotNull())
    counts = training.groupBy("job_title", "job_category").count()
    best = counts.groupBy("job_title").agg(F.max("count").alias("m"), F.sum("count").alias("n"))
    modes = counts.join(best, "job_title").where((F.col("count") == F.col("m")) & (F.col("n") >= 20))
    checked = modes.join(predicted, "job_title").groupBy("job_title").agg(
        F.max((F.col("job_category") == F.col("predicted_category")).cast("int")).alias("hit"))
    total, hits = checked.count(), checked.agg(F.sum("hit")).first()[0]
    assert total > 0 and hits / total >= 0.95

    seen = {r[0] for r in training.select("job_category").distinct().collect()}
    assert {r[0] for r in predicted.select("predicted_category").distinct().collect()} <= seen
    filled = fill_categories(answers, predicted)
    kept = filled.join(answers.where(F.col("job_category").isNotNull()).select("row_id", F.col(
        "job_category").alias("given")).distinct(), "row_id")
    assert kept.where(F.col("given") != F.col("job_category")).count() == 0
    assert filled.where(F.col("job_title").isNotNull() & F.col("job_category").isNull()).count() == 0


def test_many_categories_and_none(spark):
    rows = [(f"role {i}", f"family {i:05d}") for i in range(10_500)] + [("role 77 lead", None), ("unheard", None)]
    found = {r[0]: r[1] for r in infer_categories(spark.createDataFrame(rows, "job_title string, job_category string"))
             .where("job_title IN ('role 77 lead', 'role 5', 'unheard')").collect()}
    assert found == {"role 77 lead": "family 00077", "role 5": "family 00005", "unheard": "family 00000"}
    bare = spark.createDataFrame([("analyst", None)], "job_title string, job_category string")
    assert [tuple(r) for r in infer_categories(bare).collect()] == [("analyst", None)]
