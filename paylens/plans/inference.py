"""Job-family inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.classify import fill_categories, infer_categories, label_counts
from paylens.operators.cleaning import clean_text_columns
from paylens.session import new_run_dir
from paylens.sources.store import read_stored, write_table
from paylens.sources.tables import read_answers


def job_category_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One predicted job family per distinct cleaned title.

    Also writes the answers with missing categories filled (given ones
    kept) under a new run folder.
    """
    run = new_run_dir(spark, "category-inference")
    answers = clean_text_columns(read_answers(spark, tables_dir), ["job_title", "job_category"])
    write_table(label_counts(answers), f"{run}/label_counts")
    pairs = read_stored(spark, f"{run}/label_counts")
    predicted = f"{run}/predicted"
    write_table(infer_categories(answers, pairs=pairs), predicted)
    write_table(fill_categories(answers, read_stored(spark, predicted)), f"{run}/filled")
    return read_stored(spark, predicted)
