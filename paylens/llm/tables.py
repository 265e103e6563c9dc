"""Shared steps of the corpus operators: staging tables and reading columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    The written table cuts the lineage, so a lost executor repeats one step
    and not all of them, and a join against it can be split where it is skewed.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
