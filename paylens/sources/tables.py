"""Reading the survey's Parquet tables by name from a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.cleaning import null_missing_tokens


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def select_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by exact (case-sensitive) name; a missing one raises."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns {missing}; it has {df.columns}")
    return df.select(*columns)


def read_answers(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None,
                 name: str = "pay_records") -> DataFrame:
    """Survey answers with missing-value tokens already null.

    ``columns`` picks columns by exact name (all when None); text stays as
    typed otherwise, and amounts stay text.
    """
    df = read_table(spark, tables_dir, name)
    if columns is not None:
        df = select_exact(df, columns)
    return null_missing_tokens(df)
