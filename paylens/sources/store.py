"""The stored salary table: write, inspect, query, conform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paylens.operators.table_changes import table_changes

# The name the stored table answers to in SQL statements.
STORED_TABLE = "salaries"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: Sequence[str] = (), options: dict | None = None) -> str:
    """Write ``df`` to ``path``; ``mode`` is Spark's save mode.

    ``overwrite`` replaces the previous table, ``append`` adds to it.  A
    failed write raises.
    """
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Write ``df`` to a JDBC table (``overwrite`` replaces it)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def table_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Column names of a stored table, in table order, from its schema."""
    names = read_stored(spark, path, fmt).columns
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                 "position int, column_name string")


def query_table(spark: SparkSession, path: str, sql: str, view: str = STORED_TABLE,
                fmt: str = "parquet") -> DataFrame:
    """Run a SQL statement against the stored table, visible as ``view``."""
    read_stored(spark, path, fmt).createOrReplaceTempView(view)
    return spark.sql(sql)


def stored_changes(spark: SparkSession, old_path: str, new_path: str, fmt: str = "parquet") -> DataFrame:
    """Rows that the stored table at ``new_path`` gained and lost against the one at ``old_path``.

    Fails when their columns differ.  See ``table_changes`` for the result.
    """
    return table_changes(read_stored(spark, old_path, fmt), read_stored(spark, new_path, fmt))


# Documented table: bounded text lengths, exact amounts.
TEXT_LIMITS = {"job_title": 255, "experience_level": 50, "work_setting": 50}
AMOUNT_TYPE = DecimalType(24, 6)


def conform_table(df: DataFrame, limits: dict[str, int] = TEXT_LIMITS) -> tuple[DataFrame, DataFrame]:
    """Shape cleaned rows to the documented table.

    Returns ``(conformed, quarantined)``.  ``conformed`` has a unique
    surrogate ``id`` (unique, not dense), text within its length limit (in
    code points) and amounts as DECIMAL(24,6) rounded half away from zero.
    Rows breaking a limit go to ``quarantined`` with the reason.
    """
    too_long = [F.when(F.char_length(c) > n, F.lit(f"{c} longer than {n}")) for c, n in limits.items()]
    flagged = df.withColumn("reason", F.coalesce(*too_long))
    conformed = flagged.where(F.col("reason").isNull()).select(
        (F.monotonically_increasing_id() + 1).alias("id"),
        "job_title",
        F.col("salary_in_usd").cast(AMOUNT_TYPE).alias("salary_in_usd"),
        F.col("salary_in_eur").cast(AMOUNT_TYPE).alias("salary_in_eur"),
        "experience_level", "work_setting")
    quarantined = flagged.where(F.col("reason").isNotNull())
    return conformed, quarantined
