"""Profiling and validation of survey tables, returned as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from paylens.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
VALIDATED_COLUMNS = ("job_title", "salary_in_usd", "experience_level")


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(df: DataFrame) -> DataFrame:
    """position, column_name, data_type (Spark SQL type name) in table order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return _spark(df).createDataFrame(rows, "position int, column_name string, data_type string")


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    dtype = df.schema[c].dataType
    if isinstance(dtype, NumericType):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, missing for each column with at least one missing value."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "missing")
    return long.where(F.col("missing") > 0)


def describe_numeric(df: DataFrame, column: str, exact: bool = True,
                     accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max of one column.

    Exact quartiles interpolate linearly between order statistics; the
    approximate ones come from Spark's percentile sketch.
    """
    x = F.col(column)
    base = [F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"), F.max(x).alias("max")]
    if exact:
        q = exact_quantiles(df, column, QUARTILES)
        quartiles = [F.lit(v).cast("double").alias(n) for v, n in zip(q, ("p25", "p50", "p75"))]
        stats = df.agg(*base)
    else:
        stats = df.agg(*base, F.percentile_approx(x, list(QUARTILES), accuracy).alias("q"))
        quartiles = [F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
    return stats.select(F.lit(column).alias("column_name"), "count", "mean", "stddev", "min",
                        *quartiles, "max")


def preview(df: DataFrame, order: Sequence[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n in ``position``."""
    cols = [F.col(c).asc_nulls_last() for c in order]
    head = df.orderBy(*cols).limit(n)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*cols)).cast("int"))


def text_cardinality(df: DataFrame, columns: Sequence[str], exact: bool = True,
                     rsd: float = 0.01) -> DataFrame:
    """column_name, distinct_values for each text column (nulls not counted).

    Values compare exactly (binary).  The approximate version uses
    HyperLogLog++ with relative standard deviation ``rsd``.
    """
    agg = F.count_distinct if exact else (lambda c: F.approx_count_distinct(c, rsd))
    counts = df.agg(*[agg(F.col(c)).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "distinct_values") \
        .withColumn("distinct_values", F.col("distinct_values").cast("bigint"))


def small_domains(df: DataFrame, columns: Sequence[str], below: int = 10) -> DataFrame:
    """Sorted distinct values of each text column with fewer than ``below`` of them.

    Distinct (column, value) pairs are found with a distributed aggregate;
    only columns proven small are gathered into a sorted array.
    """
    pairs = df.unpivot([], list(columns), "column_name", "value") \
        .where(F.col("value").isNotNull()).distinct()
    small = pairs.groupBy("column_name").count().where(F.col("count") < below)
    return pairs.join(small.select("column_name"), "column_name", "left_semi") \
        .groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("values"))


def check_required(df: DataFrame, required: Sequence[str] = VALIDATED_COLUMNS) -> bool:
    """Every ``required`` column exists (exact names); no job runs."""
    return all(c in df.columns for c in required)


def check_not_null(df: DataFrame, required: Sequence[str] = VALIDATED_COLUMNS) -> bool:
    """No row holds a missing value in any present ``required`` column."""
    return validate(df, required).first()["null_violations"] == 0


def check_positive(df: DataFrame, column: str = "salary_in_usd") -> bool:
    """Every value of ``column`` is above 0; a missing one fails."""
    return validate(df, (), column).first()["nonpositive_violations"] == 0


def validate(df: DataFrame, required: Sequence[str] = VALIDATED_COLUMNS,
             positive: str = "salary_in_usd") -> DataFrame:
    """rows, null_violations, nonpositive_violations, is_valid (one row).

    Valid means every ``required`` column exists, none holds a null and
    every ``positive`` value is above 0 (a null one is a violation too).
    Filters nothing.  An empty table with the right columns is valid.
    """
    present = [c for c in required if c in df.columns]
    has_all = len(present) == len(required)
    any_null = F.lit(False)
    for c in present:
        any_null = any_null | _missing(df, c)
    if positive in df.columns:
        p = F.col(positive)
        bad_pay = p.isNull() | (p <= 0)
        if isinstance(df.schema[positive].dataType, NumericType):
            bad_pay = bad_pay | F.isnan(p)
    else:
        bad_pay = F.lit(True)
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_violations"),
                 F.count_if(bad_pay).alias("nonpositive_violations"))
    return out.withColumn("is_valid", F.lit(has_all) & (F.col("null_violations") == 0)
                          & (F.col("nonpositive_violations") == 0))
