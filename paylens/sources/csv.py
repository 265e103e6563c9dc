"""Reading headed CSV files of survey answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.cleaning import CORE_COLUMNS, null_missing_tokens
from paylens.sources.tables import select_exact


def read_csv(spark: SparkSession, path: str, columns: Sequence[str] = CORE_COLUMNS,
             multi_line: bool = False) -> DataFrame:
    """Read a headed CSV as text and keep ``columns`` by exact header name.

    Every field is read as a string.  Doubled quotes inside quoted fields
    are unescaped; missing-value tokens (and empty fields) become null.  A
    missing file or column raises.  ``multi_line`` allows quoted line
    breaks, at the cost of reading each file in one task.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("escape", '"').option("multiLine", multi_line).option("encoding", "UTF-8")
          .option("mode", "PERMISSIVE").csv(path))
    return null_missing_tokens(select_exact(df, columns))
