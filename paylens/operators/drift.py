"""How far the amounts of each delivery batch depart from those of all batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.quantiles import value_ranks


def batch_drift(answers: DataFrame, key: str = "batch_id", column: str = "salary_in_usd") -> DataFrame:
    """Per batch: salary_count and drift, the largest gap between its distribution and the whole table's.

    Between two neighbouring values of a batch its own share stands still while
    the table's grows, so the gap is widest at one of the batch's values or just
    below one.  Only those places are compared.
    """
    whole = value_ranks(answers, [], column).select("x", F.col("below").alias("all_below"), F.col("upto").alias("all_upto"))
    gap = F.greatest(F.abs(F.col("below") - F.col("all_below")), F.abs(F.col("upto") - F.col("all_upto")))
    drift = (value_ranks(answers, [key], column).join(whole, "x").groupBy(F.col(key).alias("_key"))
             .agg(F.max(gap).alias("drift")))
    sizes = answers.groupBy(key).agg(F.count(column).alias("salary_count"))
    return sizes.join(drift, sizes[key].eqNullSafe(drift["_key"]), "left").select(key, "salary_count", "drift")
