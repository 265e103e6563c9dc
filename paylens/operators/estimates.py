"""Pay estimates from an answer's other details.

The estimate is the median pay of similar answers: those that share the most
specific group of details with at least LEAST answers in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.joins import small_side
from paylens.operators.quantiles import medians_without_folds

# From the most specific group to all answers.
GROUPS = (("experience_level", "job_category", "job_title"), ("experience_level", "job_category"),
          ("experience_level",), ())
LEAST = 50
# An answer's own pay must not shape its estimate, so each fold has medians that leave it out.
FOLDS = 5
ALL_FOLDS = -1
# Medians of one kind of group that every task may hold; their names can be long.
WIDEST_BROADCAST = 200_000


def fold_of(id_column: str) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(FOLDS)).cast("int")


def _groups(groups: Sequence[Sequence[str]]) -> Column:
    """An answer's groups, in order, each named by its details; a null is named by its column alone."""
    detail = lambda c: F.when(F.col(c).isNull(), F.lit(c)).otherwise(F.concat(F.lit(f"{c}="), F.col(c)))
    return F.array(*(F.concat_ws("\n", F.lit(str(i)), *map(detail, names)) for i, names in enumerate(groups)))


def learn_pay(kept: DataFrame, id_column: str = "row_id", amount: str = "salary_in_eur",
              groups: Sequence[Sequence[str]] = GROUPS, least: int = LEAST) -> DataFrame:
    """The model: rank (0 is most specific), group, fold and estimate, the median without that fold.

    ``fold`` ALL_FOLDS has the medians of all answers.  Groups with fewer than
    ``least`` answers are left out, except the last.
    """
    pay = kept.select(F.explode(_groups(groups)).alias("group"), fold_of(id_column).alias("own"), F.col(amount).alias("pay"))
    rank = F.substring_index("group", "\n", 1).cast("int")
    return (medians_without_folds(pay, "group", "own", "pay", FOLDS).withColumn("rank", rank)
            .where((F.col("n") >= least) | (F.col("rank") == len(groups) - 1))
            .select("rank", "group", "fold", F.col("median").alias("estimate")))


def estimate_pay(answers: DataFrame, model: DataFrame, learned: Column, id_column: str = "row_id",
                 groups: Sequence[Sequence[str]] = GROUPS) -> DataFrame:
    """``answers`` with estimate_eur, which is looked up in one kind of group after the other.

    ``learned`` tells which answers the model was learned from: they get the
    medians without their own fold.  Nulls and details never seen before fall
    back on a wider group.  Estimates are null only if the model is empty.
    """
    fold = F.when(learned, fold_of(id_column)).otherwise(F.lit(ALL_FOLDS))
    found = answers.select("*", _groups(groups).alias("_groups"), fold.alias("_fold"))
    for rank in range(len(groups)):
        medians = model.where(F.col("rank") == rank).select(
            F.col("group").alias("_group"), F.col("fold").alias("_of"), F.col("estimate").alias(f"_estimate{rank}"))
        found = found.join(small_side(medians, WIDEST_BROADCAST), (F.col("_groups")[rank] == F.col("_group"))
                           & (F.col("_fold") == F.col("_of")), "left").drop("_group", "_of")
    # A single answer to learn from leaves its own fold without a median; the last resort is that of all.
    resort = model.where((F.col("rank") == len(groups) - 1) & (F.col("fold") == ALL_FOLDS)).agg(F.max("estimate").alias("_resort"))
    estimates = [f"_estimate{rank}" for rank in range(len(groups))]
    return found.crossJoin(F.broadcast(resort)).select(
        *answers.columns, F.coalesce(*estimates, "_resort").alias("estimate_eur"))
