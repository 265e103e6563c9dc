"""Exchange rates that the answers themselves imply, and answers that contradict them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.cleaning import NUMERIC_COLUMNS, coerce_numeric
from paylens.operators.dedupe import redelivery_dedupe
from paylens.operators.quantiles import grouped_exact_quantiles

PAID_COLUMNS = ("row_id", "salary_currency", *NUMERIC_COLUMNS)


def paid_answers(answers: DataFrame) -> DataFrame:
    """Each submission once, if it has a currency and both amounts are above 0, with its ``ratio``."""
    usable = F.col("salary_currency").isNotNull() & (F.col("salary") > 0) & (F.col("salary_in_usd") > 0)
    return (redelivery_dedupe(coerce_numeric(answers.select(*PAID_COLUMNS))).where(usable)
            .withColumn("ratio", F.col("salary_in_usd") / F.col("salary")))


def usd_per_unit(paid: DataFrame) -> DataFrame:
    """salary_currency and usd_per_unit: the median ratio of the answers in that currency."""
    return grouped_exact_quantiles(paid, ["salary_currency"], "ratio", [0.5]).select(
        "salary_currency", F.col("q0").alias("usd_per_unit"))


def currency_mismatches(paid: DataFrame, factor: float = 2.0) -> DataFrame:
    """Answers whose ratio is off their currency's median by more than ``factor``, either way."""
    usual = F.col("usd_per_unit")
    return (paid.join(usd_per_unit(paid), "salary_currency")
            .where((F.col("ratio") > usual * factor) | (F.col("ratio") < usual / factor))
            .select("row_id", "salary_currency", "salary", "salary_in_usd", "usd_per_unit"))
