"""Outages of the exchange-rate service: unbroken runs of failed replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.rates import parse_rate


def rate_outages(responses: DataFrame) -> DataFrame:
    """One row per run of failed replies, in order of fetched_at and response_id.

    Columns: first_response_id, started_at, last_failed_at, recovered_at (the
    successful reply that follows, null if none does) and failures.  A reply
    fails when it holds no usable rate.

    Failed replies of one outage, and the success that ends it, have the same
    number of successes before them.  That number is counted within each
    hour, and only the hours' totals are added up in one place.
    """
    replies = responses.select("response_id", "fetched_at", F.date_trunc("hour", "fetched_at").alias("hour"),
                               parse_rate("status_code", "body").isNotNull().alias("works"))
    works = F.col("works").cast("long")
    earlier = (Window.unboundedPreceding, -1)
    hours = replies.groupBy("hour").agg(F.sum(works).alias("held")).select(
        "hour", F.coalesce(F.sum("held").over(Window.orderBy("hour").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    within = F.sum(works).over(Window.partitionBy("hour").orderBy("fetched_at", "response_id").rowsBetween(*earlier))
    numbered = (replies.withColumn("within", F.coalesce(within, F.lit(0))).join(hours, "hour")
                .withColumn("successes_before", F.col("before") + F.col("within")))
    failed = ~F.col("works")
    first = F.min(F.when(failed, F.struct("fetched_at", "response_id")))
    return (numbered.groupBy("successes_before")
            .agg(first.alias("first"), F.max(F.when(failed, F.col("fetched_at"))).alias("last_failed_at"),
                 F.max(F.when(F.col("works"), F.col("fetched_at"))).alias("recovered_at"),
                 F.count_if(failed).alias("failures"))
            .where("failures > 0")
            .select(F.col("first.response_id").alias("first_response_id"), F.col("first.fetched_at").alias("started_at"),
                    "last_failed_at", "recovered_at", "failures"))
