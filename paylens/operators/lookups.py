"""Exchange rates and labels: the run's rate, as-of conversion, translations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.rates import parse_rate
from paylens.functions.text import setting_key
from paylens.operators.cleaning import DEFAULT_RATE
from paylens.operators.joins import small_side

MAX_AGE_SECONDS = 3600


def parse_rate_responses(responses: DataFrame) -> DataFrame:
    """response_id, fetched_at, rate (null unless the reply is usable)."""
    return responses.select("response_id", "fetched_at",
                            parse_rate("status_code", "body").alias("rate"))


def resolve_current_rate(responses: DataFrame, fallback: float = DEFAULT_RATE) -> DataFrame:
    """The run's single rate: the latest reply's if usable, else ``fallback``.

    The latest reply is found with a global max over (fetched_at,
    response_id), a partial aggregate per task.  Earlier replies never
    matter.  Always one row: response_id, fetched_at, rate, source.
    """
    latest = responses.agg(F.max(F.struct("fetched_at", "response_id", "status_code", "body")).alias("r"))
    rate = parse_rate(F.col("r.status_code"), F.col("r.body"))
    return latest.select(
        F.col("r.response_id").alias("response_id"), F.col("r.fetched_at").alias("fetched_at"),
        F.coalesce(rate, F.lit(float(fallback))).alias("rate"),
        F.when(rate.isNotNull(), F.lit("live")).otherwise(F.lit("fallback")).alias("source"))


def convert_with_fallback(df: DataFrame, responses: DataFrame, fallback: float = DEFAULT_RATE,
                          source: str = "salary_in_usd", target: str = "salary_in_eur") -> tuple[DataFrame, float]:
    """Convert at the run's single rate; returns (converted rows, rate used).

    The rate is settled once (one tiny aggregate) and applied as a literal.
    """
    rate = float(resolve_current_rate(responses, fallback).first()["rate"])
    return df.withColumn(target, F.col(source) * F.lit(rate)), rate


def rate_validity_intervals(responses: DataFrame, max_age_s: int = MAX_AGE_SECONDS) -> DataFrame:
    """When each usable reply is the rate in force: [valid_from, valid_to).

    valid_to is the earlier of the next usable reply and valid_from +
    ``max_age_s``.  Of replies sharing a fetched_at the highest
    response_id wins.  Failed replies neither end nor extend an interval.

    Only a successor less than ``max_age_s`` away can end an interval, so
    the successor search runs per time bucket of that width: each reply is
    also copied into the previous bucket as a look-ahead row, and a window
    per bucket finds the next reply.  No single task sees all replies.
    """
    ok = parse_rate_responses(responses).where(F.col("rate").isNotNull())
    kept = ok.groupBy("fetched_at").agg(F.max("response_id").alias("response_id"),
                                        F.max_by("rate", "response_id").alias("rate"))
    width = F.expr(f"INTERVAL {int(max_age_s)} SECONDS")
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    bucket = F.floor(F.timestamp_diff("SECOND", origin, F.col("fetched_at")) / int(max_age_s))
    # Each reply sits in its own bucket and, as a look-ahead row, in the one before.
    copies = F.explode(F.array(F.struct(bucket.alias("bucket"), F.lit(True).alias("own")),
                               F.struct((bucket - 1).alias("bucket"), F.lit(False).alias("own"))))
    placed = kept.select("response_id", "rate", "fetched_at", copies.alias("c")) \
        .select("response_id", "rate", "fetched_at", "c.bucket", "c.own")
    w = Window.partitionBy("bucket").orderBy("fetched_at")
    nxt = placed.withColumn("next_at", F.lead("fetched_at").over(w)).where(F.col("own"))
    return nxt.select("response_id", "rate", F.col("fetched_at").alias("valid_from"),
                      F.least(F.col("next_at"), F.col("fetched_at") + width).alias("valid_to"))


def _micros(c):
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", origin, c)


def bucket_width_us(intervals: DataFrame, max_age_s: int = MAX_AGE_SECONDS,
                    min_width_us: int = 1_000) -> int:
    """Time-bucket width for the as-of join: about the mean gap between intervals.

    Buckets as wide as the mean gap give each bucket about one interval, so
    the range test after the equi-join stays cheap however dense replies
    get; exploding intervals into buckets then yields at most about twice
    as many rows as intervals.  The width never exceeds the longest
    interval (``max_age_s``) nor drops below ``min_width_us``.
    """
    row = intervals.agg(F.count(F.lit(1)).alias("n"), F.min(_micros(F.col("valid_from"))).alias("lo"),
                        F.max(_micros(F.col("valid_to"))).alias("hi")).first()
    cap = max_age_s * 1_000_000
    if not row["n"]:
        return cap
    return int(min(cap, max(min_width_us, (row["hi"] - row["lo"]) // row["n"])))


def convert_asof(rows: DataFrame, intervals: DataFrame, ts: str = "reported_at",
                 amount: str = "salary_in_usd", target: str = "salary_in_eur",
                 fallback: float = DEFAULT_RATE, max_age_s: int = MAX_AGE_SECONDS,
                 fresh: str | None = None, bucket_us: int | None = None) -> DataFrame:
    """Add ``rate`` (in force at ``ts``, else ``fallback``) and ``target``.

    With ``fresh`` a boolean column of that name tells whether a captured
    rate was in force (false for the fallback).

    A backward as-of join without a range join.  Time is cut into buckets
    (``bucket_width_us``: about the mean gap between intervals, at most
    ``max_age_s``; ``bucket_us`` overrides it); each interval is exploded
    into the buckets it touches and equi-joined with the rows' bucket,
    then the exact [valid_from, valid_to) test picks the one interval in
    force (they never overlap, so rows never multiply).  The interval side
    is broadcast only when its size is proven small; otherwise both sides
    shuffle on the bucket, and fine buckets spread even a busy hour.
    """
    width = bucket_width_us(intervals, max_age_s) if bucket_us is None else int(bucket_us)
    first = F.floor(_micros(F.col("valid_from")) / width)
    last = F.floor((_micros(F.col("valid_to")) - 1) / width)
    iv = intervals.select(F.col("rate").alias("_rate"), F.col("valid_from").alias("_from"),
                          F.col("valid_to").alias("_to"), F.explode(F.sequence(first, last)).alias("_bucket"))
    keyed = rows.withColumn("_row_bucket", F.floor(_micros(F.col(ts)) / width))
    iv = small_side(iv)
    joined = keyed.join(iv, (F.col("_row_bucket") == F.col("_bucket"))
                        & (F.col(ts) >= F.col("_from")) & (F.col(ts) < F.col("_to")), "left")
    out = joined.withColumn("rate", F.coalesce(F.col("_rate"), F.lit(float(fallback))))
    if fresh:
        out = out.withColumn(fresh, F.col("_rate").isNotNull())
    out = out.withColumn(target, F.col(amount) * F.col("rate"))
    return out.drop("_row_bucket", "_rate", "_from", "_to", "_bucket")


def label_dictionary(labels: DataFrame, locale: str = "fr") -> DataFrame:
    """key -> label for one locale; repeated rows count once.

    Keys and locales compare exactly as stored.  Should two different
    labels share a key, the smallest wins, so a key never multiplies rows.
    """
    return labels.where(F.col("locale") == F.lit(locale)).groupBy("key") \
        .agg(F.min("label").alias("label"))


def translate_labels(df: DataFrame, labels: DataFrame, locale: str = "fr",
                     column: str = "work_setting") -> DataFrame:
    """Add ``setting_key`` and its ``label`` for ``locale`` (null when unknown)."""
    keyed = df.withColumn("setting_key", setting_key(column))
    dic = small_side(label_dictionary(labels, locale), max_rows=100_000)
    return keyed.join(dic, keyed["setting_key"] == dic["key"], "left").drop(dic["key"])
