"""Exact and approximate percentiles that scale to very large inputs.

Over all rows, ``exact_quantiles`` narrows down the wanted ranks in a few
passes.  Per group, ``grouped_exact_quantiles`` works in one go:

1. count every distinct value, with a partial count per task, so a common
   salary is one row however often it repeats;
2. add the counts up per bucket, a narrow range of values on a logarithmic
   scale, and find the buckets that hold the target ranks;
3. rank the distinct values of those buckets only.

Both are the same at every size.  The result interpolates linearly between the values at 0-based ranks
floor((n-1)p) and floor((n-1)p)+1 of the sorted non-null values, like
NumPy's default ``linear`` method.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
# Buckets per unit of log(1 + |x|): each spans about 0.02 % of its values.
BUCKETS_PER_UNIT = 4096
# Over all rows, the first pass uses wider buckets, and the next ones divide the wanted ones in this many parts.
COARSE_PER_UNIT, PARTS = 128, 4096


def _bucket(x: Column, per_unit: int = BUCKETS_PER_UNIT) -> Column:
    """A number that never falls as ``x`` grows; infinities get the outermost buckets."""
    return F.floor(F.signum(x) * F.least(F.log1p(F.abs(x)), F.lit(1000.0)) * per_unit)


def _lerp(lo: Column, hi: Column, g: Column) -> Column:
    """Linear interpolation as NumPy does it (exact at both ends)."""
    d = hi - lo
    return F.when(lo == hi, lo).when(g >= 0.5, hi - d * (1.0 - g)).otherwise(lo + d * g)


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                     accuracy: int = DEFAULT_ACCURACY) -> list[float | None]:
    """Approximate percentiles (rank error at most n / accuracy)."""
    row = df.agg(F.percentile_approx(F.col(column), list(probs), accuracy).alias("q")).first()
    return list(row["q"]) if row["q"] is not None else [None] * len(probs)


def grouped_exact_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                            probs: Sequence[float]) -> DataFrame:
    """Exact percentiles per group: ``keys + [n, q0, q1, ...]``.

    One row per group that has a non-null value, n being how many it has.
    """
    keys, sides = list(keys), ("low", "high")
    counts = (df.select(*keys, F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
              .groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("c")).withColumn("bucket", _bucket(F.col("x"))))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    place = lambda p: (F.col("n") - 1) * F.lit(float(p))
    rank = {"low": lambda p: F.floor(place(p)), "high": lambda p: F.least(F.floor(place(p)) + 1, F.col("n") - 1)}
    targets = F.array(*(F.struct(F.lit(f"{side}{i}").alias("target"), rank[side](p).alias("rank"))
                        for i, p in enumerate(probs) for side in sides))
    wanted = (counts.groupBy(*keys, "bucket").agg(F.sum("c").alias("held"))
              .withColumn("n", F.sum("held").over(group))
              .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
              .select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("bucket").alias("_bucket"), "n", "before",
                      "held", F.explode(targets).alias("t"))
              .where((F.col("t.rank") >= F.col("before")) & (F.col("t.rank") < F.col("before") + F.col("held")))
              .select("*", "t.target", (F.col("t.rank") - F.col("before")).alias("nth")))
    same = F.col("bucket") == F.col("_bucket")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    upto = Window.partitionBy(*keys, "bucket", "target").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    found = (counts.join(wanted, same).withColumn("reached", F.sum("c").over(upto))
             .where((F.col("reached") > F.col("nth")) & (F.col("reached") - F.col("c") <= F.col("nth")))
             .groupBy(*keys, "n").agg(*(F.max(F.when(F.col("target") == f"{side}{i}", F.col("x"))).alias(f"{side}{i}")
                                        for i in range(len(probs)) for side in sides)))
    return found.select(*keys, "n", *(
        _lerp(F.col(f"low{i}"), F.col(f"high{i}"), place(p) - F.floor(place(p))).alias(f"q{i}")
        for i, p in enumerate(probs)))


def medians_without_folds(df: DataFrame, key: str, own: str, column: str, folds: int) -> DataFrame:
    """Exact medians per group, of all values and without each fold: ``key, fold, n, median``.

    ``own`` is a value's fold, from 0.  Fold -1 has the medians of all values.
    Rows without a group are left out.
    Values are counted per bucket before they are dealt to the folds; only the
    buckets that hold a median are ranked.
    """
    rows = (df.select(F.col(key).alias("key"), F.col(own).alias("own"), F.col(column).cast("double").alias("x"))
            .where(F.col("x").isNotNull()).withColumn("bucket", _bucket(F.col("x"))))
    others = F.explode(F.filter(F.sequence(F.lit(-1), F.lit(folds - 1)), lambda fold: fold != F.col("own")))
    group, upto = Window.partitionBy("key", "fold"), (Window.unboundedPreceding, 0)
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    wanted = (rows.groupBy("key", "bucket", "own").agg(F.count("*").alias("c")).withColumn("fold", others)
              .groupBy("key", "fold", "bucket").agg(F.sum("c").alias("held"))
              .withColumn("n", F.sum("held").over(group))
              .withColumn("before", F.sum("held").over(group.orderBy("bucket").rowsBetween(*upto)) - F.col("held"))
              .where((F.col("before") <= high) & (F.col("before") + F.col("held") > low)).drop("held"))
    inside = Window.partitionBy("key", "fold", "bucket").orderBy("x").rowsBetween(*upto)
    ranked = (rows.join(wanted.select("key", "bucket").distinct(), ["key", "bucket"], "left_semi")
              .groupBy("key", "bucket", "own", "x").agg(F.count("*").alias("c")).withColumn("fold", others)
              .groupBy("key", "fold", "bucket", "x").agg(F.sum("c").alias("c")).join(wanted, ["key", "fold", "bucket"])
              .withColumn("reached", F.col("before") + F.sum("c").over(inside)))
    at = lambda rank: F.max(F.when((F.col("reached") > rank) & (F.col("reached") - F.col("c") <= rank), F.col("x")))
    return (ranked.groupBy("key", "fold", "n").agg(at(low).alias("low"), at(high).alias("high"))
            .select(F.col("key").alias(key), "fold", "n", _lerp(F.col("low"), F.col("high"), F.lit(0.5)).alias("median")))


def value_ranks(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Per group and distinct value: ``keys + [x, below, upto]``.

    ``below`` and ``upto`` are the shares of the group's non-null values that
    are less than x, and at most x.  Values are ranked within their bucket and
    buckets within their group, so no group is sorted in one task.
    """
    keys = list(keys)
    counts = (df.select(*keys, F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
              .groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("c")).withColumn("bucket", _bucket(F.col("x"))))
    group = Window.partitionBy(*keys)
    earlier = Window.unboundedPreceding, -1
    buckets = (counts.groupBy(*keys, "bucket").agg(F.sum("c").alias("held"))
               .select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("bucket").alias("_bucket"),
                       F.sum("held").over(group).alias("n"),
                       F.coalesce(F.sum("held").over(group.orderBy("bucket").rowsBetween(*earlier)),
                                  F.lit(0)).alias("before")))
    same = F.col("bucket") == F.col("_bucket")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = F.sum("c").over(Window.partitionBy(*keys, "bucket").orderBy("x").rowsBetween(*earlier))
    below = F.col("before") + F.coalesce(inside, F.lit(0))
    return counts.join(buckets, same).select(
        *keys, "x", (below / F.col("n")).alias("below"), ((below + F.col("c")) / F.col("n")).alias("upto"))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], with_counts: bool = False):
    """Exact linearly interpolated percentiles of the non-null ``column``.

    Returns a list of floats (all None when there is no non-null value).
    With ``with_counts`` returns ``(quantiles, rows, non_null)`` where
    ``rows`` counts every input row.

    One pass counts the values per bucket of a logarithmic scale.  Further
    passes read only the buckets that hold a wanted rank and divide them
    evenly, until each rank's bucket is a single value: two passes for
    amounts in whole units, however many rows there are.  At most PARTS
    counts per wanted rank come back from a pass.
    """
    values = df.select(F.col(column).cast("double").alias("x"))
    found = _tally(values, _bucket(F.col("x"), COARSE_PER_UNIT))
    rows = sum(held for _, _, _, held in found)
    found = [tallied for tallied in found if tallied[1] is not None]
    n = sum(held for _, _, _, held in found)
    if not n:
        return ([None] * len(probs), rows, 0) if with_counts else [None] * len(probs)
    places = [(n - 1) * p for p in probs]
    ranks = sorted({rank for place in places for rank in (int(place), min(int(place) + 1, n - 1))})
    value_at, open_ranges = {}, _locate(found, [(rank, rank) for rank in ranks])
    while True:
        value_at.update({rank: low for (low, high), wanted in open_ranges.items() if low == high for rank, _ in wanted})
        open_ranges = {span: wanted for span, wanted in open_ranges.items() if span[0] < span[1]}
        if not open_ranges:
            break
        inside, part, x = F.lit(False), F.lit(None), F.col("x")
        for i, (low, high) in enumerate(open_ranges):
            here = x.between(low, high)
            inside = inside | here
            part = F.when(here, i * (PARTS + 1) + F.floor((x - low) / (high - low) * PARTS)).otherwise(part)
        found, narrower = _tally(values.where(inside), part), {}
        for i, wanted in enumerate(open_ranges.values()):
            narrower |= _locate([f for f in found if f[0] // (PARTS + 1) == i], wanted)
        open_ranges = narrower
    out = []
    for place in places:
        low, high, g = value_at[int(place)], value_at[min(int(place) + 1, n - 1)], place - int(place)
        # As NumPy interpolates, exact at both ends.
        out.append(low if low == high else high - (high - low) * (1 - g) if g >= 0.5 else low + (high - low) * g)
    return (out, rows, n) if with_counts else out


def _tally(values: DataFrame, bucket: Column) -> list[tuple[int | None, float | None, float | None, int]]:
    """Number, least and greatest value and row count of every bucket, in order; nulls come first."""
    tallied = values.groupBy(bucket.alias("bucket")).agg(F.min("x"), F.max("x"), F.count(F.lit(1))).collect()
    return sorted(map(tuple, tallied), key=lambda t: (t[0] is not None, t[0]))


def _locate(found: list[tuple], wanted: list[tuple[int, int]]) -> dict[tuple[float, float], list[tuple[int, int]]]:
    """The value span of the bucket that holds each wanted rank.

    ``wanted`` pairs each rank among all values with its rank among those
    ``found``, in order; so does the result, per span.
    """
    spans, before, buckets = {}, 0, iter(found)
    _, low, high, held = next(buckets)
    for rank, inner in wanted:
        while inner >= before + held:
            before += held
            _, low, high, held = next(buckets)
        spans.setdefault((low, high), []).append((rank, inner - before))
    return spans
