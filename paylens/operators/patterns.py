"""What rejected rows have in common, and which columns determine others."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The answer columns that describe a row, amounts aside.
FACT_COLUMNS = ("work_year", "job_title", "job_category", "experience_level", "employment_type", "salary_currency",
                "employee_residence", "work_setting", "company_location", "company_size")
Store = Callable[[DataFrame, str], DataFrame]


def rejection_patterns(rows: DataFrame, rejected: Column, store: Store, columns: Sequence[str] = FACT_COLUMNS,
                       least_share: float = 0.1) -> DataFrame:
    """Sets of values that at least ``least_share`` of the rejected rows have together.

    Columns: pattern (each "column=value", or the column alone for a null, in
    the order of ``columns``), rejected and rows (how many rejected rows, and
    how many of all, have the whole pattern) and share, their ratio; highest
    share first.  Without rejected rows the result is empty.

    Patterns grow by one value at a time, and only frequent ones grow on: a
    pattern is never more frequent than a part of it.
    """
    spark = rows.sparkSession
    schema = "pattern array<string>, rejected long, rows long, share double"
    label = lambda c: F.when(F.col(c).isNull(), F.lit(c)).otherwise(F.concat(F.lit(f"{c}="), F.col(c).cast("string")))
    described = store(rows.groupBy(F.array(*(label(c) for c in columns)).alias("facts"))
                      .agg(F.count_if(rejected).alias("rejected"), F.count("*").alias("rows")), "descriptions")
    total = described.agg(F.sum("rejected")).first()[0]
    if not total:
        return spark.createDataFrame([], schema)
    frequent = F.sum("rejected") / F.lit(total) >= least_share
    # At most 1 / least_share values per column are that frequent, so this list stays short.
    single = [r[0] for r in described.select("rejected", F.explode("facts").alias("fact")).groupBy("fact")
              .agg(frequent.alias("frequent")).where("frequent").collect()]
    described = (described.groupBy(F.filter("facts", lambda fact: fact.isin(single)).alias("facts"))
                 .agg(F.sum("rejected").alias("rejected"), F.sum("rows").alias("rows")))
    holders = store(described.select("*", F.posexplode("facts").alias("last", "fact"))
                    .select("facts", "rejected", "rows", "last", F.array("fact").alias("pattern")), "holders")
    levels = []
    for _ in columns:
        counted = (holders.groupBy("pattern").agg(frequent.alias("frequent"), F.sum("rejected").alias("rejected"),
                                                  F.sum("rows").alias("rows")).where("frequent").drop("frequent"))
        levels.append(store(counted, "patterns"))
        longer = F.slice("facts", F.col("last") + 2, F.size("facts"))
        holders = store(holders.join(levels[-1].select("pattern"), "pattern", "left_semi")
                        .select("facts", "rejected", "rows", "last", "pattern", F.posexplode(longer).alias("step", "fact"))
                        .select("facts", "rejected", "rows", (F.col("last") + F.col("step") + 1).alias("last"),
                                F.concat("pattern", F.array("fact")).alias("pattern")), "holders")
        if holders.isEmpty():
            break
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.withColumn("share", F.col("rejected") / F.col("rows")).orderBy(F.desc("share"))


def _covers(columns: Sequence[str], size: int, width: int) -> list[tuple[str, ...]]:
    """Sets of ``width`` columns such that any ``size`` columns are together in one of them."""
    missing, chosen = set(combinations(columns, size)), []
    candidates = list(combinations(columns, min(width, len(columns))))
    while missing:
        chosen.append(max(candidates, key=lambda cover: len(missing.intersection(combinations(cover, size)))))
        missing.difference_update(combinations(chosen[-1], size))
    return chosen


def column_rules(rows: DataFrame, store: Store, columns: Sequence[str] = FACT_COLUMNS, most_determinants: int = 3,
                 most_error: float = 0.05) -> DataFrame:
    """Which columns determine another one: determinants, dependent, answers, error.

    A rule is judged on the rows without a null in its columns whose
    determinant values occur in another such row, too; ``answers`` is their
    number.  ``error`` is the smallest share of them whose removal leaves one
    dependent value per set of determinant values.  Rules with an error of at
    most ``most_error`` hold.  A rule that holds is not extended: longer ones
    that contain its determinants, for the same dependent, are left out.
    """
    spark = rows.sparkSession
    # Few columns have few different values together, however many rows there are.  So rows are counted by some
    # wider sets of columns first, and the many smaller sets are counted from those.
    covers = _covers(columns, min(most_determinants + 1, len(columns)), most_determinants + 3)
    texts = rows.select(*(F.col(c).cast("string").alias(c) for c in columns)).groupBy(*columns).agg(F.count("*").alias("n"))
    dealt = texts.select("n", F.explode(F.array(*(F.struct(F.lit(i).alias("cover"), *(
        (F.col(c) if c in cover else F.lit(None).cast("string")).alias(c) for c in columns))
        for i, cover in enumerate(covers)))).alias("cell")).select("n", "cell.*")
    cells = store(dealt.groupBy("cover", *columns).agg(F.sum("n").alias("n")), "cells")
    held: list[tuple[tuple[str, ...], str, int, float]] = []
    for size in range(1, most_determinants + 1):
        known = [(set(determinants), dependent) for determinants, dependent, _, _ in held]
        open_rules = [(given, c) for c in columns for given in combinations([x for x in columns if x != c], size)
                      if not any(c == dependent and determinants <= set(given) for determinants, dependent in known)]
        # Rules over the same columns share one count of their values.
        together: dict[tuple[str, ...], list[int]] = {}
        for given, c in open_rules:
            used = tuple(x for x in columns if x in given or x == c)
            together.setdefault(used, []).append(used.index(c) + 1)
        if not together:
            break
        choices = F.array().cast("array<struct<used:int,values:array<string>>>")
        for number, cover in enumerate(covers):
            # Each set is counted from the first cover that holds it.
            here = [(i, used) for i, used in enumerate(together)
                    if next(k for k, c in enumerate(covers) if set(used) <= set(c)) == number]
            if here:
                choices = F.when(F.col("cover") == number, F.array(*(
                    F.when(~F.greatest(*(F.col(c).isNull() for c in used)), F.struct(
                        F.lit(i).alias("used"), F.array(*map(F.col, used)).alias("values")))
                    for i, used in here))).otherwise(choices)
        counts = (cells.select("n", F.explode(F.filter(choices, F.isnotnull)).alias("c"))
                  .groupBy("c.used", "c.values").agg(F.sum("n").alias("n")))
        places = F.array(*(F.array(*map(F.lit, at)) for at in together.values()))
        given = F.concat(F.slice("values", F.lit(1), F.col("at") - 1), F.slice("values", F.col("at") + 1, F.size("values")))
        judged = (counts.withColumn("at", F.explode(F.get(places, F.col("used"))))
                  .groupBy("used", "at", given.alias("given")).agg(F.sum("n").alias("n"), F.max("n").alias("usual"))
                  .where("n > 1").groupBy("used", "at").agg(F.sum("n").alias("n"), F.sum("usual").alias("usual")))
        names = list(together)
        for used, at, n, usual in sorted(judged.collect()):  # one row per rule
            if (n - usual) / n <= most_error:
                rule = names[used]
                held.append((rule[:at - 1] + rule[at:], rule[at - 1], n, (n - usual) / n))
    return spark.createDataFrame([(list(given), *rest) for given, *rest in held],
                                 "determinants array<string>, dependent string, answers long, error double")
