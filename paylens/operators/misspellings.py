"""Titles that look like typing errors of more common ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.cleaning import stage


def close_titles(titles: DataFrame, column: str = "job_title") -> DataFrame:
    """Pairs of different titles one edit apart, both ways round: title, other.

    An edit inserts, deletes or replaces one character, or swaps two
    neighbours.  Every title is indexed by what is left after deleting any
    one character, and whole.  Titles one edit apart meet under such a key;
    the deleted characters and their places tell which of them are.

    A title has as many keys as characters, so the index holds hashes in place
    of titles.  It is far larger than ``titles`` and must not be broadcast.
    """
    title = F.col(column)
    parts = int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = lambda i: F.concat(F.substring(title, F.lit(1), i - 1), F.substring(title, i + 1, F.char_length(title)))
    cuts = F.when(title != "", F.transform(F.sequence(F.lit(1), F.char_length(title)), lambda i: F.struct(
        F.xxhash64(kept(i)).alias("key"), i.alias("place"), F.substring(title, i, F.lit(1)).alias("letter"))))
    whole = F.array(F.struct(F.xxhash64(title).alias("key"), F.lit(0).alias("place"), F.lit("").alias("letter")))
    # A few titles can have very many keys: a fixed number of tasks makes them.
    keys = (titles.repartition(parts, title)
            .select(F.xxhash64(title).alias("id"), F.explode(F.concat(whole, F.coalesce(cuts, F.array()))).alias("cut"))
            .select("id", "cut.*"))
    other = keys.toDF("other_id", "key", "other_place", "other_letter")
    inserted = (F.col("place") == 0) | (F.col("other_place") == 0)
    replaced = F.col("place") == F.col("other_place")
    swapped = (F.abs(F.col("place") - F.col("other_place")) == 1) & (F.col("letter") == F.col("other_letter"))
    pairs = (keys.join(other.hint("merge"), "key")
             .where((F.col("id") != F.col("other_id")) & (inserted | replaced | swapped))
             .select("id", "other_id").distinct())
    names = titles.select(F.xxhash64(title).alias("id"), title.alias("title"))
    # The distance rules out hashes that agree by chance.
    return (pairs.join(names.hint("merge"), "id").join(names.toDF("other_id", "other").hint("merge"), "other_id")
            .where(F.levenshtein("title", "other", 2) >= 1).select("title", "other").distinct())


def misspelt_titles(rows: DataFrame, column: str = "job_title", stage_path: str | None = None) -> DataFrame:
    """Titles close to one with more rows: job_title, count, suggested_title, suggested_count.

    The suggestion is the close title with the most rows, ties to the first in
    code-point order.  Null and empty titles are left out.  With ``stage_path``
    the titles are counted once and stored there.
    """
    counts = rows.where(F.col(column) != "").groupBy(F.col(column).alias("job_title")).agg(F.count("*").alias("count"))
    counts = stage(counts, stage_path)
    others = counts.toDF("other", "other_count")
    best = F.min(F.struct((-F.col("other_count")).alias("order"), F.col("other").alias("title")))
    return (close_titles(counts).join(others.hint("merge"), "other").groupBy(F.col("title").alias("job_title")).agg(best.alias("best"))
            .join(counts.hint("merge"), "job_title").where(-F.col("best.order") > F.col("count"))
            .select("job_title", "count", F.col("best.title").alias("suggested_title"),
                    (-F.col("best.order")).alias("suggested_count")))
