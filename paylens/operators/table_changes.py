"""What a new version of a stored table gained and lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows are dealt into this many buckets, and buckets with equal digests are not compared row by row.
BUCKETS = 1 << 16


def _by_value(df: DataFrame) -> list[Column]:
    """All columns, with the two floating-point zeros made one."""
    return [(F.col(f"`{name}`") + F.lit(0.0).cast(kind)).alias(name) if kind in ("double", "float") else F.col(f"`{name}`")
            for name, kind in df.dtypes]


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` has more or fewer copies of than ``old``: all columns, change, copies.

    ``change`` is "added" or "removed", ``copies`` by how many.  Rows are
    compared whole and null equals null; their order never matters.  Tables
    with different columns or types raise.  Two passes: the first compares a
    digest per bucket of rows, the second only the rows of buckets that differ.
    """
    if old.dtypes != new.dtypes:
        raise ValueError(f"the tables' columns differ: {old.dtypes} and {new.dtypes}")
    if clash := {"change", "copies"} & set(new.columns):
        raise ValueError(f"the tables have columns named like those of the result: {sorted(clash)}")
    sides = [df.select(F.struct(*_by_value(df)).alias("row"), F.lit(sign).alias("sign")) for df, sign in ((old, -1), (new, 1))]
    rows = sides[0].unionByName(sides[1]).withColumn("digest", F.xxhash64("row"))
    bucket = F.pmod("digest", F.lit(BUCKETS)).cast("int")
    # Two sums over independent hashes: equal tables give zero, others practically never do.
    second = F.xxhash64(F.lit("second"), "row")
    digests = [F.sum(F.col("sign") * F.shiftright(h, 24)) for h in (F.col("digest"), second)]
    differ = (rows.groupBy(bucket.alias("bucket"))
              .agg(F.sum("sign").alias("more"), digests[0].alias("first"), digests[1].alias("second"))
              .where("more <> 0 OR first <> 0 OR second <> 0").select("bucket"))
    # At most BUCKETS numbers are sent to the tasks.
    changed = rows.withColumn("bucket", bucket).join(F.broadcast(differ), "bucket", "left_semi")
    return (changed.groupBy("row").agg(F.sum("sign").alias("more")).where("more <> 0")
            .select("row.*", F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("more").alias("copies")))
