"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition contributes one run: its texts' digests, each with the
best identifier seen so far.  The runs are merged in rounds.  In each round,
groups of FAN_IN runs exchange slices of the digest range, so that every run
ends the round with one slice of its group, merged, sorted and without
repeats.  After the last round each digest lies in exactly one run.  No task
ever holds more than its slice, and a text that fills a third of the corpus
reaches the first exchange as one row per task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.tables import read_documents, stage

# Runs merged into one per round, and rounds: 16 ** 2 runs at the start.
FAN_IN = 16
ROUNDS = 2


def normalised(text_column: str) -> Column:
    """The text in lower case (A-Z only); null counts as empty."""
    return F.translate(F.coalesce(F.col(text_column), F.lit("")), ascii_uppercase, ascii_lowercase)


def text_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row: id, SHA-256 of the normalised text, and an independent check hash."""
    return (docs.select(F.col(id_column).alias("id"), normalised(text_column).alias("text"))
            .select("id", F.sha2("text", 256).alias("digest"), F.xxhash64("text").alias("check")))


def merge_runs(digests: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per distinct text: digest, check, keep_id, group_size.

    An identifier only stands for a text when digest and check hash both
    agree, at every level of the tree.  The identifier travels in a struct,
    which makes Spark merge sorted runs instead of building hash tables.
    """
    best, known = (F.max, F.col("id").isNotNull()) if keep == "largest" else (F.min, F.col("id").isNull())
    runs = digests.select("digest", "check", F.struct(known.alias("known"), "id").alias("best"),
                          F.lit(1).cast("long").alias("copies"),
                          (F.spark_partition_id() % FAN_IN ** ROUNDS).alias("run"))
    slices = F.pmod(F.xxhash64("digest"), F.lit(FAN_IN ** ROUNDS))
    for level in range(ROUNDS):
        place = FAN_IN ** level
        digit = lambda number: F.floor(number / place) % FAN_IN
        goes_to = F.col("run") + (digit(slices) - digit(F.col("run"))) * place
        runs = (runs.groupBy(goes_to.alias("run"), "digest", "check")
                .agg(best("best").alias("best"), F.sum("copies").alias("copies")))
    return runs.select("digest", "check", F.col("best.id").alias("keep_id"),
                       F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame, keep: str = "largest", id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z only.  Null counts
    as the empty text.  ``keep`` picks the row that stays: "largest" or
    "smallest" id.  Rows that repeat the staying id are all marked kept.  A
    null id stays only where no row of its group has an id.  An empty table
    gives an empty result; other columns are ignored.
    """
    digests = stage(text_digests(docs, id_column, text_column), "digests")
    groups = stage(merge_runs(digests, keep).where("group_size > 1"), "copy_groups")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (digests.join(groups, ["digest", "check"], "left")
            .select(F.col("id").alias("doc_id"), keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, keep: str = "largest", id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged.

    A row delivered twice (same id, same text) also stays once.  Rows are told
    apart by id and text, so another text under a copy's id stays, and a copy
    without an id goes.
    """
    found = exact_duplicates(docs, keep, id_column, text_column)
    copies = found.where("NOT kept").select(F.struct(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")).alias("key"))
    key = F.struct(F.col(id_column).alias("id"), F.sha2(normalised(text_column), 256).alias("digest"))
    return (docs.select(F.struct("*").alias("row"), key.alias("key")).join(copies, "key", "left_anti")
            .dropDuplicates(["key"]).select("row.*"))


def corpus_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the exact copies of every document; the largest doc_id stays."""
    return exact_duplicates(read_documents(spark, tables_dir))
