"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents its predecessor kept, as a written table, so
a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.llm import exact_dedup, mixing, pieces, quality, similar
from paylens.llm.tables import read_documents, stage


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    return quality.drop_low_quality(docs, read_documents(spark, tables_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document per text."""
    return exact_dedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document per group that shares 80 percent of its five-word shingles."""
    return similar.drop_similar(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return pieces.encode_documents(docs)


STAGES = [("quality", keep_quality), ("exact copies", keep_distinct), ("similar texts", keep_dissimilar),
          ("source mix", mix), ("token ids", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
