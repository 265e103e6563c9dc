"""Quality filtering by importance resampling.

Two generative models are compared: one of target text (documents labelled
good) and one of all raw text.  Each draws a text's hashed n-grams and, apart
from them, how far back each n-gram last occurred.  The distances tell prose
from the same common words over and over, which n-grams alone do not.  A
document's log importance weight is the mean log probability ratio of its
n-grams and distances, times a standard length, so that long and short texts
are judged alike.  Adding Gumbel noise and taking the k highest draws k
documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.batches import output, text_pieces
from paylens.llm.tables import read_documents, stage
from paylens.llm.words import byte_grams

BUCKETS = 1 << 16
# Distances to the last occurrence are told apart by powers of two, up to this one.
FAR_STEP = 8
FEATURES = BUCKETS + FAR_STEP + 1
# Last occurrences are looked up within stretches of this many n-grams.
STRETCH = 1 << 20
# The target model and the cut are fitted on about this many labelled rows at most.
FIT_DOCUMENTS = 20_000
# Every document weighs as much as a text of this many n-grams.
STANDARD_LENGTH = 1000
GOOD_WEIGHT = 50


def buckets(text: bytes) -> np.ndarray:
    return (byte_grams(text) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def distance_steps(grams: np.ndarray) -> np.ndarray:
    """Per n-gram, the whole log2 of the distance to its last occurrence, FAR_STEP if far or none."""
    steps = np.empty(len(grams), np.uint32)
    for start in range(0, len(grams), STRETCH):
        part = grams[start:start + STRETCH].astype(np.uint16)
        order = np.argsort(part, kind="stable")
        again = np.flatnonzero(part[order[1:]] == part[order[:-1]])
        distances = np.full(len(part), 1 << FAR_STEP)
        distances[order[again + 1]] = order[again + 1] - order[again]
        steps[start:start + STRETCH] = np.log2(np.minimum(distances, 1 << FAR_STEP))
    return steps


def features(text: bytes) -> np.ndarray:
    """The n-gram buckets of ``text``, then as many distance steps, numbered from BUCKETS."""
    grams = buckets(text)
    return np.concatenate([grams, distance_steps(grams) + np.uint32(BUCKETS)])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {False: np.zeros(FEATURES, np.int64), True: np.zeros(FEATURES, np.int64)}
    for rows, texts in text_pieces(batches):
        for target, text in zip(rows.column(0).to_pylist(), texts, strict=True):
            counts[target] += np.bincount(features(text or b""), minlength=FEATURES)
    yield output({"feature": (np.arange(FEATURES), pa.int32()), "raw": (counts[False] + counts[True], pa.int64()),
                  "target": (counts[True], pa.int64())})


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """log p_target - log p_raw per feature; raw counts cover every document.

    ``docs`` has doc_id and text; ``good`` is a bounded set of target ids.
    """
    flagged = docs.join(F.broadcast(good.select(F.col("doc_id").alias("good_id")).distinct()),
                        F.col("doc_id") == F.col("good_id"), "left")
    total = (flagged.select(F.col("good_id").isNotNull().alias("target"), "text")
             .mapInArrow(_feature_counts, "feature int, raw long, target long")
             .groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(FEATURES), np.ones(FEATURES)
    raw[total["feature"]] += total["raw"]
    target[total["feature"]] += total["target"]
    if not total["target"].sum():
        return np.zeros(FEATURES)
    return np.concatenate([np.log(target[kind] / target[kind].sum()) - np.log(raw[kind] / raw[kind].sum())
                           for kind in (slice(BUCKETS), slice(BUCKETS, None))])


def importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id and log_weight of every row of ``docs`` (doc_id, text)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            weights = [2 * STANDARD_LENGTH * float(ratios[features(text or b"")].mean()) for text in texts]
            yield output({"doc_id": (rows.column(0), rows.schema.field(0).type), "log_weight": (weights, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, log_weight double")


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight that best tells good rows from bad ones.

    Losing a share of the good rows weighs GOOD_WEIGHT times as much as letting
    the same share of the bad ones pass.  Without both kinds, everything passes.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    values, good = weights[order], good[order]
    wrong = GOOD_WEIGHT * np.cumsum(good) / good.sum() - np.cumsum(~good) / (~good).sum()
    last = int(np.argmin(wrong))
    if wrong[last] >= 0:
        return -np.inf
    return float((values[last] + values[min(last + 1, len(values) - 1)]) / 2)


def gumbel_top_k(scored: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """``scored`` with ``kept``: true for the k rows of highest log_weight + Gumbel noise.

    The noise comes from a hash of the id, so reruns agree.  The k-th highest
    key is found by counting keys in ever narrower ranges, never by sorting
    all of them in one place.  Repeated rows share a key and stay or go together.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = stage(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "gumbel_keys")
    low, high, n = keyed.agg(F.min("key"), F.max("key"), F.count("*")).first()
    if not 0 < k < n:
        return keyed.withColumn("kept", F.lit(k >= n))
    left, steps = k, 4096
    while True:  # count keys per step from the top, then look closer at the step that holds the k-th
        width = (high - low) / steps or 1.0
        step = F.least(F.floor((F.col("key") - low) / width), F.lit(steps - 1))
        counts = (keyed.where(F.col("key").between(low, high)).groupBy(step.alias("step"))
                  .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
                  .orderBy(F.desc("step")).collect())
        for row in counts:
            if row.n >= left:
                break
            left -= row.n
        if row.n == left or row.low == row.high:
            return keyed.withColumn("kept", F.col("key") >= row.low)
        low, high = row.low, row.high


def select_quality(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 7,
                   id_column: str = "doc_id", text_column: str = "text",
                   most_labelled: int = FIT_DOCUMENTS) -> DataFrame:
    """Per row: doc_id, log_weight and kept.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Without ``k``, as many
    documents are drawn as score above the cut that best separates the
    labelled ones.  Null texts count as empty, which fit any model equally.
    Labels that are null or name no document are ignored; without good labels
    every document is kept.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    labels = labels.select("doc_id", "quality").dropna()
    share = int(min(1.0, most_labelled / max(1, labels.count())) * (1 << 20))
    sample = stage(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share), "labelled_sample")
    scored = stage(importance(docs, log_ratios(docs, sample.where("quality = 1"))), "importance")
    fitted = (scored.join(F.broadcast(sample), "doc_id")
              .select("log_weight", (F.col("quality") == 1).alias("good")).toPandas())
    cut = best_cut(fitted["log_weight"].to_numpy(float), fitted["good"].to_numpy(bool))
    if k is None:
        k = scored.where(F.col("log_weight") >= cut).count() if np.isfinite(cut) else scored.count()
    return gumbel_top_k(scored, k, seed).select("doc_id", "log_weight", "kept")


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", **options: object) -> DataFrame:
    """``docs`` without the rows that the resampling leaves out, all columns unchanged.

    Rows are dropped by id: one without an id always stays, and rows that
    share an id go together when one of them is left out.
    """
    found = select_quality(docs, labels, id_column=id_column, **options)
    rejected = found.where("NOT kept").select(F.col("doc_id").alias("_rejected_id"))
    return docs.join(rejected, docs[id_column] == rejected["_rejected_id"], "left_anti")


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the good documents of the corpus by their likeness to labelled good ones."""
    return select_quality(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "labels"))
