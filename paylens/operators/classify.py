"""Job-family inference from labelled survey answers.

Labels are the respondents' own (noisy) categories.  A title seen with
labels gets its most frequent cleaned category.  A title never labelled
gets the category of a multinomial naive Bayes model over its words,
trained on every labelled row.  Word and category counts are Spark
aggregations (partial per task); scoring joins each title's words with
the per-word counts and the per-category totals.  Without any labelled
answer every prediction is null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMOOTHING = 1.0


def title_words(c: Column) -> Column:
    """Distinct words of a cleaned title (letters and digits, any script)."""
    return F.array_distinct(F.filter(F.split(c, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0))


def label_counts(answers: DataFrame, key: str = "job_title", label: str = "job_category") -> DataFrame:
    """key, label, n: how many answers carry each (title, category) pair.

    One partial-per-task aggregate turns every answer into a compact table
    that all later steps read; a title with a third of all rows is one row
    per category here.
    """
    return answers.where(F.col(key).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))


def majority_category(pairs: DataFrame, key: str = "job_title", label: str = "job_category") -> DataFrame:
    """key, label: each key's most frequent label (ties to the smallest label)."""
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col(label).asc())
    return pairs.where(F.col(label).isNotNull()).withColumn("r", F.row_number().over(w)) \
        .where("r = 1").select(key, label)


def naive_bayes_labels(pairs: DataFrame, titles: DataFrame, key: str = "job_title",
                       label: str = "job_category", alpha: float = SMOOTHING) -> DataFrame:
    """key, label: the most likely label of each title under a word model.

    ``pairs`` holds training counts (key, label, n); every answer counts.
    """
    training = pairs.where(F.col(label).isNotNull())
    words = training.select(label, "n", F.explode(title_words(F.col(key))).alias("word"))
    word_counts = words.groupBy(label, "word").agg(F.sum("n").alias("wc"))
    totals = training.groupBy(label).agg(F.sum("n").alias("docs")).join(
        word_counts.groupBy(label).agg(F.sum("wc").alias("total")), label, "left")
    vocab = word_counts.select("word").distinct().count()
    n_docs = totals.agg(F.sum("docs")).first()[0] or 0
    # Per category: its log prior, and what each word costs that it has never seen.
    unseen = math.log(alpha) - F.log(F.coalesce("total", F.lit(0)) + alpha * max(vocab, 1))
    totals = totals.select(label, F.log(F.col("docs") / max(n_docs, 1)).alias("prior"), unseen.alias("unseen"))

    split = titles.select(key, title_words(F.col(key)).alias("words")).withColumn("k", F.size("words"))
    gains = (split.select(key, "k", F.explode("words").alias("word")).join(word_counts, "word")
             .groupBy(key, "k", label).agg(F.sum(F.log(F.col("wc") + alpha) - math.log(alpha)).alias("gain")))
    score = F.col("prior") + F.col("k") * F.col("unseen")
    related = gains.join(totals, label).select(key, label, (score + F.col("gain")).alias("score"))
    # A category that shares no word with a title scores by the number of words
    # alone, so the best of those is found once per number.
    longest = split.agg(F.max("k")).first()[0] or 0
    by_length = totals.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(longest)))).select("k", label, score.alias("score"))
    first = lambda group: F.row_number().over(Window.partitionBy(group).orderBy(F.desc("score"), label))
    by_length = by_length.withColumn("r", first("k")).where("r = 1").drop("r")
    unrelated = split.select(key, "k").join(by_length, "k", "left").select(key, label, "score")
    return (related.unionByName(unrelated).withColumn("r", first(key)).where("r = 1").select(key, label))


def infer_categories(answers: DataFrame, key: str = "job_title", label: str = "job_category",
                     pairs: DataFrame | None = None) -> DataFrame:
    """key, predicted_category for every distinct non-null ``key``.

    ``answers`` holds cleaned ``key`` and ``label`` columns; rows with both
    present are the training set.  ``pairs`` may pass a stored
    ``label_counts`` of the answers.
    """
    pairs = pairs if pairs is not None else label_counts(answers, key, label)
    titles = pairs.select(key).distinct()
    majority = majority_category(pairs, key, label)
    unlabelled = titles.join(majority.select(key), key, "left_anti")
    if unlabelled.isEmpty():
        return majority.withColumnRenamed(label, "predicted_category")
    guessed = naive_bayes_labels(pairs, unlabelled, key, label)
    return majority.unionByName(guessed).withColumnRenamed(label, "predicted_category")


def fill_categories(answers: DataFrame, predicted: DataFrame, key: str = "job_title",
                    label: str = "job_category") -> DataFrame:
    """``answers`` with a missing ``label`` filled from ``predicted``; given values stay."""
    joined = answers.join(predicted, key, "left")
    return joined.withColumn(label, F.coalesce(F.col(label), F.col("predicted_category"))) \
        .drop("predicted_category")
