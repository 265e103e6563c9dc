"""Factor effects, misspelt titles and intervals against brute force, on small made-up answers."""

import random
from collections import Counter

import numpy as np
import pytest

from paylens.operators.cleaning import stage
from paylens.operators.misspellings import misspelt_titles


def close(a, b):
    """One inserted, deleted or replaced character, or two neighbours swapped."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    at = [i for i in range(len(a)) if a[i] != b[i]]
    return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]


def test_misspelt_titles_equal_brute_force(spark):
    rng, titles = random.Random(8), []
    for _ in range(60):
        title = "".join(rng.choice("abé ") for _ in range(rng.choice((1, 2, 3, 5, 8, 300))))
        titles += [title] * rng.choice((1, 5, 20))
        at = rng.randrange(len(title))
        titles += [title[:at] + title[at + 1:], title[:at] + title[at:at + 2][::-1] + title[at + 2:], title + "b"]
    counts = Counter(t for t in titles if t)
    expected = []
    for title, n in counts.items():
        best = min((x for x in counts if close(title, x)), key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] > n:
            expected.append((title, n, best, counts[best]))
    frame = spark.createDataFrame([(t,) for t in [*titles, "", None, None]], "job_title string").repartition(3)
    assert sorted(map(tuple, misspelt_titles(frame).collect())) == sorted(expected)


def test_index_of_long_titles_is_never_broadcast(spark, scratch):
    # Made-up titles: a small file whose index of shortened titles is hundreds of times larger.
    spark.createDataFrame([(f"{i} " + "ab" * 200,) for i in range(20)], "job_title string").write.parquet(f"{scratch}/titles")
    found = misspelt_titles(spark.read.parquet(f"{scratch}/titles"))
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
