"""Fingerprints against order min-hashing by brute force, on made-up texts."""

import re

import numpy as np
from pyspark.sql import functions as F

from paylens.llm.fingerprints import PIECE, TUPLES, add_fingerprint, as_text, likeness


def elements(text, width=2):
    """k-mers with their occurrence numbers, in text order."""
    pieces, seen, out = re.findall(PIECE, text, re.ASCII), {}, []
    for i in range(max(1, len(pieces) - width + 1)):
        k_mer = tuple(pieces[i:i + width])
        seen[k_mer] = seen.get(k_mer, 0) + 1
        out.append((k_mer, seen[k_mer]))
    return out


def brute_force(a, b, orders=3000, taken=2):
    """Share of random orders whose smallest elements, in text order, are the same in both texts."""
    a, b = elements(a), elements(b)
    every = sorted(set(a) | set(b))
    rank_of, rng, same = {x: i for i, x in enumerate(every)}, np.random.default_rng(3), 0
    a, b = ([rank_of[x] for x in side] for side in (a, b))
    for _ in range(orders):
        rank = rng.permutation(len(every))
        first, second = ([x for x in side if x in set(sorted(side, key=lambda y: rank[y])[:taken])] for side in (a, b))
        same += first == second
    return same / orders


def test_likeness_is_that_of_order_min_hashing(spark):
    rng = np.random.default_rng(1)
    for kind in ("cut", "moved", "repeats"):
        pairs, expected = [], []
        for i in range(60):
            words = [f"w{x}" for x in rng.integers(0, 6 if kind == "repeats" else 500, 40)]
            other = {"cut": words[:30] + [f"x{x}" for x in range(10)], "moved": words[20:] + words[:20],
                     "repeats": words[:35]}[kind]
            pairs.append((" ".join(words), " ".join(other)))
            if i < 6:
                expected.append(brute_force(*pairs[-1], orders=500))
        frame = add_fingerprint(add_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "fa"), "b", "fb")
        found = [r[0] for r in frame.select(likeness(F.col("fa"), F.col("fb"))).collect()]
        assert abs(np.mean(found) - np.mean(expected)) < 0.08, kind
        assert 0 < min(found) or kind != "repeats"


def test_moved_halves_are_less_alike_than_their_words(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(" ".join(words), " ".join(words[100:] + words[:100]), " ".join(words[:198] + ["x", "y"]))]
    frame = spark.createDataFrame(rows, "a string, b string, c string")
    for name in "abc":
        frame = add_fingerprint(frame, name, f"f{name}")
    moved, edited = frame.select(likeness(F.col("fa"), F.col("fb")), likeness(F.col("fa"), F.col("fc"))).first()
    assert 0.3 < moved < 0.7 < edited < 1  # the same words, but half of all pairs change their order


def test_odd_texts(spark):
    texts = [None, "", " ", "one", "one two", "one two", "x" * 300_000, "y" * 299_999, "Ⅷ 日本語のとても長い文章です",
             "a b " * 100_000, "a b " * 100_000, "ends \n\t"]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, fingerprint_ string")
    found = {r.id: r for r in add_fingerprint(frame).withColumn("shown", as_text(F.col("fingerprint"))).collect()}
    assert all(len(r.fingerprint) == TUPLES and len(r.shown) == 8 * TUPLES and r.fingerprint_ == "kept" for r in found.values())
    groups = {}
    for i, r in found.items():
        groups.setdefault(r.shown, set()).add(i)
    assert {frozenset(g) for g in groups.values() if len(g) > 1} == {frozenset({0, 1}), frozenset({4, 5}), frozenset({9, 10})}
    assert add_fingerprint(frame.limit(0)).count() == 0
