"""Patterns of rejected rows, rules between columns and the publishable table, against brute force on made-up rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.operators.cleaning import stage
from paylens.operators.patterns import _covers, column_rules, rejection_patterns

COLUMNS = ["a", "b", "c", "d", "e", "f"]


@pytest.fixture
def store(scratch):
    count = iter(range(10 ** 6))
    return lambda df, name: stage(df, f"{scratch}/{next(count)}-{name}")


def made_up(n, seed):
    rng, rows = random.Random(seed), []
    for _ in range(n):
        a, b = rng.choice("pqrs"), rng.choice([None, "", "x", "y"])
        rows.append((a, b, a.upper() if rng.random() < 0.97 else "?", f"{a}{b}" if rng.random() < 0.99 else None,
                     str(rng.randrange(40)), "only"))
    return rows


def test_patterns_equal_brute_force(spark, store):
    rows = made_up(400, 1)
    bad = [r[0] == "p" or r[1] is None and r[4] < "2" for r in rows]
    counts, all_rows = Counter(), Counter()
    for row, rejected in zip(rows, bad):
        facts = [c if v is None else f"{c}={v}" for c, v in zip(COLUMNS, row)]
        for size in range(1, 7):
            for pattern in combinations(facts, size):
                all_rows[pattern] += 1
                counts[pattern] += rejected
    expected = {(p, n, all_rows[p], n / all_rows[p]) for p, n in counts.items() if n / sum(bad) >= 0.1}
    frame = spark.createDataFrame([(*r, x) for r, x in zip(rows, bad)], ", ".join(f"{c} string" for c in COLUMNS) + ", bad boolean")
    found = rejection_patterns(frame, F.col("bad"), store, COLUMNS).collect()
    assert {(tuple(r.pattern), r.rejected, r.rows, r.share) for r in found} == expected and len(found) == len(expected)
    assert [r.share for r in found] == sorted((r.share for r in found), reverse=True)
    assert rejection_patterns(frame, F.lit(False), store, COLUMNS).count() == 0


def test_rules_equal_brute_force(spark, store):
    rows, held = made_up(500, 2), {}
    for size in (1, 2, 3):
        for dependent in range(6):
            for given in combinations([i for i in range(6) if i != dependent], size):
                groups = defaultdict(Counter)
                for r in rows:
                    if r[dependent] is not None and all(r[i] is not None for i in given):
                        groups[tuple(r[i] for i in given)][r[dependent]] += 1
                groups = [g for g in groups.values() if g.total() > 1]
                n = sum(g.total() for g in groups)
                part = any((part, dependent) in held for k in range(1, size) for part in combinations(given, k))
                if n and not part and (error := (n - sum(max(g.values()) for g in groups)) / n) <= 0.05:
                    held[given, dependent] = (n, error)
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
    found = {(tuple(map(COLUMNS.index, r.determinants)), COLUMNS.index(r.dependent)): (r.answers, r.error)
             for r in column_rules(frame, store, COLUMNS).collect()}
    assert found == held and len({len(given) for given, _ in held}) > 1
    assert column_rules(frame.limit(0), store, COLUMNS).count() == 0


def unsafe(cells, hidden):
    """Hidden cells whose count follows from the shown ones, by linear algebra."""
    sums = []
    for t in {t for t, _ in cells}:
        sums.append({c: -1 if c[1] is all else 1 for c in cells if c[0] == t})
    for l in {l for _, l in cells}:
        sums.append({c: -1 if c[0] is all else 1 for c in cells if c[1] == l})
    order = sorted(hidden, key=str)
    known = np.array([[s.get(c, 0) for c in order] for s in sums], float)
    rank = np.linalg.matrix_rank(known)
    return [c for i, c in enumerate(order) if np.linalg.matrix_rank(np.vstack([known, np.eye(len(order))[i]])) == rank]


def test_any_columns_of_a_rule_are_counted_from_one_wider_set():
    covers = _covers(COLUMNS + ["g", "h", "i", "j"], 4, 6)
    assert all(any(set(used) <= set(cover) for cover in covers) for used in combinations(COLUMNS + ["g", "h", "i", "j"], 4))
    assert len(covers) < 40 and _covers(COLUMNS[:2], 2, 6) == [("a", "b")]
