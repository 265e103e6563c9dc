"""Outages, the fence per delivery and changes between table versions, on small made-up tables."""

import datetime
import json
import random
from collections import Counter

import numpy as np
import pytest
from paylens.operators.outages import rate_outages
from paylens.operators.table_changes import table_changes

REPLY = "response_id long, fetched_at timestamp_ntz, status_code int, body string"


def scan(rows):
    """Outages by one look at every reply in order."""
    out, run = [], []
    for i, at, status, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        if status != 200:
            run.append((i, at))
        elif run:
            out.append((*run[0], run[-1][1], at, len(run)))
            run = []
    return sorted(out + ([(*run[0], run[-1][1], None, len(run))] if run else []))


@pytest.mark.parametrize("failing", [0, 0.3, 0.97, 1])
def test_outages_equal_a_sequential_scan(spark, failing):
    rng, start = random.Random(failing), datetime.datetime(2024, 1, 1)
    rows = [(i, start + datetime.timedelta(minutes=10 * rng.randrange(900)), 500 if rng.random() < failing else 200,
             json.dumps({"conversion_rate": 0.9})) for i in range(300)]
    found = rate_outages(spark.createDataFrame(rows, REPLY).repartition(5)).collect()
    assert sorted(map(tuple, found)) == scan(rows)
    assert rate_outages(spark.createDataFrame([], REPLY)).count() == 0


def test_changes_equal_a_full_comparison(spark):
    rng = random.Random(2)
    schema = "title string, pay double, level string"
    draw = lambda n: [(rng.choice(["a", "b", "", None, "á" * 300]), rng.choice([0.0, -0.0, 1.5, None, float("nan")]),
                       rng.choice(["x", None])) for _ in range(n)]
    unique = [(f"only {i}", float(i), None) for i in range(500)]
    old, new = draw(150) + unique[:400], draw(170) + unique[100:]
    key = lambda r: tuple("nan" if v != v else v for v in r)
    a, b = Counter(map(key, old)), Counter(map(key, new))
    expected = {(*r, word, n) for word, more in (("added", b - a), ("removed", a - b)) for r, n in more.items()}
    old, new = (spark.createDataFrame(rows, schema).repartition(3) for rows in (old, new))
    assert {key(r) for r in table_changes(old, new).collect()} == expected
    assert {r.change for r in table_changes(old.limit(0), new).collect()} == {"added"}
    assert table_changes(new, new.repartition(2)).count() == 0
    with pytest.raises(ValueError, match="columns differ"):
        table_changes(old, new.drop("pay"))
