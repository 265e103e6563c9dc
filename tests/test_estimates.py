"""Pay estimates leave an answer's own pay out and fall back on wider groups; made-up answers."""

import statistics

from pyspark.sql import functions as F

from paylens.operators.estimates import FOLDS, estimate_pay, fold_of, learn_pay
from paylens.operators.quantiles import medians_without_folds

SCHEMA = "row_id long, experience_level string, job_category string, job_title string, salary_in_eur double"


def test_estimates_are_medians_of_other_answers(spark):
    rows = [(i, ("mid", None)[i % 2], "data", "analyst", float(i * 7919 % 1000)) for i in range(400)]
    kept = spark.createDataFrame(rows, SCHEMA)
    fold = {r.row_id: r.fold for r in kept.select("row_id", fold_of("row_id").alias("fold")).collect()}
    model = learn_pay(kept)
    found = {r.row_id: r.estimate_eur for r in estimate_pay(kept, model, F.lit(True)).collect()}
    assert set(fold.values()) == set(range(FOLDS))
    for i, level, *_ in rows:
        assert found[i] == statistics.median(r[4] for r in rows if r[1] == level and fold[r[0]] != fold[i])
    # Later answers, from the stored model: a known group, an unknown title and family, an unknown level.
    later = spark.createDataFrame([(900, "mid", "data", "analyst", None), (901, "mid", None, "new", None),
                                   (902, "new", None, None, None)], SCHEMA)
    mid, every = (statistics.median(r[4] for r in rows if r[1] in levels) for levels in (["mid"], ["mid", None]))
    assert {r.row_id: r.estimate_eur for r in estimate_pay(later, model, F.lit(False)).collect()} == {900: mid, 901: mid, 902: every}


def test_one_answer_and_none_to_learn_from(spark):
    one = spark.createDataFrame([(1, "mid", None, "x", 50.0)], SCHEMA)
    assert estimate_pay(one, learn_pay(one), F.lit(True)).first().estimate_eur == 50.0
    assert estimate_pay(one, learn_pay(one.limit(0)), F.lit(False)).first().estimate_eur is None


def test_medians_without_folds_equal_brute_force(spark):
    rows = [(("a", "b", None)[i % 3], i % 7 % 3, None if i % 11 == 0 else float(i * i * 31 % 997) - 300) for i in range(500)]
    rows += [("single", 2, 5.0)]
    found = medians_without_folds(spark.createDataFrame(rows, "g string, own int, x double"), "g", "own", "x", 3).collect()
    expected = {}
    for g in ("a", "b", "single"):
        for fold in range(-1, 3):
            values = [x for name, own, x in rows if name == g and own != fold and x is not None]
            if values:
                expected[g, fold] = (len(values), statistics.median(values))
    assert {(r.g, r.fold): (r.n, r["median"]) for r in found} == expected


def test_answers_are_not_multiplied_to_look_up_their_estimates(spark):
    kept = spark.createDataFrame([(i, "mid", "data", "analyst", 1.0 * i) for i in range(9)], SCHEMA)
    model = spark.createDataFrame(learn_pay(kept).collect())
    assert "Generate" not in estimate_pay(kept, model, F.lit(True))._jdf.queryExecution().executedPlan().toString()
