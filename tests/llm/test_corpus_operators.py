"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from paylens.llm import exact_dedup, mixing, nearest, passages, quality, sharding, similar

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Made-up columns whose names the operators also use internally.
CLASHES = {"id": "1", "digest": "x", "kept": "no", "size": "9", "root": "r", "start": "s", "_copy_id": "c", "_copy": "1", "_copies": "2",
           "row": "r", "key": "k"}


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{i}" for i in rng.integers(0, 5000, n)]


def sample_rows():
    """Made-up documents: copies, near copies, shared passages, repeated rows, nulls, empty and long texts."""
    rows, passage = [], prose(99, 60)
    for i in range(60):
        words = prose(i % 40, 30 + 17 * (i % 40))
        if i >= 40:
            words[5] = f"edited{i}"
        if i % 5 == 0:
            words = words[:10] + passage + words[10:]
        rows.append((i, " ".join(words), f"s{i % 4}"))
    rows += [(60, rows[3][1], "s0"), (61, rows[3][1].upper(), "s1"), (62, None, None), (63, "", "s1"), (64, " \t\n", "s2"),
             (65, "one two", "s3"), (66, "One TWO", "s3"), (67, "É é ﬁ   ▁x  y", None),
             (68, " ".join(prose(7, 9000)), "s0"), (69, " ".join(prose(5, 14) + ["z"]), "s1"),
             (70, " ".join(prose(5, 14) + ["z", "q"]), "s1"), (71, "x" * 3000, "s2"), (3, rows[3][1], "s3")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(sample_rows(), "doc_id long, text string, source string")
    return frame.withColumns({name: F.lit(value) for name, value in CLASHES.items()}).repartition(5)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(spark, docs):
    groups = defaultdict(list)
    for i, text, _ in sample_rows():
        groups[(text or "").encode().lower()].append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        expected = sorted((i, best(ids), len(ids), i == best(ids), sha(text)) for text, ids in groups.items() for i in ids)
        assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, keep).collect())) == expected
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_copies_are_dropped_by_id_and_text(spark):
    # Made-up rows: an id with two texts, copies without an id, and one that differs in case only.
    rows = [(1, "a"), (1, "other"), (2, "A"), (None, "a"), (None, "b"), (None, "B"), (3, None), (None, ""), (4, "c"), (4, "C")]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in left) == [(0, "b"), (1, "other"), (2, "a"), (3, ""), (4, "c")]


def test_mix_keeps_all_columns(spark, docs):
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.where("_copies <> '2' OR row <> 'r'").isEmpty()


def components(rows, width, percent):
    sets = {}
    for i, text, _ in rows:
        words = WORD.findall((text or "").encode().lower())
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_groups(spark, docs, width, percent):
    expected = components(sample_rows(), width, percent)
    found = similar.similar_groups(docs, width, percent).collect()
    assert len(found) == len(sample_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_small_and_chained_sets_link_exactly(spark):
    # Made-up short texts, each one word longer than the last, and texts that differ in a few words.
    rows = [(n, " ".join(f"a{i}" for i in range(n)), "") for n in range(1, 45)]
    base = [f"b{i}" for i in range(120)]
    for k in range(60):
        words = list(base)
        for at in np.random.default_rng(k).choice(120, k % 5, replace=False):
            words[at] = f"new{k}"
        rows.append((100 + k, " ".join(words), ""))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = similar.similar_groups(frame, 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, 3, 90)


@pytest.mark.parametrize("map_cells", [passages.MAP_CELLS, 0])
def test_repeated_passages(spark, docs, map_cells):
    rows, first = {i: t for i, t, _ in sample_rows()}, {}
    words = {i: WORD.findall((t or "").encode()) for i, t in rows.items()}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j:j + 50]), i)
    found = {r.doc_id: r for r in passages.remove_repeats(docs, map_cells=map_cells).collect()}
    for i, own in words.items():
        gone = np.zeros(len(own), bool)
        for j in range(len(own) - 49):
            gone[j:j + 50] |= first[tuple(own[j:j + 50])] < i
        kept = b" ".join(w for w, g in zip(own, gone) if not g).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(own), gone.sum(), kept)


def test_unique_windows_are_no_candidates(spark):
    # Made-up texts of unique words; the last two also share a passage of 55 words.
    shared = " ".join(prose(1, 55))
    rows = [(i, " ".join(f"{i}w{j}" for j in range(400)) + (f" {shared}" if i >= 298 else "")) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for map_cells in (passages.MAP_CELLS, 0):
        found = passages.candidate_windows(frame, map_cells=map_cells).toPandas()
        assert set(found["doc_id"]) == {298, 299} and 12 <= len(found) < 150


def test_shards_are_gapless_and_level(spark, docs):
    rows = sharding.shard_records(docs, shards=4).toPandas()
    assert len(rows) == len(sample_rows())
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    many = {(slot, 0): 100 + slot % 50 for slot in range(4096)}
    before = sharding.rebalance(sharding.first_map(many, 8), many, 8)
    after = sharding.rebalance(before, many, 9)
    loads = [sum(many[p] for p, s in after.items() if s == shard) for shard in range(9)]
    assert max(loads) < 1.01 * min(loads)
    assert sum(before[p] != after[p] for p in many) < 0.2 * len(many)


def test_one_more_shard_moves_few_records(spark, scratch):
    # Made-up texts: 4000 different ones and 400 copies of one, whose slot is divided.
    frame = spark.range(4400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, F.concat(
        F.lit("text number "), F.col("id") + 10000)).otherwise("many copies of this").alias("text"))
    path = f"{scratch}/slot_map"
    before, after = (sharding.shard_records(frame, shards=n, map_path=path).toPandas().set_index("doc_id") for n in (8, 9))
    assert (before["shard"] != after["shard"].reindex(before.index)).mean() < 0.2
    assert after["size"].groupby(after["shard"]).sum().agg(lambda x: x.max() / x.min()) < 1.05
    assert set(after["map_version"]) == {3}
    assert before["shard"][4000:].nunique() == after["shard"][4000:].nunique() == 1  # copies stay together
    stored = spark.read.parquet(path)
    assert {r.map_version for r in stored.select("map_version").distinct().collect()} == {2, 3}


@pytest.mark.parametrize("lengths", ["equal", "mixed"])
def test_neighbour_recall_with_most_entries_skipped(spark, lengths):
    rng = np.random.default_rng(3)  # made-up vectors around 40 centres
    points = rng.standard_normal((40, 16))[rng.integers(0, 40, 6000)] + 0.4 * rng.standard_normal((6000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if lengths == "mixed":
        points *= rng.lognormal(0, 0.5, (6000, 1))
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest.search(frame, frame.where("vec_id % 100 = 0"), candidate_share=0.3).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(rows["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 60 * 20


def test_only_copies_that_overfill_a_shard_are_separated(spark):
    # Made-up texts: half of all rows are one text, a tenth another, and the rest differ.
    text = (F.when(F.col("id") % 2 == 0, "half of all rows have this text")
            .when(F.col("id") % 10 == 1, "a tenth of the rows have this").otherwise(F.concat(F.lit("number "), F.col("id") + 10 ** 18)))
    frame = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text")).repartition(4)
    rows = sharding.shard_records(frame).toPandas()
    groups = rows.groupby("text_crc32")["shard"].nunique()
    assert sorted(groups)[-2:] == [1, rows[rows["doc_id"] % 2 == 0]["shard"].nunique()] and groups.max() >= 4
    load = rows.groupby("shard")["size"].sum()
    assert len(load) == 8 and load.max() < 1.1 * load.min() and len(rows) == 6000


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix_sources(docs).toPandas()
    sources = defaultdict(int)
    for _, text, source in sample_rows():
        sources[source] += len(WORD.findall((text or "").encode()))
    weight = {"s0": 1, "s1": 2, "s2": 3, "s3": 1, None: 2}
    target, free = {}, set(sources)
    while free:
        level = (sum(sources.values()) - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sources[s]}
        target |= {s: 3 * sources[s] if over else level * weight[s] for s in over or free}
        free -= over or free
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert sorted(rows.groupby(["source_size", "target"])["taken"].sum().reset_index()["target"]) == pytest.approx(
        sorted(target.values()))
    for (_, wanted), taken in rows.groupby(["source_size", "target"])["taken"].sum().items():
        assert taken == pytest.approx(wanted, rel=0.02, abs=3)


def test_each_shard_takes_its_own_quota(spark):
    # Made-up texts of 1 to 50 words from three sources, the last too small for its share.
    rows = [(i, " ".join(prose(i, 1 + i % 50)), "abc"[0 if i % 2 else 1 if i % 10 else 2]) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(frame, blocks=900, shards=4).toPandas()
    assert (mixed["shard_words"].map(sum) == mixed["taken"]).all() and mixed["shard_words"].map(min).min() >= 0
    source = mixed["doc_id"].map({i: s for i, _, s in rows})
    sizes = mixed.groupby(source)[["source_size", "target"]].first().reset_index()
    quotas = mixing.block_quotas(spark.createDataFrame(sizes[["doc_id", "target"]].rename(columns={"doc_id": "source"})),
                                 900, 4).toPandas()
    for _, quota in quotas.iterrows():
        words = mixed["shard_words"][source == quota["source"]].map(lambda w: w[int(quota["shard"])]).sum()
        assert words == pytest.approx(quota["quota"] * quota["block_words"], abs=quota["block_words"] + 1)


def test_block_quotas_follow_the_highest_quotients(spark):
    targets = {"a": 700.0, "b": 31.0, "c": 30.0, None: 5.5}
    frame = spark.createDataFrame(list(targets.items()), "source string, target double")
    quotas = mixing.block_quotas(frame, 40_000, shards=3).toPandas()
    ranked = sorted((-t / (2 * k + 1), s is None, s or "", k) for s, t in targets.items() for k in range(40_000))[:40_000]
    expected = {s: sum(r[2] == (s or "") for r in ranked) for s in targets}
    assert {s: quotas["quota"][quotas["source"].eq(s) if s else quotas["source"].isna()].sum() for s in targets} == expected
    per_shard = quotas.groupby("shard")["quota"].sum()
    assert len(per_shard) == 3 and per_shard.max() - per_shard.min() <= 1


def test_tiny_source_beside_a_huge_one_meets_its_target(spark):
    # Made-up texts: nine million words in one source, twenty in the other.
    huge = spark.range(9).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 1000000)").alias("text"),
                                 F.lit("huge").alias("source"))
    frame = huge.union(spark.createDataFrame([(100, " ".join(prose(1, 20)), "tiny")], huge.schema))
    tiny = mixing.mix_sources(frame).where("doc_id = 100").first()
    assert (tiny.target, tiny.taken) == (60, 60)
    assert mixing.apply_mix(frame).where("source = 'tiny'").count() == 3
    far_apart = spark.createDataFrame([("huge", 5e12), ("tiny", 3.0)], "source string, target double")
    words = {r.source: r.words for r in mixing.block_quotas(far_apart).groupBy("source").agg(
        F.sum(F.col("quota") * F.col("block_words")).alias("words")).collect()}
    assert words == pytest.approx({"huge": 5e12, "tiny": 3.0}, rel=0.01)


def test_quality_keeps_good_documents_and_drops_junk(spark):
    # Made-up texts: good ones are prose, bad ones are full of symbols.
    good = [(i, " ".join(prose(i, 80))) for i in range(200)]
    bad = [(1000 + i, " ".join(f"{w}###" for w in prose(i, 80))) for i in range(40)]
    frame = spark.createDataFrame(good + bad + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in (good + bad)[::2]] + [(7, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.select_quality(frame, labels).where("kept").collect()}
    assert {i for i, _ in good} <= kept and not kept & {i for i, _ in bad}
    assert quality.select_quality(frame, labels, k=50).where("kept").count() == 50


def test_quality_tells_repeated_words_from_prose(spark):
    # Made-up texts of the same words: good ones are mixed, bad ones say every word twice.
    common = "the of and to in is was for that with on as by at from".split()

    def mixed(seed, n):
        rng = np.random.default_rng(seed)
        return [common[rng.integers(15)] if rng.random() < 0.5 else f"w{rng.integers(5000)}" for _ in range(n)]

    good = [(i, " ".join(mixed(i, 80))) for i in range(200)]
    bad = [(5000 + i, " ".join(w for w in mixed(5000 + i, 40) for _ in range(2))) for i in range(40)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 5000)) for i, _ in (good + bad)[::2]], "doc_id long, quality int")
    assert {r.doc_id for r in quality.select_quality(frame, labels).where("kept").collect()} == {i for i, _ in good}


def test_neighbours_equal_brute_force_when_all_cells_are_seen(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).round(3)
    vectors[100:160] = vectors[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.search(frame, frame.where("vec_id % 20 = 0"), centroids=4).toPandas()
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:20]
        mine = found[found["query_id"] == query].sort_values("rank")
        assert mine["vec_id"].tolist() == order and np.allclose(mine["score"], scores[order])
    assert set(found["query_id"]) == set(range(0, 300, 20))
