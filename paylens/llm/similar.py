"""Similarity join of documents on word shingles, by set size.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  The join treats small and large sets differently:

* Small sets list all their subsets of the size that a linked pair must share.
  Sharing one proves the link, so nothing is left to verify.
* Large sets are looked up in inverted lists.  Rare shingles come first, and a
  set only needs as many lists as it may differ from a partner, plus one.

The size at which listing subsets costs more than scanning lists is the
boundary between the two.  The result is connected components, so documents of
a list are first compared with one of them, and only those that remain in
different components with each other, unless cheap bounds rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.batches import output, text_pieces
from paylens.llm.components import components
from paylens.llm.tables import read_documents, stage
from paylens.llm.words import mix, window_hashes, word_hashes

# Listing a subset costs as much as this share of looking up one shingle.
SUBSET_COST = 0.5
# Sets this large are looked up by the shingles in a fixed part of the hash range.
SAMPLED_FROM = 512
RANGE_PARTS = 64
# Longs in a set's parity sketch.
PARITY_LONGS = 8


def shared_least(a: int, b: int, percent: int) -> int:
    """Shingles that sets of sizes ``a`` and ``b`` share when they link."""
    return -(-percent * (a + b) // (100 + percent))


def partners(size: int, percent: int) -> range:
    """Sizes of the sets that one of ``size`` can link with."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def size_boundary(percent: int) -> int:
    """The largest size up to which listing subsets is the cheaper way."""
    size = 1
    while SUBSET_COST * sum(comb(size, c) for m in partners(size, percent)
                            if (c := shared_least(size, m, percent)) <= min(size, m)) <= size:
        size += 1
    return size - 1


def sampled_parts(percent: int) -> int:
    """Parts of the hash range that large sets use: over twice what linked sets differ in."""
    return min(RANGE_PARTS, -(-RANGE_PARTS * (2 * (100 - percent) + 5) // 100))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, no words none."""
    words = word_hashes((text or b"").lower())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def set_hash(shingles: np.ndarray) -> int:
    total = shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def parity(shingles: np.ndarray) -> list[int]:
    """One bit per hash class: whether the set has an odd number of shingles in it.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    classes = (shingles >> np.uint64(40)) % np.uint64(64 * PARITY_LONGS)
    odd = np.bincount(classes.astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _sets(width: int, parts: int):
    """Per row: doc_id, set_id, n_shingles, how many lie in the sampled hash range, and parity."""
    in_range = lambda s: int(np.count_nonzero(s % np.uint64(RANGE_PARTS) < parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            sets = [shingle_set(t, width) for t in texts]
            yield output({"doc_id": (rows.column(0), rows.schema.field(0).type),
                          "set_id": ([set_hash(s) for s in sets], pa.int64()),
                          "n_shingles": ([len(s) for s in sets], pa.int64()),
                          "n_sampled": ([in_range(s) for s in sets], pa.int64()),
                          "parity": ([parity(s) for s in sets], pa.list_(pa.int64()))})
    return run


def _postings(width: int, percent: int):
    """shingle and set_id for the inverted lists, once per task for equal sets."""
    least = partners(size_boundary(percent) + 1, percent)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for _, texts in text_pieces(batches):
            found, owners = [], []
            for text in texts:
                shingles = shingle_set(text, width)
                if len(shingles) < least or (name := set_hash(shingles)) in seen:
                    continue
                seen.add(name)
                if len(shingles) >= SAMPLED_FROM:
                    shingles = shingles[shingles % np.uint64(RANGE_PARTS) < sampled_parts(percent)]
                found.append(shingles)
                owners.append(np.full(len(shingles), name))
            if found:
                yield output({"shingle": (np.concatenate(found).view(np.int64), pa.int64()),
                              "set_id": (np.concatenate(owners), pa.int64())})
    return run


def _subsets(width: int, percent: int):
    """Subset keys of small sets: key, smaller (the set's role in its pair of sizes), set_id."""
    boundary = size_boundary(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_pieces(batches):
            keys, smaller, owners = [], [], []
            for text in texts:
                shingles = shingle_set(text, width)
                size = len(shingles)
                if not 0 < size <= boundary:
                    continue
                for other in partners(size, percent):
                    low, high = sorted((size, other))
                    shared = shared_least(low, high, percent)
                    if shared > low or shared == high or high > boundary:
                        continue
                    chosen = shingles[np.array(list(combinations(range(size), shared)))]
                    keys.append(mix(chosen.sum(axis=1, dtype=np.uint64) + np.uint64(low << 32 | high)).view(np.int64))
                    smaller += [size == low] * len(chosen)
                    owners += [set_hash(shingles)] * len(chosen)
            if keys:
                yield output({"key": (np.concatenate(keys), pa.int64()), "smaller": (smaller, pa.bool_()),
                              "set_id": (owners, pa.int64())})
    return run


def _shingles(width: int):
    """set_id and all shingles of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_pieces(batches):
            sets = [shingle_set(t, width) for t in texts]
            yield output({"set_id": ([set_hash(s) for s in sets], pa.int64()),
                          "shingles": ([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return run


def small_links(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Proven links a, b between small sets: each set with one of the smaller size it shares a subset with."""
    keys = stage(docs.select("doc_id", "text").mapInArrow(
        _subsets(width, percent), "key long, smaller boolean, set_id long").distinct(), "subset_keys")
    hubs = stage(keys.where("smaller").groupBy("key").agg(F.min("set_id").alias("hub")), "subset_hubs")
    return keys.join(hubs, "key").where("set_id <> hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))


def rare_lists(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The inverted lists that linked sets must meet in: way, shingle, set_id, n_shingles, position.

    Shingles of one set only can't be shared; they still use up the number in
    which linked sets may differ.  A set that has more of them than that has
    no partner and is in no list.  ``position`` is the shingle's place among
    the set's shingles, rarest first.
    """
    postings = docs.select("doc_id", "text").mapInArrow(_postings(width, percent), "shingle long, set_id long")
    held = Window.partitionBy("shingle")
    shared = (postings.select("shingle", "set_id", F.count("*").over(held).alias("n"),
                              F.min("set_id").over(held).alias("low"), F.max("set_id").over(held).alias("high"))
              .where("low < high").groupBy("set_id")
              .agg(F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("shared")))
    in_range = lambda x: F.pmod(x["shingle"], F.lit(RANGE_PARTS)) < sampled_parts(percent)
    free, size = F.floor(F.col("n_shingles") * (100 - percent) / 100), F.col("n_shingles")

    def way(number: int, applies: Column, found: Column, total: Column) -> Column:
        own = (total - F.size(found)).alias("own")
        first = F.slice(found["shingle"], 1, F.greatest(F.lit(0), free + 1 - own).cast("int"))
        return F.struct(F.lit(number).alias("way"), own, F.when(applies, first).alias("found"))

    ways = F.array(way(0, size < SAMPLED_FROM, F.col("shared"), size),
                   way(1, size >= partners(SAMPLED_FROM, percent)[0], F.filter("shared", in_range), F.col("n_sampled")))
    return (shared.join(sets, "set_id").select("set_id", "n_shingles", F.explode(ways).alias("w"))
            .select("set_id", "n_shingles", "w.way", "w.own", F.posexplode("w.found").alias("nth", "shingle"))
            .select("way", "shingle", "set_id", "n_shingles", (F.col("own") + F.col("nth")).alias("position")))


def can_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can link that meet for the first time in this list.

    All that stands before the shingle in either set is missing from the other,
    and so is the surplus of what the larger set has left.
    """
    before = [F.col(f"{x}position") for x in (a, b)]
    sizes = [F.col(f"{x}n_shingles") for x in (a, b)]
    surplus = F.abs(sizes[0] - before[0] - sizes[1] + before[1])
    return may_differ(before[0] + before[1] + surplus, sizes[0] + sizes[1], percent)


def may_differ(shingles: Column, sizes: Column, percent: int) -> Column:
    """Whether linked sets of these summed sizes can differ in so many shingles."""
    return shingles * (100 + percent) <= sizes * (100 - percent)


def verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose sets reach the similarity."""
    a, b = (shingles.select(F.col("set_id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    common, total = F.size(F.array_intersect("a_set", "b_set")), F.size("a_set") + F.size("b_set")
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * (total - common)).select("a", "b")


def similar_groups(docs: DataFrame, width: int, percent: int, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Words are lower-cased (A-Z only).  Two documents link when their sets of
    ``width``-word shingles have a Jaccard similarity of ``percent`` / 100 or
    more; a text with fewer words is one shingle.  Empty and null texts link
    with nothing and are their own component, as are rows without an id, whose
    component is null.  Repeated rows link like copies.  An empty table gives
    an empty result.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    members = stage(docs.mapInArrow(_sets(width, sampled_parts(percent)),
                                    f"doc_id {kind}, set_id long, n_shingles long, n_sampled long, parity array<long>"),
                    "shingle_sets")
    docs = docs.where("doc_id IS NOT NULL")
    sets = stage(members.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
                 .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                      F.first("n_sampled").alias("n_sampled"), F.first("parity").alias("parity")), "distinct_sets")

    lists = stage(rare_lists(docs, sets, width, percent), "rare_lists")
    # The set with the fewest rare shingles is the likeliest to resemble the others of its list.
    central = F.min(F.struct("position", "set_id", "n_shingles")).alias("hub")
    hubs = (lists.groupBy("way", "shingle").agg(central, F.count("*").alias("n")).where("n > 1")
            .select("way", "shingle", F.col("hub.set_id").alias("hub"), F.col("hub.position").alias("hub_position"),
                    F.col("hub.n_shingles").alias("hub_n_shingles")))
    hubs = stage(hubs, "list_hubs")
    lists = stage(lists.join(hubs, ["way", "shingle"]), "shared_lists")
    wanted = lists.select("set_id").distinct().join(sets, "set_id").select(F.col("first_id").alias("doc_id"))
    shingles = stage(docs.join(wanted, "doc_id", "left_semi").mapInArrow(
        _shingles(width), "set_id long, shingles array<long>"), "compared_sets")
    with_hub = lists.where((F.col("set_id") != F.col("hub")) & can_link("", "hub_", percent)).select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = stage(verified(with_hub, shingles, percent).union(small_links(docs, width, percent)), "links")
    roots = components(links)

    apart = lists.join(roots, lists["set_id"] == roots["node"], "left").select(
        "way", "shingle", "set_id", "n_shingles", "position", F.coalesce("root", "set_id").alias("root"))
    apart = stage(apart, "rooted_lists")
    mixed = stage(apart.groupBy("way", "shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                  .where("low < high").select("way", "shingle"), "mixed_lists")
    apart = stage(apart.join(mixed, ["way", "shingle"]).join(sets.select("set_id", "parity"), "set_id"), "apart")
    a, b = (apart.select("way", "shingle", *(F.col(c).alias(f"{x}_{c}") for c in (
        "set_id", "n_shingles", "position", "root", "parity"))) for x in "ab")
    odd = sum(F.bit_count(F.col("a_parity")[i].bitwiseXOR(F.col("b_parity")[i])) for i in range(PARITY_LONGS))
    rest = (a.join(b, ["way", "shingle"])
            .where((F.col("a_root") < F.col("b_root")) & can_link("a_", "b_", percent)
                   & may_differ(odd, F.col("a_n_shingles") + F.col("b_n_shingles"), percent))
            .select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct())
    more = stage(verified(rest, shingles, percent), "further_links")
    if not more.isEmpty():
        roots = components(links.union(more))

    rooted = sets.join(roots, sets["set_id"] == roots["node"], "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    rooted = stage(rooted, "rooted_sets")
    smallest = stage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component_ids")
    named = stage(rooted.join(smallest, "root").select("set_id", "component_id"), "named_sets")
    return members.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``docs`` with the smallest id of every group of similar texts, all columns unchanged.

    Rows are dropped by id: one without an id always stays, and rows that
    share an id go together when one of them has a similar text of smaller id.
    """
    found = similar_groups(docs, width, percent, id_column, text_column)
    others = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_similar_id"))
    return docs.join(others, docs[id_column] == others["_similar_id"], "left_anti")


def corpus_similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share 90 percent of their three-word shingles."""
    return similar_groups(read_documents(spark, tables_dir), width=3, percent=90)
