"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, and each half has its own codebook.  A pair of
centroids, one per half, names a cell; K + K centroids give K * K cells.  A
query walks the cells by summed distance of the two halves with a heap, until
the cells it has seen hold enough entries, and those entries are ranked by
their exact inner product.

The nearest cells are those with the largest products only among vectors of
equal length.  So for choosing cells, every stored vector gets one more
component that makes it as long as the longest; queries get a zero there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.tables import read_documents, stage

CENTROIDS = 64
# The codebooks are fitted on about this many vectors at most.
FIT_VECTORS = 50_000
# A query looks at cells until they hold this share of all entries, and 50 per neighbour
# at least.  Embeddings without clear clusters need this much for a recall over 0.9.
CANDIDATE_SHARE = 0.45
# Entries, and queries, that one task compares at a time.
SHELF_ENTRIES, SHELF_QUERIES = 20_000, 4_000


def fit_codebook(points: np.ndarray, centroids: int, seed: int = 7, rounds: int = 15) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    book = points[rng.choice(len(points), min(centroids, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = closest(points, book)
        for c in range(len(book)):
            if (mine := nearest == c).any():
                book[c] = points[mine].mean(axis=0)
    return book


def distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (book ** 2).sum(axis=1) - 2 * points @ book.T  # without |point|^2, which ranks nothing


def closest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return distances(points, book).argmin(axis=1)


def walk_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells by summed half distances until they hold ``enough`` entries.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half, ``counts`` the entries of each cell.  The heap holds the border of
    the pairs seen so far; a pair enters when both its predecessors are out.
    """
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, found, total = [(0.0, 0, 0)], {(0, 0)}, [], 0
    while heap and total < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i]) * len(second) + int(by_second[j])
        if counts[cell]:
            found.append(cell)
            total += int(counts[cell])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[by_first[a]] + second[by_second[b]], a, b))
    return found


def equally_long(points: np.ndarray, length: float) -> np.ndarray:
    """``points`` with one more component that brings each to ``length``."""
    return np.column_stack([points, np.sqrt(np.maximum(length ** 2 - (points ** 2).sum(axis=1), 0))])


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and vector of the rows that can take part in a search."""
    vector = F.col(vector_column).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col(id_column).alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", bad)
                   & F.exists("vector", lambda x: x != 0)))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int = CENTROIDS,
           candidate_share: float = CANDIDATE_SHARE, id_column: str = "vec_id", vector_column: str = "embedding",
           seed: int = 7) -> DataFrame:
    """The ``k`` nearest rows found for every query, by largest inner product.

    Columns: query_id, rank (from 1), vec_id, score (inner product in double
    precision).  A query's own id is no candidate; ties go to the smaller id.
    Vectors that are null, all zero, or hold a null, NaN or infinite component
    take no part, nor do rows without an id or of another length than most.
    All others are indexed.  Equal vectors form one entry that keeps its k + 1
    smallest ids: a larger one can't be among the k nearest.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector_column)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    same_length = F.size("vector") == lengths["length"]
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = stage(rows.where(same_length).withColumn("copy", copy).where(F.col("copy") <= k + 1)
                    .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "entries")
    half = lengths["length"] // 2
    n = entries.count()
    enough = max(50 * k, int(candidate_share * n))
    share = min(1.0, FIT_VECTORS / n)
    sample = entries.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("ids").toPandas()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = entries.agg(F.sqrt(F.max(square))).first()[0]
    points = equally_long(np.stack(sample["vector"].to_numpy()), longest)
    books = [fit_codebook(points[:, :half], centroids, seed), fit_codebook(points[:, half:], centroids, seed)]
    k1, k2 = map(len, books)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = equally_long(np.stack(batch["vector"].to_numpy()), longest)
                yield batch.assign(cell=closest(points[:, :half], books[0]) * k2 + closest(points[:, half:], books[1]))

    cells = stage(entries.mapInPandas(assign, "vector array<double>, ids array<long>, cell int"), "cells")
    counts = np.zeros(k1 * k2, np.int64)  # one number per cell, however many entries
    for row in cells.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    asked = usable(queries, id_column, vector_column).where(same_length)
    query_parts = max(1, -(-asked.count() // SHELF_QUERIES))
    # A shelf holds the cells of one first-half centroid; a large one is divided.
    parts = np.maximum(1, -(-counts.reshape(k1, k2).sum(axis=1) // SHELF_ENTRIES))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query, vector in zip(batch["vec_id"], batch["vector"], strict=True):
                aim = np.append(vector * (longest / np.linalg.norm(vector)), 0.0)
                found = np.array(walk_cells(*(distances(x[None], b)[0] for x, b in
                                              zip((aim[:half], aim[half:]), books, strict=True)),
                                            counts, enough))
                for shelf in np.unique(found // k2):
                    mine = found[found // k2 == shelf]
                    out += [(int(shelf), part, query % query_parts, query, vector, mine)
                            for part in range(parts[shelf])]
            yield pd.DataFrame(out, columns=["shelf", "part", "block", "query_id", "vector", "cells"])

    place = "shelf int, part int, block int"
    routed = asked.mapInPandas(route, f"{place}, query_id long, vector array<double>, cells array<int>")
    shelf = F.floor(F.col("cell") / k2).cast("int")
    shelf_parts = F.array(*(F.lit(int(p)) for p in parts))
    shelved = (cells.withColumn("shelf", shelf)
               .withColumn("part", F.pmod(F.xxhash64("vector"), shelf_parts[F.col("shelf")]).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))))

    def rerank(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(held):
            held = held.sort_values("cell", kind="stable")
            cell, ids = held["cell"].to_numpy(), held["ids"].to_numpy()
            points = np.stack(held["vector"].to_numpy())
            for query, vector, wanted in zip(asking["query_id"], asking["vector"], asking["cells"], strict=True):
                mine = np.flatnonzero(np.isin(cell, wanted))
                scores = (points[mine] * vector).sum(axis=1)
                if len(mine) > k + 1:  # keep every entry that ties with the last place
                    best = scores >= np.partition(scores, -(k + 1))[-(k + 1)]
                    mine, scores = mine[best], scores[best]
                found = sorted((-s, i) for m, s in zip(mine, scores, strict=True) for i in ids[m] if i != query)
                out += [(query, i, -s) for s, i in found[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    ranked = (routed.groupBy("shelf", "part", "block").cogroup(shelved.groupBy("shelf", "part", "block"))
              .applyInPandas(rerank, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = read_documents(spark, tables_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
