"""Removal of passages that repeat across documents.

A window is WIDTH consecutive words.  Each partition counts its windows in a
count-min sketch, and the merged sketches overestimate how many documents
hold a window.  A second pass groups exactly the windows whose estimate is two
or more, so none that repeats is lost.

To keep sketches small, a window is counted under its anchor: the smallest
hash of the word runs inside it.  Equal windows have equal anchors, and
neighbours mostly share one, so an anchor's count is never below that of any
of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.batches import output, text_pieces
from paylens.llm.tables import read_documents, stage
from paylens.llm.words import sliding_minimum, window_hashes, word_hashes

WIDTH = 50
ANCHOR_WORDS = 8
# The sketch has one row of 2 ** CELL_BITS cells per multiplier.  Only cells in use are
# stored, so its size follows the corpus, and unique anchors stay apart up to 10 ** 12 of them.
CELL_BITS = 44
# Tasks look repeated cells up in a map of 2 ** MAP_BITS bits per sketch row, as long as no
# more than MAP_CELLS would fill it; beyond that, a join looks them up.
MAP_BITS = 27
MAP_CELLS = 50_000_000
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """One anchor per window of ``width`` words."""
    run = min(ANCHOR_WORDS, width)
    grams = window_hashes(words, run)
    return sliding_minimum(grams, width - run + 1) if len(words) >= width else grams[:0]


def sketch_cells(anchors: np.ndarray) -> list[np.ndarray]:
    """Per sketch row, the cell of each anchor, numbered through all rows."""
    return [(((anchors * np.uint64(factor)) >> np.uint64(64 - CELL_BITS)) + np.uint64(row << CELL_BITS)).astype(np.int64)
            for row, factor in enumerate(FACTORS)]


def repeated_cells(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """The merged sketch's cells in which two or more documents fell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_pieces(batches):
            anchors = [np.unique(window_anchors(word_hashes(t or b""), width)) for t in texts]
            cells, n = np.unique(np.concatenate([c for a in anchors for c in sketch_cells(a)] or [[]]),
                                 return_counts=True)
            yield output({"cell": (cells.astype(np.int64), pa.int64()), "n": (n.astype(np.int64), pa.int64())})

    return (docs.select("text").mapInArrow(count, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").select("cell"))


def cell_map(cells: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which every given cell's bit is set."""
    bit = F.shiftright("cell", CELL_BITS - MAP_BITS)
    words = (cells.select(bit.alias("bit")).groupBy(F.expr("bit >> 6").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).toArrow())
    bits = np.zeros(len(FACTORS) << (MAP_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def on_map(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of ``cells`` have their bit set."""
    at = cells >> (CELL_BITS - MAP_BITS)
    return (bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def with_repeated_cells(docs: DataFrame, cells: DataFrame, width: int) -> DataFrame:
    """The documents that fell in any of ``cells``, each with a list of those."""
    def fall(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            for doc_id, text in zip(rows.column(0).to_pylist(), texts, strict=True):
                own = np.concatenate(sketch_cells(np.unique(window_anchors(word_hashes(text or b""), width))))
                yield output({"doc_id": ([doc_id] * len(own), rows.schema.field(0).type), "cell": (own, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    own = (docs.mapInArrow(fall, f"doc_id {kind}, cell long").join(cells, "cell")
           .groupBy("doc_id").agg(F.collect_set("cell").alias("cells")))
    return docs.join(own, "doc_id").select("doc_id", "text", "cells")


def candidate_windows(docs: DataFrame, width: int = WIDTH, map_cells: int = MAP_CELLS) -> DataFrame:
    """doc_id, start and hash of every window that the sketch takes for repeated."""
    cells = stage(repeated_cells(docs, width), "repeated_cells")
    docs = docs.where("doc_id IS NOT NULL")
    shared = None
    if cells.count() <= map_cells:
        shared = docs.sparkSession.sparkContext.broadcast(cell_map(cells))
    else:
        docs = with_repeated_cells(docs, cells, width)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            for row, (doc_id, text) in enumerate(zip(rows.column(0).to_pylist(), texts, strict=True)):
                words = word_hashes(text or b"")
                if len(words) < width:
                    continue
                found = np.ones(len(words) - width + 1, bool)
                for cells in sketch_cells(window_anchors(words, width)):
                    found &= on_map(shared.value, cells) if shared else np.isin(cells, rows.column(2)[row].as_py())
                if found.any():
                    starts = np.flatnonzero(found)
                    yield output({"doc_id": ([doc_id] * len(starts), rows.schema.field(0).type),
                                  "start": (starts.astype(np.int32), pa.int32()),
                                  "window": (window_hashes(words, width)[starts].view(np.int64), pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, start int, window long")


def covered(n_words: int, starts: list[int] | None, width: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that begins at one of ``starts``."""
    steps = np.zeros(n_words + width + 1, np.int32)
    if starts:
        begins = np.array(starts)[np.array(starts) <= n_words - width]
        steps[begins] += 1
        steps[begins + width] -= 1
    return steps.cumsum()[:n_words] > 0


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_column: str = "doc_id",
                   text_column: str = "text", map_cells: int = MAP_CELLS) -> DataFrame:
    """Per row: doc_id, n_words, n_removed and kept_text (kept words joined by a space).

    A word goes when a window over it also starts in a document with a smaller
    id; all windows are judged on the input.  A null text has no words.  Rows
    without an id lose nothing and take nothing from others.  Rows that share
    an id count as one document.  An empty table gives an empty result.
    With more than ``map_cells`` repeated cells, a join finds the candidates; the
    result is the same.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    windows = stage(candidate_windows(docs, width, map_cells), "candidate_windows")
    first = stage(windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                  .where("first_id < last_id").select("window", "first_id"), "first_windows")
    repeats = (windows.join(first, "window").where("doc_id > first_id")
               .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            counts, removed, kept = [], [], []
            for text, starts in zip(texts, rows.column(2).to_pylist(), strict=True):
                words = (text or b"").split()
                gone = covered(len(words), starts, width) if starts else np.zeros(len(words), bool)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                                      if starts else words).decode())
            yield output({"doc_id": (rows.column(0), rows.schema.field(0).type), "n_words": (counts, pa.int64()),
                          "n_removed": (removed, pa.int64()), "kept_text": (kept, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(repeats, "doc_id", "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string"))


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-word passages that an earlier document holds, from every document."""
    cleaned = remove_repeats(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
