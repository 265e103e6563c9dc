"""Language identification with language-bitmask n-gram filters.

The filter is a Bloom filter whose cells hold a bit per language instead of a
single bit.  The cells of an n-gram, combined with AND, name at once all
languages that contain it.  A document's language is the one that contains
most of its n-grams, after subtracting the hits expected by chance from how
full that language's bits are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.batches import output, text_pieces
from paylens.llm.tables import read_documents
from paylens.llm.words import byte_grams

CELL_BITS = 20
FACTORS = (0x9E3779B1, 0x85EBCA77)  # one multiplier per hash function
# The filters are fitted on about this many documents per language at most.
FIT_DOCUMENTS = 3000
# An n-gram belongs to a language when at least this share of its documents has it.
GRAM_SHARE = 0.01
ASCII_LETTER = re.compile(rb"[A-Za-z]")
UNDETERMINED = "und"


def cells(grams: np.ndarray, factor: int) -> np.ndarray:
    return (grams * np.uint32(factor)) >> np.uint32(32 - CELL_BITS)


@dataclass
class LanguageFilter:
    """Languages in order of preference on ties, and planes of 64 language bits per cell."""

    languages: list[str]
    planes: np.ndarray  # (ceil(languages / 64), 2 ** CELL_BITS) of uint64

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        planes = np.zeros((max(1, -(-len(grams) // 64)), 1 << CELL_BITS), np.uint64)
        for i, found in enumerate(grams.values()):
            for factor in FACTORS:
                planes[i // 64][cells(found, factor)] |= np.uint64(1 << i % 64)
        return cls(list(grams), planes)

    def chance(self) -> np.ndarray:
        """Per language, the share of unknown n-grams that hit it by accident."""
        full = [((self.planes[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()
                for i in range(len(self.languages))]
        return np.array(full) ** len(FACTORS)

    def shares(self, text: bytes, chance: np.ndarray) -> np.ndarray:
        """Per language, the corrected share of the text's n-grams that it contains."""
        grams = byte_grams(text)
        places = [cells(grams, factor) for factor in FACTORS]
        hits = np.zeros(len(self.languages))
        for p, plane in enumerate(self.planes):
            masks = plane[places[0]]
            for place in places[1:]:
                masks &= plane[place]
            for i in range(64 * p, min(64 * p + 64, len(self.languages))):
                hits[i] = np.count_nonzero(masks & np.uint64(1 << i % 64))
        return np.clip((hits / len(grams) - chance) / np.maximum(1 - chance, 1e-9), 0, 1)


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_pieces(batches):
        by_language: dict[str, list[np.ndarray]] = {}
        for language, text in zip(rows.column(0).to_pylist(), texts, strict=True):
            by_language.setdefault(language, []).append(np.unique(byte_grams(text)))
        for language, found in by_language.items():
            grams, counts = np.unique(np.concatenate(found), return_counts=True)
            yield output({"lang": ([language] * len(grams), pa.string()),
                          "gram": (grams.astype(np.int64), pa.int64()), "n": (counts, pa.int64())})


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                  id_column: str = "doc_id", most_documents: int = FIT_DOCUMENTS) -> LanguageFilter:
    """Fit the filters on a hashed sample of about ``most_documents`` rows per language.

    Rows without text or language are ignored.  What reaches the driver is the
    n-grams that at least GRAM_SHARE of a language's sample has: at most
    1 / GRAM_SHARE times the n-grams of an average document.
    """
    rows = labelled.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text"),
                           F.pmod(F.xxhash64(id_column), F.lit(1 << 20)).alias("draw")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build({})
    most = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                          for x in (lang, int(min(1.0, most_documents / n) * (1 << 20)))))
    sample = rows.where(F.col("draw") < most[F.col("lang")]).select("lang", "text")
    least = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, max(1, int(min(n, most_documents) * GRAM_SHARE)))))
    common = (sample.mapInArrow(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least[F.col("lang")])
              .select("lang", "gram").toArrow())
    languages, grams = np.array(common["lang"].to_pylist(), object), common["gram"].to_numpy().astype(np.uint32)
    order = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    return LanguageFilter.build({lang: grams[languages == lang] for lang in order})


def identify_language(docs: DataFrame, model: LanguageFilter, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Per row: doc_id, lang_pred and score (0 to 1, the winner's share of n-grams).

    Only the whole text is looked at.  A text that is null or has no letter
    is ``und`` with score 0, as is every text when no language was learned.
    Ties go to the language with more training rows.  Null and repeated ids
    pass through.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 8 MB per 64 languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        chance = filters.chance()
        for rows, texts in text_pieces(batches):
            languages, scores = [], []
            for text in texts:
                if text is None or not filters.languages or not has_letter(text):
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                shares = filters.shares(text, chance)
                best = int(np.argmax(shares))
                languages.append(filters.languages[best])
                scores.append(float(shares[best]))
            yield output({"doc_id": (rows.column(0), rows.schema.field(0).type),
                          "lang_pred": (languages, pa.string()), "score": (scores, pa.float64())})

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs.where(~held_out("doc_id")))
    return identify_language(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
