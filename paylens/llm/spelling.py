"""Groups of spelling variants, found over a reduced alphabet.

Letters are hashed to SYMBOLS symbols.  Two words one edit apart have reduced
forms at most one edit apart, and with few symbols the full neighbourhood of a
reduced form (every deletion, replacement and insertion) is short enough to
write out.  Neighbourhoods are joined with the reduced vocabulary, and only the
words behind the pairs found are compared letter by letter.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import stage

# Fewer symbols: shorter neighbourhoods, but more pairs that share none but their reduced form.
SYMBOLS = 5
# Words are runs of these letters; only A-Z are lower-cased.
WORD = "[A-Za-zÀ-ÿ]+"
LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]


def words_of(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``word``, one row per run of letters in the texts, with the columns ``keep``; null texts have none."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(WORD), F.lit(0))
    return (docs.select(*keep, F.explode(runs).alias("word"))
            .withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase)))


def reduced(word: Column) -> Column:
    """The word with every letter replaced by its symbol, a digit."""
    return F.translate(word, "".join(LETTERS), "".join(str(ord(c) * 9 // 2 % SYMBOLS) for c in LETTERS))


def neighbourhood(form: Column) -> Column:
    """Every string within one edit of the reduced ``form``, itself included, each once."""
    places = F.sequence(F.lit(1), F.char_length(form) + 1)
    head, tail = lambda i: F.substring(form, F.lit(1), i - 1), lambda i: F.substring(form, i, F.lit(1 << 30))
    symbols = [F.lit(str(s)) for s in range(SYMBOLS)]
    edits = F.transform(places, lambda i: F.array(
        F.concat(head(i), tail(i + 1)), *(F.concat(head(i), s, t) for s in symbols for t in (tail(i), tail(i + 1)))))
    return F.array_distinct(F.flatten(edits))


def vocabulary(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n``, its rows, for words of at least ``shortest`` letters and ``least`` rows."""
    return (words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))


def near_words(vocab: DataFrame) -> DataFrame:
    """Pairs of words exactly one edit apart, each pair once: word, n, other, other_n."""
    form = reduced(F.col("word"))
    words = vocab.select("word", "n", F.xxhash64(form).alias("key"), form.alias("form"))
    forms = words.select("form", "key").distinct()
    # A pair of forms is in both neighbourhoods; it is kept from the one with the smaller key.
    around = (forms.select(F.col("key").alias("from_key"),
                           F.explode(F.transform(neighbourhood(F.col("form")), lambda x: F.xxhash64(x))).alias("key"))
              .where("key >= from_key"))
    linked = around.join(forms.select("key"), "key")
    left = words.select(F.col("key").alias("from_key"), "word", "n")
    right = words.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    once = (F.col("key") != F.col("from_key")) | (F.col("word") < F.col("other"))
    return (linked.join(left, "from_key").join(right, "key").where(once & one_edit)
            .select("word", "n", "other", "other_n"))


def variant_groups(words: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """One row per word of the vocabulary, with the form it probably stands for.

    ``words`` has one row per occurrence in the column ``word``, made of the
    letters in WORD.  Columns: word, form, root, n, n_near, form_n.  ``form``
    is the most frequent word one inserted, deleted or replaced letter away
    (ties: the first in code-point order) if it occurs at least ``times`` as
    often, else null.  ``root`` follows the forms to the last.  Null words
    and other columns are ignored; an empty table gives an empty result.
    """
    vocab = stage(vocabulary(words, shortest, least), "vocabulary")
    ends = F.array(F.struct("word", F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("near")).alias("to")),
                   F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("rank"), F.col("word").alias("near")).alias("to")))
    best = (near_words(vocab).select(F.explode(ends).alias("end")).select("end.*")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min("to").alias("to")))
    form_n = -F.col("to.rank")
    frequent = form_n >= times * F.col("n")
    found = stage(vocab.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("to.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, form_n).alias("form_n")), "forms")
    # Every form is ``times`` as frequent as its word, so chains are short; each round doubles the steps taken.
    chains = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stage(chains.join(onward, "root", "left").select("word", "root", "further"), "chains")
        chains = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further IS NOT NULL").isEmpty():
            break
    return (found.join(chains, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
