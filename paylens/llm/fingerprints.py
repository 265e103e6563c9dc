"""Document fingerprints by order min-hashing.

A text is cut into pieces (words, long ones in parts), and its k-mers are the
runs of ``width`` consecutive pieces.  The second occurrence of a k-mer counts
as another element than the first, so repeats matter.  Every element gets one
hash, a place on a circle.  From each of ``TUPLES`` evenly spaced points on
that circle, the next ``taken`` elements are the smallest under one hash order;
they are put back in the order in which the text has them, and the hash of that
tuple is one entry of the fingerprint.  Two texts agree in an entry only where
they share k-mers in the same order, so the likeness falls with edits and with
moved passages alike.

All work is done by Spark's array functions within one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TUPLES = 64
# White space stays with the piece before it, so every character counts.
PIECE = r"\S{1,8}\s*|\s+"
# An element is one number: its hash in the upper bits, its place in the text in the lower ones.
# Places stay under 2**30, as a text has less than 2**31 bytes and a piece, on average, two.
PLACE_BITS = 31
PLACE = (1 << PLACE_BITS) - 1


def _element(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place)


def _at(array: Column, index: Column) -> Column:
    """An entry that is known to exist; saying so lets Spark sort plain numbers."""
    return F.coalesce(F.get(array, index), F.lit(0).cast("long"))


def add_fingerprint(df: DataFrame, text_column: str = "text", name: str = "fingerprint", width: int = 2,
                    taken: int = 2) -> DataFrame:
    """``df`` with the column ``name``: TUPLES numbers that stand for the text.

    Equal texts have equal fingerprints; null counts as the empty text.  A
    text with fewer than ``width`` pieces is one k-mer, and one with fewer
    than ``taken`` k-mers repeats them.  All other columns stay as they are.
    """
    prefix = "_" * (1 + max(len(c) for c in df.columns))
    column = lambda step: F.col(prefix + step)
    text = F.coalesce(F.col(text_column), F.lit(""))
    count = F.greatest(F.size(column("pieces")) - (width - 1), F.lit(1))
    k_mer = lambda i: F.xxhash64(*(F.get(column("pieces"), i + j) for j in range(width)))
    df = df.withColumn(prefix + "pieces", F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)))
    df = df.withColumn(prefix + "sorted", F.sort_array(F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: _element(k_mer(i), (i + 1).cast("long")))))

    # Equal k-mers are neighbours now, in text order.  The first of each keeps its hash, and
    # the others, in unbroken stretches of ``again``, get one that depends on their number.
    k_mer_at = lambda i: F.shiftright(F.get(column("sorted"), i), PLACE_BITS)
    repeats = lambda i: k_mer_at(i).eqNullSafe(k_mer_at(i - 1))
    df = df.withColumn(prefix + "again", F.filter(F.sequence(F.lit(0), F.size(column("sorted")) - 1), repeats))
    next_to = lambda j, step: F.get(column("again"), j + step).eqNullSafe(F.get(column("again"), j) + step)
    starts = F.filter(column("again"), lambda i, j: ~next_to(j, -1))
    ends = F.filter(column("again"), lambda i, j: ~next_to(j, 1))
    numbered = lambda start: lambda i: _element(
        F.xxhash64(k_mer_at(i), i - start), _at(column("sorted"), i).bitwiseAND(F.lit(PLACE)))
    df = df.withColumn(prefix + "numbered", F.concat(
        F.filter(column("sorted"), lambda x, i: ~repeats(i)),
        F.flatten(F.zip_with(starts, ends, lambda start, end: F.transform(F.sequence(start, end), numbered(start))))))

    # The points have place 0, so they sort just before the elements that follow them.
    points = F.array(*(F.lit((i << 64) // TUPLES - (1 << 63)).bitwiseAND(F.lit(~PLACE)) for i in range(TUPLES)))
    df = df.withColumns({prefix + "circle": F.sort_array(column("numbered")),
                         prefix + "marked": F.sort_array(F.concat(column("numbered"), points))})
    is_point = lambda i: _at(column("marked"), i).bitwiseAND(F.lit(PLACE)) == 0
    df = df.withColumn(prefix + "points", F.filter(
        F.sequence(F.lit(0), F.size(column("marked")) - 1), is_point))
    # Place first, then hash: sorting these numbers restores the text order.
    turned = lambda x: F.shiftleft(x, 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(x, PLACE_BITS))
    chosen = lambda at, point: F.sort_array(F.array(*(
        turned(_at(column("circle"), (at - point + j) % F.size(column("circle")))) for j in range(taken))))
    hashes = lambda elements: F.transform(elements, lambda x: x.bitwiseAND(F.lit((1 << (64 - PLACE_BITS)) - 1)))
    df = df.withColumn(name, F.transform(column("points"), lambda at, point: F.hash(hashes(chosen(at, point)))))
    return df.drop(*(c for c in df.columns if c.startswith(prefix)))


def likeness(a: Column, b: Column) -> Column:
    """Share of entries in which two fingerprints agree, 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / TUPLES


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal, eight digits an entry."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(
        x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
