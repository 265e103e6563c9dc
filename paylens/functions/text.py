"""Text normalisation: missing-value tokens and edge-whitespace stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value", as pandas' CSV reader treats them by
# default; a field equal to one of these (exactly, untrimmed) is null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The characters Python's str.strip() removes: Unicode White_Space plus the
# four information separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing(c: Column | str) -> Column:
    """Null when the value equals a missing-value token, else the value."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_edges(c: Column | str) -> Column:
    """Remove edge whitespace (the ``WHITESPACE`` set) from both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Strip edge whitespace and lower-case by full Unicode rules.

    Null stays null; a whitespace-only value becomes the empty string.
    """
    return F.lower(strip_edges(c))


def setting_key(c: Column | str) -> Column:
    """Dictionary key of a work setting: cleaned, with '-' turned into '_'.

    'In-person' gives 'in_person', ' Remote' gives 'remote'.
    """
    return F.replace(clean_text(null_missing(c)), F.lit("-"), F.lit("_"))
