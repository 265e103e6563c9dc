"""Strict number parsing for amounts and years written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.text import _col, strip_edges

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Thousands separators, currency
# signs, suffixes such as 'k', hex and Java float suffixes are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column | str) -> Column:
    """Text -> double; anything that is not a finite decimal number is null.

    Edge whitespace is ignored.  NaN and infinities (spelled out, or from an
    exponent too large for a double) become null so they cannot distort a
    percentile fence.
    """
    text = strip_edges(_col(c))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_whole_number(c: Column | str, name: str = "value") -> Column:
    """Text -> bigint for whole numbers; junk and missing give null.

    '2024.0' and ' 2023 ' parse to 2024 and 2023.  A number with a
    fractional part raises, failing the job, since silently truncating a
    year would misfile the row.
    """
    value = parse_number(c)
    return (F.when(value.isNull(), F.lit(None).cast("bigint"))
            .when(value == F.floor(value), value.cast("bigint"))
            .otherwise(F.raise_error(F.concat(
                F.lit(f"{name} is not a whole number: "), value.cast("string"))).cast("bigint")))
