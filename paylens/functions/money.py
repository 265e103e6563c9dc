"""Money rounding and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paylens.functions.text import _col


def money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero, as DECIMAL.

    Overflow raises (the session runs with ANSI mode on).
    """
    return _col(c).cast(DecimalType(precision, scale))


def round_whole(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero, as bigint."""
    return F.round(_col(c).cast(DecimalType(38, 6)), 0).cast("bigint")


def share_percent(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded to 2 decimals, halves away from zero.

    Computed in exact integer arithmetic on counts, returned as
    DECIMAL(5,2); null when total is 0.
    """
    part, total = _col(part).cast("long"), _col(total).cast("long")
    hundredths = F.floor((part * 20000 + total) / (total * 2))
    return F.when(total > 0, (hundredths.cast(DecimalType(7, 0)) / 100).cast(DecimalType(5, 2)))


def show_amount(c: Column | str) -> Column:
    """Display an amount: truncated toward zero, sign-padded, with '€'.

    48566.67 shows as ' 48566€' and -12.5 as '-12€'.  Null stays null.
    """
    whole = _col(c).cast(DecimalType(38, 6)).cast("bigint")
    return F.when(whole.isNotNull(), F.concat(F.format_string("% d", whole), F.lit("€")))
