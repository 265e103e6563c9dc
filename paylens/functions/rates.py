"""Parsing captured exchange-rate service replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.numbers import parse_number
from paylens.functions.text import _col

# The body is parsed as the first of two array elements.  Text that closes its
# object early, or goes on after it, breaks the array or hides the end marker.
_REPLY_SCHEMA = "array<struct<conversion_rate: string, end: string>>"
_END_MARKER = "closed"
_OBJECT_PATTERN = r"(?s)^\s*\{.*\}\s*$"


def parse_rate(status: Column | str, body: Column | str) -> Column:
    """The usable rate of one reply, or null.

    A reply is usable when its status is 200 and its body is one JSON
    object whose top-level ``conversion_rate`` is a number, or a string
    holding a decimal number.  Other statuses (even with a rate in the
    body), null bodies, text that is not JSON or is cut off, and missing,
    null or non-numeric rates give null.
    """
    status, body = _col(status), _col(body)
    wrapped = F.concat(F.lit("["), body, F.lit(f',{{"end":"{_END_MARKER}"}}]'))
    parsed = F.from_json(wrapped, _REPLY_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    well_formed = body.rlike(_OBJECT_PATTERN) & (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["end"] == _END_MARKER)
    return F.when((status == 200) & well_formed, parse_number(F.get(parsed, F.lit(0))["conversion_rate"]))
