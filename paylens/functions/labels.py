"""Display labels for work settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.text import _col

# French display labels for the three stored work-setting values, matched
# case-sensitively: Remote, In-person, Hybrid.
FRENCH_SETTING_LABELS = {
    "Remote": "Télétravail",
    "In-person": "Présentiel",
    "Hybrid": "Hybride",
}


def map_labels(c: Column | str, mapping: dict[str, str] = FRENCH_SETTING_LABELS) -> Column:
    """Exact-match lookup; values outside ``mapping`` (and null) give null."""
    c = _col(c)
    out = None
    for key, label in mapping.items():
        out = (F.when(c == key, label) if out is None else out.when(c == key, label))
    return out if out is not None else F.lit(None).cast("string")
