"""Column -> Column helpers shared by every job."""

from paylens.functions.text import (MISSING_TOKENS, WHITESPACE, clean_text,
                                    null_missing, setting_key)
from paylens.functions.numbers import (DECIMAL_PATTERN, parse_number,
                                       parse_whole_number)
from paylens.functions.money import (money, round_whole, share_percent,
                                     show_amount)
from paylens.functions.labels import FRENCH_SETTING_LABELS, map_labels
from paylens.functions.rates import parse_rate

__all__ = [
    "MISSING_TOKENS", "WHITESPACE", "clean_text", "null_missing", "setting_key",
    "DECIMAL_PATTERN", "parse_number", "parse_whole_number",
    "money", "round_whole", "share_percent", "show_amount",
    "FRENCH_SETTING_LABELS", "map_labels", "parse_rate",
]
