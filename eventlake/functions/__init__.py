"""Column functions: cleaning, typing, keys and dates."""

from .dates import date_hour, date_names, date_parts, date_series, weekend_flag
from .parse import (
    lenient_double,
    lenient_int,
    parse_dayfirst_timestamp,
    parse_iso_timestamp,
    parse_local_timestamp,
    round_half_up,
)
from .text import first_non_null, folded, is_blank, is_padded, normalize_text, title_case, title_case_words, trim_text

__all__ = [
    "date_hour",
    "date_names",
    "date_parts",
    "date_series",
    "first_non_null",
    "folded",
    "is_blank",
    "is_padded",
    "lenient_double",
    "lenient_int",
    "normalize_text",
    "parse_dayfirst_timestamp",
    "parse_iso_timestamp",
    "parse_local_timestamp",
    "round_half_up",
    "title_case",
    "title_case_words",
    "trim_text",
    "weekend_flag",
]
