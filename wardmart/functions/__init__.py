"""Column expressions shared by the operators. All are built-in Spark expressions (no Python UDF)."""

from wardmart.functions.dates import date_key, parse_iso_date
from wardmart.functions.numeric import (
    decimals_in_shortest_form,
    has_decimals_at_most,
    pct_half_even,
    round_cents_half_even,
    round_half_even_double,
    shortest_decimal_text,
)
from wardmart.functions.text import (
    collapse_whitespace,
    has_edge_whitespace,
    has_multiple_whitespace,
    normalize_whitespace,
    not_title_case,
    strip_whitespace,
    title_case,
)

__all__ = [
    "collapse_whitespace",
    "date_key",
    "decimals_in_shortest_form",
    "has_decimals_at_most",
    "has_edge_whitespace",
    "has_multiple_whitespace",
    "normalize_whitespace",
    "not_title_case",
    "parse_iso_date",
    "pct_half_even",
    "round_cents_half_even",
    "round_half_even_double",
    "shortest_decimal_text",
    "strip_whitespace",
    "title_case",
]
