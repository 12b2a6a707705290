"""Column expressions: parsing, cleaning, keys and exact rounding."""

from .keys import (OPEN_END, date_parts, instant, open_end, price_text, row_hash,
                   surrogate_key, utc_date)
from .numeric import (from_hundredths, hundredths, mean_of_hundredths,
                      mean_to_hundredths, round2_exact, rounded_quotient)
from .parse import (is_int_array, is_int_literal, is_review_date, parse_int_array,
                    parse_review_date, parse_year_month, round_to_int, safe_double)
from .text import (MISSING_TOKENS, NOT_MAPPED, default_if_blank, first_category,
                   normalize_jsonish, null_if_missing, scrub_text, strip_special_chars,
                   strip_whitespace, trim_lower_key)

__all__ = [
    "OPEN_END", "date_parts", "instant", "open_end", "price_text", "row_hash", "surrogate_key",
    "utc_date", "from_hundredths", "hundredths", "mean_of_hundredths",
    "mean_to_hundredths", "round2_exact", "rounded_quotient", "is_int_array",
    "is_int_literal", "is_review_date", "parse_int_array", "parse_review_date",
    "parse_year_month", "round_to_int", "safe_double", "MISSING_TOKENS", "NOT_MAPPED",
    "default_if_blank", "first_category", "normalize_jsonish", "null_if_missing",
    "scrub_text", "strip_special_chars", "strip_whitespace", "trim_lower_key",
]
