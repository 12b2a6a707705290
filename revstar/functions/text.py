"""Text cleaning expressions for catalogue fields (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that the metadata read treats as missing, exactly as written (the
# default missing-value markers of the common CSV reader the exports were
# cleaned with).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Unicode whitespace as a Python str.strip() sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
_WS = r"\s\x{1C}-\x{1F}"

NOT_MAPPED = "Not Mapped"


def null_if_missing(c: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """NULL when the value equals a missing-value token exactly."""
    return F.when(~c.isin(*tokens), c)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, rf"(?U)^[{_WS}]+|[{_WS}]+$", "")


def strip_special_chars(c: Column) -> Column:
    """Delete every character but ASCII letters, ASCII digits and whitespace."""
    return F.regexp_replace(c, rf"(?U)[^a-zA-Z0-9{_WS}]", "")


def scrub_text(c: Column) -> Column:
    """Trim, then scrub: the order keeps a space left by a deleted tail."""
    return strip_special_chars(strip_whitespace(c))


def normalize_jsonish(c: Column) -> Column:
    """Single quotes to double quotes, then comma-space to semicolon-space."""
    return F.replace(F.replace(c, F.lit("'"), F.lit('"')), F.lit(", "), F.lit("; "))


# Parts of a Python list literal, nested up to three deep.
_STRING = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_VALUE = rf"(?:{_STRING}|None|True|False|-?[0-9.]+)"


def _list_of(item: str) -> str:
    return rf"\[\s*+(?:{item}\s*+(?:,\s*+{item}\s*+)*+,?\s*+)?\]"


_INNER = _list_of(rf"(?:{_VALUE}|{_list_of(_VALUE)})")
_REST = rf"(?:\s*+,\s*+(?:{_VALUE}|{_INNER}))*+\s*+,?\s*+"
CATEGORY_LIST = (rf"(?s)\A\s*+\[\s*+\[\s*+({_STRING})(?:\s*+,\s*+(?:{_VALUE}|{_list_of(_VALUE)}))*+\s*+,?\s*+\]"
                 rf"{_REST}\]\s*+\z")


def unquote(c: Column) -> Column:
    """The text that a quoted Python string stands for."""
    as_json = F.concat(F.lit("["), F.regexp_replace(c, r"\\x([0-9a-fA-F]{2})", r"\\u00$1"), F.lit("]"))
    options = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
    return F.get(F.from_json(as_json, "array<string>", options), 0)


def first_category(c: Column) -> Column:
    """First string of the first list of a Python list-of-lists literal.

    NULL for NULL, '[]', '[[]]', a flat list or text that is not such a
    literal as a whole. What follows the first string may be any list content.
    """
    return unquote(F.nullif(F.regexp_extract(c, CATEGORY_LIST, 1), F.lit("")))


def default_if_blank(c: Column, default: str = NOT_MAPPED) -> Column:
    """NULL or the empty string becomes the default; whitespace is kept."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def trim_lower_key(c: Column) -> Column:
    """Grouping key that ignores case and surrounding whitespace."""
    return F.lower(strip_whitespace(c))
