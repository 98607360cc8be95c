"""Column expressions shared by the checks, cleaners and reports."""

from spokeline.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    WHITESPACE_CLASS,
    is_missing,
    lower_text,
    null_if_missing,
    strip_text,
    title_text,
    upper_text,
)
from spokeline.functions.numbers import (
    NUMBER_PATTERN,
    clamp,
    parse_decimal,
    parse_double,
    round_decimal,
    round_ratio,
)
from spokeline.functions.dates import DATE_PATTERN, parse_date

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE",
    "WHITESPACE_CLASS",
    "NUMBER_PATTERN",
    "DATE_PATTERN",
    "is_missing",
    "null_if_missing",
    "strip_text",
    "title_text",
    "lower_text",
    "upper_text",
    "clamp",
    "parse_double",
    "parse_decimal",
    "round_decimal",
    "round_ratio",
    "parse_date",
]
