"""Column expressions built only from Spark's native functions."""

from outlierlab.functions.dates import DATE_PATTERNS, format_datetime, parse_datetime
from outlierlab.functions.numbers import is_plain_decimal, parse_decimal
from outlierlab.functions.text import (
    STOP_WORDS,
    canonical_text,
    initials,
    is_multi_part,
    space_words,
    whitespace_tokens,
    word_bag,
)

__all__ = [
    "DATE_PATTERNS",
    "STOP_WORDS",
    "canonical_text",
    "format_datetime",
    "initials",
    "is_multi_part",
    "is_plain_decimal",
    "parse_datetime",
    "parse_decimal",
    "space_words",
    "whitespace_tokens",
    "word_bag",
]
