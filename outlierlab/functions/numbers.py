"""Parsing of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL)


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text that is a plain decimal number as a double, else NULL.

    ``'1,234.50'``, ``'N/A'``, ``'1e5'`` and the empty string give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Trimmed text of optional sign and digits that fits 64 bits as a bigint, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def parse_boolean(c: Column | str) -> Column:
    """'true' or 'false' in any case (trimmed) as a boolean, else NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


# How a double above ten million, or very near 0, is written out as text.
WRITTEN_DOUBLE = r"^-?([0-9]\.[0-9]+E-?[0-9]+|Infinity)\z|^NaN\z"


def parse_written_double(c: Column | str) -> Column:
    """Like :func:`parse_decimal`, and also reads every double back that was written as text."""
    return F.coalesce(parse_decimal(c), F.when(_col(c).rlike(WRITTEN_DOUBLE), _col(c).cast("double")))
