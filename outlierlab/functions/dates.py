"""Parsing of mixed-format date and time strings with one ordered list of patterns.

The first pattern that reads the whole string as a valid date and time wins, so
``03/04/2017 10:00:00`` is 4 March (month first is tried before day first) and
``13/04/2017 10:00:00`` is 13 April. Date-only patterns give midnight. ``T`` and
``Z`` are literal letters; ``Z`` is not a time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project's date patterns, in the order they are tried.
DATE_PATTERNS: tuple[str, ...] = (
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd'T'HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy/dd/MM HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "MM-dd-yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-dd-MM HH:mm:ss",
    "dd-MM-yyyy",
    "dd-MMM-yyyy HH:mm:ss",
    "dd.MM.yyyy HH:mm:ss",
    "dd.MM.yyyy",
    "dd.MMM.yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd",
    "yyyy-MMM-dd HH:mm:ss",
)

# How parsed timestamps are written back as text.
TEXT_FORMAT = "MM/dd/yyyy HH:mm:ss"

# Two-letter numeric fields accept one or two digits when parsing.
_NUMERIC_FIELD = re.compile(r"(?<![A-Za-z'])(MM|dd|HH|mm|ss)(?![A-Za-z])")


def lenient(pattern: str) -> str:
    """The parsing form of a pattern: ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` become
    one-letter fields so that ``3/4/2017 9:05:00`` reads like ``03/04/2017 09:05:00``."""
    parts = re.split(r"('[^']*')", pattern)
    return "".join(p if p.startswith("'") else _NUMERIC_FIELD.sub(lambda m: m.group(1)[0], p) for p in parts)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Pattern letters whose text shape is known: numeric fields, and month names for three
# or more M.
_SHAPED_LETTERS = set("yMdHmsS")


def shape(pattern: str) -> str | None:
    """A regular expression for the texts a pattern takes, or None when the pattern uses
    letters outside ``yMdHmsS``.

    One- and two-letter fields take one or two ASCII digits, longer ones as many as they
    have letters; month names are letters in any case; literals stand for themselves.
    ``try_to_timestamp`` then decides whether the text is a valid date."""
    out = []
    for part in re.split(r"('[^']*')", pattern):
        if part.startswith("'"):
            out.append(re.escape(part[1:-1]))
            continue
        for run, letter in re.findall(r"(([A-Za-z])\2*|[^A-Za-z])", part):
            if not letter:
                out.append(re.escape(run))
            elif letter not in _SHAPED_LETTERS:
                return None
            elif letter == "M" and len(run) >= 3:
                out.append("[A-Za-z]+")
            else:
                out.append("[0-9]{1,2}" if len(run) <= 2 else "[0-9]{%d}" % len(run))
    return "^" + "".join(out) + r"\z"


def parse_exact(c: Column | str, pattern: str) -> Column:
    """Timestamp of a text that has the pattern's shape and is a valid date, else NULL.
    Spark's own parser also takes signs, more digits and literals in the other case."""
    col, regex = _col(c), shape(pattern)
    attempt = F.try_to_timestamp(col, F.lit(lenient(pattern)))
    return F.when(col.rlike(regex), attempt) if regex else attempt


def parse_datetime(c: Column | str, patterns: tuple[str, ...] | list[str] = DATE_PATTERNS) -> Column:
    """Timestamp read by the first pattern that matches the whole text, else NULL.

    The text is used as stored: surrounding blanks or trailing text make it unreadable.
    A pattern is attempted only on text of its shape, which also saves the JVM an
    exception for every attempt that cannot succeed.
    """
    return F.coalesce(*[parse_exact(c, p) for p in patterns])


def format_datetime(c: Column | str) -> Column:
    """Timestamp as ``MM/dd/yyyy HH:mm:ss`` text; NULL stays NULL."""
    return F.date_format(_col(c), TEXT_FORMAT)
