"""Text canonicalization and tokenization as native Spark column expressions.

Canonical text lets spelling variants of one value fall into one group:
``'the Acme, acme Corp. X'`` and ``'Corp ACME'`` both become ``'ACME CORP'``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default English stop-word list of Spark ML (StopWordsRemover), one word per line.
STOP_WORDS: tuple[str, ...] = tuple(
    w for w in resources.files(__package__).joinpath("english_stop_words.txt").read_text().split("\n") if w
)

# Characters that separate the parts of a multi-part name (for initials).
NAME_SEPARATORS = " -._"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keep_token(t: Column) -> Column:
    # isin over more than ten literals becomes a hash-set lookup (InSet).
    return (F.length(t) >= 2) & ~F.lower(t).isin(*STOP_WORDS)


def canonical_text(c: Column | str) -> Column:
    """Upper-case, split on white space, ',' and '.', drop one-letter tokens and
    stop words, de-duplicate, sort by code point and join with one space.

    NULL stays NULL; text with no remaining token becomes the empty string.
    """
    tokens = F.split(F.upper(_col(c)), r"[\s,.]+")
    kept = F.filter(tokens, _keep_token)
    return F.array_join(F.array_sort(F.array_distinct(kept)), " ")


def word_bag(c: Column | str) -> Column:
    """Like :func:`canonical_text` but keeps repeats and full stops: split on white
    space and ',' only, sort, join with one space."""
    tokens = F.split(F.upper(_col(c)), r"[\s,]+")
    kept = F.filter(tokens, _keep_token)
    return F.array_join(F.array_sort(kept), " ")


def whitespace_tokens(c: Column | str) -> Column:
    """Lower-cased tokens split on runs of white space, without empty tokens."""
    return F.filter(F.split(F.lower(_col(c)), r"\s+"), lambda t: t != "")


def space_words(c: Column | str) -> Column:
    """Lower-cased tokens split on the single space character, without empty tokens.
    Tabs, commas and full stops stay inside tokens."""
    return F.filter(F.split(F.lower(_col(c)), " "), lambda t: t != "")


def is_multi_part(c: Column | str) -> Column:
    """True when the value contains a space, '-', '.' or '_'."""
    return _col(c).rlike(r"[ \-._]")


def initials(c: Column | str) -> Column:
    """First characters of the non-empty parts split on space, '-', '.' and '_', joined."""
    parts = F.filter(F.split(_col(c), r"[ \-._]+"), lambda p: p != "")
    return F.array_join(F.transform(parts, lambda p: F.substring(p, 1, 1)), "")
