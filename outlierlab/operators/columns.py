"""Table-level forms of the column functions: rewrite named columns of a table.

Each job is one projection of native expressions, so it fuses with the scan and the
jobs around it in generated code and needs no shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierlab.functions.dates import DATE_PATTERNS, format_datetime, parse_datetime, parse_exact
from outlierlab.functions.text import canonical_text, word_bag
from outlierlab.operators.scoring import bucket_label


def canonicalize_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text column by its canonical form: upper-case, one-letter tokens and
    English stop words removed, words de-duplicated and sorted."""
    return df.withColumns({c: canonical_text(c) for c in cols})


def canonicalize_text_bag(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Like :func:`canonicalize_text`, keeping repeated words and full stops."""
    return df.withColumns({c: word_bag(c) for c in cols})


def normalize_dates(
    df: DataFrame, cols: Sequence[str], formats: Sequence[str] = DATE_PATTERNS, as_string: bool = False
) -> DataFrame:
    """Parse each column with the first of ``formats`` that reads it whole (NULL when
    none does); with ``as_string`` the timestamp is written back as
    ``MM/dd/yyyy HH:mm:ss`` text."""
    def one(c: str) -> F.Column:
        ts = parse_datetime(c, tuple(formats))
        return format_datetime(ts) if as_string else ts

    return df.withColumns({c: one(c) for c in cols})


def assign_hour(df: DataFrame, col: str, alias: str = "hour") -> DataFrame:
    """Add the hour of day (0-23) of a timestamp column; text is parsed first."""
    ts = F.col(col) if dict(df.dtypes)[col] == "timestamp" else parse_datetime(col)
    return df.withColumn(alias, F.hour(ts))


def derive_age(
    df: DataFrame, col: str, as_of_year: int | None = None, fmt: str = "M/d/yyyy", alias: str = "age"
) -> DataFrame:
    """Add the age in years from a birth-date text read with ``fmt``: the as-of year
    (by default the current year) minus the birth year, the birthday ignored. Text
    that does not match ``fmt`` whole, or is not a valid date, gives NULL."""
    year = F.lit(int(as_of_year)) if as_of_year is not None else F.year(F.current_date())
    return df.withColumn(alias, (year - F.year(parse_exact(col, fmt))).cast("int"))


def assign_buckets(df: DataFrame, features: Sequence[str], alias: str = "bucket") -> DataFrame:
    """Add the bucket key of each row: every feature value followed by '~', NULL written
    as ``null``."""
    return df.withColumn(alias, bucket_label(features))
