"""Joins of rows to per-group results.

Group keys may be NULL (a NULL category is a group of its own), so keys match
NULL-safely. Spark plans a NULL-safe equality as an ordinary equi-join key, so these
joins shuffle or broadcast like any other; adaptive execution picks the strategy from
the measured size of the per-group side and splits skewed keys.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``right`` to ``left`` on ``keys`` with NULL matching NULL; the key columns
    appear once, taken from ``left`` (or from ``right`` for rows only it has)."""
    keys = list(keys)
    if not keys:
        return _join_without_keys(left, right, how)
    renamed = {k: f"__rk{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(k).alias(renamed[k]) for k in keys], *[c for c in right.columns if c not in renamed])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        joined = joined.select(
            *[F.coalesce(left[k], r[renamed[k]]).alias(k) for k in keys],
            *[c for c in left.columns if c not in keys],
            *[c for c in right.columns if c not in keys],
        )
        return joined
    return joined.drop(*renamed.values())


def _join_without_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    # One global group: the per-group side has exactly one row. Join on a constant
    # key so the plan stays an equi-join that Spark broadcasts (one row is a proven bound).
    return left.withColumn("__g", F.lit(0)).join(F.broadcast(right.withColumn("__g", F.lit(0))), "__g", how).drop("__g")


def attach_group_stats(rows: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Give every row its group's statistics (inner join, NULL keys form a group)."""
    return join_on_keys(rows, stats, by, "inner")


def attach_scores(rows: DataFrame, scores: DataFrame, id_col: str) -> DataFrame:
    """Join per-row scores back to the source rows by their identifier."""
    return rows.join(scores, id_col, "inner")
