"""Row scorers: z-score, robust z-score, bucket rarity and the per-group robust profile.

Every scorer is an aggregate joined back to the rows, never a window over a whole
group: aggregates combine partially before the shuffle, and adaptive execution can
broadcast the per-group side or split a skewed group across tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlierlab.operators.joins import join_on_keys
from outlierlab.operators.stats import (
    APPROX_ACCURACY,
    MAD_SCALE,
    group_median_mad,
    group_moments,
    group_values,
)

INFINITY = float("inf")


def robust_ratio(dev: Column, mad: Column, scale: float = MAD_SCALE) -> Column:
    """``dev / (scale * mad)``; 0/0 gives NULL and a positive deviation over a zero MAD
    gives +Infinity, so a spike in an otherwise flat group ranks first."""
    return F.when(mad == 0, F.when(dev > 0, F.lit(INFINITY))).otherwise(dev / (F.lit(scale) * mad))


def zscore(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Add the group's ``mean``, population ``standard_deviation`` and the signed
    ``zscore = (x - mean) / standard_deviation`` (NULL for a NULL value or zero spread)."""
    stats = group_moments(df, by, col).drop("n")
    out = join_on_keys(df, stats, by)
    sd = F.col("standard_deviation")
    return out.withColumn("zscore", F.when(sd > 0, (F.col(col) - F.col("mean")) / sd))


def robust_zscore(
    df: DataFrame, by: Sequence[str], col: str, scale: float = MAD_SCALE, score_col: str = "outlier_score"
) -> DataFrame:
    """Add ``median``, ``mad`` and ``outlier_score = |x - median| / (scale * mad)`` per group.

    One output row per input row; a NULL value scores NULL.
    """
    stats = group_median_mad(df, by, col, scale).select(*by, "median", "mad")
    out = join_on_keys(df, stats, by)
    dev = F.abs(F.col(col) - F.col("median"))
    return out.withColumn(score_col, robust_ratio(dev, F.col("mad"), scale))


def approx_robust_zscore(
    df: DataFrame,
    by: Sequence[str],
    col: str,
    scale: float = MAD_SCALE,
    accuracy: int = APPROX_ACCURACY,
    score_col: str = "outlier_score",
) -> DataFrame:
    """Robust z-score with sketch-based medians for groups too large for exact ones.

    Adds ``median_approx``, ``mad_approx`` and the score. Both sketches have bounded
    memory per group and merge partially before the shuffle.
    """
    by = list(by)
    med = df.groupBy(*by).agg(F.percentile_approx(col, 0.5, accuracy).alias("median_approx"))
    with_med = join_on_keys(df, med, by).withColumn("__dev", F.abs(F.col(col) - F.col("median_approx")))
    mad = with_med.groupBy(*by).agg(F.percentile_approx("__dev", 0.5, accuracy).alias("mad_approx"))
    out = join_on_keys(with_med, mad, by)
    return out.withColumn(score_col, robust_ratio(F.col("__dev"), F.col("mad_approx"), scale)).drop("__dev")


def histogram_score(
    df: DataFrame, by: Sequence[str], features: Sequence[str], score_col: str = "outlier_score"
) -> DataFrame:
    """Bucket rarity: ``bucket_size`` = rows in the category with the same feature
    values (NULL matching NULL) and ``outlier_score = 1 / bucket_size``."""
    keys = [*by, *features]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("bucket_size"))
    out = join_on_keys(df, sizes, keys)
    return out.withColumn(score_col, F.lit(1.0) / F.col("bucket_size"))


def bucket_frequencies(df: DataFrame, features: Sequence[str], by: Sequence[str] = (), count_col: str = "n") -> DataFrame:
    """Rows per feature combination within each category."""
    return df.groupBy(*by, *features).agg(F.count(F.lit(1)).alias(count_col))


def bucket_members(df: DataFrame, by: Sequence[str], features: Sequence[str], id_col: str, alias: str = "members") -> DataFrame:
    """The sorted identifiers in each bucket of each category."""
    return df.groupBy(*by, *features).agg(F.sort_array(F.collect_list(id_col)).alias(alias))


def bucket_label(features: Sequence[str]) -> Column:
    """The bucket key as text: each feature value followed by '~', NULL written as ``null``."""
    parts = []
    for f in features:
        parts += [F.coalesce(F.col(f).cast("string"), F.lit("null")), F.lit("~")]
    return F.concat(*parts)


def robust_profile(df: DataFrame, by: Sequence[str], col: str, scale: float = MAD_SCALE) -> DataFrame:
    """One row per group: sorted ``amounts``, ``median``, ``deviations`` from it (same
    order), ``mad`` and per-element ``scores``, the lists as arrays.

    The arrays hold whole groups; medians come from the value-count aggregate so the
    statistics themselves do not depend on the arrays.
    """
    by = list(by)
    values = group_values(df, by, col, "amounts")
    stats = group_median_mad(df, by, col, scale).select(*by, "median", "mad")
    out = join_on_keys(values, stats, by, "left")
    deviations = F.transform("amounts", lambda a: F.abs(a - F.col("median")))
    out = out.withColumn("deviations", deviations)
    scores = F.transform("deviations", lambda d: robust_ratio(d, F.col("mad"), scale))
    return out.select(*by, "amounts", "median", "deviations", "mad", scores.alias("scores"))
