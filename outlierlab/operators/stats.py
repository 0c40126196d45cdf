"""Per-group statistics: value lists, moments, exact and approximate medians and MADs.

Exact medians are computed from value counts: rows are first reduced to one row per
(group, value) with its multiplicity (a partial aggregate, so even a group holding a
third of all rows is combined map-side). In large tables the middle of each group is then
searched for in two steps, so that no task holds all distinct values of a large group. The
median absolute deviation reuses the same value counts, so the raw rows are read for
statistics only once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlierlab.operators.joins import join_on_keys

# Scale applied to the median absolute deviation (the project's constant; the usual
# normal-consistency constant would be 1.4826).
MAD_SCALE = 1.4296

# Size of a table, by the optimizer's estimate, that one task can hold as a single group.
ONE_TASK_BYTES = 256 << 20

# Coarse values per doubling, when the middle of a group is searched for.
COARSE_STEPS = 64

# Accuracy of percentile_approx; the rank error is at most n / accuracy.
APPROX_ACCURACY = 10000


def group_values(df: DataFrame, by: Sequence[str], col: str, alias: str = "values") -> DataFrame:
    """Each group's non-NULL values, sorted ascending, repeats kept (a group with none
    gives an empty array). The output holds whole groups, so it is meant for reports
    and array functions, not as the input of row scorers."""
    return df.groupBy(*by).agg(F.sort_array(F.collect_list(col)).alias(alias))


def _deviation(col: str) -> Column:
    """Population standard deviation, exactly 0 where all values are equal: merging partial
    results may leave a rest there, by which scores would be divided."""
    return F.when(F.min(col) == F.max(col), F.lit(0.0)).otherwise(F.stddev_pop(col))


def group_moments(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Count of non-NULL values, mean and population standard deviation per group."""
    return df.groupBy(*by).agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        _deviation(col).alias("standard_deviation"),
    )


def steady_sum(col: str) -> Column:
    """Sum that doesn't depend on the order of the rows: added up as decimals of nine places
    where all values fit them, so that equal totals are equal to the last digit."""
    exact = F.col(col).try_cast("decimal(28,9)")
    fits = F.count(F.when(exact.cast("double") == F.col(col), 1)) == F.count(col)
    return F.when(fits, F.sum(exact).cast("double")).otherwise(F.sum(col))


def group_mean(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    return df.groupBy(*by).agg(F.avg(col).alias("mean"))


def group_stddev(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Population standard deviation (divide by n) per group."""
    return df.groupBy(*by).agg(_deviation(col).alias("standard_deviation"))


def value_counts(df: DataFrame, by: Sequence[str], col: str, weight: str = "__w") -> DataFrame:
    """One row per (group, value) with the number of rows holding it; NULL values are
    kept as a row so that groups without any value still appear."""
    return df.groupBy(*by, col).agg(F.count(F.lit(1)).alias(weight))


def _fits_one_task(df: DataFrame) -> bool:
    """Whether even a single group of all rows would be a small table. Filters and
    aggregates only make this estimate too large."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= ONE_TASK_BYTES


def _coarse(value: Column) -> Column:
    """A whole number that never falls as the value rises: values within about one percent
    of each other share it. Over all doubles there are under 300,000 of them."""
    size = F.floor((F.least(F.log2(F.abs(value)), F.lit(1024.0)) + 1100) * COARSE_STEPS)
    return F.when(F.isnan(value), F.lit(10**9)).when(value == 0, F.lit(0)).otherwise(F.signum(value) * size)


def _medians(counts: DataFrame, by: Sequence[str], col: str, at_once: bool) -> DataFrame:
    """``*by, n, median`` from value counts (weight ``__w``). If not ``at_once``, no task
    brings all values of a group together: the first aggregate counts coarse values and
    finds the one in the middle, the second only tells apart the values that share it."""
    by, value = list(by), F.col(col).cast("double")
    # NULL values carry a NULL weight and are skipped by percentile.
    counts = counts.select(*by, value.alias("__v"), F.when(F.col(col).isNotNull(), F.col("__w")).alias("__w"))
    if at_once:
        middle = F.percentile("__v", F.lit(0.5), F.col("__w")).alias("median")
        return counts.groupBy(*by).agg(F.coalesce(F.sum("__w"), F.lit(0)).alias("n"), middle)
    middle = counts.groupBy(*by).agg(F.percentile(_coarse(F.col("__v")), F.lit(0.5), F.col("__w")).alias("__middle"))
    side = F.signum(_coarse(F.col("__v")) - F.col("__middle"))
    rows = join_on_keys(counts, middle, by).withColumn("__side", side)
    beyond = F.when(F.col("__side") < 0, F.lit(float("-inf"))).when(F.col("__side") > 0, F.lit(float("inf")))
    found = rows.groupBy(*by).agg(
        F.coalesce(F.sum("__w"), F.lit(0)).alias("n"),
        F.percentile(F.coalesce(beyond, F.col("__v")), F.lit(0.5), F.col("__w")).alias("__inside"),
        F.max(F.col("__side") == 0).alias("__shared"),
        F.max(F.when(F.col("__side") < 0, F.col("__v"))).alias("__low"),
        F.min(F.when(F.col("__side") > 0, F.col("__v"))).alias("__high"),
    )
    # The two middle values of an even count may lie in neighbouring coarse values.
    median = F.when(F.col("__shared"), F.col("__inside")).otherwise((F.col("__low") + F.col("__high")) / 2)
    return found.select(*by, "n", median.alias("median"))


def group_median_mad(df: DataFrame, by: Sequence[str], col: str, scale: float = MAD_SCALE) -> DataFrame:
    """Exact median and median absolute deviation per group.

    Columns: ``*by, n, median, mad, scaled_mad``. The median of an even count is the
    mean of the two middle values. ``n`` counts non-NULL values; with ``n = 0`` the
    statistics are NULL.
    """
    by, small = list(by), _fits_one_task(df)
    vc = value_counts(df, by, col)
    med = _medians(vc, by, col, small)
    dev = join_on_keys(vc, med.select(*by, "median"), by).withColumn("__dev", F.abs(F.col(col) - F.col("median")))
    mad = _medians(dev, by, "__dev", small).select(*by, F.col("median").alias("mad"))
    out = join_on_keys(med, mad, by, "left")
    return out.select(*by, "n", "median", "mad", (F.lit(scale) * F.col("mad")).alias("scaled_mad"))


def group_median(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return _medians(value_counts(df, by, col), by, col, _fits_one_task(df)).drop("n")


def group_mad(df: DataFrame, by: Sequence[str], col: str, scale: float = MAD_SCALE) -> DataFrame:
    """Scaled median absolute deviation per group."""
    return group_median_mad(df, by, col, scale).select(*by, "scaled_mad")


def approx_group_median(df: DataFrame, by: Sequence[str], col: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median per group with a bounded-memory sketch (one of the group's
    values, within ``n / accuracy`` ranks of the middle)."""
    return df.groupBy(*by).agg(F.percentile_approx(col, 0.5, accuracy).alias("median_approx"))
