"""Running the caller's own SQL and Python functions over tables.

SQL is the preferred way to add logic: it runs in generated code like any built-in.
A Python function is applied as a vectorized (Arrow-batched) pandas UDF, which moves
whole column batches between the JVM and Python rather than one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierlab.operators.stats import value_counts

#: All values of a group, sorted, to a score for each; NaN stands for no score.
GroupScorer = Callable[[np.ndarray], np.ndarray]


def query_view(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames named in the statement as ``{name}``.

    Example: ``query_view(spark, "SELECT * FROM {t} WHERE amount > 0", t=df)``.
    """
    return spark.sql(sql, **tables)


def apply_udf(
    df: DataFrame,
    name: str,
    fn: Callable[..., pd.Series],
    return_type: T.DataType | str,
    cols: list[str],
) -> DataFrame:
    """Add column ``name`` computed by ``fn`` from ``cols``.

    ``fn`` receives one pandas Series per column (a batch of rows) and returns a Series
    of the same length.
    """
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def register_udf(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: T.DataType | str) -> None:
    """Make ``fn``, as in :func:`apply_udf`, callable from this session's SQL as ``name``."""
    spark.udf.register(name, F.pandas_udf(fn, returnType=return_type))


def score_groups(
    df: DataFrame, by: Sequence[str], col: str, scorer: GroupScorer, score_col: str = "outlier_score"
) -> DataFrame:
    """Add the score that the caller's function gives each row's value within its group.

    ``scorer`` gets all non-NULL values of a group at once, as doubles in rising order,
    repeats included, and returns as many scores; equal values must score alike. A NULL
    value or a NaN score gives NULL. Only distinct values and their numbers are sent to
    Python, so a large group costs its task 8 bytes per row there. Many small groups share a
    batch."""
    # As text, a group passes through pandas unchanged, whatever its columns are.
    key = F.to_json(F.struct(F.lit(0).alias("_"), *by), {"ignoreNullFields": "false"})
    rows = df.withColumns({"__key": key, "__v": F.col(col).cast("double")})

    def score(counts: pd.DataFrame) -> pd.DataFrame:
        """Scores for whole groups that follow each other."""
        keys, values, times = (counts[c].to_numpy() for c in ("__key", "__v", "__w"))
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        found = np.empty(len(keys))
        for a, b in zip(bounds, bounds[1:]):
            ends = np.cumsum(times[a:b])
            scores = np.asarray(scorer(np.repeat(values[a:b], times[a:b])), dtype=float)
            if len(scores) != ends[-1]:
                raise ValueError(f"the scoring function gave {len(scores)} scores for {ends[-1]} values")
            found[a:b] = scores[ends - 1]
        return counts[["__key", "__v"]].assign(__score=found)

    def score_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begun: list[pd.DataFrame] = []  # ends with a group that may go on in the next batch
        for batch in filter(len, batches):
            keys = batch["__key"].to_numpy()
            last = int(np.argmax(keys == keys[-1]))
            if begun and (last or begun[-1]["__key"].iloc[-1] != keys[0]):
                yield score(pd.concat([*begun, batch[:last]]))
                begun = []
            elif last:
                yield score(batch[:last])
            begun.append(batch[last:])
        if begun:
            yield score(pd.concat(begun))

    counts = value_counts(rows.filter(F.col("__v").isNotNull()), ["__key"], "__v")
    counts = counts.repartition("__key").sortWithinPartitions("__key", "__v")
    scored = counts.mapInPandas(score_sorted, "__key string, __v double, __score double")
    out = rows.join(scored, ["__key", "__v"], "left")
    return out.select(*df.columns, F.when(~F.isnan("__score"), F.col("__score")).alias(score_col))


def register_scorer(spark: SparkSession, name: str, scorer: GroupScorer) -> None:
    """Make a scoring function, as in :func:`score_groups`, callable from this session's SQL:
    ``name(amounts)`` takes an array of a group's values and gives the array of their scores,
    in the same order. NULL values get NULL."""

    def score(groups: pd.Series) -> pd.Series:
        out = []
        for values in groups:
            if values is None:
                out.append(None)
                continue
            values = np.asarray(values, dtype=float)
            known = np.flatnonzero(~np.isnan(values))
            order = known[np.argsort(values[known], kind="stable")]
            scores = np.full(len(values), np.nan)
            scores[order] = scorer(values[order]) if len(order) else []
            out.append([None if np.isnan(s) else float(s) for s in scores])
        return pd.Series(out, dtype=object)

    spark.udf.register(name, F.pandas_udf(score, "array<double>"))
