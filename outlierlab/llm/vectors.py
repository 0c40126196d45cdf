"""Columns of vectors: which ones are usable, and as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector, in double precision."""
    return np.array([*map(np.asarray, vectors)], dtype=np.float64)


def bounded_sample(vectors: DataFrame, id_col: str, vector: str, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, those whose id has the smallest hash, on the driver."""
    picked = vectors.select(F.xxhash64(id_col).alias("h"), vector).orderBy("h").limit(rows)
    return matrix(picked.toPandas()[vector])
