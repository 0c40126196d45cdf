"""State transitions of time series within hour-of-day windows.

A window is a category and an hour of day (0-23): 09:00 on different dates falls in
one window. Within a window events are ordered by (time, id). Two pairings exist:

* ``consecutive``: each event after the first pairs with the event just before it
* ``anchored``:    each event after the first pairs with the window's first event

A window of n events gives n - 1 pairs; self-transitions count; no pair crosses windows.

Scale: an hour-of-day window of a busy category spans every date, so ordering it in
one task would not survive a category holding a large share of all rows. Consecutive
pairs are therefore found per (category, hour, date) slice, and the first event of
each slice is paired with the last event of the previous non-empty slice, taken from a
small per-slice aggregate. Anchored pairs need only the window's first event, an
aggregate joined back to the events.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlierlab.operators.joins import join_on_keys

PAIR_COLUMNS = ("hour", "from_event_id", "to_event_id", "from_time", "to_time", "from_state", "to_state")


def _events(df: DataFrame, by: Sequence[str], time: str, state: str, id_col: str) -> DataFrame:
    return df.select(
        *by,
        F.hour(time).alias("hour"),
        F.to_date(time).alias("__day"),
        F.col(time).alias("__t"),
        F.col(id_col).alias("__id"),
        F.col(state).alias("__s"),
    )


def _consecutive(ev: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    event = F.struct("__t", "__id", "__s")
    # Last event of every (category, hour, date) slice; the previous slice's last event
    # carries into the next slice. One row per slice, so the window over slices is small.
    lasts = ev.groupBy(*by, "hour", "__day").agg(F.max(event).alias("__last"))
    carry = lasts.withColumn(
        "__carry", F.lag("__last").over(Window.partitionBy(*by, "hour").orderBy("__day"))
    ).filter(F.col("__carry").isNotNull())
    carried = carry.select(
        *by,
        "hour",
        "__day",
        F.col("__carry.__t").alias("__t"),
        F.col("__carry.__id").alias("__id"),
        F.col("__carry.__s").alias("__s"),
        F.lit(True).alias("__carried"),
    )
    rows = ev.withColumn("__carried", F.lit(False)).unionByName(carried)
    w = Window.partitionBy(*by, "hour", "__day").orderBy(F.col("__carried").desc(), "__t", "__id")
    prev = F.lag(F.struct("__t", "__id", "__s")).over(w)
    paired = rows.withColumn("__prev", prev).filter(~F.col("__carried") & F.col("__prev").isNotNull())
    return paired.select(
        *by,
        "hour",
        F.col("__prev.__id").alias("from_event_id"),
        F.col("__id").alias("to_event_id"),
        F.col("__prev.__t").alias("from_time"),
        F.col("__t").alias("to_time"),
        F.col("__prev.__s").alias("from_state"),
        F.col("__s").alias("to_state"),
    )


def _anchored(ev: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    firsts = ev.groupBy(*by, "hour").agg(F.min(F.struct("__t", "__id", "__s")).alias("__first"))
    paired = join_on_keys(ev, firsts, [*by, "hour"]).filter(F.col("__id") != F.col("__first.__id"))
    return paired.select(
        *by,
        "hour",
        F.col("__first.__id").alias("from_event_id"),
        F.col("__id").alias("to_event_id"),
        F.col("__first.__t").alias("from_time"),
        F.col("__t").alias("to_time"),
        F.col("__first.__s").alias("from_state"),
        F.col("__s").alias("to_state"),
    )


def state_transitions(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    state: str,
    id_col: str,
    pairing: str = "consecutive",
) -> DataFrame:
    """Pairs of events within each (category, hour of day) window.

    Events with a NULL time or state are left out. Identifiers must be unique within a
    category. Columns: ``*by, hour, from_event_id, to_event_id, from_time, to_time,
    from_state, to_state``.
    """
    ev = _events(df.filter(F.col(time).isNotNull() & F.col(state).isNotNull()), by, time, state, id_col)
    if pairing == "consecutive":
        return _consecutive(ev, by)
    if pairing == "anchored":
        return _anchored(ev, by)
    raise ValueError(f"unknown pairing {pairing!r}; use 'consecutive' or 'anchored'")


def transition_counts(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number of pairs per (category, from_state, to_state), pooled over all windows."""
    return pairs.groupBy(*by, "from_state", "to_state").agg(F.count(F.lit(1)).alias("pair_count"))


def transition_scores(pairs: DataFrame, by: Sequence[str], score_col: str = "outlier_score") -> DataFrame:
    """Each pair scored ``1 / pair_count`` of its (category, from_state, to_state)."""
    keys = [*by, "from_state", "to_state"]
    out = join_on_keys(pairs, transition_counts(pairs, by), keys)
    return out.withColumn(score_col, F.lit(1.0) / F.col("pair_count"))
