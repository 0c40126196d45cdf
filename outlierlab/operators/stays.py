"""Stays of a time series: how long it kept each state.

A stay is a maximal run of events with the same state, in the order of (time, id). Its end
is the start of the next stay.

Scale: one series may hold a large share of all rows, so no task orders a whole series. Events
are ordered within a day, and what crosses midnight comes from a table with one row per series
and day.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlierlab.operators.joins import join_on_keys
from outlierlab.operators.lineage import checkpointed


def _with_neighbour(rows: DataFrame, by: Sequence[str], following: bool) -> DataFrame:
    """Each row with the row before it in its series (or after it, if ``following``) as
    ``__near``, its own number ``__nth`` in that direction, and the series' ``__total``."""
    by = list(by)
    row = F.struct("__t", "__id", *[c for c in rows.columns if c not in (*by, "__day", "__t", "__id")])
    nearest = F.min(row) if following else F.max(row)
    days = rows.groupBy(*by, "__day").agg(nearest.alias("__edge"), F.count(F.lit(1)).alias("__rows"))
    series = Window.partitionBy(*by)
    in_order = series.orderBy(F.desc("__day") if following else F.asc("__day"))
    days = days.select(
        *by,
        "__day",
        F.lag("__edge").over(in_order).alias("__far"),
        F.coalesce(F.sum("__rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__earlier"),
        F.sum("__rows").over(series).alias("__total"),
    )
    order = [F.desc("__t"), F.desc("__id")] if following else [F.asc("__t"), F.asc("__id")]
    inside = Window.partitionBy(*by, "__day").orderBy(*order)
    near = rows.withColumns({"__near": F.lag(row).over(inside), "__nth": F.row_number().over(inside)})
    return join_on_keys(near, days, [*by, "__day"]).select(
        *rows.columns,
        F.coalesce("__near", "__far").alias("__near"),
        (F.col("__nth") + F.col("__earlier")).alias("__nth"),
        "__total",
    )


def state_stays(df: DataFrame, by: Sequence[str], time: str, state: str, id_col: str) -> DataFrame:
    """One row per stay of each series ``by``; a NULL series is one like any other.

    Events without a time or state are left out. Columns: ``first_event_id, *by, state,
    start_time, end_time, events, seconds``; ``end_time`` and ``seconds`` are NULL for the
    last stay of a series, which has not ended yet.
    """
    by = list(by)
    events = df.filter(F.col(time).isNotNull() & F.col(state).isNotNull()).select(
        *by,
        F.to_date(time).alias("__day"),
        F.col(time).alias("__t"),
        F.col(id_col).alias("__id"),
        F.col(state).alias("__state"),
    )
    ordered = _with_neighbour(events, by, following=False)
    starts = ordered.filter(~F.col("__near.__state").eqNullSafe(F.col("__state"))).select(
        *events.columns, F.col("__nth").alias("__first"), (F.col("__total") + 1).alias("__beyond")
    )
    stays = _with_neighbour(checkpointed(starts), by, following=True)
    end = F.col("__near.__t")
    return stays.select(
        F.col("__id").alias("first_event_id"),
        *by,
        F.col("__state").alias("state"),
        F.col("__t").alias("start_time"),
        end.alias("end_time"),
        (F.coalesce("__near.__first", "__beyond") - F.col("__first")).alias("events"),
        ((F.unix_micros(end) - F.unix_micros("__t")) / 1e6).alias("seconds"),
    )
