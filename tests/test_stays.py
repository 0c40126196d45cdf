"""Stays of a series in its states, and sums that don't depend on the order of rows."""

import datetime as dt

from pyspark.sql import functions as F

from outlierlab.operators.stats import steady_sum
from outlierlab.operators.stays import state_stays


def test_stays_cross_midnight_and_skip_unusable_events(spark):
    at = lambda day, hour, second=0: dt.datetime(2024, 3, day, hour, 0, second)
    rows = [
        ("e1", "p", "LOW", at(1, 22)),
        ("e2", "p", "LOW", at(2, 1)),  # the same stay on the next day
        ("e3", "p", None, at(2, 2)),  # no state: left out
        ("e4", "p", "HIGH", at(5, 0)),
        ("e6", "p", "LOW", at(5, 0, 30)),
        ("e5", "p", "HIGH", at(5, 0, 30)),  # equal times go by id
        ("e7", "p", "LOW", None),  # no time: left out
        ("f1", None, "LOW", at(1, 0)),  # a series without a name
    ]
    df = spark.createDataFrame(rows, "id string, process string, s string, t timestamp").repartition(3)
    got = {r.first_event_id: r for r in state_stays(df, ["process"], "t", "s", "id").collect()}
    assert {k: (r.state, r.events, r.seconds) for k, r in got.items()} == {
        "e1": ("LOW", 2, 74 * 3600.0),
        "e4": ("HIGH", 2, 30.0),
        "e6": ("LOW", 1, None),
        "f1": ("LOW", 1, None),
    }
    assert got["e1"].end_time == got["e4"].start_time and got["e6"].end_time is None


def test_steady_sum_ignores_row_order(spark):
    values = [0.1, 0.2, 0.3, 1e15, -1e15, 12.34]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    for parts in (1, 3, 7):
        assert df.repartition(parts).select(steady_sum("v")).first()[0] == 12.94
    beyond = spark.createDataFrame([(1e300,), (1.0,), (float("inf"),)], "v double")
    assert beyond.select(steady_sum("v")).first()[0] == float("inf")
    assert df.filter(F.lit(False)).select(steady_sum("v")).first()[0] is None
