"""Queries over memory-state samples of running processes: a time series per process.

Events are prepared as the time-series spec says: whole-row copies removed (rows equal
in ``event_id`` are copies), times parsed with the ordered date patterns, state and process
canonicalized, events without a time or state left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.functions.dates import parse_datetime
from outlierlab.operators.prepare import conform_types, standardize
from outlierlab.operators.ranking import rank_scores, top_per_group
from outlierlab.operators.scoring import robust_zscore
from outlierlab.operators.stays import state_stays
from outlierlab.operators.transitions import state_transitions, transition_counts, transition_scores
from outlierlab.plans import duck_sql as _d
from outlierlab.plans.detect import detect_outliers, load_spec, prepare
from outlierlab.sources.tables import read_table

MEMORY_SPEC = "memory_states"
BY = ["process_id"]


def process_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "process_states")


def process_event_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its parsed time and hour of day (wall clock, no zone shift)."""
    rows = process_states(spark, data_dir).select("event_id", "event_time").distinct()
    rows = rows.select("event_id", parse_datetime("event_time").alias("ts"))
    return rows.withColumn("hour", F.hour("ts"))


def standardized_process_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events standardized by their spec, one row per input row (copies kept)."""
    spec = load_spec(spark, data_dir, MEMORY_SPEC)
    rows = standardize(conform_types(process_states(spark, data_dir), spec), spec)
    return rows.select("event_id", "event_time", "memory_consumption", "process_id")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = load_spec(spark, data_dir, MEMORY_SPEC)
    return prepare(process_states(spark, data_dir), spec).select(
        "event_id", "event_time", "memory_consumption", "process_id"
    )


def _pairs(spark: SparkSession, data_dir: str, pairing: str) -> DataFrame:
    return state_transitions(_events(spark, data_dir), BY, "event_time", "memory_consumption", "event_id", pairing)


def process_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event paired with the previous event of its process and hour of day."""
    return _pairs(spark, data_dir, "consecutive").select(
        "process_id", "hour", "from_event_id", "to_event_id", "from_time", "to_time", "from_state", "to_state"
    )


def process_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive transitions counted per process over all its windows."""
    return transition_counts(_pairs(spark, data_dir, "consecutive"), BY)


def process_transition_counts_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions from each window's first event, counted per process."""
    return transition_counts(_pairs(spark, data_dir, "anchored"), BY)


_SCORED = ["process_id", "hour", "from_event_id", "to_event_id", "from_state", "to_state", "outlier_score"]


def process_transition_scores_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored transitions scored by the reciprocal of their frequency in the process."""
    return transition_scores(_pairs(spark, data_dir, "anchored"), BY).select(*_SCORED)


def process_transition_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec-driven transition rarity (spec memory_states)."""
    spec = load_spec(spark, data_dir, MEMORY_SPEC)
    return detect_outliers(read_table(spark, data_dir, spec.table_name), spec).select(*_SCORED)


def rarest_transitions_per_process(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` rarest transitions of each process."""
    top = top_per_group(process_transition_outlier_detection(spark, data_dir), BY, "outlier_score", ["to_event_id"], k)
    return top.select("process_id", "rank", "to_event_id", "from_state", "to_state", "outlier_score")


def global_rarest_transitions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` rarest transitions over all processes."""
    scored = process_transition_outlier_detection(spark, data_dir)
    top = rank_scores(scored, "outlier_score", ["process_id", "to_event_id"], k)
    return top.select("rank", "process_id", "to_event_id", "from_state", "to_state", "outlier_score")


def process_stay_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time that a process stayed in one memory state, scored by how unusual its length
    is among the ended stays of the same process in the same state."""
    stays = state_stays(_events(spark, data_dir), BY, "event_time", "memory_consumption", "event_id")
    return robust_zscore(stays, [*BY, "state"], "seconds").select(*stays.columns, "outlier_score")


# Reference statements (DuckDB, tables registered as views under their names) -----------

_EVENTS = f"""(SELECT event_id, ts, hour(ts) AS hour, state, process_id FROM (
  SELECT event_id, {_d.parse_datetime('event_time')} AS ts, {_d.canonical('memory_consumption')} AS state,
         {_d.canonical('process_id')} AS process_id
  FROM (SELECT DISTINCT * FROM process_states)) WHERE ts IS NOT NULL AND state IS NOT NULL)"""

PROCESS_EVENT_HOURS_SQL = f"""
SELECT event_id, ts, CAST(hour(ts) AS INT) AS hour
FROM (SELECT event_id, {_d.parse_datetime('event_time')} AS ts FROM (SELECT DISTINCT * FROM process_states))
"""

STANDARDIZED_PROCESS_STATES_SQL = f"""
SELECT event_id, {_d.parse_datetime('event_time')} AS event_time,
       {_d.canonical('memory_consumption')} AS memory_consumption, {_d.canonical('process_id')} AS process_id
FROM process_states
"""

PROCESS_STATE_TRANSITIONS_SQL = f"""
SELECT * FROM (
  SELECT process_id, CAST(hour AS INT) AS hour,
         lag(event_id) OVER w AS from_event_id, event_id AS to_event_id,
         lag(ts) OVER w AS from_time, ts AS to_time, lag(state) OVER w AS from_state, state AS to_state
  FROM {_EVENTS}
  WINDOW w AS (PARTITION BY process_id, hour ORDER BY ts, event_id)) WHERE from_event_id IS NOT NULL
"""

PROCESS_ANCHORED_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT process_id, CAST(hour AS INT) AS hour,
         first_value(event_id) OVER w AS from_event_id, event_id AS to_event_id,
         first_value(state) OVER w AS from_state, state AS to_state
  FROM {_EVENTS}
  WINDOW w AS (PARTITION BY process_id, hour ORDER BY ts, event_id)) WHERE from_event_id <> to_event_id
"""

PROCESS_TRANSITION_COUNTS_SQL = f"""
SELECT process_id, from_state, to_state, count(*) AS pair_count FROM ({PROCESS_STATE_TRANSITIONS_SQL}) GROUP BY ALL
"""

PROCESS_TRANSITION_COUNTS_ANCHORED_SQL = f"""
SELECT process_id, from_state, to_state, count(*) AS pair_count FROM ({PROCESS_ANCHORED_PAIRS_SQL}) GROUP BY ALL
"""

PROCESS_TRANSITION_SCORES_ANCHORED_SQL = f"""
SELECT process_id, hour, from_event_id, to_event_id, from_state, to_state,
       1.0 / count(*) OVER (PARTITION BY process_id, from_state, to_state) AS outlier_score
FROM ({PROCESS_ANCHORED_PAIRS_SQL})
"""

PROCESS_TRANSITION_OUTLIERS_SQL = f"""
SELECT process_id, hour, from_event_id, to_event_id, from_state, to_state,
       1.0 / count(*) OVER (PARTITION BY process_id, from_state, to_state) AS outlier_score
FROM ({PROCESS_STATE_TRANSITIONS_SQL})
"""

RAREST_TRANSITIONS_PER_PROCESS_SQL = f"""
SELECT process_id, rank, to_event_id, from_state, to_state, outlier_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY process_id ORDER BY outlier_score DESC, to_event_id) AS INT) AS rank
  FROM ({PROCESS_TRANSITION_OUTLIERS_SQL})) WHERE rank <= 3
"""

GLOBAL_RAREST_TRANSITIONS_SQL = f"""
SELECT rank, process_id, to_event_id, from_state, to_state, outlier_score FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY outlier_score DESC, process_id, to_event_id) AS INT) AS rank
  FROM ({PROCESS_TRANSITION_OUTLIERS_SQL})) WHERE rank <= 3
"""

PROCESS_STAY_OUTLIERS_SQL = f"""
WITH marked AS (
  SELECT *, row_number() OVER w AS nth, count(*) OVER (PARTITION BY process_id) AS total,
         lag(state) OVER w IS DISTINCT FROM state AS begins
  FROM {_EVENTS} WINDOW w AS (PARTITION BY process_id ORDER BY ts, event_id)),
stays AS (
  SELECT event_id, process_id, state, ts AS start_time, lead(ts) OVER w AS end_time,
         coalesce(lead(nth) OVER w, total + 1) - nth AS events,
         (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6 AS seconds
  FROM marked WHERE begins WINDOW w AS (PARTITION BY process_id ORDER BY ts, event_id)),
dev AS (SELECT *, abs(seconds - median(seconds) OVER (PARTITION BY process_id, state)) AS d FROM stays),
mad AS (SELECT *, median(d) OVER (PARTITION BY process_id, state) AS mad FROM dev)
SELECT event_id AS first_event_id, process_id, state, start_time, end_time, events, seconds,
       {_d.robust('d', 'mad')} AS outlier_score
FROM mad
"""
