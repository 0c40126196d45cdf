"""Jobs over the whole spec catalog: rule pass counts, every spec scored at once, and files
that arrived broken."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.operators.prepare import conform_types, file_measures, rule_counts
from outlierlab.operators.scoring import robust_zscore
from outlierlab.plans import duck_sql as _d
from outlierlab.plans import payments as _pay
from outlierlab.plans import processes as _proc
from outlierlab.plans import transactions as _txn
from outlierlab.plans.detect import SPEC_TABLE, all_spec_scores, load_spec
from outlierlab.sources.tables import read_table
from outlierlab.spec import specs_from_table


def rule_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every spec: its table's rows (copies included) before and after its rules,
    with the spec's types given first."""
    parts = []
    for spec in specs_from_table(read_table(spark, data_dir, SPEC_TABLE)):
        typed = conform_types(read_table(spark, data_dir, spec.table_name), spec)
        counts = rule_counts(typed, spec.rules)
        parts.append(counts.select(F.lit(spec.spec_name).alias("spec_name"), F.lit(spec.table_name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spec_outlier_detection_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spec of the catalog scored by the scorer its roles call for, in one table."""
    return all_spec_scores(spark, data_dir)


#: Tables that arrive as files, and the specs that describe their columns.
ARRIVING_TABLES = {"transactions": "txn_amount", "process_states": "memory_states", "payment_arrivals": "payment_amount"}


def arrived_file_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each arrived file is among the files of its table: by its number of rows, and
    by the share of missing or unreadable values in each column."""
    parts = []
    for table, spec_name in ARRIVING_TABLES.items():
        measures = file_measures(read_table(spark, data_dir, table), load_spec(spark, data_dir, spec_name))
        parts.append(measures.select(F.lit(table).alias("table_name"), "*"))
    scored = robust_zscore(reduce(DataFrame.unionByName, parts), ["table_name", "measure"], "value")
    return scored.select("table_name", "source_file", "measure", "value", "median", "outlier_score")


# Reference statements (DuckDB, tables registered as views under their names) -----------

RULE_PASS_COUNTS_SQL = f"""
SELECT 'txn_amount' AS spec_name, 'transactions' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE {_d.amount('amount')} IS NOT NULL AND {_d.amount('amount')} > 0) AS rows_after
FROM transactions
UNION ALL
SELECT 'memory_states', 'process_states', count(*), count(*) FROM process_states
UNION ALL
SELECT 'payment_buckets', 'payments', count(*),
       count(*) FILTER (WHERE amount IS NOT NULL AND amount > 0 AND transaction_date IS NOT NULL
                        AND posted_date IS NOT NULL)
FROM payments
UNION ALL
SELECT 'payment_amount', 'payments', count(*), count(*) FILTER (WHERE amount IS NOT NULL) FROM payments
UNION ALL
SELECT 'purpose_rarity', 'transactions', count(*), count(*) FILTER (WHERE purpose IS NOT NULL) FROM transactions
"""

SPEC_OUTLIER_DETECTION_ALL_SQL = f"""
SELECT 'txn_amount' AS spec_name, transaction_id AS record_id, customer_id AS category, outlier_score
FROM ({_txn.TRANSACTION_ROBUST_SCORES_SQL})
UNION ALL
SELECT 'memory_states', to_event_id, process_id, outlier_score FROM ({_proc.PROCESS_TRANSITION_OUTLIERS_SQL})
UNION ALL
SELECT 'payment_buckets', CAST(payment_id AS VARCHAR), merchant_category, outlier_score
FROM ({_pay.PAYMENT_BUCKET_OUTLIERS_SQL})
UNION ALL
SELECT 'payment_amount', CAST(payment_id AS VARCHAR), agency_name, outlier_score FROM ({_pay.PAYMENT_AMOUNT_OUTLIERS_SQL})
UNION ALL
SELECT 'purpose_rarity', transaction_id, customer_id, outlier_score FROM ({_txn.PURPOSE_RARITY_SQL})
"""


def _file_measures_sql(table: str, unread: dict[str, str]) -> str:
    shares = "".join(f", count(*) FILTER (WHERE {test}) / count(*) AS {column}" for column, test in unread.items())
    return f"""
SELECT '{table}' AS table_name, source_file, measure, value FROM (
  UNPIVOT (SELECT source_file, CAST(count(*) AS DOUBLE) AS "row count"{shares} FROM {table} GROUP BY source_file)
  ON COLUMNS(* EXCLUDE source_file) INTO NAME measure VALUE value)"""


def _missing(column: str) -> str:
    return f"coalesce(trim({column}), '') = ''"


_FILE_MEASURES = " UNION ALL ".join([
    _file_measures_sql("transactions", {
        "transaction_id": _missing("transaction_id"), "customer_id": _missing("customer_id"),
        "amount": f"{_d.amount('amount')} IS NULL", "time": f"{_d.parse_datetime('time')} IS NULL",
        "purpose": _missing("purpose"),
    }),
    _file_measures_sql("process_states", {
        "event_id": _missing("event_id"), "event_time": f"{_d.parse_datetime('event_time')} IS NULL",
        "memory_consumption": _missing("memory_consumption"), "process_id": _missing("process_id"),
    }),
    _file_measures_sql("payment_arrivals", {
        "payment_id": "payment_id IS NULL", "agency_name": _missing("agency_name"), "amount": "amount IS NULL",
        "transaction_date": f"{_d.parse_datetime('transaction_date')} IS NULL",
    }),
])

ARRIVED_FILE_OUTLIERS_SQL = f"""
WITH med AS (SELECT *, median(value) OVER (PARTITION BY table_name, measure) AS median FROM ({_FILE_MEASURES})),
mad AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY table_name, measure) AS mad FROM med)
SELECT table_name, source_file, measure, value, median, {_d.robust('abs(value - median)', 'mad')} AS outlier_score
FROM mad
"""
