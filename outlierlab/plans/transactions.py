"""Queries over card transactions: robust scores, per-customer statistics, clean-up.

Every query takes a session and the folder holding the tables and returns a DataFrame.
Transactions arrive with whole-row copies (rows equal in ``transaction_id`` are copies),
so each query prunes the table to the columns it needs, the identifier among them, and
removes copies with one distinct aggregate over those columns.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.functions.dates import format_datetime, parse_datetime
from outlierlab.functions.numbers import parse_decimal
from outlierlab.functions.sql_functions import register_zscore_functions
from outlierlab.functions.text import canonical_text, word_bag
from outlierlab.operators.joins import join_on_keys
from outlierlab.operators.prepare import spec_faults
from outlierlab.operators.ranking import rank_scores
from outlierlab.operators.scoring import approx_robust_zscore, robust_ratio, zscore
from outlierlab.operators.stats import group_median_mad, group_moments, group_values
from outlierlab.operators.user import GroupScorer, query_view
from outlierlab.plans import duck_sql as _d
from outlierlab.plans.detect import detect_outliers, load_spec, prepare
from outlierlab.sources.tables import read_table

TXN_SPEC = "txn_amount"
PURPOSE_SPEC = "purpose_rarity"


def transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The transactions table pruned to ``transaction_id`` and ``columns`` (all columns
    when none are named), with whole-row copies removed."""
    df = read_table(spark, data_dir, "transactions")
    if columns:
        df = df.select("transaction_id", *[c for c in columns if c != "transaction_id"])
    return df.distinct()


def transaction_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score of each amount within its canonical customer (spec txn_amount)."""
    spec = load_spec(spark, data_dir, TXN_SPEC)
    scored = detect_outliers(read_table(spark, data_dir, spec.table_name), spec)
    return scored.select("transaction_id", "customer_id", "amount", "outlier_score")


def outside_middle_half(values: np.ndarray) -> np.ndarray:
    """How far each value lies outside the quartiles of all, in their distance from each
    other. In the middle half the score is 0; without any spread there, values outside
    score infinity and those inside none (NaN)."""
    low, high = np.quantile(values, [0.25, 0.75])
    spread, beyond = high - low, np.maximum(np.maximum(low - values, values - high), 0)
    beyond[beyond < 1e-9] = 0
    if spread < 1e-9:
        return np.where(beyond > 0, np.inf, np.nan)
    return beyond / spread


def custom_scorer_outlier_detection(
    spark: SparkSession, data_dir: str, scorer: GroupScorer = outside_middle_half
) -> DataFrame:
    """Each amount scored within its canonical customer (spec txn_amount) by a function of
    the customer's amounts that the caller supplies."""
    spec = load_spec(spark, data_dir, TXN_SPEC)
    scored = detect_outliers(read_table(spark, data_dir, spec.table_name), spec, scorer=scorer)
    return scored.select("transaction_id", "customer_id", "amount", "outlier_score")


def write_custom_scores(
    spark: SparkSession, data_dir: str, output: str, scorer: GroupScorer = outside_middle_half, mode: str = "overwrite"
) -> None:
    """Entry point: write the scores of the caller's function to a table at ``output``."""
    custom_scorer_outlier_detection(spark, data_dir, scorer).write.mode(mode).parquet(output)


def top_transaction_outliers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` transactions with the most unusual amounts for their customer."""
    ranked = rank_scores(transaction_outlier_detection(spark, data_dir), "outlier_score", ["transaction_id"], n)
    return ranked.select("rank", "transaction_id", "customer_id", "amount", "outlier_score")


def customer_purpose_zscore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score of each amount among the customer's transactions of the same purpose
    (both canonical), beside the group's count, median and MAD."""
    spec = load_spec(spark, data_dir, TXN_SPEC)
    columns = tuple(replace(c, categorical=c.categorical or c.name == "purpose") for c in spec.columns)
    by = ["customer_id", "purpose"]
    rows = prepare(
        read_table(spark, data_dir, spec.table_name),
        replace(spec, columns=columns),
        columns=["transaction_id", *by, "amount"],
    )
    scored = join_on_keys(rows, group_median_mad(rows, by, "amount"), by)
    score = robust_ratio(F.abs(F.col("amount") - F.col("median")), F.col("mad"))
    return scored.select(
        "transaction_id", *by, "amount", F.col("n").cast("long"), "median", "mad", score.alias("outlier_score")
    )


#: A daily file normally holds the day before its own.
LATE_DAYS = 2


def late_transaction_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose time lies days before the day of the file they arrived in."""
    rows = transactions(spark, data_dir, "source_file", "time").withColumn("ts", parse_datetime("time"))
    day = F.regexp_extract("source_file", r"^txn_([0-9]{8})_", 1)
    rows = rows.withColumn("file_day", F.to_date(F.try_to_timestamp(day, F.lit("yyyyMMdd"))))
    rows = rows.withColumn("lag_days", F.datediff("file_day", F.to_date("ts")))
    late = rows.filter(F.col("lag_days") >= LATE_DAYS)
    return late.select("transaction_id", "source_file", "time", "ts", "file_day", "lag_days")


def approx_transaction_robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score per customer with sketch medians, for groups too large for exact ones."""
    spec = load_spec(spark, data_dir, TXN_SPEC)
    rows = prepare(read_table(spark, data_dir, spec.table_name), spec)
    rows = rows.select("transaction_id", "customer_id", "amount")
    scored = approx_robust_zscore(rows, ["customer_id"], "amount")
    return scored.select("transaction_id", "customer_id", "amount", "median_approx", "mad_approx", "outlier_score")


def _amounts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    rows = transactions(spark, data_dir, "customer_id", "amount", *columns)
    return rows.withColumn("amount", parse_decimal("amount"))


def customer_amount_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's (as stored) amounts, sorted ascending, repeats kept."""
    rows = _amounts(spark, data_dir).select("customer_id", "amount")
    return group_values(rows, ["customer_id"], "amount", "amounts")


def customer_amount_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population standard deviation of amounts per customer (as stored)."""
    return group_moments(_amounts(spark, data_dir).select("customer_id", "amount"), ["customer_id"], "amount")


def customer_amount_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and MAD of amounts per canonical customer."""
    rows = _amounts(spark, data_dir).select(canonical_text("customer_id").alias("customer_id"), "amount")
    return group_median_mad(rows, ["customer_id"], "amount")


def customer_zscore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed z-score of every transaction within its customer, with the customer's mean
    and population standard deviation beside it (rows without a customer left out)."""
    rows = _amounts(spark, data_dir, "time", "purpose").filter(F.col("customer_id").isNotNull())
    rows = rows.select("transaction_id", "customer_id", "amount", "time", "purpose")
    return zscore(rows, ["customer_id"], "amount").select(
        "transaction_id", "customer_id", "amount", "time", "purpose", "mean", "standard_deviation", "zscore"
    )


def sql_zscore_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer mean, deviation and largest |z-score| computed in SQL by the
    registered array functions over each customer's list of amount texts."""
    register_zscore_functions(spark)
    lists = transactions(spark, data_dir, "customer_id", "amount").groupBy("customer_id").agg(F.collect_list("amount").alias("amounts"))
    return query_view(
        spark,
        """
        SELECT customer_id,
               any_value(mean) AS mean,
               any_value(standard_deviation) AS standard_deviation,
               max(abs(zscore(amount, mean, standard_deviation))) AS max_abs_zscore
        FROM (
          SELECT customer_id, amounts,
                 array_mean(amounts) AS mean,
                 array_stddev(amounts, array_mean(amounts)) AS standard_deviation
          FROM {lists}
        ) LATERAL VIEW OUTER explode(amounts) t AS amount
        GROUP BY customer_id
        """,
        lists=lists,
    )


def canonical_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purposes as sorted sets of upper-case words."""
    return transactions(spark, data_dir, "purpose").select(
        "transaction_id", "purpose", canonical_text("purpose").alias("canonical")
    )


def purpose_word_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purposes as sorted bags of upper-case words, repeats and full stops kept."""
    return transactions(spark, data_dir, "purpose").select("transaction_id", "purpose", word_bag("purpose").alias("bag"))


def normalized_transaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-format time strings read with the ordered date patterns."""
    rows = transactions(spark, data_dir, "time").select("transaction_id", "time", parse_datetime("time").alias("ts"))
    return rows.withColumn("time_text", format_datetime("ts"))


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction that doesn't fit its spec, with the reasons."""
    spec = load_spec(spark, data_dir, TXN_SPEC)
    rows = transactions(spark, data_dir, "source_file", *[c.name for c in spec.columns])
    return rows.select("transaction_id", "source_file", spec_faults(rows, spec).alias("reasons")).filter(F.size("reasons") > 0)


def write_quarantine(spark: SparkSession, data_dir: str, output: str, mode: str = "overwrite") -> None:
    """Entry point: write failing transactions to a quarantine table at ``output``."""
    transaction_quarantine(spark, data_dir).write.mode(mode).parquet(output)


def purpose_rarity_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarity of each transaction's canonical purpose within its customer (spec purpose_rarity)."""
    spec = load_spec(spark, data_dir, PURPOSE_SPEC)
    scored = detect_outliers(read_table(spark, data_dir, spec.table_name), spec)
    return scored.select("transaction_id", "customer_id", "purpose", "outlier_score")


# Reference statements (DuckDB, tables registered as views under their names) -----------



_TXN = "(SELECT DISTINCT * FROM transactions)"

TRANSACTION_ROBUST_SCORES_SQL = f"""
WITH kept AS (
  SELECT transaction_id, {_d.canonical('customer_id')} AS customer_id, {_d.amount('amount')} AS amount
  FROM {_TXN} WHERE {_d.amount('amount')} IS NOT NULL AND {_d.amount('amount')} > 0),
med AS (SELECT customer_id, median(amount) AS m FROM kept GROUP BY customer_id),
dev AS (SELECT k.*, abs(k.amount - med.m) AS d FROM kept k JOIN med
        ON k.customer_id IS NOT DISTINCT FROM med.customer_id),
mad AS (SELECT customer_id, median(d) AS mad FROM dev GROUP BY customer_id)
SELECT dev.transaction_id, dev.customer_id, dev.amount, {_d.robust('dev.d', 'mad.mad')} AS outlier_score
FROM dev JOIN mad ON dev.customer_id IS NOT DISTINCT FROM mad.customer_id
"""

OUTSIDE_MIDDLE_HALF_SQL = f"""
WITH kept AS (
  SELECT transaction_id, {_d.canonical('customer_id')} AS customer_id, {_d.amount('amount')} AS amount
  FROM {_TXN} WHERE {_d.amount('amount')} IS NOT NULL AND {_d.amount('amount')} > 0),
q AS (SELECT customer_id, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM kept GROUP BY customer_id),
d AS (SELECT kept.*, greatest(q1 - amount, amount - q3, 0) AS far, q3 - q1 AS spread
      FROM kept JOIN q ON kept.customer_id IS NOT DISTINCT FROM q.customer_id)
SELECT transaction_id, customer_id, amount,
       CASE WHEN spread >= 1e-9 THEN CASE WHEN far < 1e-9 THEN 0 ELSE far / spread END
            WHEN far >= 1e-9 THEN 'Infinity'::DOUBLE END AS outlier_score
FROM d
"""

TOP_TRANSACTION_OUTLIERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY outlier_score DESC NULLS LAST, transaction_id) AS INT) AS rank,
         transaction_id, customer_id, amount, outlier_score
  FROM ({TRANSACTION_ROBUST_SCORES_SQL})) WHERE rank <= 100
"""

CUSTOMER_AMOUNT_LISTS_SQL = f"""
SELECT customer_id,
       coalesce(list_sort(list(amount) FILTER (WHERE amount IS NOT NULL)), []::DOUBLE[]) AS amounts
FROM (SELECT customer_id, {_d.amount('amount')} AS amount FROM {_TXN})
GROUP BY customer_id
"""

CUSTOMER_AMOUNT_MOMENTS_SQL = f"""
SELECT customer_id, count(amount) AS n, avg(amount) AS mean, stddev_pop(amount) AS standard_deviation
FROM (SELECT customer_id, {_d.amount('amount')} AS amount FROM {_TXN})
GROUP BY customer_id
"""

CUSTOMER_AMOUNT_MEDIAN_MAD_SQL = f"""
WITH r AS (SELECT {_d.canonical('customer_id')} AS customer_id, {_d.amount('amount')} AS amount FROM {_TXN}),
med AS (SELECT customer_id, count(amount) AS n, median(amount) AS m FROM r GROUP BY customer_id),
mad AS (SELECT r.customer_id, median(abs(r.amount - med.m)) AS mad FROM r JOIN med
        ON r.customer_id IS NOT DISTINCT FROM med.customer_id GROUP BY r.customer_id)
SELECT med.customer_id, med.n, med.m AS median, mad.mad, 1.4296 * mad.mad AS scaled_mad
FROM med JOIN mad ON med.customer_id IS NOT DISTINCT FROM mad.customer_id
"""

CUSTOMER_ZSCORE_REPORT_SQL = f"""
WITH r AS (SELECT transaction_id, customer_id, {_d.amount('amount')} AS amount, time, purpose
           FROM {_TXN} WHERE customer_id IS NOT NULL),
s AS (SELECT customer_id, avg(amount) AS mean, stddev_pop(amount) AS sd FROM r GROUP BY customer_id)
SELECT r.transaction_id, r.customer_id, r.amount, r.time, r.purpose, s.mean, s.sd AS standard_deviation,
       CASE WHEN s.sd > 0 THEN (r.amount - s.mean) / s.sd END AS zscore
FROM r JOIN s ON r.customer_id = s.customer_id
"""

SQL_ZSCORE_FUNCTIONS_SQL = f"""
WITH r AS (SELECT customer_id, {_d.amount('amount')} AS amount FROM {_TXN}),
s AS (SELECT customer_id, avg(amount) AS mean, stddev_pop(amount) AS sd FROM r GROUP BY customer_id)
SELECT s.customer_id, any_value(s.mean) AS mean, any_value(s.sd) AS standard_deviation,
       max(CASE WHEN s.sd > 0 THEN abs((r.amount - s.mean) / s.sd) END) AS max_abs_zscore
FROM s JOIN r ON r.customer_id IS NOT DISTINCT FROM s.customer_id
GROUP BY s.customer_id
"""

CANONICAL_PURPOSE_SQL = f"""
SELECT transaction_id, purpose, {_d.canonical('purpose')} AS canonical FROM {_TXN}
"""

PURPOSE_WORD_BAG_SQL = f"""
SELECT transaction_id, purpose, {_d.bag('purpose')} AS bag FROM {_TXN}
"""

NORMALIZED_TRANSACTION_TIMES_SQL = f"""
SELECT transaction_id, time, ts, {_d.format_datetime('ts')} AS time_text
FROM (SELECT transaction_id, time, {_d.parse_datetime('time')} AS ts FROM {_TXN})
"""

TRANSACTION_QUARANTINE_SQL = f"""
SELECT transaction_id, source_file, reasons FROM (
  SELECT transaction_id, source_file, list_filter([
    CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'customer_id_missing' END,
    CASE WHEN amount IS NULL OR trim(amount) = '' THEN 'amount_missing' END,
    CASE WHEN NOT (amount IS NULL OR trim(amount) = '') AND {_d.amount('amount')} IS NULL THEN 'amount_invalid' END,
    CASE WHEN time IS NULL OR trim(time) = '' THEN 'time_missing' END,
    CASE WHEN NOT (time IS NULL OR trim(time) = '') AND {_d.parse_datetime('time')} IS NULL THEN 'time_invalid' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM {_TXN}) WHERE len(reasons) > 0
"""

PURPOSE_RARITY_SQL = f"""
WITH kept AS (SELECT transaction_id, {_d.canonical('customer_id')} AS customer_id,
                     {_d.canonical('purpose')} AS purpose
              FROM {_TXN} WHERE purpose IS NOT NULL),
c AS (SELECT customer_id, purpose, count(*) AS n FROM kept GROUP BY ALL)
SELECT k.transaction_id, k.customer_id, k.purpose, 1.0 / c.n AS outlier_score
FROM kept k JOIN c ON k.customer_id IS NOT DISTINCT FROM c.customer_id AND k.purpose = c.purpose
"""
