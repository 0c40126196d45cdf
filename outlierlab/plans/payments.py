"""Queries over purchase-card payments: bucket rarity, robust amount scores, fuzzy
merging of agency and vendor spellings, rules and date clean-up."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.functions.dates import format_datetime, parse_datetime
from outlierlab.functions.text import canonical_text
from outlierlab.operators.joins import join_on_keys
from outlierlab.operators.lineage import checkpointed
from outlierlab.operators.matching import acronym_pairs, fuzzy_buckets, similarity_pairs
from outlierlab.operators.prepare import apply_rules, sanitize_names
from outlierlab.operators.ranking import rank_scores
from outlierlab.operators.scoring import (
    bucket_frequencies,
    bucket_label,
    bucket_members,
    histogram_score,
    robust_profile,
    robust_zscore,
)
from outlierlab.operators.stats import steady_sum
from outlierlab.plans import duck_sql as _d
from outlierlab.plans.detect import detect_outliers, load_spec, merge_spelling_variants, prepare
from outlierlab.sources.tables import read_table

BUCKET_SPEC = "payment_buckets"
AMOUNT_SPEC = "payment_amount"
CATEGORY, FEATURES = "merchant_category", ("agency_name", "vendor")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def payment_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per (merchant category, agency, vendor), values as stored."""
    return bucket_frequencies(payments(spark, data_dir), FEATURES, [CATEGORY], "n")


def payment_bucket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted payment ids of every (merchant category, agency, vendor) bucket."""
    return bucket_members(payments(spark, data_dir), [CATEGORY], FEATURES, "payment_id")


def payment_bucket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's bucket key as text: agency, '~', vendor, '~'."""
    return payments(spark, data_dir).select("payment_id", bucket_label(FEATURES).alias("bucket_label"))


def payment_histogram_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarity of each payment's exact agency and vendor within its merchant category."""
    rows = payments(spark, data_dir).select("payment_id", CATEGORY, *FEATURES)
    scored = histogram_score(rows, [CATEGORY], FEATURES)
    return scored.select("payment_id", CATEGORY, *FEATURES, "bucket_size", "outlier_score")


def payment_robust_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency (as stored): amounts, median, deviations, MAD and scores as arrays."""
    rows = payments(spark, data_dir).select("agency_name", "amount")
    return robust_profile(rows, ["agency_name"], "amount")


def payment_amount_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score of amounts within each canonical agency (spec payment_amount)."""
    spec = load_spec(spark, data_dir, AMOUNT_SPEC)
    scored = detect_outliers(read_table(spark, data_dir, spec.table_name), spec)
    return scored.select("payment_id", "agency_name", "amount", "outlier_score")


def payment_bucket_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket rarity after rules and fuzzy merging of agency spellings (spec payment_buckets)."""
    spec = load_spec(spark, data_dir, BUCKET_SPEC)
    scored = detect_outliers(read_table(spark, data_dir, spec.table_name), spec)
    return scored.select("payment_id", CATEGORY, *FEATURES, "outlier_score")


def agency_month_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's spending per calendar month, scored against its other months. Spellings of
    agencies are merged as for spec payment_buckets; months without a payment count as 0."""
    spec = load_spec(spark, data_dir, BUCKET_SPEC)
    columns = ["payment_id", "agency_name", "transaction_date", "amount"]
    merged = merge_spelling_variants(
        prepare(read_table(spark, data_dir, spec.table_name), spec, columns=columns),
        replace(spec, columns=tuple(c for c in spec.columns if c.name in columns)),
    )
    month = F.trunc(parse_datetime("transaction_date"), "month")
    paid = merged.withColumn("month", month).filter(F.col("month").isNotNull())
    sums = paid.groupBy("agency_name", "month").agg(F.count(F.lit(1)).alias("payments"), steady_sum("amount").alias("total"))
    sums = checkpointed(sums)
    months = sums.select(F.collect_set("month")).scalar()
    every = sums.select("agency_name").distinct().withColumn("month", F.explode(months))
    filled = join_on_keys(every, sums, ["agency_name", "month"], "left").fillna(0, ["payments", "total"])
    return robust_zscore(filled, ["agency_name"], "total").select(*sums.columns, "outlier_score")


def payment_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment as stored, with its amount score and its bucket-rarity score; a score
    is NULL for payments that its job leaves out."""
    amount = payment_amount_outlier_detection(spark, data_dir)
    bucket = payment_bucket_outlier_detection(spark, data_dir)
    rows = read_table(spark, data_dir, "payments")
    for scored, name in ((amount, "amount_score"), (bucket, "bucket_score")):
        rows = rows.join(scored.select("payment_id", F.col("outlier_score").alias(name)), "payment_id", "left")
    return rows


def top_rarest_payments(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` payments in the rarest buckets of their merchant category."""
    ranked = rank_scores(payment_bucket_outlier_detection(spark, data_dir), "outlier_score", ["payment_id"], n)
    return ranked.select("rank", "payment_id", CATEGORY, *FEATURES, "outlier_score")


def filter_payments_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that satisfy every static rule of spec payment_buckets, unchanged."""
    spec = load_spec(spark, data_dir, BUCKET_SPEC)
    return apply_rules(payments(spark, data_dir), spec.rules)


def sanitized_payment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with SQL-safe column names (space and parentheses become '_')."""
    return sanitize_names(payments(spark, data_dir))


def payment_dates_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction and posting dates read with the ordered date patterns."""
    rows = payments(spark, data_dir).select(
        "payment_id",
        parse_datetime("transaction_date").alias("transaction_ts"),
        parse_datetime("posted_date").alias("posted_ts"),
    )
    return rows.withColumns(
        {"transaction_text": format_datetime("transaction_ts"), "posted_text": format_datetime("posted_ts")}
    )


def agency_name_similarity_pairs(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Distinct stored agency names within case-insensitive edit distance ``k``."""
    return similarity_pairs(payments(spark, data_dir), "agency_name", k)


def agency_acronym_pairs(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """Multi-word agency names paired with stored abbreviations of their initials."""
    return acronym_pairs(payments(spark, data_dir), "agency_name", k)


def agency_fuzzy_buckets(spark: SparkSession, data_dir: str, tolerance: int = 2) -> DataFrame:
    """Representative of every canonical agency spelling."""
    rows = payments(spark, data_dir).select(canonical_text("agency_name").alias("agency_name"))
    return fuzzy_buckets(rows, "agency_name", tolerance)


def vendor_fuzzy_buckets(spark: SparkSession, data_dir: str, tolerance: int = 1) -> DataFrame:
    """Representative of every canonical vendor spelling."""
    rows = payments(spark, data_dir).select(canonical_text("vendor").alias("vendor"))
    return fuzzy_buckets(rows, "vendor", tolerance)


# Reference statements (DuckDB, tables registered as views under their names) -----------

PAYMENT_BUCKET_COUNTS_SQL = """
SELECT merchant_category, agency_name, vendor, count(*) AS n FROM payments GROUP BY ALL
"""

PAYMENT_BUCKET_MEMBERS_SQL = """
SELECT merchant_category, agency_name, vendor, list_sort(list(payment_id)) AS members
FROM payments GROUP BY ALL
"""

PAYMENT_BUCKET_LABELS_SQL = """
SELECT payment_id, coalesce(agency_name, 'null') || '~' || coalesce(vendor, 'null') || '~' AS bucket_label
FROM payments
"""

PAYMENT_HISTOGRAM_SCORE_SQL = """
SELECT payment_id, merchant_category, agency_name, vendor,
       count(*) OVER (PARTITION BY merchant_category, agency_name, vendor) AS bucket_size,
       1.0 / count(*) OVER (PARTITION BY merchant_category, agency_name, vendor) AS outlier_score
FROM payments
"""

PAYMENT_ROBUST_PROFILE_SQL = f"""
WITH g AS (SELECT agency_name, coalesce(list_sort(list(amount) FILTER (WHERE amount IS NOT NULL)), []::DOUBLE[]) AS amounts,
                  median(amount) AS median
           FROM payments GROUP BY agency_name),
d AS (SELECT *, list_transform(amounts, lambda a: abs(a - median)) AS deviations FROM g),
m AS (SELECT *, list_median(deviations) AS mad FROM d)
SELECT agency_name, amounts, median, deviations, mad,
       list_transform(deviations, lambda x: {_d.robust('x', 'mad')}) AS scores
FROM m
"""

PAYMENT_AMOUNT_OUTLIERS_SQL = f"""
WITH kept AS (SELECT payment_id, {_d.canonical('agency_name')} AS agency_name, amount
              FROM payments WHERE amount IS NOT NULL),
med AS (SELECT agency_name, median(amount) AS m FROM kept GROUP BY agency_name),
dev AS (SELECT k.*, abs(k.amount - med.m) AS d FROM kept k JOIN med
        ON k.agency_name IS NOT DISTINCT FROM med.agency_name),
mad AS (SELECT agency_name, median(d) AS mad FROM dev GROUP BY agency_name)
SELECT dev.payment_id, dev.agency_name, dev.amount, {_d.robust('dev.d', 'mad.mad')} AS outlier_score
FROM dev JOIN mad ON dev.agency_name IS NOT DISTINCT FROM mad.agency_name
"""

FILTER_PAYMENTS_BY_RULES_SQL = """
SELECT * FROM payments
WHERE amount IS NOT NULL AND amount > 0 AND transaction_date IS NOT NULL AND posted_date IS NOT NULL
"""

SANITIZED_PAYMENT_COLUMNS_SQL = "SELECT * FROM payments"

PAYMENT_DATES_NORMALIZED_SQL = f"""
SELECT payment_id, t AS transaction_ts, p AS posted_ts,
       {_d.format_datetime('t')} AS transaction_text, {_d.format_datetime('p')} AS posted_text
FROM (SELECT payment_id, {_d.parse_datetime('transaction_date')} AS t, {_d.parse_datetime('posted_date')} AS p
      FROM payments)
"""

_AGENCIES = "(SELECT DISTINCT agency_name AS v FROM payments WHERE agency_name IS NOT NULL)"

AGENCY_NAME_SIMILARITY_PAIRS_SQL = f"""
SELECT a.v AS name_a, b.v AS name_b, CAST(levenshtein(lower(a.v), lower(b.v)) AS INT) AS distance
FROM {_AGENCIES} a, {_AGENCIES} b
WHERE a.v < b.v AND levenshtein(lower(a.v), lower(b.v)) <= 2
"""

AGENCY_ACRONYM_PAIRS_SQL = f"""
SELECT a.v AS long_name, b.v AS short_name, 0 AS distance
FROM {_AGENCIES} a, {_AGENCIES} b
WHERE {_d.multi_part('a.v')} AND NOT {_d.multi_part('b.v')}
  AND lower({_d.initials('a.v')}) = lower(b.v)
"""

AGENCY_FUZZY_BUCKETS_SQL = _d.fuzzy_buckets_sql(
    f"(SELECT {_d.canonical('agency_name')} AS value FROM payments)", tolerance=2
)

VENDOR_FUZZY_BUCKETS_SQL = _d.fuzzy_buckets_sql(
    f"(SELECT {_d.canonical('vendor')} AS value FROM payments)", tolerance=1
)

_MERGED_PAYMENTS = f"""kept AS (
  SELECT payment_id, amount, transaction_date, {_d.canonical('merchant_category')} AS merchant_category,
         {_d.canonical('agency_name')} AS agency_name, {_d.canonical('vendor')} AS vendor
  FROM payments
  WHERE amount IS NOT NULL AND amount > 0 AND transaction_date IS NOT NULL AND posted_date IS NOT NULL),
fb AS ({_d.fuzzy_buckets_sql("(SELECT agency_name AS value FROM kept)", tolerance=2)}),
merged AS (SELECT k.* REPLACE (coalesce(fb.representative, k.agency_name) AS agency_name)
           FROM kept k LEFT JOIN fb ON k.agency_name = fb.value)"""

PAYMENT_BUCKET_OUTLIERS_SQL = f"""
WITH {_MERGED_PAYMENTS}
SELECT payment_id, merchant_category, agency_name, vendor,
       1.0 / count(*) OVER (PARTITION BY merchant_category, agency_name, vendor) AS outlier_score
FROM merged
"""

TOP_RAREST_PAYMENTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY outlier_score DESC NULLS LAST, payment_id) AS INT) AS rank,
         payment_id, merchant_category, agency_name, vendor, outlier_score
  FROM ({PAYMENT_BUCKET_OUTLIERS_SQL})) WHERE rank <= 100
"""

AGENCY_MONTH_OUTLIERS_SQL = f"""
WITH {_MERGED_PAYMENTS},
paid AS (SELECT agency_name, amount, CAST(date_trunc('month', {_d.parse_datetime('transaction_date')}) AS DATE) AS month
         FROM merged WHERE {_d.parse_datetime('transaction_date')} IS NOT NULL),
every AS (SELECT * FROM (SELECT DISTINCT agency_name FROM paid), (SELECT DISTINCT month FROM paid)),
sums AS (SELECT e.agency_name, e.month, count(p.amount) AS payments,
                coalesce(CAST(sum(CAST(p.amount AS DECIMAL(28, 9))) AS DOUBLE), 0) AS total
         FROM every e LEFT JOIN paid p ON p.agency_name IS NOT DISTINCT FROM e.agency_name AND p.month = e.month
         GROUP BY ALL),
dev AS (SELECT *, abs(total - median(total) OVER (PARTITION BY agency_name)) AS d FROM sums),
mad AS (SELECT *, median(d) OVER (PARTITION BY agency_name) AS mad FROM dev)
SELECT agency_name, month, payments, total, {_d.robust('d', 'mad')} AS outlier_score FROM mad
"""
