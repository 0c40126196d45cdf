"""Readers, SQL and UDF helpers and table-level column jobs.

Readers are checked by exact round trips: a table is written as delimited text or lines
into a folder the test makes, read back, and compared with the table itself. Column
jobs are checked against the column expressions they wrap, on the small tables and on
the copy with nulls, repeated rows and repeated keys.
"""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierlab.functions.dates import parse_datetime
from outlierlab.functions.text import canonical_text, word_bag
from outlierlab.operators.columns import (
    assign_buckets,
    assign_hour,
    canonicalize_text,
    canonicalize_text_bag,
    derive_age,
    normalize_dates,
)
from outlierlab.operators.prepare import conform_types
from outlierlab.operators.scoring import bucket_label
from outlierlab.operators.user import apply_udf, query_view, register_udf
from outlierlab.plans.detect import load_spec
from outlierlab.plans.people import people_age
from outlierlab.sources.tables import (
    read_csv_headerless,
    read_csv_strings,
    read_lines,
    read_table,
    read_with_spec,
    table_from_rows,
)
from tests.compare import compare_rows, spark_rows


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


# Spark's CSV writer trims surrounding blanks unless told not to; the data keeps them.
EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _same(a, b):
    problems = compare_rows(spark_rows(a), spark_rows(b))
    assert not problems, "\n".join(problems)


def test_csv_strings_round_trip(spark, folder, tmp_path):
    txn = read_table(spark, folder, "transactions")
    path = str(tmp_path / "txn")
    txn.write.options(**EXACT).csv(path, header=True, sep="|")
    back = read_csv_strings(spark, path, "|")
    assert back.columns == txn.columns
    assert all(t == "string" for _, t in back.dtypes)
    # The CSV format does not tell an empty value from a missing one.
    blank_as_null = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in txn.columns]
    _same(back.select(*blank_as_null), txn.select(*blank_as_null))


def test_csv_headerless_infers_types(spark, folder, tmp_path):
    ppl = read_table(spark, folder, "people")
    path = str(tmp_path / "people")
    ppl.write.options(**EXACT).csv(path, header=False)
    back = read_csv_headerless(spark, path, ["id", "name", "dob"])
    assert back.columns == ["id", "name", "dob"]
    assert dict(back.dtypes)["id"] in ("int", "bigint")
    blank_as_null = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("name", "dob")]
    _same(back.select(F.col("id").cast("bigint"), *blank_as_null), ppl.select(F.col("id").cast("bigint"), *blank_as_null))


def test_read_with_spec_types_like_the_job(spark, folder, tmp_path):
    spec = load_spec(spark, folder, "txn_amount")
    txn = read_table(spark, folder, "transactions")
    cols = [c.name for c in sorted(spec.columns, key=lambda c: c.position)]
    path = str(tmp_path / "txn")
    txn.select(*cols).write.options(**EXACT).csv(path, header=True, sep=spec.delimiter)
    back = read_with_spec(spark, path, spec)
    expected = conform_types(txn.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols]), spec)
    assert dict(back.dtypes)["amount"] == "double"
    assert dict(back.dtypes)["time"] == "timestamp"
    got = back.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in cols])
    _same(got, expected)


def test_read_lines_round_trip(spark, folder, tmp_path):
    lines = read_table(spark, folder, "corpus_lines").select("value")
    one_line = lines.filter(~F.col("value").contains("\n") & ~F.col("value").contains("\r"))
    path = str(tmp_path / "lines")
    one_line.write.text(path)
    _same(read_lines(spark, path), one_line)


def test_rows_and_sql_over_named_tables(spark, sf_small):
    states = table_from_rows(
        spark, [("LOW", 1), ("MEDIUM", 2), ("HIGH", 3), ("CRITICAL", 4)], "state string, level int"
    )
    events = read_table(spark, sf_small, "process_states")
    got = query_view(
        spark,
        """SELECT e.event_id, s.level FROM {e} e
           LEFT JOIN {s} s ON upper(trim(e.memory_consumption)) = s.state""",
        e=events,
        s=states,
    )
    expected = events.select(
        "event_id",
        F.when(F.upper(F.trim("memory_consumption")) == "LOW", 1)
        .when(F.upper(F.trim("memory_consumption")) == "MEDIUM", 2)
        .when(F.upper(F.trim("memory_consumption")) == "HIGH", 3)
        .when(F.upper(F.trim("memory_consumption")) == "CRITICAL", 4)
        .alias("level"),
    )
    _same(got, expected)


def test_pandas_udf_matches_native(spark, folder):
    txn = read_table(spark, folder, "transactions").select("transaction_id", "purpose")

    def char_count(s: pd.Series) -> pd.Series:
        return s.str.len().astype("Int64")

    got = apply_udf(txn, "n", char_count, T.LongType(), ["purpose"])
    _same(got, txn.withColumn("n", F.length("purpose").cast("bigint")))

    register_udf(spark, "char_count", char_count, "bigint")
    _same(query_view(spark, "SELECT *, char_count(purpose) AS n FROM {txn}", txn=txn), got)


def test_column_jobs_match_column_functions(spark, folder):
    txn = read_table(spark, folder, "transactions").select("transaction_id", "purpose", "time")
    _same(
        canonicalize_text(txn, ["purpose"]),
        txn.withColumn("purpose", canonical_text("purpose")),
    )
    _same(canonicalize_text_bag(txn, ["purpose"]), txn.withColumn("purpose", word_bag("purpose")))
    _same(normalize_dates(txn, ["time"]), txn.withColumn("time", parse_datetime("time")))
    as_text = normalize_dates(txn, ["time"], as_string=True)
    assert dict(as_text.dtypes)["time"] == "string"
    _same(
        as_text.filter(F.col("time").isNotNull()).select("transaction_id"),
        txn.filter(parse_datetime("time").isNotNull()).select("transaction_id"),
    )
    _same(assign_hour(txn, "time"), txn.withColumn("hour", F.hour(parse_datetime("time"))))


def test_derive_age_matches_registered_function(spark, folder):
    ppl = read_table(spark, folder, "people")
    got = derive_age(ppl, "dob", as_of_year=2024).select("id", "name", "dob", "age")
    _same(got, people_age(spark, folder, as_of_year=2024))


def test_assign_buckets_matches_label(spark, folder):
    pay = read_table(spark, folder, "payments").select("payment_id", "agency_name", "vendor")
    _same(
        assign_buckets(pay, ["agency_name", "vendor"]),
        pay.withColumn("bucket", bucket_label(["agency_name", "vendor"])),
    )
