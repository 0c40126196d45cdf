"""Splitting lines outside quotes, and scoring functions on flat groups."""

import time

import pytest
from pyspark.sql import functions as F

from outlierlab.functions.sql_functions import register_zscore_functions
from outlierlab.operators.landing import detect_delimiters, split_outside_quotes


def test_fields_outside_quotes(spark):
    cases = {
        "a,b": ["a", "b"],
        ",a,": ["", "a", ""],
        '"a,b",c': ['"a,b"', "c"],
        'a,"b,c': ["a", '"b,c'],
        'x"y,z"w,v': ['x"y,z"w', "v"],
        '"a""b,c",d': ['"a""b,c"', "d"],
        "one": ["one"],
    }
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    found = {r[0]: r[1] for r in df.select("line", split_outside_quotes("line", ",")).collect()}
    assert found == cases
    piped = df.select(split_outside_quotes(F.lit("a|b\\|c"), F.lit("|"))).first()[0]
    assert piped == ["a", "b\\", "c"]


def test_very_wide_quoted_lines(spark):
    df = spark.range(1).select(F.repeat(F.lit('"a,b",'), 20_000).alias("line"))
    assert df.select(F.size(split_outside_quotes("line", ","))).first()[0] == 20_001


def test_files_of_empty_lines_keep_a_row(spark):
    lines = spark.createDataFrame([("a", 1, ""), ("b", 1, "x;y")], "file_path string, line_no int, line string")
    found = {r["file_path"]: (r["delimiter"], r["lines"]) for r in detect_delimiters(lines).collect()}
    assert found == {"a": (None, 0), "b": (";", 1)}


def test_flat_groups_have_no_deviation(spark):
    register_zscore_functions(spark)
    flat = "array('0.1', '0.1', '0.1')"
    found = spark.sql(f"SELECT array_stddev({flat}, array_mean({flat})) AS sd, zscore('0.1', array_mean({flat}), array_stddev({flat}, array_mean({flat}))) AS z").first()
    assert (found["sd"], found["z"]) == (0.0, None)


def test_deviation_of_a_long_array_takes_one_pass(spark):
    register_zscore_functions(spark)
    lists = spark.range(20_000).select(F.collect_list(F.col("id").cast("string")).alias("xs"))
    began = time.monotonic()
    found = lists.selectExpr("array_stddev(xs, array_mean(xs)) AS sd").first()["sd"]
    assert found == pytest.approx(((20_000**2 - 1) / 12) ** 0.5)
    assert time.monotonic() - began < 30
