"""Table helpers checked against plain-Python statements of their results, on small
rows built here with NULL keys, NULL values, repeated values and groups of odd and
even size."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from outlierlab.operators.joins import attach_group_stats, attach_scores
from outlierlab.operators.prepare import partition_by_category, rename_columns, sanitize_names, select_roles
from outlierlab.operators.stats import (
    MAD_SCALE,
    approx_group_median,
    group_mad,
    group_mean,
    group_median,
    group_stddev,
)
from outlierlab.spec import ColumnSpec, DatasetSpec, SpecError

ROWS = [
    ("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 10.0),          # even count, a repeat
    ("b", 5.0), ("b", None), ("b", 7.0), ("b", 100.0),        # a NULL value
    (None, 3.0), (None, 4.0), (None, 8.0),                    # NULL key is its own group
    ("c", None),                                              # no value at all
    ("d", 6.0),                                               # one value
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "k string, x double")


def _groups():
    out = {}
    for k, x in ROWS:
        out.setdefault(k, [])
        if x is not None:
            out[k].append(x)
    return out


def _by_key(df, col):
    return {r["k"]: r[col] for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_single_statistics(rows):
    groups = _groups()
    mean = _by_key(group_mean(rows, ["k"], "x"), "mean")
    sd = _by_key(group_stddev(rows, ["k"], "x"), "standard_deviation")
    med = _by_key(group_median(rows, ["k"], "x"), "median")
    mad = _by_key(group_mad(rows, ["k"], "x"), "scaled_mad")
    assert set(mean) == set(groups)
    for k, xs in groups.items():
        want_mean = statistics.fmean(xs) if xs else None
        want_sd = statistics.pstdev(xs) if xs else None
        want_med = statistics.median(xs) if xs else None
        want_mad = MAD_SCALE * statistics.median([abs(x - want_med) for x in xs]) if xs else None
        assert _close(mean[k], want_mean), k
        assert _close(sd[k], want_sd), k
        assert _close(med[k], want_med), k
        assert _close(mad[k], want_mad), k


def test_approx_median_is_a_middle_value(rows):
    got = _by_key(approx_group_median(rows, ["k"], "x"), "median_approx")
    for k, xs in _groups().items():
        if not xs:
            assert got[k] is None
            continue
        s = sorted(xs)
        assert got[k] in s
        # Within one rank of the middle for these small groups.
        assert abs(s.index(got[k]) - (len(s) - 1) / 2) <= 1


def test_attach_group_stats_matches_null_keys(rows):
    stats = group_mean(rows, ["k"], "x")
    out = attach_group_stats(rows, stats, ["k"]).collect()
    assert len(out) == len(ROWS)
    means = {k: (statistics.fmean(xs) if xs else None) for k, xs in _groups().items()}
    for r in out:
        assert _close(r["mean"], means[r["k"]])


def test_attach_scores_by_id(spark):
    base = spark.createDataFrame([(1, "p"), (2, "q"), (3, None)], "id int, v string")
    scores = spark.createDataFrame([(1, 0.5), (3, 2.0)], "id int, s double")
    got = sorted((r["id"], r["v"], r["s"]) for r in attach_scores(base, scores, "id").collect())
    assert got == [(1, "p", 0.5), (3, None, 2.0)]


def test_rename_and_select_roles(spark, rows):
    assert rename_columns(rows, {"k": "key"}).columns == ["key", "x"]
    assert rename_columns(rows, ["g", "v"]).columns == ["g", "v"]
    spec = DatasetSpec(
        spec_name="t",
        table_name="t",
        columns=(
            ColumnSpec(name="x", data_type="DOUBLE", position=1, feature=True),
            ColumnSpec(name="k", data_type="STRING", position=0, categorical=True),
        ),
    )
    assert select_roles(rows.withColumn("other", F.lit(1)), spec).columns == ["x", "k"]


def test_sanitize_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Amount (USD)` int, `Posted Date` int")
    assert sanitize_names(df).columns == ["Amount__USD_", "Posted_Date"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(SpecError):
        sanitize_names(clash)


def test_partition_by_category_colocates_keys(rows):
    parts = partition_by_category(rows, ["k"], 4)
    assert parts.rdd.getNumPartitions() == 4
    placed = parts.withColumn("p", F.spark_partition_id()).select("k", "p").distinct().collect()
    keys = [r["k"] for r in placed]
    assert len(keys) == len(set(keys))
    assert partition_by_category(rows, (), 1).rdd.getNumPartitions() == 1
