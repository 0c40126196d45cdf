"""Group statistics against Python's. All values are made up."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from outlierlab.operators import stats
from outlierlab.operators.scoring import zscore


def groups():
    rng = random.Random(4)
    out = {
        "odd": [rng.lognormvariate(0, 3) for _ in range(501)],
        "even": [rng.gauss(0, 1) for _ in range(500)],
        "close": [1000 + i / 997 for i in range(400)],
        "apart": [1.0, 2.0, 1e9, 3e9],
        "around zero": [-5.0, -1e-300, 0.0, 0.0, 1e-300, 7.0],
        "repeated": [9.99] * 300 + [rng.random() * 20 for _ in range(200)],
        "negative": [-x for x in range(1, 40)],
        "one": [3.5], "none": [None, None], "some missing": [None, 4.0, 1.0, None, 2.0],
        "infinite": [-math.inf, 1.0, 2.0, 5.0, math.inf],
    }
    return {k: [v if v is None else float(v) for v in values] for k, values in out.items()}


@pytest.mark.parametrize("bytes_at_once", [1 << 62, 0])
def test_medians_are_exact_in_small_and_large_tables(spark, tmp_path, monkeypatch, bytes_at_once):
    monkeypatch.setattr(stats, "ONE_TASK_BYTES", bytes_at_once)
    rows = [(k, v) for k, values in groups().items() for v in values]
    spark.createDataFrame(rows, "g string, v double").repartition(5).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    found = {r["g"]: r for r in stats.group_median_mad(table, ["g"], "v").collect()}
    single = {r["g"]: r["median"] for r in stats.group_median(table, ["g"], "v").collect()}
    for name, values in groups().items():
        values = [v for v in values if v is not None]
        assert found[name]["n"] == len(values)
        middle = statistics.median(values) if values else None
        mad = statistics.median(abs(v - middle) for v in values) if values else None
        assert (found[name]["median"], found[name]["mad"], single[name]) == (middle, mad, middle), name
    assert len(found) == len(groups())


def test_large_groups_leave_one_task_with_few_values(spark):
    values = spark.range(200_000).select(F.exp(F.randn(1)).alias("v"))
    shared = values.groupBy(stats._coarse(F.col("v")).alias("c")).count()
    assert shared.agg(F.max("count")).first()[0] < 2_000


def test_flat_groups_have_no_zscore(spark):
    rows = spark.range(2_000).select((F.col("id") % 200).alias("g"), (F.lit(1.1) + F.col("id") % 200 * 0.3).alias("v"))
    scored = zscore(rows.repartition(7), ["g"], "v")
    assert scored.filter("zscore IS NOT NULL OR standard_deviation <> 0").count() == 0
    assert stats.group_stddev(rows.repartition(7), ["g"], "v").filter("standard_deviation <> 0").count() == 0
