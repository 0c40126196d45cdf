"""Scoring by the caller's own function. All values are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlierlab.operators.scoring import robust_zscore
from outlierlab.operators.user import register_scorer, score_groups
from outlierlab.plans.detect import detect_outliers
from outlierlab.plans.transactions import outside_middle_half
from outlierlab.spec import DatasetSpec, SpecError


def robust(values):
    far = np.abs(values - np.median(values))
    return far / (1.4296 * np.median(far))


def test_a_native_scorer_and_a_function_agree(spark):
    rows = spark.range(600).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("group"), F.lit("x").alias("kind"),
        F.when(F.col("id") % 11 > 0, F.floor(F.col("id") * 7919 % 101 / 3)).alias("v"),
    )
    want = robust_zscore(rows, ["group", "kind"], "v").select("group", "v", F.round("outlier_score", 9))
    found = score_groups(rows, ["group", "kind"], "v", robust)
    assert found.columns == ["group", "kind", "v", "outlier_score"]
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(found.select("group", "v", F.round("outlier_score", 9)).collect(), key=key) == sorted(want.collect(), key=key)


def test_the_function_sees_each_group_whole(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("g"), (F.col("id") % 10).cast("double").alias("v"))
    whole = lambda values: np.full(len(values), len(values) + values.sum())
    assert {r[0] for r in score_groups(rows.repartition(9), ["g"], "v", whole).select("outlier_score").distinct().collect()} == {5500.0}
    assert score_groups(rows, [], "v", whole).first()["outlier_score"] == 16500.0
    with pytest.raises(Exception, match="gave 1 scores"):
        score_groups(rows, ["g"], "v", lambda values: values[:1]).collect()


def test_small_groups_share_a_batch_and_large_ones_span_several(spark):
    sizes = [1, 2, 9, 1, 1, 3, 6, 12]
    rows = spark.createDataFrame([(g, float(v)) for g, n in enumerate(sizes) for v in range(n)], "g int, v double")
    largest = lambda values: np.full(len(values), values[-1]) + values
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        scored = score_groups(rows, ["g"], "v", largest)
        assert {tuple(r) for r in scored.collect()} == {(g, float(v), float(n - 1 + v)) for g, n in enumerate(sizes) for v in range(n)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "FlatMapGroupsInPandas" not in scored._jdf.queryExecution().executedPlan().toString()


def test_quartiles(spark):
    assert outside_middle_half(np.array([1.0, 2, 3, 4])).tolist() == pytest.approx([0.5, 0, 0, 0.5])
    flat = outside_middle_half(np.array([2.0, 2, 2, 2, 2, 9]))
    assert np.isnan(flat[:5]).all() and flat[5] == np.inf
    register_scorer(spark, "outside_middle_half", outside_middle_half)
    found = spark.sql("SELECT outside_middle_half(array(4, NULL, 1, 3, 2)), outside_middle_half(array()), outside_middle_half(NULL)").first()
    assert list(found) == [[0.5, None, 0.5, 0.0, 0.0], [], None]


def test_a_function_needs_one_number(spark):
    columns = [{"name": "id", "data_type": "STRING", "identifier": True}, {"name": "v", "data_type": "STRING", "feature": True}]
    spec = DatasetSpec.from_dict({"spec_name": "t", "record_schema": columns})
    with pytest.raises(SpecError, match="exactly one feature"):
        detect_outliers(spark.createDataFrame([("a", "b")], "id string, v string"), spec, scorer=robust)
