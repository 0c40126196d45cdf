"""Hot blocking keys are split across tasks without losing or repeating a pair: the
grid-split join equals a plain join, and the matching queries give the same results
with a tiny grid (so that nearly every key is split) as their SQL statements."""

import random

import pytest
from pyspark.sql import functions as F

from outlierlab.operators import matching
from outlierlab.plans import payments as P
from outlierlab.plans import people as PP
from tests.compare import compare_rows, duck_rows, spark_rows


def test_spread_join_equals_plain_join(spark):
    # One hot key ("x") on both sides, one ordinary key, one key on one side only,
    # and repeated rows.
    left = spark.createDataFrame(
        [("x", i) for i in range(40)] + [("y", 1), ("y", 2), ("z", 9), ("x", 3)], "k string, a int"
    )
    right = spark.createDataFrame([("x", i) for i in range(25)] + [("y", 5), ("w", 0), ("x", 7)], "k string, b int")
    for side in (1, 3, 7, 1000):
        got = spread_join(left, right, side)
        want = left.join(right, ["k"]).select("k", "a", "b")
        assert compare_rows(spark_rows(got), spark_rows(want)) == []


def test_spread_join_with_map_columns(spark):
    left = spark.createDataFrame([("x", i, {"a": i}) for i in range(9)], "k string, a int, m map<string,int>")
    right = spark.createDataFrame([("x", i) for i in range(5)], "k string, b int")
    got = matching.spread_join(left, right, ["k"], 2).select("k", "a", "b")
    want = left.join(right, ["k"]).select("k", "a", "b")
    assert compare_rows(spark_rows(got), spark_rows(want)) == []


def spread_join(left, right, side):
    return matching.spread_join(left, right, ["k"], side).select("k", "a", "b")


CASES = [
    (P.agency_name_similarity_pairs, P.AGENCY_NAME_SIMILARITY_PAIRS_SQL),
    (P.agency_acronym_pairs, P.AGENCY_ACRONYM_PAIRS_SQL),
    (P.agency_fuzzy_buckets, P.AGENCY_FUZZY_BUCKETS_SQL),
    (PP.people_name_near_duplicates, PP.PEOPLE_NAME_NEAR_DUPLICATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_queries_with_tiny_grid(spark, sf_small, monkeypatch, query, sql):
    monkeypatch.setattr(matching, "GRID_SIDE", 2)
    got = spark_rows(query(spark, sf_small))
    assert compare_rows(got, duck_rows(sf_small, sql), rel=1e-7) == []


@pytest.mark.parametrize("k", [1, 2])
def test_no_pair_is_lost_around_the_length_where_keys_change(spark, k, monkeypatch):
    monkeypatch.setattr(matching, "VARIANT_CHARS", 5)
    words = ["", "a", "b", "ab", "ba", "abc"] + [f"{'abcdefghij'[:n]}{end}" for n in range(3, 9) for end in ("", "x", "yz", "xy")]
    values = spark.createDataFrame([(w,) for w in sorted(set(words))], "w string")
    pairs = matching.similarity_join(values, "w", values, "w", k)
    both = values.toDF("l_w").crossJoin(values.toDF("r_w")).withColumn("distance", F.levenshtein("l_w", "r_w"))
    assert compare_rows(spark_rows(pairs), spark_rows(both.filter(F.col("distance") <= k))) == []


@pytest.mark.parametrize("k", [1, 2, 3, 4])
@pytest.mark.parametrize("variant_chars", [2, 64])
def test_similar_random_words_all_meet(spark, k, variant_chars, monkeypatch):
    monkeypatch.setattr(matching, "VARIANT_CHARS", variant_chars)
    rng = random.Random(k)
    words = {"".join(rng.choice("ab") for _ in range(rng.randrange(10))) for _ in range(150)}
    values = spark.createDataFrame([(w,) for w in sorted(words)], "w string")
    pairs = matching.similarity_join(values, "w", values, "w", k)
    both = values.toDF("l_w").crossJoin(values.toDF("r_w")).withColumn("distance", F.levenshtein("l_w", "r_w"))
    assert compare_rows(spark_rows(pairs), spark_rows(both.filter(F.col("distance") <= k))) == []
