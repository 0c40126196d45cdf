"""Transaction queries against their reference statements, on the mid-size tables and
on the small table of odd rows (nulls, copies, repeated keys)."""

import pytest

from outlierlab.plans import transactions as T
from tests.compare import compare_rows, duck_rows, spark_rows

CASES = [
    (T.transaction_outlier_detection, T.TRANSACTION_ROBUST_SCORES_SQL),
    (T.top_transaction_outliers, T.TOP_TRANSACTION_OUTLIERS_SQL),
    (T.custom_scorer_outlier_detection, T.OUTSIDE_MIDDLE_HALF_SQL),
    (T.customer_amount_lists, T.CUSTOMER_AMOUNT_LISTS_SQL),
    (T.customer_amount_moments, T.CUSTOMER_AMOUNT_MOMENTS_SQL),
    (T.customer_amount_median_mad, T.CUSTOMER_AMOUNT_MEDIAN_MAD_SQL),
    (T.customer_zscore_report, T.CUSTOMER_ZSCORE_REPORT_SQL),
    (T.sql_zscore_functions, T.SQL_ZSCORE_FUNCTIONS_SQL),
    (T.canonical_purpose, T.CANONICAL_PURPOSE_SQL),
    (T.purpose_word_bag, T.PURPOSE_WORD_BAG_SQL),
    (T.normalized_transaction_times, T.NORMALIZED_TRANSACTION_TIMES_SQL),
    (T.transaction_quarantine, T.TRANSACTION_QUARANTINE_SQL),
    (T.purpose_rarity_outlier_detection, T.PURPOSE_RARITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(query(spark, folder))
    want = duck_rows(folder, sql)
    assert compare_rows(got, want, rel=1e-7) == []


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_robust_zscore_against_brute_force(spark, request, which):
    import math
    from collections import defaultdict

    from outlierlab.operators.stats import MAD_SCALE

    folder = request.getfixturevalue(which)
    approx = T.approx_transaction_robust_zscore(spark, folder).collect()
    exact = T.transaction_outlier_detection(spark, folder).collect()
    def key(r):
        return (r["transaction_id"], r["customer_id"], r["amount"])

    assert sorted(map(key, approx), key=repr) == sorted(map(key, exact), key=repr)

    groups = defaultdict(list)
    for r in approx:
        groups[r["customer_id"]].append(r)

    def lower_median(xs):
        # Groups here are far smaller than the sketch accuracy, so the sketch is exact:
        # the smallest value with at least half of the values at or below it.
        s = sorted(xs)
        return s[math.ceil(len(s) / 2) - 1]

    for rows in groups.values():
        med = lower_median([r["amount"] for r in rows])
        mad = lower_median([abs(r["amount"] - med) for r in rows])
        for r in rows:
            assert r["median_approx"] == med
            assert r["mad_approx"] == mad
            dev = abs(r["amount"] - med)
            if mad == 0:
                want = math.inf if dev > 0 else None
                assert r["outlier_score"] == want
            else:
                assert math.isclose(r["outlier_score"], dev / (MAD_SCALE * mad), rel_tol=1e-12)
