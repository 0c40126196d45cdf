"""Payment queries against their reference statements."""

import pytest

from outlierlab.plans import payments as P
from tests.compare import compare_rows, duck_rows, spark_rows

CASES = [
    (P.payment_bucket_counts, P.PAYMENT_BUCKET_COUNTS_SQL),
    (P.payment_bucket_members, P.PAYMENT_BUCKET_MEMBERS_SQL),
    (P.payment_bucket_labels, P.PAYMENT_BUCKET_LABELS_SQL),
    (P.payment_histogram_score, P.PAYMENT_HISTOGRAM_SCORE_SQL),
    (P.payment_robust_profile, P.PAYMENT_ROBUST_PROFILE_SQL),
    (P.payment_amount_outlier_detection, P.PAYMENT_AMOUNT_OUTLIERS_SQL),
    (P.filter_payments_by_rules, P.FILTER_PAYMENTS_BY_RULES_SQL),
    (P.sanitized_payment_columns, P.SANITIZED_PAYMENT_COLUMNS_SQL),
    (P.payment_dates_normalized, P.PAYMENT_DATES_NORMALIZED_SQL),
    (P.agency_name_similarity_pairs, P.AGENCY_NAME_SIMILARITY_PAIRS_SQL),
    (P.agency_acronym_pairs, P.AGENCY_ACRONYM_PAIRS_SQL),
    (P.agency_fuzzy_buckets, P.AGENCY_FUZZY_BUCKETS_SQL),
    (P.vendor_fuzzy_buckets, P.VENDOR_FUZZY_BUCKETS_SQL),
    (P.payment_bucket_outlier_detection, P.PAYMENT_BUCKET_OUTLIERS_SQL),
    (P.top_rarest_payments, P.TOP_RAREST_PAYMENTS_SQL),
    (P.agency_month_outlier_detection, P.AGENCY_MONTH_OUTLIERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(query(spark, folder))
    want = duck_rows(folder, sql)
    assert compare_rows(got, want, rel=1e-7) == []
