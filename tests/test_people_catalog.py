"""People and catalog queries against their reference statements."""

import pytest

from outlierlab.plans import catalog as K
from outlierlab.plans import people as P
from tests.compare import compare_rows, duck_rows, spark_rows

CASES = [
    (P.people_age, P.PEOPLE_AGE_SQL),
    (P.people_age_day_first, P.PEOPLE_AGE_DAY_FIRST_SQL),
    (P.people_name_near_duplicates, P.PEOPLE_NAME_NEAR_DUPLICATES_SQL),
    (K.rule_pass_counts, K.RULE_PASS_COUNTS_SQL),
    (K.spec_outlier_detection_all, K.SPEC_OUTLIER_DETECTION_ALL_SQL),
    (K.arrived_file_outlier_detection, K.ARRIVED_FILE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert compare_rows(spark_rows(query(spark, folder)), duck_rows(folder, sql), rel=1e-7) == []


def test_age_examples(spark):
    from outlierlab.functions.sql_functions import register_age_function

    register_age_function(spark, "age_md", "M/d/yyyy", 2024)
    register_age_function(spark, "age_dm", "d/M/yyyy", 2024)
    got = spark.sql(
        "SELECT dob, age_md(dob) AS a, age_dm(dob) AS b FROM VALUES ('05/02/1988'), ('16/04/1986'), "
        "('29/02/1987'), (' 05/02/1988'), ('1988-02-05'), (''), (NULL) AS t(dob)"
    ).collect()
    assert [(r.a, r.b) for r in got] == [(36, 36), (None, 38), (None, None), (None, None), (None, None), (None, None), (None, None)]
