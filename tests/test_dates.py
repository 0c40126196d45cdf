"""Which texts the ordered date patterns read. Times are compared as text."""

import pytest

from outlierlab.functions.dates import DATE_PATTERNS, format_datetime, parse_datetime, shape

READ = {
    "2017-08-08T04:06:26Z": "08/08/2017 04:06:26",
    "2017-08-08T04:06:26": "08/08/2017 04:06:26",
    "03/04/2017 10:00:00": "03/04/2017 10:00:00",
    "3/4/2017 9:05:00": "03/04/2017 09:05:00",
    "13/04/2017 10:00:00": "04/13/2017 10:00:00",
    "2017/13/02 10:00:00": "02/13/2017 10:00:00",
    "13-02-2017": "02/13/2017 00:00:00",
    "13-Feb-2017 10:00:00": "02/13/2017 10:00:00",
    "13.02.2017": "02/13/2017 00:00:00",
    "2017-02-13 10:00:00.123": "02/13/2017 10:00:00",
    "2017-02-13": "02/13/2017 00:00:00",
    "2017-Feb-13 10:00:00": "02/13/2017 10:00:00",
}
UNREADABLE = [
    "003/04/2017 10:00:00", "2017-02-13 10:00:00.5", "-2017-02-13", "+2017-02-13", "2017-08-08t04:06:26z",
    "02/30/2017 10:00:00", " 03/04/2017 10:00:00", "03/04/2017 10:00:00 UTC", "03/04/2017  10:00:00",
    "2017-02-13\n", "13-Febr-2017 10:00:00", "20170213", "2017-02-13T", "", "N/A", None,
]


def test_texts_are_read_by_the_first_pattern_that_fits(spark):
    df = spark.createDataFrame([(v,) for v in [*READ, *UNREADABLE]], "t string")
    found = {r[0]: r[1] for r in df.select("t", format_datetime(parse_datetime("t"))).collect()}
    assert found == READ | dict.fromkeys(UNREADABLE)


def test_shape_declines_unknown_letters():
    assert shape("EEE, dd MMM yyyy") is None
    assert shape("hh:mm a") is None
    assert all(shape(p) is not None for p in DATE_PATTERNS)


@pytest.mark.parametrize("dob, age", [("5/2/1988", 30), ("05/02/1988", 30), ("005/02/1988", None), ("2/30/1988", None)])
def test_age_takes_one_or_two_digits(spark, dob, age):
    from outlierlab.functions.sql_functions import register_age_function
    from outlierlab.operators.columns import derive_age

    name = register_age_function(spark, "age_of_test", "M/d/yyyy", 2018)
    assert spark.sql(f"SELECT {name}('{dob}')").first()[0] == age
    assert derive_age(spark.createDataFrame([(dob,)], "dob string"), "dob", 2018).first()["age"] == age
