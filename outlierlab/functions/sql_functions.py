"""SQL functions for SQL users, registered as SQL-bodied temporary functions.

The bodies are Spark SQL expressions, so calls are inlined into the plan and run in
generated code like any built-in; there is no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from outlierlab.functions.dates import shape
from outlierlab.functions.numbers import PLAIN_DECIMAL

_PLAIN = PLAIN_DECIMAL.replace("\\", "\\\\")

_NUM = f"trim(x) RLIKE '{_PLAIN}'"

# Spark does not allow a SQL function to be called on a lambda variable, so the number
# check is spelled out inside the array bodies.
ZSCORE_FUNCTIONS = (
    # Mean of the plain decimal texts of an array; NULL for none.
    f"""CREATE OR REPLACE TEMPORARY FUNCTION array_mean(xs ARRAY<STRING>) RETURNS DOUBLE
        RETURN try_divide(
          aggregate(filter(xs, x -> {_NUM}), 0D, (acc, x) -> acc + cast(trim(x) AS DOUBLE)),
          size(filter(xs, x -> {_NUM})))""",
    # Population standard deviation of the plain decimal texts of an array, given their
    # mean; exactly 0 when all are equal, whatever the mean's rounding. The mean is carried
    # along, as an expression given for it would be computed anew for every element.
    f"""CREATE OR REPLACE TEMPORARY FUNCTION array_stddev(xs ARRAY<STRING>, mean DOUBLE) RETURNS DOUBLE
        RETURN CASE
          WHEN array_min(transform(filter(xs, x -> {_NUM}), x -> cast(trim(x) AS DOUBLE)))
             = array_max(transform(filter(xs, x -> {_NUM}), x -> cast(trim(x) AS DOUBLE))) THEN 0D
          ELSE sqrt(try_divide(
            aggregate(
              filter(xs, x -> {_NUM}), named_struct('total', 0D, 'mean', mean),
              (acc, x) -> named_struct('total', acc.total + pow(cast(trim(x) AS DOUBLE) - acc.mean, 2), 'mean', acc.mean),
              acc -> acc.total),
            size(filter(xs, x -> {_NUM})))) END""",
    # Signed z-score of an amount text; NULL when it is not a number or the deviation is 0.
    f"""CREATE OR REPLACE TEMPORARY FUNCTION zscore(x STRING, mean DOUBLE, sd DOUBLE) RETURNS DOUBLE
        RETURN CASE WHEN {_NUM} AND sd > 0 THEN (cast(trim(x) AS DOUBLE) - mean) / sd END""",
)


def register_zscore_functions(spark: SparkSession) -> None:
    """Register ``array_mean``, ``array_stddev`` and ``zscore`` for SQL use in this session."""
    for stmt in ZSCORE_FUNCTIONS:
        spark.sql(stmt)


def register_age_function(
    spark: SparkSession, name: str = "age_from_dob", pattern: str = "M/d/yyyy", as_of_year: int | None = None
) -> str:
    """Register ``name(dob STRING) -> INT``: the as-of year minus the birth year, the
    birthday ignored. ``dob`` must match ``pattern`` in full and be a valid date, else
    NULL. The as-of year defaults to the current year."""
    year = str(int(as_of_year)) if as_of_year is not None else "year(current_date())"
    pat = pattern.replace("'", "''")
    texts = shape(pattern)
    fits = f"dob RLIKE r'{texts}'" if texts and "'" not in texts else "true"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(dob STRING) RETURNS INT
            RETURN CASE WHEN {fits} THEN {year} - year(try_to_timestamp(dob, '{pat}')) END"""
    )
    return name
