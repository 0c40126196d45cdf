"""Queries over people records: ages from birth-date strings and near-duplicate names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.functions.sql_functions import register_age_function
from outlierlab.operators.matching import similarity_join
from outlierlab.sources.tables import read_table

# Year ages are computed for by default, so that results are reproducible; pass
# ``as_of_year=None`` for the current year.
REFERENCE_YEAR = 2024


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def people_age(spark: SparkSession, data_dir: str, as_of_year: int | None = REFERENCE_YEAR) -> DataFrame:
    """Each person's age from a month-first birth date, via the registered SQL function
    ``age_from_dob`` (the birthday is ignored; invalid or unmatched dates give NULL)."""
    fn = register_age_function(spark, "age_from_dob", "M/d/yyyy", as_of_year)
    return people(spark, data_dir).selectExpr("id", "name", "dob", f"{fn}(dob) AS age")


def people_age_day_first(spark: SparkSession, data_dir: str, as_of_year: int | None = REFERENCE_YEAR) -> DataFrame:
    """Ages from day-first birth dates, the alternative pattern of the age function."""
    fn = register_age_function(spark, "age_from_dob_day_first", "d/M/yyyy", as_of_year)
    return people(spark, data_dir).selectExpr("id", "dob", f"{fn}(dob) AS age")


def normalized_name(c) -> F.Column:
    """Trimmed, runs of blanks made one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def people_name_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct normalized names exactly one edit apart, with the number of
    people rows holding each."""
    names = people(spark, data_dir).select(normalized_name(F.col("name")).alias("name")).filter(F.col("name").isNotNull())
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    pairs = similarity_join(counts, "name", counts, "name", 1)
    pairs = pairs.filter((F.col("l_name") < F.col("r_name")) & (F.col("distance") == 1))
    return pairs.select(
        F.col("l_name").alias("name_a"), F.col("r_name").alias("name_b"), F.col("l_n").alias("n_a"), F.col("r_n").alias("n_b")
    )


# Reference statements (DuckDB, tables registered as views under their names) -----------

PEOPLE_AGE_SQL = """
SELECT id, name, dob, CAST(2024 - year(try_strptime(dob, '%m/%d/%Y')) AS INT) AS age FROM people
"""

PEOPLE_AGE_DAY_FIRST_SQL = """
SELECT id, dob, CAST(2024 - year(try_strptime(dob, '%d/%m/%Y')) AS INT) AS age FROM people
"""

PEOPLE_NAME_NEAR_DUPLICATES_SQL = """
WITH n AS (SELECT lower(regexp_replace(trim(name), '\\s+', ' ', 'g')) AS name, count(*) AS n
           FROM people WHERE name IS NOT NULL GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, a.n AS n_a, b.n AS n_b
FROM n a, n b WHERE a.name < b.name AND levenshtein(a.name, b.name) = 1
"""
