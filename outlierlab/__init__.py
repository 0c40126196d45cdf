"""outlierlab: outlier scoring and text features for tables and event logs on Spark.

The library is a set of functions that take and return Spark DataFrames:

* ``functions``  column expressions (text canonicalization, date parsing, number parsing)
* ``sources``    readers for delimited files, landed line tables, JDBC tables and specs
* ``operators``  table jobs: rules, statistics, scorers, transitions, matching, text features
* ``plans``      spec-driven jobs and named queries over a folder of tables
* ``streaming``  Structured Streaming jobs over arriving files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
