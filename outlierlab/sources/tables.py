"""Reading tables: Parquet folders, delimited files, text lines and in-memory rows.

Delimited files are read by Spark's CSV source, so a folder of any number of files is
split across tasks and column pruning reaches the reader. A spec-typed read declares
every column as a string first (no inference pass over the data) and then gives the
spec's types with the same lenient parsers the outlier job uses.
"""

from __future__ import annotations

import os
from typing import Any, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierlab.operators.prepare import conform_types
from outlierlab.spec import DatasetSpec


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


#: Tasks that write one category, when a table is laid out by categories.
TASKS_PER_CATEGORY = 8

# Values are read as stored: surrounding blanks are data to be cleaned by the jobs.
AS_STORED = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A delimited file (or folder of files) with a header line; every column a string."""
    return spark.read.options(**AS_STORED).csv(path, header=True, sep=sep, inferSchema=False)


def read_csv_headerless(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """A delimited file without a header, with caller-given column names and types
    inferred by Spark (one extra pass over the data)."""
    return spark.read.options(**AS_STORED).csv(path, header=False, sep=sep, inferSchema=True).toDF(*names)


def spec_string_schema(spec: DatasetSpec) -> T.StructType:
    """The spec's columns in position order, all strings."""
    cols = sorted(spec.columns, key=lambda c: c.position)
    return T.StructType([T.StructField(c.name, T.StringType(), True) for c in cols])


def read_with_spec(spark: SparkSession, path: str, spec: DatasetSpec, header: bool = True) -> DataFrame:
    """A delimited file read with the spec's delimiter and columns, typed by the spec.

    Values that do not fit their declared type become NULL rather than failing the job.
    """
    raw = spark.read.options(**AS_STORED).csv(
        path, header=header, sep=spec.delimiter, schema=spec_string_schema(spec), enforceSchema=True
    )
    return conform_types(raw, spec)


# Delimited files from which every value comes back as it was: NULL is an empty field and an
# empty text a quoted one, and quotes, separators and line ends stand inside quotes.
EXACT_TEXT = AS_STORED | {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n"}

#: Column with the raw line where its number of fields is not the header's, else NULL.
BAD_LINE = "bad_line"


def write_delimited_folder(df: DataFrame, path: str, sep: str, file_col: str, mode: str = "append") -> None:
    """Write rows as delimited files with a header, those of each ``file_col`` into a
    subfolder of their own."""
    writer = df.repartition(file_col).write.mode(mode).partitionBy(file_col)
    writer.options(**EXACT_TEXT).csv(path, sep=sep)


def read_delimited_folder(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """All delimited files under ``path`` in one pass, every column as text, with the names
    of the subfolders as columns and ``bad_line``. The files need the same header; others
    fail the job. As text may hold line ends, a file is read by one task: large deliveries
    should come in several pieces."""
    # The reader marks empty fields with this value, which keeps quoted empty texts apart.
    reader = spark.read.options(**EXACT_TEXT, sep=sep, multiLine="true", nullValue="\0")
    columns = reader.csv(path).columns
    # Names of subfolders follow the files' own columns; they stay text as well.
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, BAD_LINE]])
    # Without pruning, every line is checked for its number of fields.
    return reader.options(columnNameOfCorruptRecord=BAD_LINE, columnPruning="false").schema(schema).csv(path)


def save_by_category(df: DataFrame, by: Sequence[str], table: str, path: str, buckets: int = 64, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` as the catalog's table ``table``, laid out by ``by``: reading
    one category opens only its bucket's files, and grouping the table by category needs no
    shuffle. A large category is written by several tasks."""
    share = F.pmod(F.xxhash64(*df.columns), F.lit(TASKS_PER_CATEGORY))
    rows = df.repartition(buckets, *by, share)
    rows.write.mode(mode).option("path", path).bucketBy(buckets, *by).sortBy(*by).saveAsTable(table)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in column ``value``."""
    return spark.read.text(path)


def table_from_rows(spark: SparkSession, rows: Iterable[Sequence[Any]], schema: T.StructType | str) -> DataFrame:
    """A small table from rows held by the caller, such as a lookup list to join."""
    return spark.createDataFrame(list(rows), schema)
