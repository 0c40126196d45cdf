"""Preparing a table for scoring: types, rules, standardization, names, copies.

The order of a spec-driven job is: give declared types, keep rows that pass the
rules, canonicalize text, score. Everything here is a native expression, so Spark
prunes unused columns and keeps the work inside generated code.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierlab.functions.dates import parse_datetime
from outlierlab.functions.numbers import parse_boolean, parse_decimal, parse_integer
from outlierlab.functions.text import canonical_text
from outlierlab.spec import DatasetSpec, SpecError


def typed_column(df: DataFrame, name: str, data_type: str) -> Column:
    """Column ``name`` given the logical type ``data_type``.

    Text is parsed leniently: a value that does not fit the type becomes NULL.
    """
    src = df.schema[name].dataType
    col = F.col(name)
    is_text = isinstance(src, T.StringType)
    if data_type in ("STRING", "NULL"):
        return col if is_text else col.cast("string")
    if data_type == "DOUBLE":
        return parse_decimal(col) if is_text else col.cast("double")
    if data_type == "BIGINT":
        return parse_integer(col) if is_text else col.try_cast("bigint")
    if data_type in ("DATE", "TIMESTAMP"):
        if is_text:
            return parse_datetime(col)
        if isinstance(src, T.TimestampType):
            return col
        return col.cast("timestamp")
    if data_type == "BOOLEAN":
        return parse_boolean(col) if is_text else col.cast("boolean")
    raise SpecError(f"unknown data type {data_type!r}")


def conform_types(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Give every column named in the spec its declared type; other columns pass through."""
    missing = [c.name for c in spec.columns if c.name not in df.columns]
    if missing:
        raise SpecError(f"spec {spec.spec_name!r}: table lacks columns {missing}")
    return df.withColumns({c.name: typed_column(df, c.name, c.data_type) for c in spec.columns})


def _blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def spec_faults(df: DataFrame, spec: DatasetSpec) -> Column:
    """Why a row of text columns doesn't fit the spec, as an array in the order of the
    spec's columns: ``<column>_missing`` where a column with a role or a type other than
    STRING is blank, ``<column>_invalid`` where other text can't be read as its type.
    Identifiers are not checked."""
    faults = []
    for c in sorted(spec.columns, key=lambda c: c.position):
        typed = c.data_type not in ("STRING", "NULL")
        if c.identifier or not (typed or c.categorical or c.state or c.feature):
            continue
        blank = _blank(F.col(c.name))
        faults.append(F.when(blank, F.lit(f"{c.name}_missing")))
        if typed:
            unread = ~blank & typed_column(df, c.name, c.data_type).isNull()
            faults.append(F.when(unread, F.lit(f"{c.name}_invalid")))
    return F.filter(F.array(*faults), lambda fault: fault.isNotNull())


def file_measures(df: DataFrame, spec: DatasetSpec, file_col: str = "source_file") -> DataFrame:
    """What tells whether an arrived file is whole: one row ``file_col, measure, value`` for its
    ``row count`` and for every column of the spec, with the share of the file's rows in which
    that column is missing (blank) or can't be read as its type."""
    measures = [F.count(F.lit(1)).cast("double").alias("row count")]
    for c in spec.columns:
        unread = typed_column(df, c.name, c.data_type).isNull()
        if isinstance(df.schema[c.name].dataType, T.StringType):
            unread = unread | _blank(F.col(c.name))
        measures.append((F.count_if(unread) / F.count(F.lit(1))).alias(c.name))
    files = df.groupBy(F.col(file_col).alias("__file")).agg(*measures)
    return files.unpivot("__file", None, "measure", "value").withColumnRenamed("__file", file_col)


def rules_condition(rules: Iterable[str] | None) -> Column:
    """One condition that is TRUE only when every SQL rule is TRUE (NULL counts as false)."""
    rules = list(rules or [])
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.coalesce(F.expr(r), F.lit(False)) for r in rules])


def apply_rules(df: DataFrame, rules: Iterable[str] | None) -> DataFrame:
    """Keep rows for which every Spark SQL rule is TRUE; FALSE or NULL drops a row and
    no rules keep all rows. Each rule is its own filter, so Catalyst pushes the parts it
    can into the scan."""
    for r in rules or []:
        df = df.filter(F.expr(r))
    return df


def rule_counts(df: DataFrame, rules: Iterable[str] | None) -> DataFrame:
    """Row counts before and after the rules, in one pass over the table."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(rules_condition(rules)).alias("rows_after"),
    )


def standardize(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Canonicalize STRING columns that are features or categories (unless the spec
    turns it off for a column). DATE columns are already timestamps after
    :func:`conform_types`; identifiers and other columns pass unchanged."""
    cols = {
        c.name: canonical_text(F.col(c.name))
        for c in spec.columns
        if c.data_type == "STRING" and (c.feature or c.categorical) and not c.identifier and c.standardize
    }
    return df.withColumns(cols) if cols else df


def role_columns(spec: DatasetSpec) -> list[str]:
    """The identifier, category, state and feature columns, in spec order."""
    return [c.name for c in spec.columns if c.identifier or c.categorical or c.state or c.feature]


def select_roles(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Keep the columns that have a role."""
    return df.select(*role_columns(spec))


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``, of several equal ones the
    greatest row. Partial results combine before the shuffle, however many versions a key has."""
    rest = F.struct(version, *[c for c in df.columns if c not in (key, version)])
    return df.groupBy(key).agg(F.max(rest).alias("__latest")).select(key, "__latest.*")


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename columns by a name-to-name mapping, or by position from a list of names."""
    if isinstance(mapping, Mapping):
        return df.withColumnsRenamed(dict(mapping))
    return df.toDF(*mapping)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace each space, '(' and ')' in column names with '_'; case is kept.

    Raises ``SpecError`` when two names would become equal."""
    new = [re.sub(r"[ ()]", "_", c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise SpecError(f"columns {seen[n]!r} and {old!r} would both be named {n!r}")
        seen[n] = old
    return df.toDF(*new)


def partition_by_category(df: DataFrame, by: Sequence[str] = (), n: int | None = None) -> DataFrame:
    """Lay rows out for writing: hash-partition by the categories, or merge into ``n``
    partitions without a shuffle when no category is given."""
    if by:
        return df.repartition(n, *by) if n else df.repartition(*by)
    return df.coalesce(n or 1)
