"""Scoring a landing folder whose files have different layouts.

Every file is profiled, compared with the specs of the catalog, and scored on its own with
each spec that fits it. Files are only told apart by a column, so any number of them is
scored by the same few jobs, one per spec.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierlab.operators.landing import draft_schemas, file_column, landed_records, match_specs
from outlierlab.operators.lineage import checkpointed
from outlierlab.operators.prepare import apply_rules, conform_types, standardize, typed_column
from outlierlab.plans.detect import score_prepared
from outlierlab.spec import ColumnSpec, DatasetSpec, specs_from_table

SCORES = "file_path string, spec_name string, line_no int, record_id string, category string, outlier_score double"

_TEXT = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"")
_NAME = re.compile(r"`([^`]+)`|([^\W\d]\w*)")


def names_in_rules(rules: Iterable[str]) -> list[str]:
    """Every name in SQL rules, in lower case: all of their columns, and also keywords and
    functions."""
    names = (quoted or plain for rule in rules for quoted, plain in _NAME.findall(_TEXT.sub(" ", rule)))
    return sorted({name.lower() for name in names})


def fitting_specs(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per file: ``file_path, delimiter, record_schema`` as profiled, ``fits`` with
    the names of the specs it can be scored with, and ``misfits`` with what is wrong about
    the others that share a column with it (``spec_name, delimiter_fits, missing, mistyped``)."""
    drafts = checkpointed(draft_schemas(lines))
    checked = match_specs(drafts, specs)
    misfit = F.struct("spec_name", "delimiter_fits", "missing", "mistyped")
    per_file = checked.groupBy("file_path").agg(
        F.sort_array(F.collect_list(F.when(F.col("usable"), F.col("spec_name")))).alias("fits"),
        F.sort_array(F.collect_list(F.when(~F.col("usable"), misfit))).alias("misfits"),
    )
    files = drafts.join(per_file, "file_path", "left")
    nothing = lambda c: F.coalesce(c, F.array().cast(files.schema[c].dataType))
    return files.withColumns({c: nothing(c) for c in ("fits", "misfits")})


def score_records(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Prepared records of many files scored, each file alone: ``file_path, line_no,
    record_id, category, outlier_score``, one row per record, or per transition with its
    later record.

    ``rows`` has the spec's columns, and ``__file, __line, __id`` for the record's file, line
    and identifier as text. Repeated identifiers are told apart, and events at one time
    ordered, by the line."""
    identifier = F.col(f"`{spec.identifier}`") if spec.identifier else F.lit(None).cast("string")
    rows = rows.withColumn("__record", F.struct(identifier.alias("identifier"), "__line", "__id"))
    record = ColumnSpec("__record", "STRING", identifier=True)
    file = ColumnSpec("__file", "STRING", categorical=True, standardize=False)
    by_file = replace(spec, columns=(record, file, *[replace(c, identifier=False) for c in spec.columns]))
    scored = score_prepared(rows, by_file, merge_within=["__file"])
    of = "to_event_id" if spec.scorer() == "transitions" else "__record"
    names = [F.col(f"`{c}`").cast("string") for c in spec.categories]
    category = names[0] if len(names) == 1 else F.concat_ws("|", *names) if names else F.lit(None).cast("string")
    return scored.select(
        F.col("__file").alias("file_path"),
        F.col(f"{of}.__line").alias("line_no"),
        F.col(f"{of}.__id").alias("record_id"),
        category.alias("category"),
        F.col("outlier_score").cast("double"),
    )


def score_files_by_spec(lines: DataFrame, files: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The records of the given files that pass the spec's rules, scored by the spec, each
    file alone and repeated records included. ``files`` holds ``file_path, delimiter,
    record_schema`` of files that the spec fits.

    Rules may also name other columns of a file, in lower case with ``_`` for blanks and
    brackets; they have the types of the file's profile, and are NULL where it lacks them."""
    own = {c.name.lower() for c in spec.columns}
    others = [name for name in names_in_rules(spec.rules) if name not in own]
    names = [c.name for c in spec.columns] + others
    place = {name: f"c{i}" for i, name in enumerate(names)}
    files = files.select("file_path", "delimiter", *[file_column(name).alias(place[name]) for name in names])
    rows = checkpointed(landed_records(lines, files, list(place.values())))

    # At most five types per column that a rule names, however many files there are.
    kinds = [{}]
    if others:
        types = [F.col("types")[place[name]].alias(name) for name in others]
        kinds = [found.asDict() for found in rows.select(*types).distinct().collect()]
    parts = []
    for kind in kinds:
        part = rows
        for name, data_type in kind.items():
            part = part.filter(F.col("types")[place[name]].eqNullSafe(F.lit(data_type)))
        record_id = F.col(place[spec.identifier]) if spec.identifier else F.lit(None).cast("string")
        text = [F.col(place[name]).alias(name) for name in names]
        part = part.select(F.col("file_path").alias("__file"), F.col("line_no").alias("__line"), record_id.alias("__id"), *text)
        part = part.withColumns({name: typed_column(part, name, data_type or "STRING") for name, data_type in kind.items()})
        parts.append(apply_rules(conform_types(part, spec), spec.rules).drop(*others))
    if not parts:
        return lines.sparkSession.createDataFrame([], SCORES).drop("spec_name")
    return score_records(standardize(reduce(DataFrame.unionByName, parts), spec), spec)


def score_landing_files(lines: DataFrame, specs: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Every landed file scored alone with each spec that fits it: ``file_path, spec_name,
    line_no, record_id, category, outlier_score``. ``files`` is what :func:`fitting_specs`
    says about them, if that is known already."""
    files = checkpointed(fitting_specs(lines, specs)) if files is None else files
    needed = [name for (name,) in files.select(F.explode("fits")).distinct().collect()]
    scored = lines.sparkSession.createDataFrame([], SCORES)
    for spec in specs_from_table(specs, needed):
        fitting = files.filter(F.array_contains("fits", spec.spec_name))
        part = score_files_by_spec(lines, fitting, spec).withColumn("spec_name", F.lit(spec.spec_name))
        scored = scored.unionByName(part)
    return scored
