"""The outlier job on a folder of delivered files: read, check, keep the latest, score, store.

Deliveries overlap: a record may be sent again, corrected, in a later file. The job reads all
files of a folder in one pass, keeps each record's latest version, and scores those as one
dataset. What doesn't fit the columns or their types goes to a quarantine table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.functions.numbers import parse_written_double
from outlierlab.operators.lineage import checkpointed, temporary_tables
from outlierlab.operators.prepare import latest_versions, role_columns, typed_column
from outlierlab.plans import duck_sql as _d
from outlierlab.plans.detect import prepare, score_prepared
from outlierlab.sources.tables import BAD_LINE, read_delimited_folder, save_by_category
from outlierlab.spec import ColumnSpec, DatasetSpec, SpecError


def typed_with_faults(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Text columns of the spec given their types, and ``faults``: ``field_count``, or
    ``<column>_invalid`` for text that can't be read as its type, which becomes NULL."""
    missing = [c.name for c in spec.columns if c.name not in rows.columns]
    if missing:
        raise SpecError(f"spec {spec.spec_name!r}: the files lack columns {missing}")
    types = {c.name: parse_written_double(c.name) if c.data_type == "DOUBLE" else typed_column(rows, c.name, c.data_type) for c in spec.columns}
    invalid = [
        F.when((F.trim(name) != "") & typed.isNull(), F.lit(f"{name}_invalid")) for name, typed in types.items()
    ]
    faults = F.array_compact(F.array(F.when(F.col(BAD_LINE).isNotNull(), F.lit("field_count")), *invalid))
    return rows.withColumn("faults", faults).withColumns(types)


def score_latest(rows: DataFrame, spec: DatasetSpec, version: str) -> DataFrame:
    """The latest version of each record scored by its spec, with ``version`` beside the
    score. A record whose latest version fails a rule gives no row."""
    latest = latest_versions(rows.filter(F.col(spec.identifier).isNotNull()), spec.identifier, version)
    prepared = prepare(latest, spec, dedupe=False, columns=[*role_columns(spec), version])
    record = ColumnSpec("__record", "STRING", identifier=True)
    by_record = replace(spec, columns=(record, *[replace(c, identifier=False) for c in spec.columns]))
    scored = score_prepared(prepared.withColumn("__record", F.struct(spec.identifier, version)), by_record)
    of = "to_event_id" if spec.scorer() == "transitions" else "__record"
    rest = [c for c in scored.columns if c not in (of, "from_event_id")]
    return scored.select(f"{of}.*", *rest)


def score_file_folder(
    spark: SparkSession, folder: str, spec: DatasetSpec, table: str, output: str, quarantine: str, version: str = "source_file"
) -> DataFrame:
    """Entry point: score the delimited files in ``folder``, which lie in subfolders
    ``<version>=<file name>``, and store the scores in ``output`` as table ``table``, laid out
    by category. Lines that don't fit the columns or types are kept in ``quarantine``, whole,
    with their faults. Those with unreadable values still count, with NULL for these; those
    with too few or too many fields don't. Returns the stored table."""
    with temporary_tables(spark):
        files = read_delimited_folder(spark, folder, spec.delimiter)
        record = F.coalesce(BAD_LINE, F.to_csv(F.struct(*[c for c in files.columns if c not in (BAD_LINE, version)]), {"sep": spec.delimiter}))
        rows = checkpointed(typed_with_faults(files.withColumn("__line", record), spec))
        bad = rows.filter(F.size("faults") > 0).select(version, F.col("__line").alias("line"), "faults")
        bad.write.mode("overwrite").parquet(quarantine)
        good = rows.filter(F.col(BAD_LINE).isNull()).drop(BAD_LINE, "__line", "faults")
        save_by_category(score_latest(good, spec, version), spec.categories, table, output)
    return spark.table(table)


# Reference statement (DuckDB, tables registered as views under their names) ------------

LATEST_PAYMENT_AMOUNTS_SQL = f"""
WITH latest AS (SELECT DISTINCT ON (payment_id) * FROM payment_arrivals ORDER BY payment_id, source_file DESC),
kept AS (SELECT payment_id, source_file, {_d.canonical('agency_name')} AS agency_name, amount FROM latest WHERE amount IS NOT NULL),
med AS (SELECT agency_name, median(amount) AS m FROM kept GROUP BY agency_name),
dev AS (SELECT k.*, abs(k.amount - med.m) AS d FROM kept k JOIN med ON k.agency_name IS NOT DISTINCT FROM med.agency_name),
mad AS (SELECT agency_name, median(d) AS mad FROM dev GROUP BY agency_name)
SELECT dev.payment_id, dev.source_file, dev.agency_name, dev.amount, {_d.robust('dev.d', 'mad.mad')} AS outlier_score
FROM dev JOIN mad ON dev.agency_name IS NOT DISTINCT FROM mad.agency_name
"""
