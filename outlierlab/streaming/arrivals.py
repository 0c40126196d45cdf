"""Structured Streaming jobs over files arriving in a landing folder.

Each job reads new files as a stream with a declared schema, tags rows with their
file, and keeps its progress in a checkpoint, so a stop and restart neither loses nor
repeats input:

* arrival rows go to a file sink, which commits each batch exactly once
* per-file scores are written by ``foreachBatch`` into a table partitioned by file with
  dynamic partition overwrite, so re-processing a file replaces its rows
* a landing folder of mixed layouts is scored the same way, each file with every spec of
  the catalog that fits it
* running word counts are kept in the checkpointed state store and the complete
  counts table is overwritten by each batch

Scoring medians and rarities change as rows arrive, so files are scored on their own
and no scoring state is kept beyond the checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from outlierlab.operators.lineage import checkpointed, temporary_tables
from outlierlab.operators.prepare import typed_column
from outlierlab.operators.text import word_count
from outlierlab.plans.detect import detect_outliers, with_file_key
from outlierlab.plans.landing_folder import SCORES, fitting_specs, score_landing_files
from outlierlab.spec import DatasetSpec

log = logging.getLogger(__name__)


def read_arrivals(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    file_col: str = "source_file",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows of files arriving under ``path``. A trigger takes up to so many files
    or bytes, of which one may be given: every trigger has a fixed cost, so many small files
    are better limited by their bytes. When the schema has no
    ``file_col`` (for instance plain delimited files), rows are tagged with the full path
    of the file they came from: files of one name in different folders stay apart."""
    reader = spark.readStream.format(fmt).schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return _tagged(reader.load(path), file_col)


def _tagged(rows: DataFrame, file_col: str) -> DataFrame:
    return rows if file_col in rows.columns else rows.withColumn(file_col, F.col("_metadata.file_path"))


def read_landed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    file_col: str = "source_file",
) -> DataFrame:
    """All files that are under ``path`` now, read and tagged as ``read_arrivals`` does."""
    return _tagged(spark.read.format(fmt).schema(schema).options(**(options or {})).load(path), file_col)


def delimited_options(spec: DatasetSpec) -> dict[str, str]:
    """Reader options for the spec's delimited files: header, separator, values as text."""
    return {"header": "true", "sep": spec.delimiter, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def typed_arrivals(stream: DataFrame, spec: DatasetSpec) -> DataFrame:
    """DATE columns of the spec parsed with the ordered date patterns; others as stored."""
    dates = {c.name: typed_column(stream, c.name, c.data_type) for c in spec.columns if c.is_date}
    return stream.withColumns(dates) if dates else stream


def start_arrival_rows(
    stream: DataFrame, spec: DatasetSpec, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write every arriving row, typed by its spec, to a Parquet file sink."""
    writer = typed_arrivals(stream, spec).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)


def score_per_file(
    rows: DataFrame, spec: DatasetSpec, file_col: str = "source_file", parse_once: bool = False
) -> DataFrame:
    """Score the rows of whole files, every file on its own: statistics, buckets and merged
    spellings use that file's rows only, and copies within a file count once. For
    ``parse_once`` see ``detect_outliers``."""
    scored = detect_outliers(rows, with_file_key(spec, file_col), merge_within=[file_col], parse_once=parse_once)
    return scored.select(file_col, *[c for c in scored.columns if c != file_col])


#: Changed files that are named to the reader, which then opens no others.
NAMED_FILES = 1_000


def rows_of_changed_files(batch: DataFrame, landed: DataFrame, file_col: str) -> DataFrame:
    """The rows in ``landed`` of every file that has rows in ``batch``, whole. Where files
    lie in a folder each, named by ``file_col``, or are tagged with their path, only theirs
    are read."""
    changed = batch.select(file_col).distinct()
    names = [name for (name,) in changed.limit(NAMED_FILES + 1).collect()]
    if len(names) > NAMED_FILES:
        return landed.join(changed, file_col, "left_semi")
    return landed.filter(F.col(file_col).isin(names))


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _replace_files(rows: DataFrame, file_col: str, output: str) -> None:
    """Write rows into their files' partitions of ``output``, in place of what is there. The
    rows of a file are brought together first, else every task would write a piece of every
    file; a very large file is still shared by several tasks."""
    writer = rows.hint("rebalance", F.col(file_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(file_col).parquet(output)


#: Files whose reports one task writes.
REPORTS_PER_TASK = 50


def _replace_reports(reports: DataFrame, file_col: str, output: str) -> None:
    """As ``_replace_files`` for a stored table with one row per file. Such rows are so small
    that Spark would give all of them to one task, which then writes every file in turn."""
    tasks = 1 + reports.count() // REPORTS_PER_TASK
    writer = reports.repartition(tasks, file_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(file_col).parquet(output)


def start_per_file_scoring(
    stream: DataFrame,
    landed: Callable[[], DataFrame],
    spec: DatasetSpec,
    output: str,
    checkpoint: str,
    file_col: str = "source_file",
    available_now: bool = True,
) -> StreamingQuery:
    """Score each arriving file on its own and write its rows into the file's partition
    of ``output``; a file processed again after a restart replaces its partition.

    A file's rows may arrive in several pieces and triggers. So a batch only tells which
    files have changed; their rows are read again, whole, from ``landed``, which returns
    the folder's present contents as a table (see ``read_landed``). Other files are not read
    if each lies in a folder named by ``file_col`` or is tagged with its path."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            rows = rows_of_changed_files(batch, landed(), file_col)
            _replace_files(score_per_file(rows, spec, file_col, parse_once=True), file_col, output)

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def start_landing_folder_scoring(
    stream: DataFrame,
    landed: Callable[[], DataFrame],
    specs: DataFrame,
    output: str,
    files_output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score the files arriving in a folder of mixed layouts, each alone and with every spec
    that fits it. ``stream`` and ``landed`` (see ``start_per_file_scoring``) hold the files'
    lines: ``file_path, line_no, line``.

    Scores go to ``output``; read them with ``read_landing_scores``. ``files_output`` gets a
    row per file with its profile, the specs that ``fits`` it, and what is wrong about the
    others; files that no spec fits are also logged. A file that is processed again, or has
    changed, replaces its rows in both."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            lines = checkpointed(rows_of_changed_files(batch, landed(), "file_path").select("file_path", "line_no", "line"))
            files = checkpointed(fitting_specs(lines, specs))
            scores = score_landing_files(lines, specs, files)
            # A row without a spec stands for the file itself, so that a file without any
            # scores now still replaces those it had.
            _replace_files(scores.unionByName(lines.select("file_path").distinct(), allowMissingColumns=True), "file_path", output)
            _replace_reports(files, "file_path", files_output)
            unfit = files.filter(F.size("fits") == 0)
            log.info("batch %d: no spec fits %d files, among them %s", epoch_id, unfit.count(), [r[0] for r in unfit.select("file_path").take(10)])

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_landing_scores(spark: SparkSession, output: str) -> DataFrame:
    """What ``start_landing_folder_scoring`` wrote: ``file_path, spec_name, line_no,
    record_id, category, outlier_score``."""
    scores = spark.read.schema(SCORES).parquet(output).filter(F.col("spec_name").isNotNull())
    return scores.select("file_path", *[c for c in scores.columns if c != "file_path"])


def start_running_word_count(
    stream: DataFrame, col: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep case-insensitive word counts of an arriving text column in the checkpointed
    state and overwrite the complete counts table at ``output`` after every batch."""

    def write_batch(counts: DataFrame, epoch_id: int) -> None:
        counts.write.mode("overwrite").parquet(output)

    writer = word_count(stream, col).writeStream.outputMode("complete").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now)
