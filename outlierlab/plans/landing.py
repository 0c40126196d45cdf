"""Queries over the landing folder's lines: delimiters, type profiles, draft specs,
cells of known layouts, line quarantine and parsed transactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.operators.joins import attach_scores
from outlierlab.operators.landing import (
    detect_delimiters,
    draft_schemas,
    landed_records,
    match_specs,
    parse_headerless,
    parse_with_header,
    profile_types,
    quarantine_lines,
    split_cells,
)
from outlierlab.operators.lineage import checkpointed
from outlierlab.operators.prepare import conform_types, standardize
from outlierlab.plans import duck_sql as _d
from outlierlab.plans.detect import (
    SPEC_TABLE,
    detect_outliers,
    load_spec,
    unified_scores,
)
from outlierlab.plans.landing_folder import score_records
from outlierlab.sources.tables import read_table
from outlierlab.spec import ColumnSpec, DatasetSpec


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def detect_file_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field separator of every landed file."""
    return detect_delimiters(raw_files(spark, data_dir))


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type votes and a type per landed file and column position."""
    return profile_types(raw_files(spark, data_dir))


def draft_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draft column spec per landed file, roles unset."""
    return draft_schemas(raw_files(spark, data_dir))


def write_draft_schema_catalog(spark: SparkSession, data_dir: str, output: str, mode: str = "overwrite") -> None:
    """Entry point: profile the landed files of ``data_dir`` and write one JSON draft
    spec per landed file (one JSON record each) to ``output``."""
    draft_schema_catalog(spark, data_dir).write.mode(mode).json(output)


def split_delimited_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every landed file with a header and a known separator."""
    return split_cells(raw_files(spark, data_dir))


def headerless_typed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless people files read with the names id, name, dob; id as an integer."""
    lines = raw_files(spark, data_dir).filter(F.col("file_path").endswith("people_nohdr.csv"))
    rows = parse_headerless(lines, ["id", "name", "dob"], ",")
    return rows.withColumn("id", F.col("id").try_cast("bigint"))


def landing_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose field count differs from their file's header."""
    return quarantine_lines(raw_files(spark, data_dir))


def write_line_quarantine(spark: SparkSession, data_dir: str, output: str, mode: str = "overwrite") -> None:
    """Entry point: write quarantined landing lines to a separate table at ``output``."""
    landing_line_quarantine(spark, data_dir).write.mode(mode).parquet(output)


TXN_SPEC = "txn_amount"


def _transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_files(spark, data_dir).filter(F.col("file_path").endswith("txn.psv"))


def landing_transactions_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transaction files parsed into rows typed by their spec."""
    spec = load_spec(spark, data_dir, TXN_SPEC)
    parsed = parse_with_header(_transaction_lines(spark, data_dir), spec.delimiter, [c.name for c in spec.columns])
    return conform_types(parsed, spec)


def score_landed_lines(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Every line that the spec's rules keep, its fields as they stand in the file, with
    its ``outlier_score``. All files are scored together and every line counts, repeats
    included. An empty field is NULL. Files whose header doesn't hold each of the spec's
    columns once give no rows."""
    names = [c.name for c in spec.columns]
    rows = parse_with_header(lines, spec.delimiter, names, complete=True)
    rows = rows.withColumns({n: F.when(F.col(n) != "", F.col(n)) for n in names})
    rows = rows.withColumn("line_key", F.concat_ws(":", F.col("line_no").cast("string"), "file_path"))
    # The line, not the record's own identifier, tells rows apart.
    key = ColumnSpec(name="line_key", data_type="STRING", identifier=True)
    by_line = replace(spec, columns=(key, *[replace(c, identifier=False) for c in spec.columns]))
    scores = unified_scores(detect_outliers(rows, by_line, dedupe=False), by_line)
    scores = scores.select(F.col("record_id").alias("line_key"), "outlier_score")
    return attach_scores(rows, scores, "line_key").select("file_path", "line_no", *names, "outlier_score")


def landed_transaction_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transaction lines in full, each with its robust score (spec txn_amount)."""
    return score_landed_lines(_transaction_lines(spark, data_dir), load_spec(spark, data_dir, TXN_SPEC))


def landed_file_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which specs of the catalog each landed file can be scored with, and which columns
    are missing or mistyped for the others."""
    drafts = checkpointed(draft_schemas(raw_files(spark, data_dir)))
    return match_specs(drafts, read_table(spark, data_dir, SPEC_TABLE))


@dataclass(frozen=True)
class RoleMarks:
    """What a user says about the columns of all files whose name ends in ``suffix``.
    With a ``state``, the files are time series and ``features`` holds their time."""

    suffix: str
    identifier: str
    category: str
    features: tuple[str, ...]
    state: str | None = None

    def columns(self) -> dict[str, str]:
        """Role to column name."""
        roles = {"identifier": self.identifier, "category": self.category}
        roles |= {f"feature{i}": name for i, name in enumerate(self.features)}
        return roles | ({"state": self.state} if self.state else {})

    def spec(self, types: dict[str, str]) -> DatasetSpec:
        """The spec of files whose marked columns have these types."""

        def column(role: str) -> ColumnSpec:
            # A textual state is standardized like a feature.
            feature = role.startswith("feature") or role == "state" and types[role] == "STRING"
            return ColumnSpec(
                role, types[role], identifier=role == "identifier", categorical=role == "category", feature=feature, state=role == "state"
            )

        columns = tuple(column(role) for role in self.columns())
        return DatasetSpec(self.suffix, self.suffix, columns, time_series=self.state is not None)


LANDING_MARKS = (
    RoleMarks("txn.psv", "transaction_id", "customer_id", ("amount",)),
    RoleMarks("payments.tsv", "Payment ID", "Agency Name", ("Amount",)),
    RoleMarks("memory.csv", "event_id", "process_id", ("timestamp",), state="memory_consumption"),
)


def score_drafted_files(lines: DataFrame, marks: RoleMarks) -> DataFrame:
    """Landed files scored, each alone, with the column types their own profile gives and
    the roles that ``marks`` names: ``file_path, line_no, record_id, category,
    outlier_score``, one row per record, or per transition with its later record.

    The types pick the scorer. Files without exactly one column of each marked name give
    no rows, nor do time series whose time column holds no dates."""
    lines = lines.filter(F.col("file_path").endswith(marks.suffix))
    roles = marks.columns()

    def the_one(name: str):
        held = F.filter("record_schema", lambda c: c["name"] == name)
        return F.when(F.size(held) == 1, F.get(held, F.lit(0)))

    files = draft_schemas(lines).select("file_path", "delimiter", *[the_one(n).alias(r) for r, n in roles.items()])
    for role in roles:
        files = files.filter(F.col(role).isNotNull())
    files = checkpointed(files)
    rows = checkpointed(landed_records(lines, files, list(roles)))
    types = F.struct(*[F.col(r)["data_type"].alias(r) for r in roles])

    scored = rows.select("file_path", "line_no", F.col("identifier").alias("record_id"), F.col("category"), F.lit(0.0).alias("outlier_score")).limit(0)
    # At most five types per marked column, however many files there are.
    for (kinds,) in files.select(types.alias("types")).distinct().collect():
        spec = marks.spec(kinds.asDict())
        if spec.time_series and spec.time_column is None:
            continue
        same = F.lit(True)
        for role, kind in kinds.asDict().items():
            same &= F.col("types")[role] == kind
        same_types = rows.filter(same).withColumn("__id", F.col("identifier"))
        typed = standardize(conform_types(same_types, spec), spec).withColumnsRenamed({"file_path": "__file", "line_no": "__line"})
        scored = scored.union(score_records(typed, spec))
    return scored


def draft_spec_scoring(
    spark: SparkSession, data_dir: str, marks: Sequence[RoleMarks] = LANDING_MARKS
) -> DataFrame:
    """Landed files scored by their draft specs once a user has marked column roles."""
    parts = [score_drafted_files(raw_files(spark, data_dir), m) for m in marks]
    return reduce(DataFrame.union, parts)


def write_draft_spec_scores(spark: SparkSession, data_dir: str, output: str, mode: str = "overwrite") -> None:
    """Entry point: score landed files by their draft specs into a table at ``output``."""
    draft_spec_scoring(spark, data_dir).write.mode(mode).parquet(output)


# Reference statements (DuckDB, tables registered as views under their names) -----------



DETECT_FILE_DELIMITERS_SQL = """
WITH ne AS (SELECT * FROM raw_files WHERE line <> ''),
c AS (SELECT file_path, line_no,
             unnest(string_split(regexp_replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'),
                                                '[A-Za-z0-9 :/"]', '', 'g'), '')) AS ch FROM ne),
pl AS (SELECT file_path, line_no, ch, count(*) AS k FROM c WHERE ch <> '' GROUP BY ALL),
pc AS (SELECT file_path, ch, min(k) AS kmin, max(k) AS kmax, count(*) AS nl FROM pl GROUP BY ALL),
n AS (SELECT file_path, count(*) AS lines FROM ne GROUP BY file_path),
q AS (SELECT pc.*, CASE ch WHEN ',' THEN 0 WHEN chr(9) THEN 1 WHEN '|' THEN 2 WHEN ';' THEN 3 ELSE 4 END AS p
      FROM pc JOIN n USING (file_path) WHERE kmin = kmax AND nl = n.lines),
b AS (SELECT file_path, arg_min(ch, (p, ch)) AS delimiter, arg_min(kmin, (p, ch)) AS per_line FROM q GROUP BY file_path)
SELECT n.file_path, b.delimiter, CAST(b.per_line AS INT) AS per_line, n.lines FROM n LEFT JOIN b USING (file_path)
"""

HEADERLESS_TYPED_CELLS_SQL = """
SELECT file_path, line_no, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS dob
FROM (SELECT file_path, line_no, string_split(line, ',') AS f FROM raw_files
      WHERE suffix(file_path, 'people_nohdr.csv') AND line <> '')
"""

LANDING_TRANSACTIONS_PARSED_SQL = f"""
WITH t AS (SELECT * FROM raw_files WHERE suffix(file_path, 'txn.psv')),
h AS (SELECT file_path, arg_min(line, line_no) AS header, min(line_no) AS hno FROM t WHERE line <> '' GROUP BY ALL),
r AS (SELECT t.file_path, t.line_no, string_split(h.header, '|') AS hf, string_split(t.line, '|') AS f
      FROM t JOIN h USING (file_path) WHERE t.line_no > h.hno AND t.line <> ''),
k AS (SELECT file_path, line_no,
             f[list_position(hf, 'transaction_id')] AS transaction_id,
             f[list_position(hf, 'customer_id')] AS customer_id,
             f[list_position(hf, 'amount')] AS amount_text,
             f[list_position(hf, 'time')] AS time_text,
             f[list_position(hf, 'purpose')] AS purpose
      FROM r WHERE len(f) = len(hf))
SELECT file_path, line_no, transaction_id, customer_id, {_d.amount('amount_text')} AS amount,
       {_d.parse_datetime('time_text')} AS time, purpose
FROM k
"""

LANDED_TRANSACTION_OUTLIERS_SQL = f"""
WITH t AS (SELECT * FROM raw_files WHERE suffix(file_path, 'txn.psv')),
h AS (SELECT file_path, string_split(arg_min(line, line_no), '|') AS hf, min(line_no) AS hno
      FROM t WHERE line <> '' GROUP BY ALL),
r AS (SELECT t.file_path, t.line_no, hf, string_split(t.line, '|') AS f
      FROM t JOIN h USING (file_path) WHERE t.line_no > h.hno AND t.line <> ''
      AND len(list_filter(['transaction_id', 'customer_id', 'amount', 'time', 'purpose'],
                          lambda n: len(list_filter(hf, lambda x: x = n)) = 1)) = 5),
k AS (SELECT file_path, line_no,
             nullif(f[list_position(hf, 'transaction_id')], '') AS transaction_id,
             nullif(f[list_position(hf, 'customer_id')], '') AS customer_id,
             nullif(f[list_position(hf, 'amount')], '') AS amount,
             nullif(f[list_position(hf, 'time')], '') AS time,
             nullif(f[list_position(hf, 'purpose')], '') AS purpose
      FROM r WHERE len(f) = len(hf)),
v AS (SELECT *, {_d.canonical('customer_id')} AS customer, {_d.amount('amount')} AS value FROM k),
kept AS (SELECT * FROM v WHERE value > 0),
med AS (SELECT customer, median(value) AS m FROM kept GROUP BY customer),
dev AS (SELECT kept.*, abs(value - m) AS d FROM kept JOIN med ON kept.customer IS NOT DISTINCT FROM med.customer),
mad AS (SELECT customer, median(d) AS mad FROM dev GROUP BY customer)
SELECT file_path, line_no, transaction_id, customer_id, amount, time, purpose, {_d.robust('dev.d', 'mad.mad')} AS outlier_score
FROM dev JOIN mad ON dev.customer IS NOT DISTINCT FROM mad.customer
"""
