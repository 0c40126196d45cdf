"""Jobs over landed delimited files held as a table of lines (file_path, line_no, line).

Every job works on the lines table, so a landing folder of any number of files is
processed by ordinary aggregates and joins: per-file facts (header, delimiter) are
small aggregates joined back to the lines, never a file loaded into one task.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlierlab.functions.dates import parse_datetime

# Field separators of the known landing layouts, by file name suffix.
KNOWN_SEPARATORS: dict[str, str] = {
    "txn.psv": "|",
    "people.csv": ",",
    "memory.csv": ",",
    "contacts.txt": ";",
    "payments.tsv": "\t",
}

# Preferred delimiters when several characters qualify, in order.
DELIMITER_PREFERENCE = (",", "\t", "|", ";")

# A field, behind its separator: stretches without quotes or separators, and quoted
# stretches, the last of which may run to the end of the line. Nothing is ever read twice.
_FIELD = r'\Q{sep}\E((?:[^"\Q{sep}\E]++|"[^"]*+"?+)*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_outside_quotes(line: Column | str, sep: Column | str) -> Column:
    """Fields of a line split on ``sep`` where it stands outside double quotes."""
    sep_col = F.lit(sep) if isinstance(sep, str) else sep
    pattern = F.replace(F.lit(_FIELD), F.lit("{sep}"), sep_col)
    return F.regexp_extract_all(F.concat(sep_col, _col(line)), pattern, 1)


def unquote(c: Column) -> Column:
    """A field wholly in double quotes without them."""
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def separator_by_suffix(file_path: Column | str, separators: Mapping[str, str] = KNOWN_SEPARATORS) -> Column:
    """The known separator of a file from its name suffix, NULL for other files."""
    fp = _col(file_path)
    out = None
    for suffix, sep in separators.items():
        cond = fp.endswith(suffix)
        out = F.when(cond, F.lit(sep)) if out is None else out.when(cond, F.lit(sep))
    return out


def non_empty(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line") != "")


def headers(lines: DataFrame) -> DataFrame:
    """The first non-empty line of every file: ``file_path, header_no, header``."""
    first = F.min(F.struct("line_no", "line"))
    out = non_empty(lines).groupBy("file_path").agg(first.alias("__h"))
    return out.select("file_path", F.col("__h.line_no").alias("header_no"), F.col("__h.line").alias("header"))


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """The field separator of every file: the character outside double-quoted stretches
    (not an ASCII letter, digit, space, ':', '/' or '"') that occurs equally often, at
    least once, on every non-empty line, header included. Ties go to comma, tab, pipe,
    semicolon, then the lowest code point; NULL when none qualifies.

    Columns: ``file_path, delimiter, per_line, lines``.
    """
    outside = lambda line: F.regexp_replace(line, '"[^"]*("|$)', "")
    # Only characters of a file's first line can stand on all of its lines.
    first = F.regexp_replace(outside("header"), '[A-Za-z0-9 :/"]', "")
    chars = F.array_distinct(F.regexp_extract_all(first, F.lit("(?s)(.)"), 1)).alias("chars")
    rows = non_empty(lines).select("file_path", outside("line").alias("line"))
    rows = rows.join(headers(lines).select("file_path", chars), "file_path")
    times = lambda ch: F.length("line") - F.length(F.replace("line", ch, F.lit("")))
    found = rows.select("file_path", F.explode(F.transform("chars", lambda ch: F.struct(ch.alias("ch"), times(ch).alias("k")))))
    per_char = found.groupBy("file_path", "col.ch").agg(F.min("col.k").alias("kmin"), F.max("col.k").alias("kmax"))
    counts = lines.groupBy("file_path").agg(F.count_if(F.col("line") != "").alias("lines"))
    prio = F.coalesce(
        *[F.when(F.col("ch") == d, F.lit(i)) for i, d in enumerate(DELIMITER_PREFERENCE)], F.lit(len(DELIMITER_PREFERENCE))
    )
    qual = per_char.filter((F.col("kmin") == F.col("kmax")) & (F.col("kmin") > 0))
    best = qual.groupBy("file_path").agg(F.min(F.struct(prio.alias("p"), F.col("ch"), F.col("kmin"))).alias("__b"))
    out = counts.join(best, "file_path", "left")
    return out.select(
        "file_path",
        F.col("__b.ch").alias("delimiter"),
        F.col("__b.kmin").cast("int").alias("per_line"),
        "lines",
    )


_DOUBLE = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BIGINT = r"^[+-]?[0-9]+\z"

CELL_TYPES = ("DOUBLE", "BIGINT", "DATE", "BOOLEAN", "STRING")


def cell_type(cell: Column) -> Column:
    """The first matching type of a cell: DOUBLE (has '.' and is a number), BIGINT
    (sign and digits, fits 64 bits), DATE (read by a date pattern), BOOLEAN, STRING.
    No trimming: ``' 1'`` and ``'1e5'`` are STRING."""
    return (
        F.when(cell.rlike(_DOUBLE), F.lit("DOUBLE"))
        .when(cell.rlike(_BIGINT) & cell.try_cast("bigint").isNotNull(), F.lit("BIGINT"))
        .when(parse_datetime(cell).isNotNull(), F.lit("DATE"))
        .when(F.lower(cell).isin("true", "false"), F.lit("BOOLEAN"))
        .otherwise(F.lit("STRING"))
    )


def data_cells(lines: DataFrame, delimiters: DataFrame, whole_line_without_delimiter: bool = False) -> DataFrame:
    """Cells of every non-empty line after each file's first: ``file_path, line_no,
    position, cell``, split on the file's delimiter outside quotes, quotes stripped.

    Files without a delimiter give no cells, or one cell per line (the whole line)."""
    ne = non_empty(lines)
    hdr = headers(lines).select("file_path", "header_no")
    rows = ne.join(hdr, "file_path").filter(F.col("line_no") > F.col("header_no"))
    rows = rows.join(delimiters.select("file_path", "delimiter"), "file_path")
    if not whole_line_without_delimiter:
        rows = rows.filter(F.col("delimiter").isNotNull())
    fields = F.when(F.col("delimiter").isNull(), F.array("line")).otherwise(split_outside_quotes("line", F.col("delimiter")))
    cells = rows.select("file_path", "line_no", F.posexplode(fields).alias("position", "cell"))
    return cells.withColumn("cell", unquote(F.col("cell")))


def type_votes(cells: DataFrame) -> DataFrame:
    """Type votes per file and position over non-empty cells, and the position's type:
    the only type seen; BIGINT with DOUBLE gives DOUBLE; any other mix or none, STRING."""
    typed = cells.withColumn("__t", F.when(F.col("cell") != "", cell_type(F.col("cell"))))
    votes = typed.groupBy("file_path", "position").agg(
        *[F.count_if(F.col("__t") == t).alias(f"n_{t.lower()}") for t in CELL_TYPES]
    )
    seen = [F.col(f"n_{t.lower()}") > 0 for t in CELL_TYPES]
    n_seen = sum(F.when(s, 1).otherwise(0) for s in seen)
    only = F.coalesce(*[F.when(s, F.lit(t)) for s, t in zip(seen, CELL_TYPES)])
    numeric_mix = seen[0] & seen[1] & (n_seen == 2)
    dtype = F.when(n_seen == 1, only).when(numeric_mix, F.lit("DOUBLE")).otherwise(F.lit("STRING"))
    return votes.select("file_path", F.col("position").cast("int"), dtype.alias("data_type"), *[f"n_{t.lower()}" for t in CELL_TYPES])


def profile_types(lines: DataFrame, delimiters: DataFrame | None = None) -> DataFrame:
    """Type votes and a type per file and column position (files without a delimiter
    give no rows)."""
    delimiters = detect_delimiters(lines) if delimiters is None else delimiters
    return type_votes(data_cells(lines, delimiters))


def draft_schemas(lines: DataFrame) -> DataFrame:
    """A draft spec per file: ``file_path, delimiter, record_schema`` where the schema
    lists (position, name, data_type) of the header's fields, ordered by position."""
    delims = detect_delimiters(lines)
    hdr = headers(lines).join(delims.select("file_path", "delimiter"), "file_path")
    fields = F.when(F.col("delimiter").isNull(), F.array("header")).otherwise(
        split_outside_quotes("header", F.col("delimiter"))
    )
    names = hdr.select("file_path", "delimiter", F.posexplode(fields).alias("position", "name"))
    names = names.withColumn("name", unquote(F.col("name"))).withColumn("position", F.col("position").cast("int"))
    votes = type_votes(data_cells(lines, delims, whole_line_without_delimiter=True)).select(
        "file_path", "position", "data_type"
    )
    cols = names.join(votes, ["file_path", "position"], "left").withColumn(
        "data_type", F.coalesce("data_type", F.lit("STRING"))
    )
    schema = F.sort_array(F.collect_list(F.struct("position", "name", "data_type")))
    return cols.groupBy("file_path", "delimiter").agg(schema.alias("record_schema"))


def plain_name(name: Column) -> Column:
    """A column name in lower case, each space and bracket made '_'."""
    return F.lower(F.regexp_replace(name, "[ ()]", "_"))


def match_specs(drafts: DataFrame, specs: DataFrame) -> DataFrame:
    """Which specs fit which landed files, and what is wrong where one doesn't.

    ``drafts`` comes from :func:`draft_schemas`, ``specs`` is a table of specs. Names are
    compared in lower case with spaces and brackets as '_'; of equal names in a file the
    first counts. A type fits if it is the spec's, if the spec wants text, or if whole
    numbers stand where the spec wants DOUBLE.

    One row per file and spec that share a column name: ``file_path, spec_name,
    delimiter_fits, missing, mistyped, usable``; both lists hold the spec's names."""
    has = lambda c: F.struct(plain_name(c["name"]).alias("key"), c["data_type"].alias("data_type"))
    files = drafts.select("file_path", "delimiter", F.transform("record_schema", has).alias("has"))
    want = lambda c: F.struct(
        c["position"].alias("position"),
        c["name"].alias("name"),
        F.upper(F.trim(c["data_type"])).alias("data_type"),
        plain_name(c["name"]).alias("key"),
    )
    wanted = F.array_sort(F.transform("record_schema", want)).alias("wants")
    specs = specs.select("spec_name", F.col("delimiter").alias("spec_delimiter"), wanted)
    shared = files.select("file_path", F.explode("has.key").alias("key")).join(
        specs.select("spec_name", F.explode("wants.key").alias("key")), "key"
    )
    both = shared.select("file_path", "spec_name").distinct().join(files, "file_path").join(specs, "spec_name")

    found = lambda c: F.get(F.filter("has", lambda f: f["key"] == c["key"]), F.lit(0))["data_type"]

    def misfit(c: Column) -> Column:
        whole_number = (found(c) == "BIGINT") & (c["data_type"] == "DOUBLE")
        return found(c).isNotNull() & (found(c) != c["data_type"]) & (c["data_type"] != "STRING") & ~whole_number

    names = lambda wrong: F.transform(F.filter("wants", wrong), lambda c: c["name"])
    checked = both.select(
        "file_path",
        "spec_name",
        F.coalesce(F.col("delimiter") == F.col("spec_delimiter"), F.lit(False)).alias("delimiter_fits"),
        names(lambda c: found(c).isNull()).alias("missing"),
        names(misfit).alias("mistyped"),
    )
    usable = F.col("delimiter_fits") & (F.size("missing") == 0) & (F.size("mistyped") == 0)
    return checked.withColumn("usable", usable)


def file_column(name: str) -> Column:
    """The first column of a file's ``record_schema`` with this name, compared as in
    :func:`match_specs`; NULL if there is none."""
    same = lambda c: plain_name(c["name"]) == plain_name(F.lit(name))
    return F.get(F.filter("record_schema", same), F.lit(0))


def landed_records(lines: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    """The non-empty lines after the header of the given files as ``file_path, line_no,
    types`` and ``columns``, whose values are text as in the file, empty fields NULL.

    ``files`` has ``file_path, delimiter`` and for each of ``columns`` the file's column
    (position, name, data_type) that fills it, or NULL. ``types`` holds their data types."""
    rows = non_empty(lines).join(headers(lines).select("file_path", "header_no"), "file_path")
    rows = rows.filter(F.col("line_no") > F.col("header_no")).join(files, "file_path")
    fields = F.when(F.col("delimiter").isNull(), F.array("line")).otherwise(split_outside_quotes("line", F.col("delimiter")))
    rows = rows.withColumn("__fields", fields)
    types = F.struct(*[F.col(f"`{c}`")["data_type"].alias(c) for c in columns])
    cell = lambda c: F.nullif(unquote(F.get("__fields", F.col(f"`{c}`")["position"])), F.lit(""))
    return rows.select("file_path", "line_no", types.alias("types"), *[cell(c).alias(c) for c in columns])


def split_cells(lines: DataFrame, separators: Mapping[str, str] = KNOWN_SEPARATORS) -> DataFrame:
    """Files with a header and a known separator as one long table of named cells:
    ``file_path, line_no, position, column_name, value`` (all text, empty fields NULL),
    one row per data line and header position."""
    known = lines.withColumn("__sep", separator_by_suffix("file_path", separators)).filter(F.col("__sep").isNotNull())
    hdr = headers(known.drop("__sep"))
    rows = non_empty(known).join(hdr, "file_path").filter(F.col("line_no") > F.col("header_no"))
    rows = rows.select(
        "file_path",
        "line_no",
        split_outside_quotes("header", F.col("__sep")).alias("__names"),
        split_outside_quotes("line", F.col("__sep")).alias("__fields"),
    )
    cells = rows.select("file_path", "line_no", "__fields", F.posexplode("__names").alias("position", "column_name"))
    value = unquote(F.get(F.col("__fields"), F.col("position")))
    return cells.select(
        "file_path",
        "line_no",
        F.col("position").cast("int"),
        unquote(F.col("column_name")).alias("column_name"),
        F.when(value != "", value).alias("value"),
    )


def quarantine_lines(lines: DataFrame, separators: Mapping[str, str] = KNOWN_SEPARATORS) -> DataFrame:
    """Lines after the header of files with a known separator whose field count differs
    from the header's: ``file_path, line_no, reason, fields, expected`` with reason
    ``empty`` (fields 0) or ``field_count``."""
    known = lines.withColumn("__sep", separator_by_suffix("file_path", separators)).filter(F.col("__sep").isNotNull())
    hdr = headers(known.drop("__sep"))
    rows = known.join(hdr, "file_path").filter(F.col("line_no") > F.col("header_no"))
    expected = F.size(split_outside_quotes("header", F.col("__sep")))
    fields = F.when(F.col("line") == "", F.lit(0)).otherwise(F.size(split_outside_quotes("line", F.col("__sep"))))
    rows = rows.select("file_path", "line_no", "line", fields.alias("fields"), expected.alias("expected"))
    reason = F.when(F.col("line") == "", F.lit("empty")).when(F.col("fields") != F.col("expected"), F.lit("field_count"))
    out = rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select("file_path", "line_no", "reason", F.col("fields").cast("int"), F.col("expected").cast("int"))


def parse_headerless(lines: DataFrame, names: list[str], sep: str = ",") -> DataFrame:
    """Lines of headerless files split on ``sep`` into the caller's column names
    (extra fields dropped, missing ones NULL); text kept exactly as in the line."""
    ne = non_empty(lines)
    fields = F.split("line", "\\Q" + sep + "\\E", -1)
    return ne.select("file_path", "line_no", *[F.get(fields, i).alias(n) for i, n in enumerate(names)])


def parse_with_header(lines: DataFrame, sep: str, names: list[str], complete: bool = False) -> DataFrame:
    """Lines of files with a header split on ``sep`` and matched to the header's names
    by position; lines whose field count differs from the header's give no row. Returns
    ``file_path, line_no`` and the requested ``names`` as text. With ``complete``, files
    whose header doesn't hold every name exactly once give no rows."""
    hdr = headers(lines)
    rows = non_empty(lines).join(hdr, "file_path").filter(F.col("line_no") > F.col("header_no"))
    pattern = "\\Q" + sep + "\\E"
    rows = rows.select(
        "file_path", "line_no", F.split("header", pattern, -1).alias("__h"), F.split("line", pattern, -1).alias("__f")
    ).filter(F.size("__f") == F.size("__h"))
    if complete:
        for n in names:
            rows = rows.filter(F.size(F.array_remove("__h", n)) == F.size("__h") - 1)
    picked = [F.get(F.col("__f"), F.array_position(F.col("__h"), n) - 1).alias(n) for n in names]
    return rows.select("file_path", "line_no", *picked)
