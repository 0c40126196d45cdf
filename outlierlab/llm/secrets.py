"""Finding secrets in texts, with a ledger of what has been scanned.

Texts are addressed by the hash of their content. The ledger remembers, for every blob
and every version of a rule, the spans found. A run scans only the pairs of blob and rule
version that the ledger lacks, each blob once however many rows hold it, and joins the
findings back to all rows. Changing a rule's pattern changes its version.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierlab.operators.lineage import checkpointed


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` is a secret if its group ``part`` has ``least`` characters.
    ``hints``: lower-case strings, one of which every match holds in some case."""

    kind: str
    pattern: str
    part: int | str = 0
    least: int = 1
    hints: tuple[str, ...] = ()
    any_case: bool = False

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def spans(self, text: str, lowered: str) -> list[tuple[int, int]]:
        if self.hints and not any(h in lowered for h in self.hints):
            return []
        flags = re.ASCII | (re.IGNORECASE if self.any_case else 0)
        found = re.compile(self.pattern, flags).finditer(text)
        return [m.span() for m in found if len(m[self.part]) >= self.least]


#: Kinds in the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        part=2,
        least=8,
        hints=("password", "passwd", "secret", "token", "apikey", "api_key"),
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16, hints=("akia",)),
    # A run of hexadecimal digits is matched as a whole, so its length can stand here.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", hints=("private key-----",)),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
)

LEDGER = "blob string, kind string, version string, spans array<struct<start:int,end:int>>"


def blob_id(text_col: str):
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def scan_unseen(
    documents: DataFrame,
    ledger: DataFrame | None = None,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The ledger's new rows: (blob, kind, version, spans) for every pair of a text in
    ``documents`` and a rule version that ``ledger`` lacks, with an empty list where
    nothing was found. Spans count code points, end excluded. A null text is empty."""
    rules = tuple(rules)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("blob", blob_id("text"))
    wanted = F.array(*[F.lit(r.version) for r in rules])
    work = rows.groupBy("blob").agg(F.min("id").alias("first"))
    if ledger is None:
        work = work.withColumn("todo", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("version").alias("seen"))
        missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        work = work.join(seen, "blob", "left").select("blob", "first", missing.alias("todo")).filter(F.size("todo") > 0)
    work = work.withColumnRenamed("blob", "of")
    chosen = rows.join(work, (F.col("blob") == F.col("of")) & F.col("id").eqNullSafe(F.col("first")))

    def scan(texts: pd.Series, todo: pd.Series) -> pd.Series:
        found = []
        for text, versions in zip(texts.fillna(""), todo):
            lowered, new = text.lower(), []
            for rule in rules:
                if rule.version in versions:
                    spans = [{"start": a, "end": b} for a, b in rule.spans(text, lowered)]
                    new.append({"kind": rule.kind, "version": rule.version, "spans": spans})
            found.append(new)
        return pd.Series(found, dtype=object)

    kind = "array<struct<kind:string,version:string,spans:array<struct<start:int,end:int>>>>"
    # Declared as not deterministic, the scan is neither repeated nor moved before the join.
    once = F.pandas_udf(scan, kind).asNondeterministic()
    found = chosen.select("blob", once("text", "todo").alias("found"))
    return found.select("blob", F.inline("found"))


def find_secrets(
    documents: DataFrame,
    ledger: DataFrame | None = None,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """(findings, new ledger rows). Findings: (id, spans) for every row of ``documents``,
    ``spans`` being an array of (start, order, kind, end) sorted by start, then by the
    rules' order. Rows without secrets get an empty array; repeated rows and copies of a
    text each get the findings of that text. Append the new rows to the ledger."""
    new = checkpointed(scan_unseen(documents, ledger, rules, id_col, text_col))
    current = F.array(*[F.lit(r.version) for r in rules])
    order = F.array_position(current, F.col("version")).cast("int")
    known = new if ledger is None else new.unionByName(ledger.select(new.columns))
    hits = known.withColumn("order", order).filter((F.size("spans") > 0) & (F.col("order") > 0))
    span = F.struct(F.col("span.start").alias("start"), "order", "kind", F.col("span.end").alias("end"))
    hits = hits.withColumn("span", F.explode("spans")).groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    ids = documents.select(F.col(id_col), blob_id(text_col).alias("blob"))
    none = F.array().cast(hits.schema["spans"].dataType)
    return ids.join(hits, "blob", "left").select(id_col, "blob", F.coalesce("spans", none).alias("spans")), new


def find_with_ledger(
    documents: DataFrame, path: str, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The findings of :func:`find_secrets`, with the ledger kept as Parquet in ``path``:
    only texts and rule versions that no earlier run has seen are scanned, and what they
    give is appended. The first run makes the folder."""
    spark = documents.sparkSession
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    findings, new = find_secrets(documents, ledger, rules, id_col, text_col)
    new.write.mode("append").parquet(path)
    return findings


def mask_secrets(documents: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, id_col: str = "doc_id") -> DataFrame:
    """``documents`` with each secret in ``text_col`` replaced by ``[kind]``; overlapping
    ones become one mark. No row is dropped, and a null text stays null."""
    findings, _ = find_secrets(documents, None, rules, id_col, text_col)
    hits = findings.filter(F.size("spans") > 0).select(F.col("blob").alias("masked_blob"), "spans").dropDuplicates(["masked_blob"])

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else masked(t, s) for t, s in zip(texts, spans)], dtype=object)

    # In a struct, the documents' columns can have any name.
    rows = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), blob_id(text_col).alias("blob"))
    joined = rows.join(hits, F.col("blob") == F.col("masked_blob"), "left")
    changed = F.when(F.col("spans").isNull(), F.col("text")).otherwise(mask("text", "spans"))
    return joined.select(*[changed.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns])


def masked(text: str, spans) -> str:
    """``text`` with each span replaced; ``spans`` are sorted by start."""
    out, at = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        if start >= at:
            out += [text[at:start], f"[{span['kind']}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
