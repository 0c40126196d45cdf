"""The spec-driven outlier job: read, type, filter, canonicalize, score, write.

The scorer follows from the spec's column roles (see ``DatasetSpec.scorer``):

* ``robust_zscore``: distance of the single DOUBLE feature from its category's median,
  in scaled MADs
* ``transitions``: rarity of each state transition of a time series within its category
* ``histogram``: rarity of the row's feature combination within its category, after
  merging spelling variants of STRING features that have a positive tolerance

Nothing is collected except the spec itself. Merging spelling variants writes small
tables of distinct values while the plan is built; everything else is one lazy plan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outlierlab.operators.matching import apply_buckets, fuzzy_buckets
from outlierlab.operators.lineage import checkpointed, temporary_tables
from outlierlab.operators.prepare import apply_rules, conform_types, role_columns, rules_condition, standardize
from outlierlab.operators.scoring import histogram_score, robust_zscore
from outlierlab.operators.transitions import state_transitions, transition_scores
from outlierlab.operators.user import GroupScorer, score_groups
from outlierlab.sources.tables import read_table, read_with_spec
from outlierlab.spec import ColumnSpec, DatasetSpec, SpecError, spec_from_table, specs_from_table

log = logging.getLogger(__name__)

SPEC_TABLE = "dataset_specs"


def prepare(df: DataFrame, spec: DatasetSpec, dedupe: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Declared types given, static rules applied, text canonicalized, then the table
    pruned to ``columns`` (by default the spec's role columns) and whole-row copies
    removed.

    Copies are exact repeats of a row, so they are removed after the rules and the
    pruning: a copy passes a rule exactly when its original does, and the distinct
    aggregate then hashes only the few kept columns (the identifier among them) of the
    rows that passed, rather than every column of every row. With no identifier in the
    spec, rows are kept as they are.
    """
    df = conform_types(df, spec)
    df = apply_rules(df, spec.rules)
    df = standardize(df, spec).select(*(columns or role_columns(spec)))
    if dedupe and spec.identifier:
        df = df.distinct()
    return df


def _state_column(df: DataFrame, spec: DatasetSpec) -> tuple[DataFrame, str]:
    states = spec.states
    if len(states) == 1:
        return df, states[0]
    # Several state columns form one composite state.
    return df.withColumn("__state", F.concat_ws("|", *[F.col(s).cast("string") for s in states])), "__state"


def score_robust(prepared: DataFrame, spec: DatasetSpec) -> DataFrame:
    feature = spec.features[0].name
    keep = [c for c in [spec.identifier, *spec.categories, feature] if c]
    scored = robust_zscore(prepared, spec.categories, feature)
    return scored.select(*keep, "outlier_score")


def score_transitions(prepared: DataFrame, spec: DatasetSpec, pairing: str = "consecutive") -> DataFrame:
    df, state = _state_column(prepared, spec)
    pairs = state_transitions(df, spec.categories, spec.time_column, state, spec.identifier, pairing)
    return transition_scores(pairs, spec.categories)


def merge_spelling_variants(prepared: DataFrame, spec: DatasetSpec, within: Sequence[str] = ()) -> DataFrame:
    """Replace every STRING feature with a positive tolerance by its fuzzy-bucket
    representative, computed over the rows given, apart for each group of ``within``."""
    out = prepared
    for c in spec.features:
        if c.data_type == "STRING" and c.similarity_tolerance > 0:
            buckets = fuzzy_buckets(prepared, c.name, int(c.similarity_tolerance), within)
            out = apply_buckets(out, c.name, buckets, within)
    return out


def score_histogram(prepared: DataFrame, spec: DatasetSpec, merge_within: Sequence[str] = ()) -> DataFrame:
    feats = [c.name for c in spec.features]
    keep = [c for c in [spec.identifier, *spec.categories, *feats] if c]
    merged = merge_spelling_variants(prepared, spec, merge_within)
    return histogram_score(merged, spec.categories, feats).select(*keep, "bucket_size", "outlier_score")


def score_prepared(
    prepared: DataFrame, spec: DatasetSpec, pairing: str = "consecutive", merge_within: Sequence[str] = ()
) -> DataFrame:
    """Score a prepared table with the scorer that the spec's column roles call for."""
    kind = spec.scorer()
    if kind == "robust_zscore":
        return score_robust(prepared, spec)
    if kind == "transitions":
        return score_transitions(prepared, spec, pairing)
    return score_histogram(prepared, spec, merge_within)


def score_custom(prepared: DataFrame, spec: DatasetSpec, scorer: GroupScorer) -> DataFrame:
    """Score the spec's feature with the caller's own function of a category's values."""
    if len(spec.features) != 1 or spec.features[0].data_type not in ("DOUBLE", "BIGINT"):
        raise SpecError(f"spec {spec.spec_name!r}: a scoring function needs exactly one feature, a number")
    return score_groups(prepared, spec.categories, spec.features[0].name, scorer)


def detect_outliers(
    df: DataFrame,
    spec: DatasetSpec,
    pairing: str = "consecutive",
    dedupe: bool = True,
    merge_within: Sequence[str] = (),
    scorer: GroupScorer | None = None,
    parse_once: bool = False,
) -> DataFrame:
    """Score a raw table by its spec with the scorer its column roles call for, or with the
    caller's own ``scorer`` (see ``operators.user.score_groups``). Spelling variants are
    merged apart for each group of ``merge_within``. Scorers read their rows several times;
    with ``parse_once`` the typed rows are first written to an intermediate table."""
    keep = None
    if scorer or spec.scorer() == "robust_zscore":
        keep = [c for c in [spec.identifier, *spec.categories, *[f.name for f in spec.features]] if c]
    prepared = prepare(df, spec, dedupe, keep)
    if parse_once:
        prepared = checkpointed(prepared)
    return score_custom(prepared, spec, scorer) if scorer else score_prepared(prepared, spec, pairing, merge_within)


def with_file_key(spec: DatasetSpec, file_col: str = "source_file") -> DatasetSpec:
    """The spec with the arrival file added, first, to the category key (kept as
    stored), so that every file is scored on its own."""
    key = ColumnSpec(name=file_col, data_type="STRING", categorical=True, standardize=False)
    return replace(spec, columns=(key, *[c for c in spec.columns if c.name != file_col]))


def unified_scores(scored: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Scores in one shape for every scorer: ``spec_name, record_id, category, outlier_score``.

    ``record_id`` is the identifier as text (the later event of a transition);
    ``category`` the canonical category (several categories joined by '|')."""
    kind = spec.scorer()
    rid = F.col("to_event_id") if kind == "transitions" else F.col(spec.identifier)
    cats = spec.categories
    if not cats:
        cat = F.lit(None).cast("string")
    elif len(cats) == 1:
        cat = F.col(cats[0]).cast("string")
    else:
        cat = F.concat_ws("|", *[F.col(c).cast("string") for c in cats])
    return scored.select(
        F.lit(spec.spec_name).alias("spec_name"),
        rid.cast("string").alias("record_id"),
        cat.alias("category"),
        F.col("outlier_score").cast("double"),
    )


def observed_rules(df: DataFrame, spec: DatasetSpec) -> tuple[DataFrame, Observation]:
    """The table prepared for scoring, copies included, and the row counts before and after
    the rules, which are known once it has been computed."""
    counts = Observation()
    typed = conform_types(df, spec).observe(
        counts, F.count(F.lit(1)).alias("rows_before"), F.count_if(rules_condition(spec.rules)).alias("rows_after")
    )
    return standardize(apply_rules(typed, spec.rules), spec).select(*role_columns(spec)), counts


@dataclass(frozen=True)
class JobReport:
    spec_name: str
    rows_before: int
    rows_after: int
    output: str


def load_spec(spark: SparkSession, input_dir: str, spec_name: str) -> DatasetSpec:
    return spec_from_table(read_table(spark, input_dir, SPEC_TABLE), spec_name)


def run_spec_job(
    spark: SparkSession,
    spec_name: str,
    input_dir: str,
    output: str,
    pairing: str = "consecutive",
    mode: str = "overwrite",
    files: str | None = None,
) -> JobReport:
    """Entry point: read spec ``spec_name`` from the spec table in ``input_dir``, score its
    table and write the scored rows as Parquet to ``output``. With ``files``, delimited
    files with a header are scored in place of the spec's table. Logs and returns the row
    counts before and after the static rules."""
    spec = load_spec(spark, input_dir, spec_name)
    raw = read_with_spec(spark, files, spec) if files else read_table(spark, input_dir, spec.table_name)
    prepared, counts = observed_rules(raw, spec)
    with temporary_tables(spark):
        # Written once, so that the source is read, parsed and counted in a single pass.
        prepared = checkpointed(prepared.distinct() if spec.identifier else prepared)
        rows = counts.get
        log.info("spec %s: %d rows, %d pass the rules", spec_name, rows["rows_before"], rows["rows_after"])
        score_prepared(prepared, spec, pairing).write.mode(mode).parquet(output)
    return JobReport(spec_name, rows["rows_before"], rows["rows_after"], output)


def run_all_specs(spark: SparkSession, input_dir: str, output: str, mode: str = "overwrite") -> DataFrame:
    """Entry point: score every spec of the catalog into one table at ``output``."""
    out = all_spec_scores(spark, input_dir)
    out.write.mode(mode).parquet(output)
    return spark.read.parquet(output)


def prepare_together(df: DataFrame, specs: Sequence[DatasetSpec]) -> list[DataFrame]:
    """The table prepared for each of several specs, as by :func:`prepare`, but read and parsed
    only once: one pass writes, for every row, what each spec keeps of it."""
    rows, done = df.select(F.struct("*").alias("__raw")), []
    for i, spec in enumerate(specs):
        # Each spec types the stored columns anew, as specs may disagree about a column.
        typed = conform_types(rows.select("__raw", *done, "__raw.*"), spec)
        kept = standardize(typed.withColumn("__keep", rules_condition(spec.rules)), spec)
        own = F.when(F.col("__keep"), F.struct(*role_columns(spec))).alias(f"__spec{i}")
        rows = kept.select("__raw", *done, own)
        done.append(f"__spec{i}")
    table = checkpointed(rows.select(*done))
    parts = [table.filter(F.col(c).isNotNull()).select(f"{c}.*") for c in done]
    return [part.distinct() if spec.identifier else part for part, spec in zip(parts, specs)]


def all_spec_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every spec of the catalog scored, in the unified shape, as one table."""
    by_table: dict[str, list[DatasetSpec]] = {}
    for spec in specs_from_table(read_table(spark, input_dir, SPEC_TABLE)):
        by_table.setdefault(spec.table_name, []).append(spec)
    parts = []
    for table, specs in by_table.items():
        prepared = prepare_together(read_table(spark, input_dir, table), specs)
        parts += [unified_scores(score_prepared(rows, spec), spec) for rows, spec in zip(prepared, specs)]
    return reduce(DataFrame.unionByName, parts)
