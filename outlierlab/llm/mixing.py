"""Mixing text sources to target weights by repeating documents.

The words of all sources together are shared out by weight. No source may be repeated
more than a few times, so what a small source cannot take goes to the others, again by
weight. A source's rate is its target divided by its size: each of its documents is
taken floor(rate) times, and once more with the rate's fraction as probability, decided
by a hash of its id. Of a few seeds for that hash, each source uses the one whose draw
comes closest to its target.

Only native expressions are used; the text is read once to count words, and everything
about sources is a table with one row per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlierlab.operators.lineage import checkpointed

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str):
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def _drawn(id_col: str, seed) -> F.Column:
    """A number from 0 (included) to 1 (excluded) that depends on id and seed only."""
    return F.pmod(F.xxhash64(F.col(id_col), seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _copies(id_col: str, rate: str, seed) -> F.Column:
    whole = F.floor(rate)
    return (whole + (_drawn(id_col, seed) < F.col(rate) - whole).cast("long")).cast("long")


def source_targets(sized: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target, rate. ``sized`` has columns source
    and size. Sources take the weights in turn, in code point order, null last."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    # Sources fill up in the order of what they can take per unit of weight. The level is
    # what a unit of weight gets when all that fill up earlier are full.
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full, used = (F.coalesce(F.sum(c).over(earlier), F.lit(0.0)) for c in ("most", "weight"))
    level = (F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - used)
    sources = sources.withColumn("level", level)
    not_full = F.when(F.col("most") / F.col("weight") > F.col("level"), F.struct(F.col("most") / F.col("weight"), "level"))
    sources = sources.withColumn("level", F.min(not_full).over(everything)["level"])
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"), F.least(rate, F.lit(float(max_repeats))).alias("rate"))


def mixing_rates(sized: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_targets`` with the seed of each source's draws. ``sized`` has columns id,
    source and size."""
    targets = source_targets(sized, weights, max_repeats)
    joined = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    taken = [F.sum(F.col("size") * _copies("id", "rate", F.lit(s))).alias(f"taken{s}") for s in range(SEEDS)]
    tried = joined.groupBy("source").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("rate").alias("rate"), *taken)
    misses = [F.struct(F.abs(F.col(f"taken{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    return tried.select("source", "source_size", "target", "rate", F.least(*misses)["seed"].alias("seed"))


def sized_rows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size) of every row; size is its number of words, 0 for a null text."""
    return documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))


def with_copies(rows: DataFrame, rates: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``rows`` with mix_source_size, mix_target and mix_copies, how often the mix takes
    the row. ``rates`` comes from ``mixing_rates``. A null source is a source of its own;
    rows that repeat an id are taken equally often."""
    rates = rates.select(*[F.col(c).alias(f"mix_{c}") for c in rates.columns])
    joined = rows.join(rates, F.col(source_col).eqNullSafe(F.col("mix_source")))
    copies = _copies(id_col, "mix_rate", F.col("mix_seed")).alias("mix_copies")
    return joined.select(*rows.columns, "mix_source_size", "mix_target", copies)


def mix_sources(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as it is taken, with the columns
    of ``documents``. An empty table gives an empty mix."""
    sized = checkpointed(sized_rows(documents, id_col, text_col, source_col))
    taken = with_copies(documents, checkpointed(mixing_rates(sized)), id_col, source_col).filter("mix_copies > 0")
    repeated = taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix_copies"))))
    return repeated.select(*documents.columns)
