"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint holds, for each of 64 bits, whether most word shingles of the text have
that bit set in their hash. Two fingerprints that differ in at most two bits have a half
(32 bits) that differs in at most one. So every fingerprint is indexed by its two halves
with each bit in turn blanked out, 64 signatures in all: fingerprints within the limit
share a signature, which an equality join finds.

Exact copies are one fingerprint, indexed once. A signature shared by very many
fingerprints is not compared pair by pair. Its members are indexed again by the whole
fingerprint with every choice of two bits blanked out; all that share such a signature
lie within the limit of each other, so linking each with the smallest one is complete
and the work stays proportional to the number of fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierlab.llm.components import connected_components
from outlierlab.operators.lineage import checkpointed

HASH_SEED = 42
MAX_BITS = 2
#: Fingerprints under one signature that are compared pair by pair.
PAIRED_MEMBERS = 64
#: Rows of shared signatures that may be sent to every executor. Each takes about 100 bytes
#: there, and on the driver a few times while it is sent. Larger tables are joined by shuffles:
#: their Parquet files are so much smaller than their rows that Spark would send them too.
BROADCAST_ROWS = 100_000
#: Signatures that one task makes.
TASK_SIGNATURES = 1_000_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number: 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    n = min(shingle_words, len(words))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array(
        [hashed(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[n - 1 :] - 1).tolist())], dtype="<u8"
    )
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(texts: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """``texts`` with column ``simhash`` (bigint) in place of the text."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in text], dtype="int64")

    return texts.withColumn("simhash", of(text_col)).drop(text_col)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _signatures(values: DataFrame, masks: list[int]) -> DataFrame:
    """(value, slot, rest): each value under every mask, slot being the mask's number."""
    values = values.repartition(1 + values.count() * len(masks) // TASK_SIGNATURES)
    slots = F.posexplode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks])).alias("slot", "mask")
    return values.select("value", slots).select("value", "slot", F.col("value").bitwiseAND(F.col("mask")).alias("rest"))


def _members(signed: DataFrame, shared: DataFrame) -> DataFrame:
    way = "broadcast" if shared.count() <= BROADCAST_ROWS else "merge"
    return signed.join(shared.hint(way), ["slot", "rest"])


def near_links(values: DataFrame) -> DataFrame:
    """Links (a, b) between distinct 64-bit values that connect all values differing in at
    most two bits: every such pair is linked directly or through values that are
    themselves so linked. ``values`` has one bigint column without repeats."""
    values = values.toDF("value")
    full = (1 << 64) - 1
    low = (1 << 32) - 1
    halves = [half & ~(1 << bit) for half, first in ((low, 0), (full ^ low, 32)) for bit in range(first, first + 32)]
    signed = _signatures(values, halves)
    shared = checkpointed(signed.groupBy("slot", "rest").agg(F.count("*").alias("n")).filter("n > 1"))
    few = _members(signed, shared.filter(F.col("n") <= PAIRED_MEMBERS).drop("n"))
    few = checkpointed(few)
    bits = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (
        few.withColumnRenamed("value", "a")
        .join(few.withColumnRenamed("value", "b").hint("merge"), ["slot", "rest"])
        .filter((F.col("a") < F.col("b")) & (bits <= MAX_BITS))
        .select("a", "b")
    )
    crowded = shared.filter(F.col("n") > PAIRED_MEMBERS).drop("n")
    if crowded.isEmpty():
        return pairs.distinct()
    crowd = checkpointed(_members(signed, crowded).select("value").distinct())
    blanked = _signatures(crowd, [full & ~(1 << i) & ~(1 << j) for i, j in combinations(range(64), 2)])
    smallest = blanked.groupBy("slot", "rest").agg(F.min("value").alias("a"), F.count("*").alias("n")).filter("n > 1")
    # Spark takes ``smallest`` for as small as the crowd, which it exceeds up to a thousand times.
    stars = blanked.join(smallest.drop("n").hint("merge"), ["slot", "rest"]).filter("a < value").select("a", F.col("value").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row per row of ``documents``: its id, ``simhash`` (bigint) and
    ``component_id``, the smallest id among the texts that can be reached from it over
    fingerprints differing in at most two bits.

    Texts that are null, empty or hold only white space have fingerprint 0 and are linked
    like any other. Rows that repeat an id keep a row each. A null id never names a
    component unless all ids of the component are null. Other columns are ignored.
    """
    prints = fingerprints(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle_words)
    prints = checkpointed(prints)
    values = prints.select("simhash").distinct()
    groups = connected_components(near_links(values)).toDF("simhash", "root")
    rooted = prints.groupBy("simhash").agg(F.min("id").alias("first")).join(groups, "simhash", "left")
    rooted = checkpointed(rooted.select("simhash", "first", F.coalesce("root", "simhash").alias("root")))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(first, "root").select("simhash", "component_id")
    return prints.join(named, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id")


def keep_one_of_each_group(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: the one with the
    smallest id, null last. Of rows that share an id, the text decides, so repeated rows
    and different texts under one id are told apart too."""
    # A row is known by two hashes of its id and text, which are never null.
    keys = {f"row_hash{seed}": F.xxhash64(F.lit(seed), id_col, text_col) for seed in (1, 2)}
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), *[h.alias(k) for k, h in keys.items()])
    groups = near_duplicates(documents.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle_words)
    first = groups.filter(F.col("row") == F.col("component_id")).select(*[F.col("row")[k].alias(k) for k in keys])
    kept = documents.withColumns(keys).join(first.distinct(), list(keys), "left_semi")
    return kept.dropDuplicates(list(keys)).select(*documents.columns)
