"""Removing passages that repeat within or across texts, by suffix order.

A position's longest previous factor is the longest string from there that also starts
at an earlier position. In suffix order, with ties by position, the nearest suffixes with
a smaller and with a larger position show the earlier and the later match. A string of
``min_length`` bytes is repeated if the common prefix with either is that long.

Sorting all suffixes of a corpus would move each text hundreds of times, so suffixes are
first dealt into groups that can be sorted apart. Every string of ``min_length`` bytes is
assigned to the 32 bytes in it with the smallest hash. Equal strings choose equal bytes,
hence meet in one group; neighbouring strings mostly choose the same ones, so a text
becomes a short list of blocks. Three cases follow for the blocks of a group:

* a block alone in its group repeats nothing;
* blocks equal as a whole are repeated as a whole, and count as one from there on;
* blocks that differ are cut out of their texts, and their suffixes are sorted.

Groups with very many different blocks, around a passage that a large part of the corpus
contains, are not sorted in one task: their strings are counted by a 128-bit digest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierlab.operators.lineage import checkpointed

MIN_LENGTH = 200
GRAM = 32
#: Different blocks that one task sorts on average, and of one group at most.
SORTED_BLOCKS = 4_000

_STEP = 1 << 18  # strings looked at in one go; their number must fit the low bits of a hash
_LOW = np.uint64(2 * _STEP - 1)
#: Odd multipliers that spread the bits of a hash, from the golden ratio and xxHash.
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position."""
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    h = words * _MIX[0]
    h ^= h >> np.uint64(29)
    h = h[:-8] * _MIX[1] + h[8:]
    h ^= h >> np.uint64(32)
    h = h[:-16] * _MIX[2] + h[16:]
    h ^= h >> np.uint64(31)
    h *= _MIX[0]
    return h


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        h, size = np.minimum(h[:-size], h[size:]), 2 * size
    return np.minimum(h[: len(h) - (width - size)], h[width - size :]) if width > size else h


def blocks_of(texts: list[bytes], min_length: int) -> tuple[np.ndarray, ...]:
    """(text number, first string's start, end of the starts, group, content) of each
    block. A block is a run of neighbouring strings that chose the same bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = np.r_[0, ends[:-1]]
    found = []
    for at in range(0, max(0, len(data) - min_length + 1), _STEP):
        part = data[at : at + _STEP + min_length - 1]
        h = _gram_hashes(part)
        tagged = (h & ~_LOW) | np.arange(len(h), dtype=np.uint64)
        chosen = (_smallest(tagged, min_length - GRAM + 1) & _LOW).astype(np.int64)
        here = slice(*np.searchsorted(ends, [at, at + len(chosen)], side="right") + [0, 1])
        borders = np.r_[begins[here], np.maximum(ends[here] - min_length + 1, begins[here])] - at
        cuts = np.r_[0, np.flatnonzero(chosen[1:] != chosen[:-1]) + 1, borders[(borders > 0) & (borders < len(chosen))]]
        start = np.unique(cuts)
        stop = np.r_[start[1:], len(chosen)]
        text = np.searchsorted(ends, start + at, side="right")
        whole = start + at + min_length <= ends[text]
        start, stop, text = start[whole], stop[whole], text[whole]
        found.append((text, start + at, stop + at, h[chosen[start]].view(np.int64)))
    if not found:
        return (np.zeros(0, np.int64),) * 5
    text, start, stop, group = map(np.concatenate, zip(*found))
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    content = [digest(view[a:b]) for a, b in zip(start.tolist(), (stop + min_length - 1).tolist())]
    return text, start - begins[text], stop - begins[text], group, np.array(content, np.uint64).view(np.int64)


def repeated_starts(blocks: list[bytes], min_length: int) -> list[np.ndarray]:
    """For each block, the starts of its strings that also start elsewhere in ``blocks``."""
    data = b"".join(blocks)
    sizes = np.array([len(b) for b in blocks])
    counts = sizes - min_length + 1
    block = np.repeat(np.arange(len(blocks)), counts)
    inside = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.ndarray((len(data) - min_length + 1,), f"S{min_length}", data, 0, (1,))
    suffixes = suffixes[np.repeat(np.cumsum(sizes) - sizes, counts) + inside]
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    earlier = np.r_[False, ordered[1:] == ordered[:-1]]  # a match at a smaller position
    later = np.r_[earlier[1:], False]
    repeated = np.zeros(len(order), bool)
    repeated[order] = earlier | later
    hits = np.flatnonzero(repeated)
    return np.split(inside[hits], np.searchsorted(block[hits], np.arange(1, len(blocks))))


def runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Ascending numbers as runs (first, last + 1)."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.r_[0, cut + 1]].tolist(), (starts[np.r_[cut, len(starts) - 1]] + 1).tolist()))


def _block_table(texts: DataFrame, min_length: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            data = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            text, start, stop, group, content = blocks_of(data, min_length)
            ids = batch["id"].to_numpy()[text]
            yield pd.DataFrame({"id": ids, "start": start, "stop": stop, "group": group, "content": content})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(cut, f"id {id_type}, start int, stop int, group long, content long")


def _cut_out(texts: DataFrame, wanted: DataFrame, min_length: int) -> DataFrame:
    """``wanted`` (id, start, stop, ...) with the bytes of each block, read from its text."""
    per_text = wanted.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("places"))

    @F.pandas_udf("array<struct<start:int,stop:int,bytes:binary>>")
    def cut(text: pd.Series, places: pd.Series) -> pd.Series:
        out = []
        for t, spans in zip(text, places):
            data = t.encode("utf-8", "surrogatepass")
            spans = {(s["start"], s["stop"]) for s in spans}
            out.append([{"start": a, "stop": b, "bytes": data[a : b + min_length - 1]} for a, b in sorted(spans)])
        return pd.Series(out, dtype=object)

    found = texts.join(per_text, "id").select("id", F.explode(cut("text", "places")).alias("block"))
    return found.select("id", "block.*")


def repeated_spans(texts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(id, start, stop): byte spans of ``texts`` (id, text; neither null) that cover every
    string of ``min_length`` bytes that also starts elsewhere. Spans may overlap."""
    tail = min_length - 1
    blocks = checkpointed(_block_table(texts, min_length))
    groups = blocks.groupBy("group").agg(
        F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")
    )
    groups = groups.filter("n > 1").select("group", (F.col("low") != F.col("high")).alias("differ"))
    shared = checkpointed(blocks.join(groups, "group"))
    equal = shared.filter("NOT differ")
    differ = shared.filter("differ").drop("differ")
    contents = differ.groupBy("group", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "stop")).alias("at")
    )
    contents = checkpointed(contents.select("group", "content", "n", "at.*"))
    copies = differ.join(contents.filter("n > 1").select("group", "content"), ["group", "content"])
    whole = equal.select("id", "start", "stop").union(copies.select("id", "start", "stop"))
    whole = whole.select("id", "start", (F.col("stop") + tail).alias("stop"))

    total = contents.count()
    if not total:
        return whole
    crowded = contents.groupBy("group").agg(F.count("*").alias("m")).filter(F.col("m") > SORTED_BLOCKS)
    crowded = checkpointed(crowded.select("group", F.lit(True).alias("crowded")))
    cut = _cut_out(texts, contents, min_length)
    cut = contents.join(cut, ["id", "start", "stop"]).join(crowded, "group", "left")
    cut = checkpointed(cut.select("id", "start", "n", "bytes", "group", "crowded"))

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "start"])  # suffixes with the same text are then ordered by position
        found = repeated_starts(rows["bytes"].tolist(), min_length)
        spans = [
            (i, start + a, start + b + tail)
            for i, start, n, hits in zip(rows["id"], rows["start"], rows["n"], found)
            if n == 1
            for a, b in runs(hits)
        ]
        return pd.DataFrame(spans, columns=["id", "start", "stop"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, start int, stop int"
    deal = F.pmod(F.xxhash64("group"), F.lit(1 + total // SORTED_BLOCKS)).alias("deal")
    apart = cut.filter("crowded IS NULL").select("id", "start", "n", "bytes", deal)
    parts = apart.groupBy("deal").applyInPandas(lambda rows: sort(rows), schema)
    spans = whole.union(parts)
    if crowded.isEmpty():
        return spans

    @F.pandas_udf("array<binary>")
    def digests(data: pd.Series) -> pd.Series:
        of = xxhash.xxh3_128_digest
        return pd.Series([[of(b[i : i + min_length]) for i in range(len(b) - tail)] for b in data], dtype=object)

    strings = cut.filter("crowded").select("id", "start", F.posexplode(digests("bytes")).alias("i", "digest"))
    strings = checkpointed(strings)
    often = strings.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    hits = strings.join(often, "digest").select("id", (F.col("start") + F.col("i")).alias("start"))
    return spans.union(hits.select("id", "start", (F.col("start") + min_length).alias("stop")))


def remove_repeats(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH
) -> DataFrame:
    """(id, text_bytes, spans, kept) for every row of ``documents``: its length in UTF-8
    bytes, the removed runs as (start, stop), and the remaining bytes, which may split a
    character at a run's end.

    A byte is removed if a string of ``min_length`` bytes that covers it also starts
    anywhere else in the corpus as given; matches never cross texts. A null text is empty.
    Rows repeating both id and text are copies of each other and removed as such; an id
    must not stand for different texts. Rows with a null id are kept whole and not
    compared. Other columns are ignored."""
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_spans(rows.filter("id IS NOT NULL"), min_length)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("places"))

    @F.pandas_udf("struct<spans:array<struct<start:int,stop:int>>,kept:binary>")
    def remove(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for t, found in zip(text, places):
            if found is None:
                removed.append([])
                kept.append(None)
                continue
            merged: list[list[int]] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in found):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            data = t.encode("utf-8", "surrogatepass")
            edges = [0, *(edge for span in merged for edge in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "stop": b} for a, b in merged])
        return pd.DataFrame({"spans": removed, "kept": kept})

    joined = rows.join(spans, "id", "left")
    cut = remove(F.when(F.col("places").isNotNull(), F.col("text")), F.col("places"))
    joined = joined.withColumn("cut", cut)
    return joined.select(
        F.col("id").alias(id_col),
        F.octet_length("text").cast("long").alias("text_bytes"),
        F.col("cut.spans").alias("spans"),
        F.coalesce(F.col("cut.kept"), F.col("text").cast("binary")).alias("kept"),
    )
