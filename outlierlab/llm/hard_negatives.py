"""Hard negatives for contrastive training: vectors of another label that score almost as
high against an anchor as its own positives do.

Scores are inner products of whole numbers, several of which come from one multiplication.
Components are raised by a bias so that none is negative, and the vectors of a block are
packed: one wide number holds the same component of several vectors, each in a field of
bits that no sum can outgrow. Multiplying the packed numbers by an anchor's components and
adding up gives all of their scores side by side; cutting the fields apart and taking the
bias off again leaves the exact scores. Wide numbers are doubles, which are exact up to
2**53 and which matrix products handle fastest. Components too large for that are packed
into Python's unbounded integers.

Anchors and vectors are dealt into blocks of bounded size, and every block of anchors meets
every block of vectors in a task of its own, which keeps no more than the best few per
anchor. The first pass compares vectors of equal labels only and finds the positives, the
second finds what lies in the score range below each of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlierlab.llm.vectors import finite
from outlierlab.operators.lineage import checkpointed

#: Rows of a block of anchors or vectors, on average, and of the parts that are multiplied
#: at once.
BLOCK_ROWS = 20_000
PART_ROWS = 1_024

#: Bits that a double holds exactly, and vectors packed into one unbounded integer.
DOUBLE_BITS = 53
UNBOUNDED_FIELDS = 8

INT64 = np.iinfo(np.int64)
SCORED = "anchor_id long, wanted int, vector_id long, score long"


class PackedProducts:
    """Exact inner products of whole-number vectors with a fixed set of anchors."""

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray):
        """``vectors`` and ``anchors`` only tell here how wide a field must be."""
        self.dims = anchors.shape[1]
        self.bias, self.anchor_bias = -int(vectors.min()), -int(anchors.min())
        largest = self.dims * (int(vectors.max()) + self.bias) * (int(anchors.max()) + self.anchor_bias)
        self.width = max(1, largest.bit_length())
        self.fields, self.kind = DOUBLE_BITS // self.width, np.float64
        if not self.fields:
            self.fields, self.kind = UNBOUNDED_FIELDS, object
        self.shifts = [1 << self.width * field for field in range(self.fields)]

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """One row per ``fields`` vectors; the last row may have empty fields."""
        raised = vectors.astype(self.kind) + self.bias
        packed = np.zeros((-(-len(vectors) // self.fields), self.dims), self.kind)
        for field, shift in enumerate(self.shifts):
            part = raised[field :: self.fields]
            packed[: len(part)] += part * shift
        return packed

    def scores(self, packed: np.ndarray, vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """One row per vector, one column per anchor. Scores beyond 64 bits are cut to the
        largest or smallest 64-bit number."""
        sums = packed @ (anchors.astype(self.kind) + self.anchor_bias).T
        exact = object if self.kind is object else np.int64
        sums, scores = sums.astype(exact), np.empty((len(vectors), len(anchors)), exact)
        for field in range(self.fields):
            out = scores[field :: self.fields]
            out[:] = (sums[: len(out)] >> self.width * field) & ((1 << self.width) - 1)
        scores -= self.anchor_bias * vectors.astype(exact).sum(axis=1)[:, None]
        scores -= self.bias * anchors.astype(exact).sum(axis=1) + self.dims * self.bias * self.anchor_bias
        return scores if exact is np.int64 else np.clip(scores, INT64.min, INT64.max).astype(np.int64)


class BestInRanges:
    """The ``k`` best vectors seen so far for each of an anchor's score ranges."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        """One row per anchor, one column per range. Where low is above high, nothing fits."""
        self.least, self.high, self.k = low.copy(), high, k
        self.found = np.zeros((0, 3), np.int64)  # anchor and range as one number, vector, score

    def add(self, ids: np.ndarray, scores: np.ndarray, first: int, fits: Callable) -> None:
        """``scores`` has a row per id and a column per anchor from ``first`` on.
        ``fits(rows, anchors)`` says which pairs may count."""
        anchors = slice(first, first + scores.shape[1])
        least, high = self.least[anchors], self.high[anchors]
        row, column = np.nonzero((scores >= least.min(axis=1)) & (scores <= high.max(axis=1)))
        fit = fits(row, column + first)
        row, column = row[fit], column[fit]
        score = scores[row, column]
        new = []
        for wanted in range(self.high.shape[1]):
            good = (score >= least[column, wanted]) & (score <= high[column, wanted])
            slot = (column[good] + first) * self.high.shape[1] + wanted
            new.append(np.c_[slot, ids[row[good]], score[good]])
        new = np.concatenate(new)
        if len(new):
            self._keep_best(np.r_[self.found, new])

    def _keep_best(self, found: np.ndarray) -> None:
        slot, vector, score = found.T
        found = found[np.lexsort((vector, -score, slot))]
        slot = found[:, 0]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self.found = found[rank < self.k]
        last = found[rank == self.k - 1]
        self.least.reshape(-1)[last[:, 0]] = last[:, 2]


def _numbers(vectors: pd.Series) -> np.ndarray:
    return np.array([*map(np.asarray, vectors)], dtype=np.int64)


def _search(k: int, same_label: bool):
    """The work of one task: (anchors, vectors) to the best vectors for each range."""

    def search(anchors: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(vectors):
            return pd.DataFrame({"anchor_id": [], "wanted": [], "vector_id": [], "score": []}, dtype=np.int64)
        codes, _ = pd.factorize(pd.concat([anchors["label"], vectors["label"]]))
        own, other = codes[: len(anchors)], codes[len(anchors) :]
        own_ids, ids = anchors["id"].to_numpy(np.int64), vectors["id"].to_numpy(np.int64)
        ranges = anchors["low"].map(len).max()
        low = np.full((len(anchors), ranges), INT64.max)
        high = np.full((len(anchors), ranges), INT64.min)
        for at, (lows, highs) in enumerate(zip(anchors["low"], anchors["high"])):
            low[at, : len(lows)], high[at, : len(highs)] = lows, highs
        queries, pool = _numbers(anchors["vector"]), _numbers(vectors["vector"])
        products, best = PackedProducts(pool, queries), BestInRanges(low, high, k)
        for at in range(0, len(pool), PART_ROWS):
            part = pool[at : at + PART_ROWS]
            packed = products.pack(part)

            def fits(row, column):
                same = other[row + at] == own[column]
                return same & (ids[row + at] != own_ids[column]) if same_label else ~same

            for first in range(0, len(queries), PART_ROWS):
                scores = products.scores(packed, part, queries[first : first + PART_ROWS])
                best.add(ids[at : at + PART_ROWS], scores, first, fits)
        slot, vector, score = best.found.T
        return pd.DataFrame(
            {"anchor_id": own_ids[slot // ranges], "wanted": slot % ranges, "vector_id": vector, "score": score}
        )

    return search


def _meet(anchors: DataFrame, vectors: DataFrame, bucket: Column, work: Callable) -> DataFrame:
    """``work`` on anchors and vectors of equal buckets, in blocks: rows are dealt by a hash
    of their id, and each block of one side meets each block of the other. A bucket of any
    size thus spreads over tasks of bounded size."""
    anchors, vectors = anchors.withColumn("bucket", bucket), vectors.withColumn("bucket", bucket)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    sizes = checkpointed(blocks(anchors, "anchor_blocks").join(blocks(vectors, "vector_blocks"), "bucket"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
        rows = rows.join(sizes, "bucket").withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), f"{own}_blocks"))
        return rows.withColumn(f"{other}_block", each).drop("anchor_blocks", "vector_blocks")

    by = ["bucket", "anchor_block", "vector_block"]
    left, right = dealt(anchors, "anchor", "vector").groupBy(by), dealt(vectors, "vector", "anchor").groupBy(by)
    return left.cogroup(right).applyInPandas(work, SCORED)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best over all blocks, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vector_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``positives`` best vectors of the same label, the
    ``negatives`` best vectors of another label whose score lies from ``low_percent`` to
    ``high_percent`` percent of that positive's: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score), rank from 1, equal scores by the smaller id.

    Both tables hold vectors of whole numbers. Rows whose id, label or vector is null, or
    whose vector is empty or has a null or non-finite component, take no part. Vectors are
    compared only with those of the same length. Rows that repeat an id count once, the one
    with the smallest label and vector. An anchor is never its own positive. Anchors without
    positives, and positives without negatives in range, give no rows."""

    def usable(table: DataFrame) -> DataFrame:
        rows = table.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(vector_col))
        row = F.struct(F.col(label_col).alias("label"), F.col(vector_col).cast("array<long>").alias("vector"))
        return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")

    pool, asked = checkpointed(usable(vectors)), checkpointed(usable(anchors))
    everything = lambda bound: F.array(F.lit(int(bound)).cast("long"))
    asked_all = asked.withColumns({"low": everything(INT64.min), "high": everything(INT64.max)})
    # Labels share buckets, so that many small ones fill a task.
    buckets = 1 + pool.count() // BLOCK_ROWS
    by_label = F.concat_ws(":", F.size("vector"), F.pmod(F.xxhash64("label"), F.lit(buckets)))
    found = _best(_meet(asked_all, pool, by_label, _search(positives, same_label=True)), positives)
    found = checkpointed(found.select("anchor_id", "rank", "vector_id", "score"))

    # The range below each positive, as whole numbers; in decimals, as products may be large.
    score, percent = F.col("score").cast("decimal(20,0)"), lambda p: F.lit(p).cast("decimal(10,0)")
    within = lambda bound: F.greatest(F.least(bound, F.lit(int(INT64.max))), F.lit(int(INT64.min))).cast("long")
    low = within(F.ceil(score * percent(low_percent) / 100))
    high = within(F.floor(score * percent(high_percent) / 100))
    ranges = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("ranges")
    )
    ranges = ranges.select("id", F.col("ranges.low").alias("low"), F.col("ranges.high").alias("high"))
    near = _meet(asked.join(ranges, "id"), pool, F.size("vector").cast("string"), _search(negatives, same_label=False))
    near = _best(near, negatives)
    positive = found.select(
        "anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("vector_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return near.join(positive, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("vector_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
