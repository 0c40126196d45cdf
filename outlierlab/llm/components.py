"""Connected components of a graph given as a table of links.

Alternates two steps on the links until nothing changes: every node hands its larger
neighbours to the smallest node it knows, then every node hands its smaller neighbours
to the smallest of them. Each step is an aggregate that combines before its shuffle and
an equi-join that adaptive execution can split, so a hub with very many links does not
meet in one task. The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierlab.operators.lineage import checkpointed


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (node, low) with low < node, after handing larger neighbours over."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    known = both.groupBy("node").agg(F.min("other").alias("best"))
    known = known.select("node", F.least("node", "best").alias("best"))
    return (
        both.join(known, "node")
        .filter("other > node")
        .select(F.col("other").alias("node"), F.col("best").alias("low"))
        .distinct()
    )


def _among_smaller(links: DataFrame) -> DataFrame:
    best = links.groupBy("node").agg(F.min("low").alias("best"))
    moved = links.join(best, "node").filter("low > best").select(F.col("low").alias("node"), F.col("best").alias("low"))
    return moved.union(best.toDF("node", "low")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of one orderable type. Returns (node, component) for
    every node that is linked with another one; component is the smallest node of its
    component. Links to null and of a node with itself are left out; repeated links
    count once; an empty table gives an empty result."""
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")
    )
    links = checkpointed(links.distinct())
    before, now = None, _digest(links)
    while now != before and now[0]:
        links = checkpointed(_among_smaller(_to_smallest(links)))
        before, now = now, _digest(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).union(roots)
