"""A Merkle manifest of a dataset: one digest that stands for all rows, and proofs that a
row belongs to it.

Rows are leaves. Within each group they are ordered, and every run of eight neighbours gets
a parent, the SHA-256 of their digests joined as text, until one node is left: the group's
root. The roots of all groups, in the groups' order, are joined to one root the same way.

A parent keeps copies of its hash state from before each child. To find the root that a
changed row would give, folding takes the copy for the row's place and only feeds in the
new digest and the siblings to its right, then does the same one level up.

Nodes are numbered through a sort by ranges, so that even one group of all rows spreads over
many tasks. A task builds the subtree over a run of neighbours; its top is a node of the next
round, so a few rounds reach the root at any size. The way back down hands each subtree the
siblings above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlierlab.operators.lineage import checkpointed

FAN_OUT = 8
#: Levels of a subtree that one task builds, over at most FAN_OUT ** TASK_LEVELS nodes.
TASK_LEVELS = 4

PATH = "path array<struct<left: string, right: string>>, subroot string, root string"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """The SHA-256 (lowercase hex) of the columns' values as text, each with its number of
    bytes before it, so that no two different rows join to the same text. Null is ``-``."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    field = lambda value: F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, text)), 256)


def levels_above(nodes: int, most: int) -> int:
    """Levels, at most ``most``, that a task adds over its share of a group of this many nodes."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


class Subtree:
    """The tree over neighbouring nodes, with a hash state kept for each child's place."""

    def __init__(self, digests: Sequence[str], levels: int):
        self.levels, self.states = [[d.encode() for d in digests]], []
        for _ in range(levels):
            children, parents, states = self.levels[-1], [], []
            for at in range(0, len(children), FAN_OUT):
                state = hashlib.sha256()
                for child in children[at : at + FAN_OUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)

    @property
    def top(self) -> str:
        return self.levels[-1][0].decode()

    def siblings(self, level: int, node: int) -> tuple[bytes, bytes]:
        """The digests left and right of a node under its parent."""
        first, row = node - node % FAN_OUT, self.levels[level]
        return b"".join(row[first:node]), b"".join(row[node + 1 : first + FAN_OUT])

    def path(self, node: int) -> list[tuple[bytes, bytes]]:
        return [self.siblings(level, node // FAN_OUT**level) for level in range(len(self.states))]


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place in the group's order, ``number`` from 0, and the group's
    number of rows, ``total``."""
    rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = checkpointed(rows.withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftrightunsigned("at", 33))
    runs = rows.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    runs = runs.select(group, "part", (F.col("first") - before).alias("zero"), F.sum("rows").over(whole).alias("total"))
    placed = rows.join(runs, [group, "part"]).withColumn("number", F.col("at") - F.col("zero"))
    return placed.drop("at", "part", "zero")


def _run() -> Column:
    return F.floor(F.col("number") / FAN_OUT**TASK_LEVELS)


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes (group, number, digest, total): the given ones, the tops of their
    subtrees, and so on up to one node per group."""
    schema = "group string, number long, digest string, total long"

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = int(rows["total"].iloc[0])
        tree = Subtree(rows.sort_values("number")["digest"], levels_above(total, TASK_LEVELS))
        return pd.DataFrame([(key[0], key[1], tree.top, -(-total // FAN_OUT**TASK_LEVELS))], columns=["group", "number", "digest", "total"])

    tables = [nodes]
    while len(tables) == 1 or (tables[-1].agg(F.max("total")).first()[0] or 0) > 1:
        below = tables[-1].select("group", "number", "digest", "total")
        tables.append(checkpointed(below.groupBy("group", _run()).applyInPandas(top, schema)))
    return tables


def _with_paths(nodes: DataFrame, above: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on every subtree's nodes, in order, and the path above its top."""
    parents = above.select("group", F.col("number").alias("run"), "path", "subroot", "root")
    by = ["group", "run"]

    def meet(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        tree = Subtree(rows["digest"], levels_above(int(rows["total"].iloc[0]), TASK_LEVELS))
        return work(rows, tree, parent.iloc[0])

    return nodes.withColumn("run", _run()).groupBy(by).cogroup(parents.groupBy(by)).applyInPandas(meet, schema)


def descend(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The paths above the nodes of ``tables[1]``, from those above the last table's."""

    def extend(rows: pd.DataFrame, tree: Subtree, parent: pd.Series) -> pd.DataFrame:
        above = [(step["left"], step["right"]) for step in parent["path"]]
        paths = [[(a.decode(), b.decode()) for a, b in tree.path(i)] + above for i in range(len(rows))]
        return rows[["group", "number"]].assign(path=paths, subroot=parent["subroot"], root=parent["root"])

    for nodes in tables[-2:0:-1]:
        tops = checkpointed(_with_paths(nodes, tops, extend, f"group string, number long, {PATH}"))
    return tops


def manifest(rows: DataFrame, id_col: str, group_col: str, leaf_col: str, claimed_col: str | None = None) -> DataFrame:
    """Each row's place in the manifest: (id, leaf, subroot, root, proof_sha256, folded_root,
    verified). ``leaf_col`` holds the row's digest (see :func:`row_digest`), ``claimed_col``
    one that somebody claims it to have, by default the same. ``subroot`` is the root of the
    row's group. ``proof_sha256`` is the SHA-256 of all siblings on the way to the root,
    level by level and from left to right. ``folded_root`` is the root that the claimed
    digest gives with those siblings, and ``verified`` whether it is the real one.

    Rows of a group are ordered by id, then leaf; groups by value. Null ids and groups come
    first, and null is a group of its own. Repeated rows are leaves of their own. An empty
    table gives no rows."""
    claimed = F.col(claimed_col or leaf_col)
    # A null group gets the empty text, which sorts first, and no other group has it.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(
        group.alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), claimed.alias("claimed")
    )
    # Written first, as sorting by ranges reads its input twice. As text, an id passes through pandas unchanged, null or not.
    leaves = numbered(checkpointed(leaves), "group", ["id", "digest", "claimed"]).withColumn("id", F.col("id").cast("string"))
    tables = climb(leaves)
    subroots = tables[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    upper = climb(numbered(subroots, "group", ["name"]))
    root = upper[-1].select("group", "number", F.array().cast("array<struct<left: string, right: string>>").alias("path"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))

    def group_paths(nodes: pd.DataFrame, tree: Subtree, parent: pd.Series) -> pd.DataFrame:
        above = [(step["left"], step["right"]) for step in parent["path"]]
        paths = [[(a.decode(), b.decode()) for a, b in tree.path(i)] + above for i in range(len(nodes))]
        out = {"group": nodes["name"], "number": 0, "path": paths, "subroot": nodes["digest"], "root": parent["root"]}
        return pd.DataFrame(out)

    tops = _with_paths(upper[0], descend(upper, root), group_paths, f"group string, number long, {PATH}")

    def finish(nodes: pd.DataFrame, tree: Subtree, parent: pd.Series) -> pd.DataFrame:
        # The siblings above each node of a level, joined; and the states kept above the subtree.
        above = [(step["left"].encode(), step["right"].encode()) for step in parent["path"]]
        joined = [b"".join(left + right for left, right in above)]
        for level in range(len(tree.states) - 1, -1, -1):
            joined = [b"".join(tree.siblings(level, i)) + joined[i // FAN_OUT] for i in range(len(tree.levels[level]))]
        kept = [(hashlib.sha256(left), right) for left, right in above]
        folded = []
        for node, claim in enumerate(nodes["claimed"]):
            digest = claim.encode()
            for level, states in enumerate(tree.states):
                state = states[node].copy()
                state.update(digest + tree.siblings(level, node)[1])
                digest, node = state.hexdigest().encode(), node // FAN_OUT
            for before, right in kept:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
        out = nodes[["id"]].assign(leaf=nodes["digest"], subroot=parent["subroot"], root=parent["root"])
        out["proof_sha256"] = [hashlib.sha256(siblings).hexdigest() for siblings in joined]
        return out.assign(folded_root=folded, verified=[f == parent["root"] for f in folded])

    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    found = _with_paths(tables[0], descend(tables, checkpointed(tops)), finish, schema)
    return found.withColumn("id", F.col("id").cast(rows.schema[id_col].dataType)).withColumnRenamed("id", id_col)
