"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree halves the space again and again at the median along a random direction.
Vectors close to a cut go to both sides, so near neighbours rarely part, and many trees
make it unlikely that a pair is parted in all of them. Vectors are compared within
leaves; pairs are verified by their cosine and united by connected components.

Where more vectors link with each other than a leaf holds, every cut would part many of
them. The sample shows such dense regions; a vector there is compared with all that can
link with it, and does not go down the trees.

The cuts are fitted on a bounded sample; every other vector is then led down the trees. A
leaf or region with many vectors is cut into a grid of cells of bounded size, so no task gets a whole
group of copies. A pair that meets in several leaves counts only in the first of them,
so a task can return counts and a spanning set of links instead of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierlab.llm.components import connected_components
from outlierlab.llm.vectors import bounded_sample, finite, matrix
from outlierlab.operators.lineage import checkpointed

TREES = 8
#: Vectors that the trees' cuts are fitted on.
SAMPLE_ROWS = 20_000
#: Vectors of one label that a leaf should hold.
LEAF_ROWS = 1_000
#: Part of a node's vectors on either side of a cut that go to both sides.
OVERLAP = 0.08
#: Links of a vector, as a part of a leaf's vectors, from which it lies in a dense region.
DENSE = 0.5
#: Vectors on one side of a cell.
CELL_ROWS = 2_000


@dataclass(frozen=True)
class Tree:
    """Node n has the children 2n + 1 and 2n + 2. Directions have one row per node."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    depth: int

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each row of ``unit`` gets into."""
        rows, nodes = np.arange(len(unit)), np.zeros(len(unit), np.int64)
        for _ in range(self.depth):
            along = np.einsum("ij,ij->i", unit[rows], self.directions[nodes])
            left, right = along <= self.high[nodes], along >= self.low[nodes]
            rows, nodes = np.r_[rows[left], rows[right]], np.r_[2 * nodes[left] + 1, 2 * nodes[right] + 2]
        return rows, nodes - (2**self.depth - 1)


def fit_tree(unit: np.ndarray, depth: int, overlap: float, seed: int) -> Tree:
    random = np.random.default_rng(seed)
    inner = 2**depth - 1
    directions = random.standard_normal((inner, unit.shape[1]))
    low, high = np.zeros(inner), np.zeros(inner)
    members = {0: np.arange(len(unit))}
    for node in range(inner):
        here = members.pop(node)
        along = unit[here] @ directions[node]
        if len(here):
            low[node], middle, high[node] = np.quantile(along, [0.5 - overlap, 0.5, 0.5 + overlap])
            members[2 * node + 1], members[2 * node + 2] = here[along <= middle], here[along > middle]
        else:
            members[2 * node + 1] = members[2 * node + 2] = here
    return Tree(directions, low, high, depth)


@dataclass(frozen=True)
class Regions:
    """Where many vectors link with each other. Vectors reach into a region if their cosine
    with one of its centres is at least ``outer``. From ``inner`` on, all their links do too."""

    centres: np.ndarray
    region: np.ndarray
    inner: float
    outer: float

    def reached(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, region) for every region that each row of ``unit`` reaches into, and per
        row whether one of them has all its links."""
        inside = np.zeros(len(unit), bool)
        found = [np.zeros((0, 2), np.int64)]
        for centre, region in zip(self.centres, self.region):
            along = unit @ centre
            inside |= along >= self.inner
            rows = np.flatnonzero(along >= self.outer)
            found.append(np.c_[rows, np.full(len(rows), region)])
        rows, regions = np.unique(np.concatenate(found), axis=0).T
        return rows, regions, inside


def dense_regions(unit: np.ndarray, least: float, cosine: float) -> Regions:
    """Regions around the rows of ``unit`` that link with at least ``least`` rows.

    Each such row links with a centre. By the triangle inequality for angles, a vector that
    links with such a row is within twice the linking angle of a centre, and what links
    with that vector is within three times the angle. Centres within twice the angle of
    each other share a region."""
    angle = np.arccos(np.clip(cosine, -1, 1))
    inner, outer = (np.cos(min(np.pi, times * angle)) - 1e-9 for times in (2, 3))
    links = np.concatenate([(unit[at : at + 500] @ unit.T >= cosine).sum(axis=1) for at in range(0, len(unit), 500)])
    order = np.argsort(-links, kind="stable")
    dense, chosen = order[links[order] > least], []
    while len(dense):
        chosen.append(dense[0])
        dense = dense[1:][unit[dense[1:]] @ unit[dense[0]] < cosine]
    centres = unit[np.array(chosen, np.int64)]
    region = np.full(len(centres), -1)
    for first in range(len(centres)):
        todo = [first] if region[first] < 0 else []
        region[todo] = first
        while todo:
            near = np.flatnonzero((region < 0) & (centres @ centres[todo.pop()] >= inner))
            region[near] = first
            todo.extend(near)
    return Regions(centres, region, inner, outer)


def _spread(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row (left) and column (right) reaches over links."""
    none = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], none).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right, none).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def compare_cell(a: pd.DataFrame, b: pd.DataFrame, leaf: int, cosine: float, same: bool) -> pd.DataFrame:
    """(id, links, root) for the vectors with a link between ``a`` and ``b``: how many of
    their links first meet in this leaf, and an id that they are connected with."""
    linked = matrix(a["vector"]) @ matrix(b["vector"]).T >= cosine
    left, right = a["id"].to_numpy(np.int64), b["id"].to_numpy(np.int64)
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    linked, left, right = linked[rows][:, columns], left[rows], right[columns]
    if not linked.size:
        return pd.DataFrame({"id": left[:0], "links": left[:0], "root": left[:0]})
    earlier = [
        {leaf_: None for leaf_ in of if leaf_ < leaf} for of in (*a["leaves"][rows], *b["leaves"][columns])
    ]
    known = {leaf_: i for i, leaf_ in enumerate(sorted({x for of in earlier for x in of}))}
    member = np.zeros((len(earlier), len(known) + 1), np.float32)
    for i, of in enumerate(earlier):
        member[i, [known[x] for x in of]] = 1
    first = linked & (member[: len(left)] @ member[len(left) :].T == 0)
    root_left, root_right = _spread(linked, left, right)
    parts = [pd.DataFrame({"id": left, "links": first.sum(axis=1), "root": root_left})]
    if not same:
        parts.append(pd.DataFrame({"id": right, "links": first.sum(axis=0), "root": root_right}))
    return pd.concat(parts)


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    trees: int = TREES,
    leaf_rows: int = LEAF_ROWS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """One row per id: id, n_links (other vectors of the same label found with at least
    this cosine) and component_id (the smallest id reachable over links, itself
    included).

    Vectors that are null, empty, zero or hold null or non-finite components, or have a
    null label, link with nothing; so do vectors of another dimension than the sample's
    first. An id that repeats counts once, with one of its rows; rows with a null id are
    left out. Other columns are ignored."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    rows = rows.filter("id IS NOT NULL").dropDuplicates(["id"])
    usable = rows.filter(finite("vector") & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0))
    dims = usable.select(F.size("vector")).first()
    single = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if dims is None:
        return single.toDF(id_col, "n_links", "component_id")
    usable = usable.filter(F.size("vector") == dims[0])
    sample = bounded_sample(usable, "id", "vector", SAMPLE_ROWS)
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    most = usable.groupBy("label").count().agg(F.max("count")).first()[0]
    depth = int(np.clip(np.ceil(np.log2(most / leaf_rows)), 0, max(0, np.log2(len(sample) / 16))))
    forest = [fit_tree(sample, depth, OVERLAP, seed) for seed in range(trees)]
    # Without a cut, each tree's only leaf has all vectors.
    regions = dense_regions(sample, len(sample) / 2**depth * DENSE if depth else np.inf, cosine)

    def lead(batches):
        for batch in batches:
            unit = matrix(batch["vector"])
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            dense, region, inside = regions.reached(unit)
            rest = np.flatnonzero(~inside)
            found = [tree.leaves(unit[rest]) for tree in forest]
            row = np.concatenate([dense, *(rest[r] for r, _ in found)])
            leaf = np.concatenate([-1 - region, *(n + i * 2**depth for i, (_, n) in enumerate(found))])
            order = np.lexsort((leaf, row))
            parts = np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(unit)))[:-1])
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "vector": list(unit), "leaves": parts})

    label_type = usable.schema["label"].dataType.simpleString()
    led = usable.mapInPandas(lead, f"id long, label {label_type}, vector array<double>, leaves array<long>")
    led = checkpointed(led)
    sizes = led.select("label", F.explode("leaves").alias("leaf")).groupBy("label", "leaf").agg(F.count("*").alias("n"))
    sizes = sizes.filter("n > 1").withColumn("parts", F.ceil(F.col("n") / cell_rows))
    placed = led.withColumn("leaf", F.explode("leaves")).join(sizes, ["label", "leaf"])
    mine = F.pmod(F.xxhash64("id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    cells = placed.withColumn("mine", mine).withColumn("other", other)
    cells = cells.withColumn("x", F.least("mine", "other")).withColumn("y", F.greatest("mine", "other"))

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        _, leaf, x, y = key
        a, b = cell[cell["mine"] == x].reset_index(drop=True), cell[cell["mine"] == y].reset_index(drop=True)
        return compare_cell(a, b, int(leaf), cosine, x == y)

    cells = cells.select("label", "leaf", "x", "y", "mine", "id", "vector", "leaves")
    found = cells.groupBy("label", "leaf", "x", "y").applyInPandas(compare, "id long, links long, root long")
    found = checkpointed(found)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root")).toDF("id", "component")
    return (
        rows.select("id")
        .join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
