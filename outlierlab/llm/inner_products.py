"""Exact top-k search by inner product over integer vectors.

Vectors are processed by falling length. The coordinates are rotated (by the singular
vectors of a sample) so that the first ones carry most of the length; a partial sum over
them plus the product of the residual lengths bounds the full inner product from above,
by Cauchy-Schwarz. Only candidates whose bound reaches the query's k-th best score are
computed in full, with the original integers. The rotation only decides how much is
pruned, never what is found.

The longest vectors are compared with all queries first, which gives every query a score
to beat. Then blocks of queries meet blocks of the vectors that are long enough to
matter for them, each pair of blocks in one task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlierlab.llm.vectors import bounded_sample, finite, matrix
from outlierlab.operators.lineage import checkpointed

#: Rows of a query block and of a candidate block; vectors in the sample; and the longest
#: vectors that every task gets to begin with.
QUERY_BLOCK = 2_000
BLOCK = 20_000
SAMPLE_ROWS = 5_000
LONGEST = 1_000


def quantized(vector_col: str, scale: int = 256):
    """floor(scale * x) for each component x, taken as double."""
    return F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))


class Search:
    """The k best of the candidates seen so far, for a block of queries."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.queries, self.k, self.floor = query_ids, queries, k, floor.astype(float)
        turned = queries @ rotation
        self.head, self.rotation = rotation.shape[1] // 2, rotation
        self.first = turned[:, : self.head]
        self.rest = np.linalg.norm(turned[:, self.head :], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.found = np.zeros((0, 3), np.int64)  # query, vector, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Vectors by falling length; scores are exact below 2**53."""
        lengths = np.linalg.norm(vectors, axis=1)
        for at in range(0, len(ids), 1024):
            part, ids_, longest = vectors[at : at + 1024], ids[at : at + 1024], lengths[at]
            alive = np.flatnonzero(self.length * longest * (1 + 1e-9) >= self.floor)
            if not len(alive):
                return  # all others are shorter still
            turned = part @ self.rotation
            bound = turned[:, : self.head] @ self.first[alive].T
            bound += np.outer(np.linalg.norm(turned[:, self.head :], axis=1), self.rest[alive])
            slack = 1e-9 * (1 + self.length[alive] * longest)
            row, column = np.nonzero(bound + slack >= self.floor[alive])
            if 8 * len(row) > bound.size:
                score = (part @ self.queries[alive].T)[row, column]
            else:
                score = np.einsum("ij,ij->i", part[row], self.queries[alive[column]])
            good = (score >= self.floor[alive[column]]) & (ids_[row] != self.ids[alive[column]])
            new = np.c_[alive[column[good]], ids_[row[good]], score[good].astype(np.int64)]
            self.found = np.r_[self.found, new]
            self._keep_best()

    def _keep_best(self) -> None:
        query, vector, score = self.found.T
        order = np.lexsort((vector, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = self.found[order[rank < self.k]]
        full = order[rank == self.k - 1]
        self.floor[query[rank == self.k - 1]] = np.maximum(score[full], self.floor[query[rank == self.k - 1]])

    def result(self) -> pd.DataFrame:
        query, vector, score = self.found.T
        return pd.DataFrame({"query_id": self.ids[query], "vector_id": vector, "score": score})


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """(query_id, rank, vector_id, score): for each query the ``k`` vectors with the highest
    inner product, ties to the smaller id. A vector with the query's own id is left out.
    Both tables hold vectors of whole numbers. Rows whose id or vector is null or whose
    vector has null or non-finite components take no part, nor do vectors of another
    dimension than the first one's. Repeated rows count once."""
    pool, asked = (
        t.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & finite("vector"))
        .dropDuplicates(["id"])
        for t in (vectors, queries)
    )
    schema = "query_id long, vector_id long, score long"
    dims = pool.select(F.size("vector")).first()
    spark = vectors.sparkSession
    if dims is None:
        return spark.createDataFrame([], "query_id long, rank int, vector_id long, score long")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    pool = checkpointed(pool.filter(F.size("vector") == dims[0]).withColumn("length", length))
    asked = asked.filter(F.size("vector") == dims[0]).withColumn("length", length)
    sample = bounded_sample(pool, "id", "vector", SAMPLE_ROWS)
    rotation = np.linalg.svd(sample, full_matrices=True)[2].T if len(sample) <= dims[0] else np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    longest = pool.orderBy(F.desc("length"), "id").limit(LONGEST).toPandas()
    head_ids, head = longest["id"].to_numpy(np.int64), matrix(longest["vector"])

    def begin(batches):
        for batch in batches:
            ids = batch["id"].to_numpy(np.int64)
            search = Search(ids, matrix(batch["vector"]), rotation, k, np.full(len(ids), -np.inf))
            search.add(head_ids, head)
            full = np.bincount(search.found[:, 0], minlength=len(ids)) >= k
            yield batch.assign(least=np.where(full, search.floor, -np.inf))

    asked = asked.mapInPandas(begin, "id long, vector array<double>, length double, least double")
    asked = checkpointed(asked)
    query_blocks = 1 + asked.count() // QUERY_BLOCK
    pool_blocks = 1 + pool.count() // BLOCK
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)))
    # A vector shorter than this cannot be among the best of any query in the block.
    needed = F.when(F.col("length") > 0, F.col("least") / F.col("length") * (1 - 1e-9)).when(F.col("least") <= 0, -np.inf)
    reach = asked.groupBy("query_block").agg(F.min(F.coalesce(needed, F.lit(-np.inf))).alias("needed"))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = (
        pool.withColumn("pool_block", F.pmod(F.xxhash64("id"), F.lit(pool_blocks)))
        .withColumn("query_block", numbers(query_blocks))
        .join(reach, "query_block")
        .filter(F.col("length") >= F.col("needed"))
    )
    columns = ["query_block", "pool_block", "id", "vector", "length"]
    asked = asked.withColumn("pool_block", numbers(pool_blocks)).select(*columns, "least")

    def search(block: pd.DataFrame, of: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(of):
            return pd.DataFrame({"query_id": [], "vector_id": [], "score": []}, dtype=np.int64)
        best = Search(block["id"].to_numpy(np.int64), matrix(block["vector"]), rotation, k, block["least"].to_numpy())
        of = of.sort_values(["length", "id"], ascending=[False, True])
        best.add(of["id"].to_numpy(np.int64), matrix(of["vector"]))
        return best.result()

    by = ["query_block", "pool_block"]
    found = asked.groupBy(by).cogroup(candidates.select(columns).groupBy(by)).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vector_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vector_id", "score")
