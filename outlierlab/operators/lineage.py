"""Writing intermediate tables that later steps read many times.

A table used by several branches of one plan is otherwise re-derived in each branch.
``checkpointed`` writes it once as Parquet in a folder that all executors share, so the
copy survives lost executors, and continues from the written copy. Unlike an RDD
checkpoint, which computes its input once for the action and again for the write, the
table is computed once; reading it back also gives the optimizer its true size for
choosing join strategies.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Tables written inside the present ``temporary_tables`` block, if there is one.
_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


def intermediate_folder(spark: SparkSession) -> str:
    """Where the session keeps intermediate tables: its checkpoint folder
    (``spark.checkpoint.dir``), else a folder beside its warehouse tables. Both are
    settings of the session that every executor can reach; on a cluster, the warehouse's
    default place on the driver's own disk is refused."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not sc.master.startswith("local") and warehouse.removeprefix("file:") == os.path.join(os.getcwd(), "spark-warehouse"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return os.path.join(warehouse, "intermediate")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to a new folder among the session's
    intermediate tables, and read back."""
    path = os.path.join(intermediate_folder(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    if _made.get() is not None:
        _made.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Removes the tables that ``checkpointed`` writes inside the block when the block ends,
    so that a job that runs for long, or again and again, leaves none behind. Whatever is
    computed from them has to be written inside the block. Gives the list of their paths;
    one that is taken from it stays."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)
        remove_tables(spark, made)
