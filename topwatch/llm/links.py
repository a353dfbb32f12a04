"""Saved intermediate tables, and groups of linked rows found without gathering them anywhere."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """Where all executors can write and read: the session's `spark.checkpoint.dir`.

    A session on a single machine may name none and gets a temporary folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """The same rows read from the shared folder, so that lost executors cost no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def saved_compact(df: DataFrame) -> DataFrame:
    """As `saved`, but as compressed columns: a fraction of the size for many short rows. Their order is lost."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """`node`, `root` for every node of `edges` (`a`, `b`: long); the root is the smallest node reachable.

    Alternates two steps until nothing changes: every node tells its larger neighbours, then its smaller
    ones, of the smallest node that it knows. The number of edges never grows, and it takes a
    logarithmic number of turns even for long chains. Each turn is saved, so plans stay short.
    """
    now = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select("node", "root")
        before = mark
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        upper = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        upper = upper.distinct()
        low = upper.groupBy("node").agg(F.min("root").alias("low"))
        now = saved(
            upper.join(low, "node")
            .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
            .select("e.*")
            .where("node <> root")
            .distinct()
        )
