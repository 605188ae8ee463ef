"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder that all executors share, and read back from there."""
    context = df.sparkSession.sparkContext
    folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if folder and context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    if context.getCheckpointDir() is None:
        raise ValueError("this job keeps intermediate tables: set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, most: int = 1 << 19) -> DataFrame:
    """A saved table as the side of a join that others look up: sent to all executors if it has at most ``most`` rows."""
    return F.broadcast(df) if df.count() <= most else df.hint("shuffle_hash")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (long columns a and b) can reach: columns node and component.

    Every round hangs the larger neighbours of each node, then the smaller ones, on the smallest neighbour, until
    all nodes hang on the smallest node of their component. The number of rounds grows with the logarithm of the
    longest path. Self-links are allowed and keep a node without other links in the result.
    """
    edges = saved(edges.select("a", "b").distinct())
    every = edges.select("a").union(edges.select("b")).distinct().select(F.col("a").alias("node"))
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = saved(small.select("e.*").where("a <> b").distinct())
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return every.join(now, every.node == now.a, "left").select("node", F.coalesce("b", "node").alias("component"))
