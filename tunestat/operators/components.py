"""Connected components of an undirected graph, in a number of rounds that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import ensure_checkpoint_dir


def _parents(links: DataFrame) -> DataFrame:
    """The smallest lower neighbour of every node that has one."""
    return links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("parent"))


def _lift(links: DataFrame) -> DataFrame:
    """Link every higher node to the parent of its lower neighbour.

    The parents are written first, so that both sides of the join are plain
    shuffles and adaptive execution can split the links of a hub.
    """
    parents = _parents(links).checkpoint()
    return (links.join(parents.withColumnRenamed("node", "lo"), "lo", "left")
            .select("hi", F.coalesce("parent", "lo").alias("lo")).distinct())


def _gather(links: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the smallest of them."""
    joined = links.join(_parents(links).withColumnRenamed("node", "hi"), "hi")
    return (joined.select("hi", F.col("parent").alias("lo"))
            .unionByName(joined.where(F.col("lo") != F.col("parent"))
                         .select(F.col("lo").alias("hi"), F.col("parent").alias("lo")))
            .distinct())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component``: each node that has an edge, with the smallest node of its component.

    edges: ``a, b`` of any orderable type; loops and nulls are ignored. Rounds
    of lifting and gathering turn every component into a star around its
    smallest node; the loop ends when a round changes nothing. Every round
    cuts lineage with ``checkpoint()``, and the driver reads one count and one
    checksum.
    """
    ensure_checkpoint_dir(spark)
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint())
    before = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == before or seen[0] == 0:
            break
        before = seen
        links = _gather(_lift(links)).checkpoint()
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))
