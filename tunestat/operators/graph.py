"""Graph analytics over plays: transition PageRank and co-listen communities.

Both are iterative DataFrame jobs. Every iteration cuts lineage with
``checkpoint()`` into the shared checkpoint folder, and the driver only reads
one or two scalars per iteration to decide whether to stop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import ensure_checkpoint_dir
from .components import connected_components
from .enrich import spread

DAMPING = 0.85


def _largest_step(n: int, damping: float, rel_tol: float) -> float:
    """The largest relative change of any score at which every score is within ``rel_tol`` of its limit.

    The error left is the sum of all later changes. None of them exceeds the
    last relative change, and together they fade by ``damping`` a step, so
    after ``steps`` of them the rest is below one more such change even for
    the smallest possible score, (1 - damping) / n.
    """
    steps = math.ceil(math.log(n / (1 - damping) ** 2) / -math.log(damping))
    return rel_tol / (steps + 1)


def pagerank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             rel_tol: float = 1e-4, max_iter: int = 300) -> DataFrame:
    """Weighted PageRank: score per node, summing to 1.

    nodes: ``node``; edges: ``src, dst, weight`` (weights > 0). A node passes
    its score along out-edges in proportion to weight; a node with no out-edge
    spreads it evenly over all nodes. Iterates until every score is within
    ``rel_tol`` of its limit.

    Every iteration shuffles all edges, so nodes are numbered first and edges
    carry two numbers and their weight only.
    """
    ensure_checkpoint_dir(spark)
    ids = nodes.select("node").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    # Weight towards an unlisted node still counts as passed on, so such edges stay, with a null target.
    links = (edges.join(ids.select(F.col("node").alias("src"), F.col("id").alias("source")), "src")
             .join(ids.select(F.col("node").alias("dst"), F.col("id").alias("target")), "dst", "left")
             .select("source", "target", "weight").repartition("source").checkpoint())
    out_w = links.groupBy(F.col("source").alias("id")).agg(F.sum("weight").cast("double").alias("out_w"))
    base = ids.select("id").join(out_w, "id", "left").checkpoint()
    total = base.agg(F.sum("out_w")).first()[0]
    # Listeners leave a track about as often as they reach it, so its share of the weight is near its score.
    start = F.lit(1.0 / n) if total is None else F.coalesce("out_w", F.lit(0.0)) / total
    ranks = base.select("id", "out_w", (F.lit((1 - damping) / n) + F.lit(damping) * start).alias("score"))
    dangling = ranks.where(F.col("out_w").isNull()).agg(F.sum("score")).first()[0] or 0.0
    stop = _largest_step(n, damping, rel_tol)
    for _ in range(max_iter):
        passed = ranks.select(F.col("id").alias("source"), (F.col("score") / F.col("out_w")).alias("unit"))
        inflow = (links.join(passed, "source").groupBy(F.col("target").alias("id"))
                  .agg(F.sum(F.col("unit") * F.col("weight")).alias("inflow")))
        new = (ranks.select("id", "out_w", F.col("score").alias("old"))
               .join(inflow, "id", "left")
               .select("id", "out_w", "old",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("score"))
               .checkpoint())
        stats = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("change"),
                        F.sum(F.when(F.col("out_w").isNull(), F.col("score"))).alias("dangling")).first()
        ranks = new.select("id", "out_w", "score")
        dangling = stats["dangling"] or 0.0
        if stats["change"] <= stop:
            return ids.join(ranks, "id").select("node", "score")
    raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")


def colisten_edges(listens: DataFrame) -> DataFrame:
    """Artist links through shared listener-days, as a star per (user_id, date).

    listens: distinct ``artists, user_id, date``. Every artist of a
    listener-day is linked to that day's smallest artist, which keeps each
    day's artists connected without emitting all pairs.
    """
    known = listens.where(F.col("user_id").isNotNull())
    hub_min = known.groupBy("user_id", "date").agg(F.min("artists").alias("hub"))
    return (known.join(hub_min, ["user_id", "date"])
            .where(F.col("artists") != F.col("hub"))
            .select(F.col("artists").alias("a"), F.col("hub").alias("b")).distinct())


def artist_components(spark: SparkSession, plays: DataFrame) -> DataFrame:
    """Each artist value with the smallest artist of its co-listen component.

    The plays are read once: nodes and links both come from a written table of
    their distinct artists, listeners and dates.
    """
    ensure_checkpoint_dir(spark)
    keys = ["artists", "user_id", "date"]
    listens = spread(plays.where(F.col("artists").isNotNull()).select(*keys), *keys).distinct().checkpoint()
    found = connected_components(spark, colisten_edges(listens))
    return (listens.select(F.col("artists").alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias("artists"), F.coalesce("component", "node").alias("component")))
