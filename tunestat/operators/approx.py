"""Approximate aggregates for dashboards over very large histories.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
they count small groups exactly, stay within about 0.8% relative standard
error for large ones, and can be stored per hour and merged into days with
``hll_union_agg``. Quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``, and heavy hitters the
frequent-items sketch behind ``approx_top_k``, so no task ever counts every
track exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: 2^14 buckets give about 0.8% relative standard
# error, so a 5% bound holds at six standard deviations.
HLL_LG_K = 14


def distinct_sketches(plays: DataFrame, keys: list[str], column: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL sketch of the non-null ``column`` values per group."""
    return plays.groupBy(*keys).agg(F.hll_sketch_agg(column, lg_k).alias("sketch"))


def approx_distinct(plays: DataFrame, keys: list[str], column: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ``column`` values per group, as a double."""
    return distinct_sketches(plays, keys, column, lg_k).select(
        *keys, F.hll_sketch_estimate("sketch").cast("double").alias(out))


def duration_quantiles(tracks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre: rows and approximate 50th, 90th and 99th percentile of duration_ms.

    The rank error of each quantile is at most 1/accuracy of the genre's rows.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return tracks.groupBy("track_genre").agg(F.count(F.lit(1)).alias("tracks"), q.alias("q")).select(
        "track_genre", "tracks", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def heavy_hitter_tracks(plays: DataFrame, share: float = 0.015, tracked: int = 10_000) -> DataFrame:
    """Per date, tracks estimated to hold at least ``share`` of the date's plays.

    The sketch tracks up to ``tracked`` ids for each date; an estimate is off by
    at most 3.5 / ``tracked`` of the date's plays. With the defaults, every
    track above 2% is kept, none below 1% is, and estimates of these lie within
    3.5% of the true count.
    """
    top = F.expr(f"approx_top_k(track_id, {math.ceil(1 / share) + 1}, {tracked})")
    found = plays.groupBy("date").agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return (found.select("date", "n", F.explode("top").alias("t")).where(F.col("t.count") >= share * F.col("n"))
            .select("date", F.col("t.item").alias("track_id"), F.col("t.count").cast("double").alias("est_plays")))
