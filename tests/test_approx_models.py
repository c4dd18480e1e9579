"""Approximate aggregates against exact counts, and the models against brute force."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tunestat import jobs
from tunestat.operators import approx, cleaning
from tunestat.sources.tables import read_table


def _clean(spark, root):
    return cleaning.clean_streams(read_table(spark, root, "streams"))


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plays = _clean(spark, root)
    exact = {r[0]: (r[1], r[2]) for r in plays.groupBy("date").agg(
        F.countDistinct("user_id"), F.countDistinct("track_id")).collect()}
    users = dict(jobs.approx_unique_listeners_daily(spark, root).collect())
    tracks = dict(jobs.approx_distinct_tracks_daily(spark, root).collect())
    assert set(users) == set(exact) == set(tracks)
    for d, (u, t) in exact.items():
        assert abs(users[d] - u) <= 0.05 * u
        assert abs(tracks[d] - t) <= 0.05 * t


def test_approx_hourly_listeners_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    exact = {(r[0], r[1]): r[2] for r in jobs.hourly_kpis(spark, root).collect()}
    got = {(r[0], float(r[1])): r[2] for r in jobs.approx_unique_listeners_hourly(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_heavy_hitters_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plays = _clean(spark, root)
    counts = plays.groupBy("date", "track_id").count().toPandas()
    totals = counts.groupby("date")["count"].sum()
    got = {(r[0], r[1]): r[2] for r in approx.heavy_hitter_tracks(plays).collect()}
    for row in counts.itertuples(index=False):
        n = totals[row.date]
        key = (row.date, row.track_id)
        if row.count > 0.02 * n:
            assert key in got
        if row.count < 0.01 * n:
            assert key not in got
        if key in got:
            assert abs(got[key] - row.count) <= 0.05 * row.count


def test_heavy_hitters_with_a_small_sketch_stay_bounded(spark):
    # Made-up plays: one day with a hot track (40%) among many light ones, spread
    # over several partitions; a sketch that tracks 100 ids must still find it.
    rows = [(dt.date(2024, 3, 1), "hot")] * 400 + [(dt.date(2024, 3, 1), f"t{i}") for i in range(600)]
    plays = spark.createDataFrame(rows, "date date, track_id string").repartition(5)
    got = {r[1]: r[2] for r in approx.heavy_hitter_tracks(plays, share=0.1, tracked=100).collect()}
    assert list(got) == ["hot"] and abs(got["hot"] - 400) <= 35


def test_duration_quantiles_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    tracks = cleaning.clean_tracks(read_table(spark, root, "tracks")).toPandas()
    got = {r[0]: r for r in jobs.track_duration_quantiles_by_genre(spark, root).collect()}
    for genre, grp in tracks.groupby("track_genre"):
        values = sorted(grp.duration_ms)
        n = len(values)
        assert got[genre]["tracks"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[genre][col]]
            assert any(abs(p - target) <= tol for p in positions)
