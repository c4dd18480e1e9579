"""Feed plays and end reports completed in any order, split and restart."""

import datetime as dt
import random

import pytest

from tunestat.schemas import PLAY_ENDS, PLAY_FEED
from tunestat.streaming.completed_plays import (PLATFORM_DAILY, CompletedPlays, platform_daily, read_play_streams)

T = dt.datetime
ARRIVED = T(2024, 4, 30, 12)
# Made-up events: two complete plays, one without a track, one without a report, one with an unreadable time.
EVENTS = [(1, 0, ARRIVED, 10, "t1", "2024-04-29 03:00:00"), (1, 1, ARRIVED, 11, "t2", "2024-04-30T09:00:00Z"),
          (1, 2, ARRIVED, 12, None, "2024-04-30 09:00:00"), (2000, 0, ARRIVED, 13, "t1", "2024-04-30 10:00:00"),
          (2000, 1, ARRIVED, 14, "t1", "30/04/2024"), (2000, 2, ARRIVED, 10, "t3", "2024-04-29 23:59:59")]
# Made-up reports: one names no event, one lacks its platform.
ENDS = [(1, 0, ARRIVED, 60_000, "ios"), (1, 1, ARRIVED, 0, " web "), (1, 2, ARRIVED, 5, "ios"), (9, 9, ARRIVED, 5, "ios"),
        (2000, 1, ARRIVED, 5, "ios"), (2000, 2, ARRIVED, 30_000, "ios"), (2000, 0, ARRIVED, 7, "NA")]
COMPLETE = [(1, 0, 10, "t1", T(2024, 4, 29, 3), 60_000, "ios", dt.date(2024, 4, 29), 3),
            (1, 1, 11, "t2", T(2024, 4, 30, 9), 0, " web ", dt.date(2024, 4, 30), 9),
            (2000, 2, 10, "t3", T(2024, 4, 29, 23, 59, 59), 30_000, "ios", dt.date(2024, 4, 29), 23)]


@pytest.fixture()
def history(spark):
    rows = [(10, "t9", T(2024, 4, 29, 1), 3_600_000, "ios"), (10, "t9", T(2024, 4, 1, 1), 36_000, "ios")]
    return spark.createDataFrame(rows, "user_id bigint, track_id string, listen_time timestamp_ntz, ms_played bigint, platform string")


@pytest.mark.parametrize("seed", range(4))
def test_any_order_and_split_gives_the_same_tables(spark, scratch, history, seed):
    rng = random.Random(seed)
    arrivals = [("feed", e) for e in EVENTS + EVENTS[:2]] + [("ends", e) for e in ENDS + ENDS[:1] + ENDS[-2:]]
    rng.shuffle(arrivals)
    parts = [arrivals[:5], arrivals[5:6], arrivals[6:]]
    daily = {"daily": (PLATFORM_DAILY, platform_daily)}
    for part in parts:  # a new object over the same folder each time: a restart
        for kind, schema in (("feed", PLAY_FEED), ("ends", PLAY_ENDS)):
            rows = [row for k, row in part if k == kind]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{kind}")
        plays = CompletedPlays(spark, f"{scratch}/state", history, daily)
        plays.run(read_play_streams(spark, f"{scratch}/feed", f"{scratch}/ends", max_files_per_trigger=1))
    assert sorted(map(tuple, plays.read_completed().collect())) == COMPLETE
    got = {tuple(r) for r in plays.read_daily("daily").collect()}
    assert got == {(dt.date(2024, 4, 29), "ios", 3, 1, 3_690_000 / 3_600_000), (dt.date(2024, 4, 1), "ios", 1, 1, 0.01),
                   (dt.date(2024, 4, 30), " web ", 1, 1, 0.0)}


def test_a_micro_batch_run_again_changes_nothing(spark, scratch):
    from pyspark.sql import functions as F

    plays = CompletedPlays(spark, f"{scratch}/state")
    assert plays.read_completed().count() == 0
    event = spark.createDataFrame(EVENTS, PLAY_FEED).select(F.struct("*").alias("event"), F.lit(None).cast(PLAY_ENDS).alias("end"))
    end = spark.createDataFrame(ENDS, PLAY_ENDS).select(F.lit(None).cast(PLAY_FEED).alias("event"), F.struct("*").alias("end"))
    for batch, epoch in ((end, 0), (event, 1), (event, 1), (end, 2)):
        plays.process(batch, epoch)
    assert sorted(map(tuple, plays.read_completed().collect())) == COMPLETE
