"""Groupings with almost as many groups as plays: each task must get only its share of the groups."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tunestat.operators import enrich, genre, kpis
from tunestat.plans.batch import write_enriched_plays

# Made-up plays: one track holds most of them; listener 1 plays it on two joined rows.
DAY = dt.date(2024, 3, 1)
ROWS = [(DAY, 7, "t1", "A", "rock", u, 1 + (u == 1)) for u in (1, 1, 2, 3)] + [(DAY, 7, "t2", "B", "jazz", None, 1)]
SCHEMA = "date date, hour int, track_id string, artists string, track_genre string, user_id bigint, w bigint"


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("group, want", [
    (genre.genre_hourly_plays, {(DAY, 7, "rock", 6, 3), (DAY, 7, "jazz", 1, 0)}),
    (genre.artist_daily_plays, {(DAY, "A", 6, 3), (DAY, "B", 1, 0)}),
    (enrich.hour_counts, {(DAY, 7, "t1", None, 6, True), (DAY, 7, "t2", None, 1, True), (DAY, 7, None, 1, 4, False),
                          (DAY, 7, None, 2, 1, False), (DAY, 7, None, 3, 1, False), (DAY, 7, None, None, 1, False)}),
    (lambda plays: enrich.track_hour_plays(plays, plays.sparkSession.createDataFrame([("t1",)], "track_id string")),
     {(DAY, 7, "t1", 6), (DAY, 7, "t2", 1)}),
])
def test_plays_are_spread_before_they_are_grouped(spark, group, want):
    got = group(spark.createDataFrame(ROWS, SCHEMA))
    assert {tuple(r) for r in got.collect()} == want
    above, below = _plan(got.select(F.struct("*"))).split("REPARTITION_BY_NUM")
    assert "Aggregate" in above and "Aggregate" not in below


def _first_grouping(df):
    """The lowest aggregate of the plan and what lies below it, scans left out."""
    lines = [line for line in _plan(df).splitlines() if "Aggregate" in line or "Exchange" in line]
    lowest = max(i for i, line in enumerate(lines) if "Aggregate" in line)
    return lines[lowest:]


def test_track_and_listener_counts_need_one_shuffle(spark):
    plan = _plan(enrich.hour_counts(spark.createDataFrame(ROWS, SCHEMA)))
    assert plan.count("Exchange") == 1


def test_written_track_and_listener_counts_share_no_file(spark, scratch):
    # Made-up plays, some twice and some without track or listener.
    plays = spark.range(400).selectExpr("date'2024-03-01' date", "int(id % 24) hour", "if(id % 9 = 0, null, string(id % 50)) track_id",
                                        "if(id % 7 = 0, null, id % 60) user_id", "id % 3 + 1 w")
    plays = plays.union(plays.where("hour < 5"))
    enrich.hour_counts(plays).write.parquet(f"{scratch}/counts")
    stored = spark.read.parquet(f"{scratch}/counts")
    assert {r[1] for r in stored.groupBy(F.input_file_name()).agg(F.countDistinct("by_track")).collect()} == {1}
    for kept, lost, by_track in (("track_id", "user_id", True), ("user_id", "track_id", False)):
        want = plays.groupBy("date", "hour", kept).agg(F.sum("w")).collect()
        got = stored.where(F.col("by_track") == by_track)
        assert sorted(map(repr, map(tuple, got.select("date", "hour", kept, "w").collect()))) == sorted(map(repr, map(tuple, want)))
        assert got.where(F.col(lost).isNotNull()).isEmpty()


def test_genre_kpis_are_spread_before_they_are_grouped(spark):
    plays = spark.createDataFrame(ROWS, SCHEMA).withColumns({"duration_ms": F.lit(1000), "popularity": F.col("hour")})
    got = kpis.daily_kpis(plays)
    assert {tuple(r) for r in got.collect()} == {(DAY, "rock", 6.0, 1000.0, 7.0, "t1"), (DAY, "jazz", 1.0, 1000.0, 7.0, "t2")}
    assert "REPARTITION_BY_NUM" in _first_grouping(got)[1]


def test_hourly_listeners_tracks_and_artists_are_spread_before_they_are_grouped(spark):
    plays = spark.createDataFrame(ROWS, SCHEMA)
    got = kpis.hourly_kpis_from_counts(plays, plays)
    assert _plan(got).count("REPARTITION_BY_NUM") == 3
    assert [tuple(r) for r in got.collect()] == [(DAY, 7.0, 3.0, 2 / 7, "A")]


def test_enriched_plays_are_written_where_their_tracks_are_joined(spark, scratch):
    # Made-up plays over 40 days; track 0 has two rows, track 9 none, user 1 two rows, and "note" is in every table.
    plays = spark.range(2000).selectExpr(
        "id % 7 user_id", "string(id % 10) track_id", "timestamp_ntz'2024-03-01' + make_dt_interval(int(id % 40)) listen_time",
        "'p' note").withColumn("date", F.to_date("listen_time"))
    tracks = spark.createDataFrame([(str(i % 9), f"t{i}", "t") for i in range(10)], "track_id string, name string, note string")
    users = spark.createDataFrame([(1, "a", "u"), (1, "b", "u"), (2, "c", "u")], "user_id bigint, name string, note string")
    layout = enrich.time_layout(plays, tracks, slot_plays=50)
    assert (len(layout.starts), layout.shares) == (15, 3)
    assert enrich.time_layout(plays, tracks) is None

    want = enrich.enrich_plays(plays, tracks, users)
    placed = enrich.enrich_plays(plays, tracks, users, layout)
    assert placed.schema == want.schema
    above_join = _plan(placed).split("Join")[0]
    assert "Exchange" not in above_join
    days = placed.groupBy(F.spark_partition_id()).agg(F.count_distinct("date").alias("days"))
    assert days.agg(F.max("days")).first()[0] <= 5
    got = write_enriched_plays(spark, placed, f"{scratch}/plays", placed=True)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
