"""The KPI tables on the golden fixture and its edge cases."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tunestat.operators import cleaning, enrich, frequency, kpis
from tunestat.plans.batch import compute_kpis

from .fixtures import DAILY, HOURLY, STREAMS, golden


def _d(s):
    return dt.date.fromisoformat(s)


def _plays(tables):
    cleaning.require_columns(tables)
    plays = cleaning.clean_streams(tables["streams"])
    cleaning.require_valid_times(plays)
    return enrich.enrich_plays(plays, cleaning.clean_tracks(tables["tracks"]), tables["users"])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_kpis_golden(spark):
    got = _rows(kpis.daily_kpis(_plays(golden(spark))))
    assert got == sorted((_d(d), *rest) for d, *rest in DAILY)


def test_hourly_kpis_golden(spark):
    got = _rows(kpis.hourly_kpis(_plays(golden(spark))))
    assert got == sorted((_d(d), *rest) for d, *rest in HOURLY)


def test_top_artist_per_day_golden(spark):
    got = _rows(kpis.top_artists_per_day(_plays(golden(spark))))
    assert got == [(_d("2024-06-25"), "Ava"), (_d("2024-06-26"), "Ava")]


def test_row_counts_through_cleaning_and_joins(spark):
    t = golden(spark)
    assert cleaning.clean_tracks(t["tracks"]).count() == 4
    plays = cleaning.clean_streams(t["streams"])
    assert plays.count() == 11
    assert enrich.enrich_plays(plays, cleaning.clean_tracks(t["tracks"]), t["users"].limit(0)).count() == 12
    assert _plays(t).count() == 13


def test_output_schemas(spark):
    plays = _plays(golden(spark))
    assert kpis.daily_kpis(plays).schema.simpleString() == (
        "struct<date:date,track_genre:string,listen_count:double,avg_track_duration:double,"
        "popularity_index:double,most_popular_track:string>")
    assert kpis.hourly_kpis(plays).schema.simpleString() == (
        "struct<date:date,hour:double,unique_listeners:double,track_diversity_index:double,"
        "top_artists_per_hour:string>")


def test_missing_listen_time_column_raises_before_work(spark):
    t = golden(spark)
    t["streams"] = t["streams"].drop("listen_time")
    with pytest.raises(KeyError, match="listen_time"):
        _plays(t)


@pytest.mark.parametrize("bad", ["junk", "2024-02-30 00:00:00"])
def test_unparseable_time_in_complete_play_raises(spark, bad):
    with pytest.raises(ValueError):
        _plays(golden(spark, streams=STREAMS + [(1, "t1", bad)]))


def test_unparseable_time_in_incomplete_play_is_dropped(spark):
    got = _rows(kpis.daily_kpis(_plays(golden(spark, streams=STREAMS + [(None, "t1", "junk")]))))
    assert got == sorted((_d(d), *rest) for d, *rest in DAILY)


def test_zone_suffix_keeps_wall_clock(spark):
    plays = _plays(golden(spark, streams=[(1, "t1", "2024-06-25T23:30:00-05:00")]))
    assert _rows(plays.select("date", "hour")) == [(_d("2024-06-25"), 23)]


def test_clashing_user_column_gets_suffixes_and_kpis_unchanged(spark):
    users = [(u, n, "x") for u, n in [(1, "u1"), (2, "u2"), (3, "u3"), (3, "u3"), (4, None)]]
    t = golden(spark, users=users, users_schema="user_id bigint, user_name string, album string")
    plays = _plays(t)
    assert "album_x" in plays.columns and "album_y" in plays.columns
    assert _rows(kpis.daily_kpis(plays)) == sorted((_d(d), *rest) for d, *rest in DAILY)


def test_unmatched_hour_has_null_artist_and_no_daily_row(spark):
    plays = _plays(golden(spark, streams=STREAMS + [(1, "t9", "2024-06-27 05:00:00")]))
    daily = _rows(kpis.daily_kpis(plays))
    assert all(r[0] != _d("2024-06-27") for r in daily)
    hourly = {(r[0], r[1]): r for r in kpis.hourly_kpis(plays).collect()}
    assert hourly[(_d("2024-06-27"), 5.0)][4] is None


def test_empty_plays_give_empty_tables(spark):
    t = golden(spark, streams=[])
    daily, hourly = kpis.daily_kpis(_plays(t)), kpis.hourly_kpis(_plays(t))
    assert daily.count() == 0 and hourly.count() == 0
    assert daily.columns == kpis.DAILY_COLUMNS and hourly.columns == kpis.HOURLY_COLUMNS


def test_genre_variants_are_separate(spark):
    tracks = spark.createDataFrame(
        # Made-up rows: genre variants differing by case, outer space and Unicode form.
        [("a", "X", "Pop", 1, 1, "al"), ("b", "Y", "pop ", 1, 1, "al"),
         ("c", "Z", "électro", 1, 1, "al"), ("d", "W", "électro", 1, 1, "al")],
        "track_id string, artists string, track_genre string, duration_ms bigint, popularity bigint, album string")
    t = golden(spark, streams=[(1, x, "2024-06-25 10:00:00") for x in "abcd"])
    t["tracks"] = tracks
    assert kpis.daily_kpis(_plays(t)).count() == 4


def test_mode_tie_goes_to_smallest_value(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "a"), (1, None), (1, None), (1, None), (2, None)],
                               "k int, v string")
    got = dict(frequency.most_frequent(df, ["k"], "v").collect())
    assert got == {1: "a", 2: None}


def test_most_frequent_matches_mode_function(spark, data_dir):
    plays = spark.read.parquet(f"{data_dir}/odd/streams.parquet").where(F.col("listen_time").isNotNull())
    plays = plays.withColumn("date", F.to_date("listen_time"))
    ours = frequency.most_frequent(plays, ["date"], "track_id", "m")
    builtin = plays.groupBy("date").agg(F.mode("track_id", deterministic=True).alias("m"))
    assert _rows(ours) == _rows(builtin)


def test_compute_kpis_writes_one_collapsed_table(spark, scratch):
    t = golden(spark)
    out = compute_kpis(spark, t, scratch)
    assert _rows(out["daily"]) == sorted((_d(d), *rest) for d, *rest in DAILY)
    assert _rows(out["hourly"]) == sorted((_d(d), *rest) for d, *rest in HOURLY)
    stored = spark.read.parquet(f"{scratch}/hour-counts")
    # Both kinds of rows stand for the 11 clean plays; the repeated user's play has weight 2.
    assert {r["by_track"]: r["w"] for r in stored.groupBy("by_track").agg(F.sum("w").alias("w")).collect()} == {
        True: 12, False: 12}
    # With the track in two genres they stand for the 13 joined rows.
    track_hours = enrich.track_hour_plays(stored.where("by_track"), cleaning.clean_tracks(t["tracks"]))
    assert track_hours.agg(F.sum("w")).first()[0] == 13


def test_weighted_plays_equal_full_join_and_broadcast_repeats(spark, data_dir):
    import os

    from tunestat import jobs
    from tunestat.operators import enrich

    root = os.path.join(data_dir, "odd")
    c = jobs.clean_plays(spark, root)
    full = enrich.enrich_plays(c["streams"], c["tracks"], c["users"])
    weighted = enrich.weighted_plays(c["streams"], c["tracks"], c["users"])
    assert _rows(kpis.daily_kpis(weighted)) == _rows(kpis.daily_kpis(full))
    assert _rows(kpis.hourly_kpis(weighted)) == _rows(kpis.hourly_kpis(full))
    per_track = enrich.track_hour_plays(enrich.user_weighted(c["streams"], c["users"]), c["tracks"])
    assert _rows(kpis.daily_kpis(per_track)) == _rows(kpis.daily_kpis(full))
    assert _rows(kpis.hourly_kpis_from_counts(per_track, c["streams"])) == _rows(kpis.hourly_kpis(full))
    assert weighted.agg(F.sum("w")).first()[0] == full.count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        weighted.explain()
    plan = out.getvalue()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    # Beyond the row bound the repeats are joined without a forced broadcast.
    bounded = enrich.weighted_plays(c["streams"], c["tracks"], c["users"], broadcast_rows=0)
    assert _rows(kpis.daily_kpis(bounded)) == _rows(kpis.daily_kpis(full))
