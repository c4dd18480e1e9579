"""Overlapping plays, recaps, payouts, songs, checks, erasure, export and churn on small invented tables."""

import datetime as dt
import random

import pandas as pd
import pytest

from tunestat import jobs
from tunestat.operators import churn, integrity, listeners, overlap, privacy, songs
from tunestat.operators.cleaning import clean_streams

from .support import assert_same_rows, duck

T, D = dt.datetime, dt.date
STREAMS = "user_id bigint, track_id string, listen_time timestamp_ntz, ms_played bigint, platform string"
TRACKS = "track_id string, track_name string, artists string, track_genre string"
HOUR = 3_600_000


def plays_of(spark, rows):
    return clean_streams(spark.createDataFrame(rows, STREAMS))


def test_peak_across_midnight(spark):
    # Made-up plays: two meet at their border, one runs past midnight twice, one never runs.
    rows = [(1, "t", T(2024, 3, 1, 10), HOUR, "ios"), (2, "t", T(2024, 3, 1, 11), HOUR, "ios"),
            (3, "t", T(2024, 3, 1, 11, 30), 37 * HOUR, "ios"), (4, "t", T(2024, 3, 2, 5), 0, "ios"),
            (5, "t", T(2024, 3, 3, 0, 30), HOUR, "ios")]
    got = {tuple(r) for r in overlap.peak_concurrent_plays(plays_of(spark, rows)).collect()}
    assert got == {(D(2024, 3, 1), 2, T(2024, 3, 1, 11, 30)), (D(2024, 3, 2), 1, T(2024, 3, 2)), (D(2024, 3, 3), 1, T(2024, 3, 3))} \
        or got == {(D(2024, 3, 1), 2, T(2024, 3, 1, 11, 30)), (D(2024, 3, 2), 1, T(2024, 3, 2)), (D(2024, 3, 3), 1, T(2024, 3, 3, 0, 30))}


def test_clashes_of_a_looping_account_match_all_pairs(spark):
    # Made-up plays: one account with a third of all plays over several days, so that it is split into many slots.
    rng = random.Random(3)
    rows = []
    for i in range(900):
        user = 0 if i % 3 == 0 else rng.randint(1, 60)
        start = T(2024, 3, 1) + dt.timedelta(seconds=rng.randint(0, 400) * 600)
        rows.append((user, "t", start, rng.choice([0, 1, 600_000, 1_200_000, 9 * HOUR]), rng.choice(["ios", "ios", "ios", "web", "tv"])))
    rows += rows[:20]
    want = {}
    for user, _, start, ms, platform in rows:
        own = [(s, s + dt.timedelta(milliseconds=m)) for u, _, s, m, p in rows if u == user and p != platform and m > 0]
        end = start + dt.timedelta(milliseconds=ms)
        firsts = [max(s, start) for s, e in own if ms > 0 and s < end and start < e]
        if firsts:
            n, first = want.get(user, (0, firsts[0]))
            want[user] = (n + 1, min([first, *firsts]))
    got = {r["user_id"]: (r["clashing_plays"], r["first_clash"]) for r in overlap.account_sharing(plays_of(spark, rows)).collect()}
    assert got == want and 0 in want


def test_only_plays_that_can_meet_are_counted_for_clashes(spark):
    # Made-up plays: one platform only, two that meet past a full hour (one twice), a nine-hour play with a short one
    # inside, a border without overlap, and rows without account, platform or length.
    at = lambda h, m=0: T(2024, 3, 1, h, m)
    minute = 60_000
    rows = [(1, "t", at(10), 5 * minute, "ios"), (1, "t", at(10, 2), 5 * minute, "ios"), (1, "t", at(13), 5 * minute, "web"),
            (2, "t", at(10, 50), 20 * minute, "ios"), (2, "t", at(10, 50), 20 * minute, "ios"), (2, "t", at(11, 5), minute, "web"),
            (2, "t", at(15), minute, "ios"), (3, "t", at(8), 9 * HOUR, "ios"), (3, "t", at(12, 10), minute, "tv"), (3, "t", at(20), minute, "tv"),
            (4, "t", at(10), 10 * minute, "ios"), (4, "t", at(10, 10), minute, "web"), (4, "t", at(10, 5), 0, "web"),
            (None, "t", at(10), HOUR, "ios"), (None, "t", at(10), HOUR, "web"), (5, "t", at(10), HOUR, None), (5, "t", at(10), HOUR, "web"),
            (5, "t", at(10), None, "ios")]
    plays = spark.createDataFrame(rows, STREAMS)
    kept = {(r["user_id"], r["platform"], r["copies"], (r["end"] - r["start"]) // (1000 * minute))
            for r in overlap.meeting_plays(overlap.running_plays(plays)).collect()}
    assert kept == {(2, "ios", 2, 20), (2, "web", 1, 1), (3, "ios", 1, 540), (3, "tv", 1, 1), (4, "ios", 1, 10), (4, "web", 1, 1),
                    (5, None, 1, 60), (5, "web", 1, 60)}
    got = {tuple(r) for r in overlap.account_sharing(plays).collect()}
    assert got == {(2, 4, 3, at(11, 5)), (3, 3, 2, at(12, 10)), (5, 3, 1, at(10))}


@pytest.fixture(scope="module")
def catalog(spark):
    # Made-up catalog: a in two genres, b and c by the same artist.
    return spark.createDataFrame([("a", "Song", "X", "pop"), ("a", "Song", "X", "rock"), ("b", "song ", "Y", "rock"),
                                  ("c", "Other", "Y", "rock")], TRACKS)


def test_recap_and_payout(spark, catalog):
    day = lambda d: T(2024, 3, d, 12)
    rows = [(1, "a", day(1), HOUR, "ios"), (1, "a", day(2), HOUR, "ios"), (1, "b", day(3), HOUR, "ios"), (1, "c", day(5), HOUR, "ios"),
            (2, "b", day(1), HOUR, "ios"), (2, "b", day(1), HOUR, "ios"), (2, "c", day(9), HOUR, "ios"), (3, "unknown", day(4), HOUR, "ios")]
    plays = plays_of(spark, rows)
    got = {r[0]: tuple(r)[1:] for r in listeners.listener_recap(plays, catalog).collect()}
    assert got == {1: (4, 4.0, "a", "X", "rock", 1, 3), 2: (3, 3.0, "b", "Y", "rock", 1, 1), 3: (1, 1.0, "unknown", None, None, None, 1)}
    shares = {r["artists"]: tuple(r)[2:] for r in listeners.artist_payout_shares(plays, catalog).collect()}
    assert shares == {"X": (2, 1, 2 / 7, 0.25), "Y": (5, 2, 5 / 7, 0.75)}
    active = [tuple(r)[1:] for r in listeners.active_listeners_rolling(plays).orderBy("date").collect()]
    assert active == [(2, 2, 2), (1, 2, 2), (1, 2, 2), (1, 3, 3), (1, 3, 3), (1, 3, 3)]


def test_songs_under_several_ids(spark):
    rows = [("1", "Café  del Mar", "X", "g"), ("2", " café DEL mar ", "x", "g"), ("2", "Two", "Z", "g"), ("3", "two", "z", "g"),
            ("4", "cafe del mar", "X", "g"), ("5", "Two", "Z;Q", "g"), ("1", "Café  del Mar", "X", "h")]
    plays = plays_of(spark, [(1, "3", T(2024, 3, 1), 5, "ios")] * 2 + [(1, "1", T(2024, 3, 1), 5, "ios")])
    got = sorted(map(tuple, songs.same_song_tracks(spark, spark.createDataFrame(rows, TRACKS), plays).collect()))
    assert got == [("1", "1", 3, 1, 3), ("2", "1", 3, 0, 3), ("3", "1", 3, 2, 3)]


def test_integrity_checks_find_each_fault(spark):
    nan = float("nan")
    daily = spark.createDataFrame([(D(2024, 3, 1), "pop", 1.0, 5.0, 50.0, "a"), (D(2024, 3, 1), "pop", nan, 5.0, 50.0, "a"),
                                   (D(2024, 3, 5), "pop", 1.0, -5.0, 101.0, "zz")],
                                  "date date, track_genre string, listen_count double, avg_track_duration double, "
                                  "popularity_index double, most_popular_track string")
    hourly = spark.createDataFrame([(D(2024, 3, 1), 1.5, 1.0, 0.5, None), (D(2024, 3, 2), 3.0, 1.0, 0.0, "q"), (D(2024, 3, 2), 23.0, 1.0, 1.0, "X")],
                                   "date date, hour double, unique_listeners double, track_diversity_index double, top_artists_per_hour string")
    tracks = spark.createDataFrame([("a", "X"), ("b", None)], "track_id string, artists string")
    found = {(r[0], r[1]): r[2] for r in integrity.warehouse_checks(daily, hourly, tracks).collect()}
    assert [found["daily", c] for c in integrity.CHECKS] == [1, 3, 2, 1]
    assert [found["hourly", c] for c in integrity.CHECKS] == [0, 0, 2, 1]
    nothing = {r["violations"] for r in integrity.warehouse_checks(daily.where("false"), hourly.where("false"), tracks).collect()}
    assert nothing == {0}


def test_erasing_again_takes_up_the_first_requests(spark, scratch):
    users = spark.createDataFrame([(1, "US"), (1, "DE"), (2, "DE")], "user_id bigint, user_country string")
    streams = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "c")], "user_id bigint, track_id string")
    feed = spark.createDataFrame([(1, 0, 1), (1, 0, 1), (1, 1, 2)], "batch_id bigint, seq bigint, user_id bigint")
    ends = spark.createDataFrame([(1, 0), (1, 1), (7, 7)], "batch_id bigint, seq bigint")
    tables = {"users": users, "streams": streams, "play_feed": feed, "play_ends": ends}
    want = {("users", 3, 2, 1), ("streams", 4, 1, 3), ("play_feed", 3, 2, 1), ("play_ends", 3, 1, 2)}
    for requests in (users.where("user_country = 'US'"), users.where("false")):
        assert {tuple(r) for r in privacy.erase_listeners(spark, tables, requests, scratch).collect()} == want
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/streams").collect()), key=str) == [(2, "c"), (2, "c"), (None, "b")]


def test_export_hides_small_groups(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.anonymous_play_export(spark, root, secret="made up").toPandas()
    assert_same_rows(got.drop(columns="listener"), duck(root, privacy.ANONYMOUS_PLAYS_SQL))
    groups = got.drop_duplicates("listener").groupby(["age_band", "country"], dropna=False).size()
    assert groups.min() >= 10
    again = jobs.anonymous_play_export(spark, root, secret="other").toPandas()
    assert again["listener"].nunique() == got["listener"].nunique() and not set(again["listener"]) & set(got["listener"])


def test_churn_risk_ignores_later_plays(spark, data_dir):
    plays = jobs.clean_streams(spark, f"{data_dir}/sf0.01").drop("hour")
    as_of = D(2024, 4, 23)
    got = churn.churn_scores(spark, plays, as_of).toPandas().sort_values("user_id")
    past = churn.churn_scores(spark, plays.where("date <= '2024-04-23'"), as_of).toPandas().sort_values("user_id")
    assert past["churned"].all() and (past["churn_risk"].to_numpy() - got["churn_risk"].to_numpy()).__abs__().max() < 1e-9
    ranks, churned = got["churn_risk"].rank(), got["churned"]
    better = (ranks[churned].sum() - churned.sum() * (churned.sum() + 1) / 2) / (churned.sum() * (~churned).sum())
    assert better >= 0.55 and abs(got["churn_risk"].mean() - churned.mean()) < 0.1
    assert churn.churn_scores(spark, plays.where("false"), as_of).count() == 0
    assert pd.notna(got["last_play_date"]).all()
