"""Hand-checked cases for churn, artist trends and the audience breakdowns."""

import datetime

from pyspark.sql import functions as F

from tunestat.operators import activity, audience, genre

D = datetime.date


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_listener_churn_weekly_counts_absences_and_returns(spark):
    # Mondays: W1 2024-01-01, W2 01-08, W3 01-15, W4 01-22.
    plays = spark.createDataFrame(
        [(1, D(2024, 1, 1)), (1, D(2024, 1, 3)), (1, D(2024, 1, 9)), (1, D(2024, 1, 24)),
         (2, D(2024, 1, 2)),
         (3, D(2024, 1, 14)), (3, D(2024, 1, 15)), (3, D(2024, 1, 28))],
        "user_id bigint, date date")
    out = activity.listener_churn_weekly(plays, D(2024, 1, 22))
    assert _rows(out) == [
        (D(2024, 1, 8), 2, 1, 0),   # user 2 never comes back
        (D(2024, 1, 15), 2, 1, 1),  # user 1 skips W3 and returns in W4
        (D(2024, 1, 22), 1, 0, 0),
    ]


def test_artist_weekly_trending_ranks_growth_with_weights(spark):
    rows = ([(D(2024, 1, 1), "x", 1)] * 3 + [(D(2024, 1, 2), "y", 1)]
            + [(D(2024, 1, 8), "x", 1)] * 2 + [(D(2024, 1, 9), "y", 1)] * 4
            + [(D(2024, 1, 10), "z", 2)] + [(D(2024, 1, 10), None, 1)] * 5)
    plays = spark.createDataFrame(rows, "date date, artists string, w bigint")
    out = genre.artist_weekly_trending(plays, k=2)
    assert _rows(out) == [
        (D(2024, 1, 1), 1, "x", 3, 0, 3),
        (D(2024, 1, 1), 2, "y", 1, 0, 1),
        (D(2024, 1, 8), 1, "y", 4, 1, 3),
        (D(2024, 1, 8), 2, "z", 2, 0, 2),
    ]


def _audience_tables(spark):
    plays = spark.createDataFrame(
        [(D(2024, 1, 1), 1, "t1"), (D(2024, 1, 1), 1, "t1"), (D(2024, 1, 1), 2, "t2"), (D(2024, 1, 1), 9, "t1")],
        "date date, user_id bigint, track_id string")
    # User 1 has two rows, one without an age; user 9 is unknown.
    users = spark.createDataFrame([(1, "GB", 25), (1, "GB", None), (2, "US", 31)],
                                  "user_id bigint, user_country string, user_age bigint")
    # Track t2 has two catalog rows with different genres.
    tracks = spark.createDataFrame([("t1", "pop"), ("t2", "rock"), ("t2", "jazz")],
                                   "track_id string, track_genre string")
    return plays, users, tracks


def test_country_daily_kpis_multiplies_repeated_users(spark):
    plays, users, _ = _audience_tables(spark)
    out = audience.country_daily_kpis(plays, users).fillna("?", ["user_country"])
    assert _rows(out) == [(D(2024, 1, 1), "?", 1, 1, 1), (D(2024, 1, 1), "GB", 4, 1, 1),
                          (D(2024, 1, 1), "US", 1, 1, 1)]


def test_age_band_genre_share_uses_known_ages_only(spark):
    plays, users, tracks = _audience_tables(spark)
    out = audience.age_band_genre_share(plays, tracks, users).withColumn("share", F.round("share", 6))
    assert _rows(out) == [(20, "pop", 2, 1.0), (30, "jazz", 1, 0.5), (30, "rock", 1, 0.5)]


def test_signup_to_first_play_counts_never_played_and_early_plays(spark):
    t = datetime.datetime
    # User 1 has two rows and signs up at the earlier one; user 2 never plays;
    # user 3 has a play before signup; user 9 is not in users.
    users = spark.createDataFrame(
        [(1, t(2024, 1, 1, 10)), (1, t(2024, 1, 3)), (2, t(2024, 1, 2)), (3, t(2024, 1, 9, 12))],
        "user_id bigint, signup_time timestamp_ntz")
    plays = spark.createDataFrame(
        [(1, t(2024, 1, 1, 13, 30)), (1, t(2024, 1, 5)), (3, t(2024, 1, 9, 10, 30)), (9, t(2024, 1, 1))],
        "user_id bigint, listen_time timestamp_ntz")
    out = audience.signup_to_first_play(plays, users)
    assert _rows(out) == [(D(2024, 1, 1), 2, 1, 0, 3.0, 3.0), (D(2024, 1, 8), 1, 1, 1, -2.0, -2.0)]
