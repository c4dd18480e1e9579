"""Audience breakdowns: plays by the listener's country and age band.

Both queries follow the KPI join: every users row of a play's id joins it, so
a repeated user id multiplies its plays, and a play of an unknown user is kept
with no attributes. Plays are first collapsed to one counted row per listener
and track, combined map-side, so a looping account reaches the users join as
a handful of rows rather than as all of its plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import wallclock_micros, week_start

# Width of an age band in years: 20 covers ages 20 to 29.
AGE_BAND_YEARS = 10


def _per_listener_track(plays: DataFrame, keys: list[str]) -> DataFrame:
    return plays.groupBy(*keys, "user_id", "track_id").agg(F.count(F.lit(1)).alias("n"))


def country_daily_kpis(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Per date and user_country: plays, distinct listeners and distinct tracks.

    Plays of unknown users, and users rows with no country, fall in the null
    country. ``plays`` counts joined rows.
    """
    joined = _per_listener_track(plays, ["date"]).join(users.select("user_id", "user_country"), "user_id", "left")
    return joined.groupBy("date", "user_country").agg(
        F.sum("n").alias("plays"), F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("track_id").alias("distinct_tracks"))


def age_band_genre_share(plays: DataFrame, tracks: DataFrame, users: DataFrame,
                         band_years: int = AGE_BAND_YEARS) -> DataFrame:
    """Per age band and genre: matched plays and their share of the band's matched plays.

    Only joined rows with a known age and a genre count. ``tracks`` are the
    clean catalog rows; a track id with several rows counts once per row, as in
    the daily KPIs. The share window spans one band's genres.
    """
    band = (F.floor(F.col("user_age") / band_years) * band_years).cast("bigint")
    aged = users.where(F.col("user_age").isNotNull()).select("user_id", band.alias("age_band"))
    per_band_track = (_per_listener_track(plays, []).join(aged, "user_id")
                      .groupBy("age_band", "track_id").agg(F.sum("n").alias("n")))
    genres = tracks.where(F.col("track_genre").isNotNull()).select("track_id", "track_genre")
    counts = (per_band_track.join(genres, "track_id")
              .groupBy("age_band", "track_genre").agg(F.sum("n").alias("plays")))
    total = F.sum("plays").over(Window.partitionBy("age_band"))
    return counts.select("age_band", "track_genre", "plays", (F.col("plays") / total).alias("share"))


def signup_to_first_play(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Per signup week: accounts, how many played, and the hours from signup to the first play.

    An account is a user id; a repeated id signed up at its earliest
    ``signup_time``. The first play is the account's earliest clean play, and
    the delay is counted in whole hours (rounded down). Accounts that never
    played count in ``accounts`` only; a first play before signup gives a
    negative delay and is counted in ``played_before_signup``. Both inputs are
    reduced to one row per user id before the join. Whole hours keep the exact
    percentile's state to one count per distinct delay, bounded by the length
    of the history rather than by the number of accounts.
    """
    signups = users.groupBy("user_id").agg(F.min("signup_time").alias("signup_time"))
    first = plays.groupBy("user_id").agg(F.min("listen_time").alias("first_play"))
    delay = F.floor((wallclock_micros(F.col("first_play")) - wallclock_micros(F.col("signup_time")))
                    / F.lit(3_600_000_000))
    hours = F.col("hours")
    return (signups.join(first, "user_id", "left")
            .select(week_start(F.to_date("signup_time")).alias("signup_week"), delay.alias("hours"))
            .groupBy("signup_week").agg(
                F.count(F.lit(1)).alias("accounts"), F.count(hours).alias("accounts_played"),
                F.count_if(hours < 0).alias("played_before_signup"),
                F.percentile(hours, 0.5).alias("median_hours_to_first_play"),
                F.percentile(hours, 0.9).alias("p90_hours_to_first_play")))


def _audience_sql():
    from .sql_views import CLEAN_STREAMS_SQL, ENRICHED_PLAYS_SQL

    return {
        "country_daily_kpis": f"""
SELECT p.date, u.user_country, count(*) AS plays, count(DISTINCT p.user_id) AS listeners,
       count(DISTINCT p.track_id) AS distinct_tracks
FROM ({CLEAN_STREAMS_SQL}) p LEFT JOIN users u ON p.user_id = u.user_id GROUP BY 1, 2""",
        "age_band_genre_share": f"""
WITH c AS (SELECT CAST(floor(user_age / 10) * 10 AS BIGINT) AS age_band, track_genre, count(*) AS plays
           FROM ({ENRICHED_PLAYS_SQL}) WHERE user_age IS NOT NULL AND track_genre IS NOT NULL GROUP BY 1, 2)
SELECT age_band, track_genre, plays, plays / sum(plays) OVER (PARTITION BY age_band) AS share FROM c""",
        "signup_to_first_play": f"""
WITH s AS (SELECT user_id, min(signup_time) AS signup_time FROM users GROUP BY 1),
f AS (SELECT user_id, min(listen_time) AS first_play FROM ({CLEAN_STREAMS_SQL}) GROUP BY 1),
d AS (SELECT CAST(date_trunc('week', signup_time) AS DATE) AS signup_week,
             floor((epoch_us(first_play) - epoch_us(s.signup_time)) / 3600000000) AS hours
      FROM s LEFT JOIN f ON s.user_id = f.user_id)
SELECT signup_week, count(*) AS accounts, count(hours) AS accounts_played,
       count(*) FILTER (WHERE hours < 0) AS played_before_signup,
       quantile_cont(hours, 0.5) AS median_hours_to_first_play,
       quantile_cont(hours, 0.9) AS p90_hours_to_first_play
FROM d GROUP BY 1""",
    }


# Reference SQL (DuckDB) of each audience query, by query name.
AUDIENCE_SQL = _audience_sql()
