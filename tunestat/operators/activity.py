"""Listener and track activity over clean plays (no catalog join, repeated plays count).

Every query here is a grouped aggregation whose partial aggregates combine on
the map side, so a looping account or a viral track never lands whole in one
task. Windows are only used over already-aggregated rows whose group size is
bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_start
from .frequency import top_k_by_count


def daily_listener_counts(plays: DataFrame) -> DataFrame:
    """Per date: plays, distinct listeners and distinct tracks."""
    return plays.groupBy("date").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("track_id").alias("distinct_tracks"))


def hour_of_day_profile(plays: DataFrame) -> DataFrame:
    """Per hour of day over all dates: plays, distinct listeners, dates with plays."""
    return plays.groupBy("hour").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("date").alias("active_days"))


def peak_hour_per_day(plays: DataFrame) -> DataFrame:
    """Each date's busiest hour (earliest on ties), its plays and the date's plays."""
    per_hour = plays.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("hour").alias("h")))
    return per_hour.groupBy("date").agg(
        best["h"].alias("peak_hour"), (-best["neg"]).alias("peak_plays"), F.sum("n").alias("plays"))


def listener_daily_activity(plays: DataFrame) -> DataFrame:
    """Per listener and date: plays, distinct tracks, time listened, first and last play."""
    return plays.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("track_id").alias("distinct_tracks"),
        F.sum("ms_played").alias("ms_played_total"), F.min("listen_time").alias("first_listen"),
        F.max("listen_time").alias("last_listen"))


def new_listeners_daily(plays: DataFrame) -> DataFrame:
    """Per date: active listeners and those whose first play in the whole history is that date."""
    active = plays.select("user_id", "date").distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    return (active.withColumn("first_date", first).groupBy("date").agg(
        F.count(F.lit(1)).alias("active_listeners"),
        F.count_if(F.col("date") == F.col("first_date")).alias("new_listeners"))
        .withColumn("returning_listeners", F.col("active_listeners") - F.col("new_listeners")))


def listener_weekly_retention(plays: DataFrame) -> DataFrame:
    """Weekly cohorts: of the listeners first seen in a week, how many play in each later week."""
    weeks = plays.select("user_id", week_start(F.col("date")).alias("week")).distinct()
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = (with_cohort
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = active.where(F.col("week_offset") == 0).select("cohort_week", F.col("active_users").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


def listener_churn_weekly(plays: DataFrame, last_week) -> DataFrame:
    """Per week: listeners of the week before, those absent this week, and those of them who return later.

    Weeks start on Monday. A listener active in week W and not in W + 1 has
    churned in W + 1; they return later if they play in any later week. Weeks
    after ``last_week`` (the last week with plays) are not reported, since
    nobody could have played in them yet. The window over each listener's
    active weeks is bounded by the number of weeks, however many plays the
    listener has.
    """
    weeks = plays.select("user_id", week_start(F.col("date")).alias("week")).distinct()
    following = F.lead("week").over(Window.partitionBy("user_id").orderBy("week"))
    nxt = F.col("next_week")
    absent = F.col("absence_week")
    return (weeks.withColumn("next_week", following)
            .withColumn("absence_week", F.date_add("week", 7))
            .where(absent <= F.lit(last_week))
            .groupBy(absent.alias("week")).agg(
                F.count(F.lit(1)).alias("previous_week_listeners"),
                F.count_if(nxt.isNull() | (nxt > absent)).alias("churned_listeners"),
                F.count_if(nxt > absent).alias("returned_later")))


def platform_daily_plays(plays: DataFrame) -> DataFrame:
    """Per date and client platform: plays, distinct listeners and hours listened."""
    return plays.groupBy("date", "platform").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"),
        (F.sum("ms_played") / F.lit(3_600_000.0)).alias("hours_played"))


def track_first_play(plays: DataFrame) -> DataFrame:
    """Per track id: first play, its date, all plays and distinct listeners."""
    return plays.groupBy("track_id").agg(
        F.min("listen_time").alias("first_listen"), F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
    ).select("track_id", "first_listen", F.to_date("first_listen").alias("first_date"), "plays", "listeners")


def heavy_listeners_daily(plays: DataFrame, k: int = 10) -> DataFrame:
    """Each date's k most active accounts by plays (user_id breaks ties) and their share of the date."""
    top = top_k_by_count(plays, ["date"], "user_id", k)
    totals = plays.groupBy("date").agg(F.count(F.lit(1)).alias("total"))
    return top.join(totals, "date").select(
        "date", "place", "user_id", "plays", (F.col("plays") / F.col("total")).alias("share"))


def track_daily_plays(plays: DataFrame) -> DataFrame:
    """Per date and track id (catalog match or not): plays and distinct listeners."""
    return plays.groupBy("date", "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))


def orphan_plays_report(plays: DataFrame, clean_tracks: DataFrame, users: DataFrame) -> DataFrame:
    """Per date: plays, plays of a track id with no clean catalog row, plays of an unknown user.

    Plays are counted per date and id before each join, so a much-played track
    or a looping account reaches it as one row for each date.
    """
    def unknown(column: str, known: DataFrame, name: str) -> DataFrame:
        counts = plays.groupBy("date", column).agg(F.count(F.lit(1)).alias("n"))
        flagged = counts.join(known.select(column).distinct().withColumn("known", F.lit(True)), column, "left")
        return flagged.groupBy("date").agg(F.sum("n").alias("plays"),
                                           F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias(name))

    by_user = unknown("user_id", users, "unknown_user_plays").drop("plays")
    return (unknown("track_id", clean_tracks, "unknown_track_plays").join(by_user, "date")
            .select("date", "plays", "unknown_track_plays", "unknown_user_plays"))


def _activity_sql():
    from .sql_views import CLEAN_STREAMS_SQL, CLEAN_TRACKS_SQL

    cs = f"({CLEAN_STREAMS_SQL})"
    return {
        "daily_listener_counts": f"SELECT date, count(*) AS plays, count(DISTINCT user_id) AS listeners, "
                                 f"count(DISTINCT track_id) AS distinct_tracks FROM {cs} GROUP BY date",
        "platform_daily_plays": f"SELECT date, platform, count(*) AS plays, count(DISTINCT user_id) AS listeners, "
                                f"sum(ms_played) / 3600000.0 AS hours_played FROM {cs} GROUP BY date, platform",
        "hour_of_day_profile": f"SELECT hour, count(*) AS plays, count(DISTINCT user_id) AS listeners, "
                               f"count(DISTINCT date) AS active_days FROM {cs} GROUP BY hour",
        "peak_hour_per_day": f"""
WITH h AS (SELECT date, hour, count(*) AS n FROM {cs} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, hour) AS rn,
             sum(n) OVER (PARTITION BY date) AS total FROM h)
SELECT date, hour AS peak_hour, n AS peak_plays, CAST(total AS BIGINT) AS plays FROM r WHERE rn = 1""",
        "listener_daily_activity": f"""
SELECT user_id, date, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       sum(ms_played)::BIGINT AS ms_played_total, min(listen_time) AS first_listen, max(listen_time) AS last_listen
FROM {cs} GROUP BY 1, 2""",
        "new_listeners_daily": f"""
WITH a AS (SELECT DISTINCT user_id, date FROM {cs}), f AS (SELECT user_id, min(date) AS fd FROM a GROUP BY 1)
SELECT date, count(*) AS active_listeners, count(*) FILTER (WHERE date = fd) AS new_listeners,
       count(*) FILTER (WHERE date <> fd) AS returning_listeners
FROM a JOIN f USING (user_id) GROUP BY date""",
        "listener_weekly_retention": f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS wk FROM {cs}),
c AS (SELECT user_id, min(wk) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.wk) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS active_users
FROM w JOIN c USING (user_id) JOIN s ON s.cohort_week = c.cohort_week GROUP BY 1, 2, 3""",
        "listener_churn_weekly": f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS wk FROM {cs}),
n AS (SELECT wk, lead(wk) OVER (PARTITION BY user_id ORDER BY wk) AS nxt FROM w),
m AS (SELECT max(wk) AS last FROM w)
SELECT CAST(wk + INTERVAL 7 DAY AS DATE) AS week, count(*) AS previous_week_listeners,
       count(*) FILTER (WHERE nxt IS NULL OR nxt > wk + INTERVAL 7 DAY) AS churned_listeners,
       count(*) FILTER (WHERE nxt > wk + INTERVAL 7 DAY) AS returned_later
FROM n, m WHERE wk < m.last GROUP BY 1""",
        "track_first_play": f"""
SELECT track_id, min(listen_time) AS first_listen, CAST(min(listen_time) AS DATE) AS first_date,
       count(*) AS plays, count(DISTINCT user_id) AS listeners FROM {cs} GROUP BY track_id""",
        "heavy_listeners_daily": f"""
WITH u AS (SELECT date, user_id, count(*) AS plays FROM {cs} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY plays DESC, user_id) AS place,
             sum(plays) OVER (PARTITION BY date) AS total FROM u)
SELECT date, CAST(place AS INTEGER) AS place, user_id, plays, plays / total AS share FROM r WHERE place <= 10""",
        "track_daily_plays": f"SELECT date, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners "
                             f"FROM {cs} GROUP BY 1, 2",
        "orphan_plays_report": f"""
SELECT date, count(*) AS plays,
       count(*) FILTER (WHERE track_id NOT IN (SELECT track_id FROM ({CLEAN_TRACKS_SQL}))) AS unknown_track_plays,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown_user_plays
FROM {cs} GROUP BY date""",
    }


# Reference SQL (DuckDB) of each activity query, by query name.
ACTIVITY_SQL = _activity_sql()
