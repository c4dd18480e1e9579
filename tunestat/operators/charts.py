"""The weekly track chart, and what listeners play after a track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_start
from . import sequence


def weekly_track_chart(plays: DataFrame, size: int = 100) -> DataFrame:
    """Per week and position: the track, its plays, its position the week before, its peak and weeks on the chart."""
    counts = plays.groupBy(week_start(F.col("date")).alias("week"), "track_id").agg(F.count(F.lit(1)).alias("plays"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("plays"), "track_id"))
    chart = counts.withColumn("position", place).where(F.col("position") <= size)
    weeks = Window.partitionBy("track_id").orderBy("week")
    up_to_now = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("position").over(weeks))
    return chart.select("week", "position", "track_id", "plays", before.alias("previous_position"),
                        F.min("position").over(up_to_now).alias("peak_position"),
                        F.count(F.lit(1)).over(up_to_now).alias("weeks_on_chart"))


def next_tracks(spark: SparkSession, plays: DataFrame, k: int = 10) -> DataFrame:
    """Per track: the ``k`` tracks most often played right after it within a session, and their share of all that follow."""
    follows = sequence.track_transitions(spark, plays, within_us=sequence.SESSION_GAP_US)
    totals = follows.groupBy("src").agg(F.sum("weight").alias("total"))
    place = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("weight"), "dst"))
    return (follows.withColumn("place", place).where(F.col("place") <= k).join(totals, "src")
            .select(F.col("src").alias("track_id"), "place", F.col("dst").alias("next_track_id"),
                    F.col("weight").alias("transitions"), (F.col("weight") / F.col("total")).alias("share")))


def _chart_sql() -> tuple[str, str]:
    from .sql_views import CLEAN_STREAMS_SQL

    chart = f"""
WITH c AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, track_id, count(*) AS plays FROM ({CLEAN_STREAMS_SQL}) GROUP BY 1, 2),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, track_id) AS position FROM c)
      WHERE position <= 100)
SELECT week, position, track_id, plays,
       (SELECT b.position FROM t b WHERE b.track_id = t.track_id AND b.week = t.week - 7) AS previous_position,
       (SELECT min(b.position) FROM t b WHERE b.track_id = t.track_id AND b.week <= t.week) AS peak_position,
       (SELECT count(*) FROM t b WHERE b.track_id = t.track_id AND b.week <= t.week) AS weeks_on_chart
FROM t
"""
    following = f"""
WITH o AS (SELECT track_id, listen_time, lead(track_id) OVER w AS next_track_id, lead(listen_time) OVER w AS next_time
           FROM ({CLEAN_STREAMS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY listen_time, track_id)),
c AS (SELECT track_id, next_track_id, count(*) AS n FROM o
      WHERE next_track_id <> track_id AND next_time - listen_time <= INTERVAL 30 MINUTE GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY n DESC, next_track_id) AS place,
             sum(n) OVER (PARTITION BY track_id) AS total FROM c)
SELECT track_id, place, next_track_id, n AS transitions, n / total AS share FROM r WHERE place <= 10
"""
    return chart, following


# Reference SQL (DuckDB): the weekly chart, and the tracks that follow a track within thirty minutes.
WEEKLY_TRACK_CHART_SQL, AUTOPLAY_NEXT_TRACKS_SQL = _chart_sql()
