"""Genre and artist analytics over enriched plays.

Genre queries keep joined rows with a genre (plays of a catalog track), with the
same cleaning and fan-out as the daily KPIs. Artist values are whole strings: a
collaboration is its own artist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_start
from .enrich import row_weight, spread
from .frequency import top_k, top_k_by_count


def matched(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("track_genre").isNotNull())


def genre_daily_counts(plays: DataFrame) -> DataFrame:
    """Joined rows per date and genre."""
    return matched(plays).groupBy("date", "track_genre").agg(F.sum(row_weight(plays)).alias("listen_count"))


def genre_daily_share(plays: DataFrame) -> DataFrame:
    """Each genre's share of a date's matched plays.

    The share window spans one date's genres, a group bounded by the genre count.
    """
    counts = genre_daily_counts(plays)
    total = F.sum("listen_count").over(Window.partitionBy("date"))
    return counts.select("date", "track_genre", "listen_count", (F.col("listen_count") / total).alias("share"))


def genre_rolling_7day(plays: DataFrame) -> DataFrame:
    """Per genre and date: plays that date and over the seven calendar days ending then.

    A range frame over the day number treats missing days as zero; each window
    group is one genre's daily rows, bounded by the number of dates.
    """
    counts = genre_daily_counts(plays).withColumn("day", F.unix_date("date"))
    frame = Window.partitionBy("track_genre").orderBy("day").rangeBetween(-6, 0)
    return counts.select("date", "track_genre", "listen_count", F.sum("listen_count").over(frame).alias("rolling_7day"))


def genre_day_over_day(plays: DataFrame) -> DataFrame:
    """Per genre and date: plays, plays on the previous calendar day (0 if none), and the change."""
    counts = genre_daily_counts(plays)
    previous = counts.select(F.date_add("date", 1).alias("date"), "track_genre",
                             F.col("listen_count").alias("previous_count"))
    return (counts.join(previous, ["date", "track_genre"], "left")
            .select("date", "track_genre", "listen_count",
                    F.coalesce("previous_count", F.lit(0).cast("bigint")).alias("previous_count"))
            .withColumn("day_change", F.col("listen_count") - F.col("previous_count")))


def _plays_and_listeners(plays: DataFrame, *keys: str) -> DataFrame:
    """Plays and distinct listeners per group; the plays of one listener are counted first."""
    narrow = plays.select(*keys, "user_id", row_weight(plays).alias("w"))
    by_listener = spread(narrow, *keys, "user_id").groupBy(*keys, "user_id").agg(F.sum("w").alias("plays"))
    return by_listener.groupBy(*keys).agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))


def genre_hourly_plays(plays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per date, hour and genre."""
    return _plays_and_listeners(matched(plays), "date", "hour", "track_genre")


def top_tracks_per_genre_day(plays: DataFrame, k: int = 10) -> DataFrame:
    """The k most-played tracks of each genre and date (track_id breaks ties)."""
    return top_k_by_count(matched(plays), ["date", "track_genre"], "track_id", k).select(
        "date", "track_genre", "place", "track_id", "plays")


def top_artists_per_hour_k(plays: DataFrame, k: int = 5) -> DataFrame:
    """The k most-played artist values of each date and hour, matched or not."""
    return top_k_by_count(plays, ["date", "hour"], "artists", k).select(
        "date", "hour", "place", "artists", "plays")


def artist_daily_plays(plays: DataFrame) -> DataFrame:
    """Per date and artist value: plays and distinct listeners."""
    return _plays_and_listeners(plays.where(F.col("artists").isNotNull()), "date", "artists")


def artist_weekly_trending(plays: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the k artist values whose plays grew most over the previous week.

    Weeks start on Monday. ``previous_plays`` is 0 when the artist had no play
    the week before; ties go to the smallest artists value. Plays are joined
    rows, as in the daily KPIs. The self-join pairs one week's per-artist
    counts with the week before, so each side holds at most one row per week
    and artist.
    """
    weekly = (plays.where(F.col("artists").isNotNull())
              .groupBy(week_start(F.col("date")).alias("week"), "artists")
              .agg(F.sum(row_weight(plays)).alias("plays")))
    before = weekly.select(F.date_add("week", 7).alias("week"), "artists", F.col("plays").alias("previous_plays"))
    grown = (weekly.join(before, ["week", "artists"], "left")
             .withColumn("previous_plays", F.coalesce("previous_plays", F.lit(0).cast("bigint")))
             .withColumn("growth", F.col("plays") - F.col("previous_plays")))
    return top_k(grown, ["week"], [F.col("growth").desc(), F.col("artists").asc()], k).select(
        "week", "place", "artists", "plays", "previous_plays", "growth")


# A play shorter than thirty seconds counts as a skip.
SKIP_MS = 30_000


def genre_completion_daily(plays: DataFrame, skip_ms: int = SKIP_MS) -> DataFrame:
    """Per date and genre: plays, mean completion and the share of skipped plays.

    Completion is ms_played over the track's duration, capped at 1, over plays
    of tracks with a positive duration; a skip is a play shorter than
    ``skip_ms``. Rows and fan-out are those of the daily KPIs.
    """
    w = row_weight(plays)
    completion = F.when(F.col("duration_ms") > 0,
                        F.least(F.greatest(F.col("ms_played"), F.lit(0)) / F.col("duration_ms"), F.lit(1.0)))
    return matched(plays).groupBy("date", "track_genre").agg(
        F.sum(w).alias("plays"),
        F.try_divide(F.sum(w * completion), F.sum(F.when(completion.isNotNull(), w))).alias("avg_completion"),
        (F.sum(F.when(F.col("ms_played") < skip_ms, w).otherwise(0)) / F.sum(w)).alias("skip_share"))


def _genre_sql():
    from .sql_views import ENRICHED_PLAYS_SQL

    e = f"({ENRICHED_PLAYS_SQL})"
    counts = f"SELECT date, track_genre, count(*) AS listen_count FROM {e} WHERE track_genre IS NOT NULL GROUP BY 1, 2"

    def period(expr, name):
        return f"""
WITH m AS (SELECT *, {expr} AS {name} FROM {e} WHERE track_genre IS NOT NULL),
agg AS (SELECT {name}, track_genre, count(*) AS listen_count, avg(duration_ms) AS avg_track_duration,
               avg(popularity) AS popularity_index FROM m GROUP BY 1, 2),
tc AS (SELECT {name}, track_genre, track_id, count(*) AS c FROM m GROUP BY 1, 2, 3),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {name}, track_genre ORDER BY c DESC, track_id) AS rn
                       FROM tc) WHERE rn = 1)
SELECT agg.{name}, agg.track_genre, agg.listen_count, agg.avg_track_duration, agg.popularity_index,
       top.track_id AS most_popular_track
FROM agg JOIN top ON agg.{name} = top.{name} AND agg.track_genre = top.track_genre"""

    return {
        "weekly_genre_kpis": period("CAST(date_trunc('week', date) AS DATE)", "week_start"),
        "monthly_genre_kpis": period("CAST(date_trunc('month', date) AS DATE)", "month_start"),
        "genre_daily_share": f"SELECT *, listen_count / sum(listen_count) OVER (PARTITION BY date) AS share FROM ({counts})",
        "genre_rolling_7day": f"""
WITH c AS ({counts})
SELECT a.date, a.track_genre, a.listen_count, CAST(sum(b.listen_count) AS BIGINT) AS rolling_7day
FROM c a JOIN c b ON a.track_genre = b.track_genre AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY 1, 2, 3""",
        "genre_day_over_day": f"""
WITH c AS ({counts})
SELECT a.date, a.track_genre, a.listen_count, coalesce(b.listen_count, 0) AS previous_count,
       a.listen_count - coalesce(b.listen_count, 0) AS day_change
FROM c a LEFT JOIN c b ON a.track_genre = b.track_genre AND b.date = a.date - INTERVAL 1 DAY""",
        "genre_hourly_plays": f"""
SELECT date, hour, track_genre, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {e} WHERE track_genre IS NOT NULL GROUP BY 1, 2, 3""",
        "top_tracks_per_genre_day": f"""
WITH t AS (SELECT date, track_genre, track_id, count(*) AS plays FROM {e} WHERE track_genre IS NOT NULL GROUP BY 1, 2, 3)
SELECT date, track_genre, CAST(place AS INTEGER) AS place, track_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY date, track_genre ORDER BY plays DESC, track_id) AS place FROM t)
WHERE place <= 10""",
        "top_artists_per_hour_k": f"""
WITH t AS (SELECT date, hour, artists, count(*) AS plays FROM {e} WHERE artists IS NOT NULL GROUP BY 1, 2, 3)
SELECT date, hour, CAST(place AS INTEGER) AS place, artists, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY date, hour ORDER BY plays DESC, artists) AS place FROM t)
WHERE place <= 5""",
        "genre_completion_daily": f"""
SELECT date, track_genre, count(*) AS plays,
       avg(CASE WHEN duration_ms > 0 THEN least(greatest(ms_played, 0) / duration_ms, 1.0) END) AS avg_completion,
       count(*) FILTER (WHERE ms_played < 30000) / count(*) AS skip_share
FROM {e} WHERE track_genre IS NOT NULL GROUP BY 1, 2""",
        "artist_weekly_trending": f"""
WITH c AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, artists, count(*) AS plays
           FROM {e} WHERE artists IS NOT NULL GROUP BY 1, 2),
g AS (SELECT a.week, a.artists, a.plays, coalesce(b.plays, 0) AS previous_plays,
             a.plays - coalesce(b.plays, 0) AS growth
      FROM c a LEFT JOIN c b ON b.artists = a.artists AND b.week = a.week - INTERVAL 7 DAY)
SELECT week, CAST(place AS INTEGER) AS place, artists, plays, previous_plays, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY growth DESC, artists) AS place FROM g)
WHERE place <= 10""",
        "artist_daily_plays": f"""
SELECT date, artists, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {e} WHERE artists IS NOT NULL GROUP BY 1, 2""",
    }


# Reference SQL (DuckDB) of each genre and artist query, by query name.
GENRE_SQL = _genre_sql()
