"""The KPI tables: daily by genre, hourly, and the top artist of each day.

Each KPI table is one aggregation plan. Modes (most-played track, top artist)
are computed from pre-aggregated counts, so a hot track or a looping account is
combined on the map side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_start, safe_ratio, week_start
from .enrich import row_weight, spread
from .frequency import most_frequent
from .sql_views import ENRICHED_PLAYS_SQL

DAILY_COLUMNS = ["date", "track_genre", "listen_count", "avg_track_duration", "popularity_index",
                 "most_popular_track"]
HOURLY_COLUMNS = ["date", "hour", "unique_listeners", "track_diversity_index", "top_artists_per_hour"]


def widen_numerics(df: DataFrame) -> DataFrame:
    """Cast every numeric column to double, as the published KPI files carry them."""
    return df.select(*[
        df[f.name].cast("double").alias(f.name) if isinstance(f.dataType, T.NumericType) else df[f.name]
        for f in df.schema.fields
    ])


def _track_sums(w: Column) -> list[Column]:
    """Weighted play count and the sums behind the mean duration and popularity."""
    return [
        F.sum(F.when(F.col("track_id").isNotNull(), w)).alias("n"),
        F.sum(w * F.col("duration_ms")).alias("dur_sum"),
        F.sum(F.when(F.col("duration_ms").isNotNull(), w)).alias("dur_n"),
        F.sum(w * F.col("popularity")).alias("pop_sum"),
        F.sum(F.when(F.col("popularity").isNotNull(), w)).alias("pop_n"),
    ]


def _genre_level(per_track: DataFrame, period_name: str) -> DataFrame:
    """Second level: totals, means and the top track per (period, genre) from per-track sums."""
    top = F.min(F.when(F.col("track_id").isNotNull(),
                       F.struct((-F.col("n")).alias("neg"), F.col("track_id").alias("v"))))
    return per_track.groupBy(period_name, "track_genre").agg(
        F.sum("n").alias("listen_count"),
        F.try_divide(F.sum("dur_sum").cast("double"), F.sum("dur_n")).alias("avg_track_duration"),
        F.try_divide(F.sum("pop_sum").cast("double"), F.sum("pop_n")).alias("popularity_index"),
        top["v"].alias("most_popular_track"),
    )


def genre_kpis(plays: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Plays, mean duration, mean popularity and most-played track per period and genre.

    Only joined rows with a genre count (unmatched plays have none). Means are per
    play, not per distinct track, and are computed over all rows of the period.
    First level: counts and sums per (period, genre, track_id), which are
    almost as many as weighted plays, so these are shuffled first. Second
    level: totals and the top track per (period, genre).
    Rows of weighted plays count ``w`` times.
    """
    keys = [period_name, "track_genre", "track_id"]
    matched = plays.where(F.col("track_genre").isNotNull()).select(
        period.alias(period_name), *keys[1:], "duration_ms", "popularity", row_weight(plays).alias("w"))
    per_track = spread(matched, *keys).groupBy(*keys).agg(*_track_sums(F.col("w")))
    return _genre_level(per_track, period_name)


def daily_kpis_with_totals(plays: DataFrame) -> DataFrame:
    """The daily KPIs plus, per date, one all-genre row (``track_genre`` null, ``is_total`` true).

    The total row is over the same matched rows: its most-played track counts
    a track's plays across all its genres. One scan feeds two grouping sets at
    the first level, (date, genre, track) and (date, track), so the total rows
    cost no second pass over the plays.
    """
    per_track = (plays.where(F.col("track_genre").isNotNull())
                 .groupingSets([["date", "track_genre", "track_id"], ["date", "track_id"]],
                               "date", "track_genre", "track_id")
                 .agg(*_track_sums(row_weight(plays))))
    out = _genre_level(per_track, "date").withColumn("is_total", F.col("track_genre").isNull())
    return widen_numerics(out.select(*DAILY_COLUMNS, "is_total"))


def daily_kpis(plays: DataFrame, widen: bool = True) -> DataFrame:
    """Daily KPIs per (date, track_genre) over enriched plays; numbers widened to double."""
    out = genre_kpis(plays, F.col("date"), "date").select(*DAILY_COLUMNS)
    return widen_numerics(out) if widen else out


def weekly_genre_kpis(plays: DataFrame) -> DataFrame:
    """The daily KPIs over whole weeks starting on Monday (not averages of daily values)."""
    return genre_kpis(plays, week_start(F.col("date")), "week_start")


def monthly_genre_kpis(plays: DataFrame) -> DataFrame:
    """The daily KPIs over whole calendar months."""
    return genre_kpis(plays, month_start(F.col("date")), "month_start")


# grouping_id() of each grouping set over (date, hour, user_id, track_id, artists):
# a bit is set for every column the set leaves out.
_BY_USER, _BY_TRACK, _BY_ARTIST = 0b00011, 0b00101, 0b00110


def hourly_kpis(plays: DataFrame, widen: bool = True) -> DataFrame:
    """Hourly KPIs per (date, hour) over all enriched plays, matched or not.

    One scan feeds three grouping sets, (date, hour) with user_id, track_id and
    artists each, counted map-side; a second small aggregation turns them into
    distinct listeners, distinct tracks over rows, and the most frequent artist
    value (ties to the smallest, null if no row has an artist). Rows of
    weighted plays count ``w`` times.
    """
    keys = ["date", "hour"]
    sets = plays.groupingSets(
        [keys + ["user_id"], keys + ["track_id"], keys + ["artists"]],
        "date", "hour", "user_id", "track_id", "artists",
    ).agg(F.sum(row_weight(plays)).alias("n"), F.grouping_id().alias("gid"))
    gid = F.col("gid")
    top = F.min(F.when((gid == _BY_ARTIST) & F.col("artists").isNotNull(),
                       F.struct((-F.col("n")).alias("neg"), F.col("artists").alias("v"))))
    out = sets.groupBy(*keys).agg(
        F.count_if((gid == _BY_USER) & F.col("user_id").isNotNull()).alias("unique_listeners"),
        safe_ratio(F.count_if((gid == _BY_TRACK) & F.col("track_id").isNotNull()),
                   F.sum(F.when(gid == _BY_USER, F.col("n")))).alias("track_diversity_index"),
        top["v"].alias("top_artists_per_hour"),
    ).select(*HOURLY_COLUMNS)
    return widen_numerics(out) if widen else out


def hourly_kpis_from_counts(track_hours: DataFrame, plays: DataFrame, widen: bool = True) -> DataFrame:
    """Hourly KPIs from per-track weighted rows and the clean plays, without joining plays to tracks.

    ``track_hours`` comes from :func:`..enrich.track_hour_plays`; ``plays`` are
    the clean plays it was built from, or their distinct dates, hours and listeners. The joins keep every play, so distinct
    listeners and distinct tracks of an hour are those of the plays; joined
    rows and artist counts are weighted sums over ``track_hours``. Listeners,
    tracks and artists are shuffled before they are counted, as most occur once
    an hour; a busy hour is spread out, since they are part of the key.
    """
    keys = ["date", "hour"]
    listeners = (spread(plays.select(*keys, "user_id"), *keys, "user_id").groupBy(*keys)
                 .agg(F.countDistinct("user_id").alias("unique_listeners")))
    tracks = spread(track_hours.select(*keys, "track_id", "w"), *keys, "track_id").groupBy(*keys).agg(
        F.countDistinct("track_id").alias("distinct_tracks"), F.sum("w").alias("rows"))
    artist = most_frequent(spread(track_hours.select(*keys, "artists", "w"), *keys, "artists"), keys, "artists",
                           out="top_artists_per_hour")
    out = (listeners.join(tracks, keys).join(artist, keys)
           .select(*keys, "unique_listeners",
                   safe_ratio(F.col("distinct_tracks"), F.col("rows")).alias("track_diversity_index"),
                   "top_artists_per_hour"))
    return widen_numerics(out) if widen else out


def top_artists_per_day(plays: DataFrame) -> DataFrame:
    """Per date, the most frequent artists value over all enriched plays (a collaboration is its own artist)."""
    return most_frequent(plays, ["date"], "artists", out="top_artists_per_day")


def daily_kpis_sql(enriched: str) -> str:
    """DuckDB SQL of the daily KPIs over an enriched-plays query, the mode as an explicit top-1."""
    return f"""
WITH e AS ({enriched}),
agg AS (SELECT date, track_genre, count(track_id) AS n, avg(duration_ms) AS d, avg(popularity) AS p
        FROM e WHERE track_genre IS NOT NULL GROUP BY 1, 2),
tc AS (SELECT date, track_genre, track_id, count(*) AS c FROM e WHERE track_genre IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT date, track_genre, track_id FROM (
          SELECT *, row_number() OVER (PARTITION BY date, track_genre ORDER BY c DESC, track_id) AS rn FROM tc)
        WHERE rn = 1)
SELECT agg.date, agg.track_genre, CAST(n AS DOUBLE) AS listen_count, CAST(d AS DOUBLE) AS avg_track_duration,
       CAST(p AS DOUBLE) AS popularity_index, top.track_id AS most_popular_track
FROM agg LEFT JOIN top ON agg.date = top.date AND agg.track_genre = top.track_genre
"""


def hourly_kpis_sql(enriched: str) -> str:
    """DuckDB SQL of the hourly KPIs over an enriched-plays query."""
    return f"""
WITH e AS ({enriched}),
agg AS (SELECT date, hour, count(DISTINCT user_id) AS u, count(DISTINCT track_id) AS t, count(*) AS n
        FROM e GROUP BY 1, 2),
ac AS (SELECT date, hour, artists, count(*) AS c FROM e WHERE artists IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT date, hour, artists FROM (
          SELECT *, row_number() OVER (PARTITION BY date, hour ORDER BY c DESC, artists) AS rn FROM ac)
        WHERE rn = 1)
SELECT agg.date, CAST(agg.hour AS DOUBLE) AS hour, CAST(u AS DOUBLE) AS unique_listeners,
       CAST(t AS DOUBLE) / n AS track_diversity_index, top.artists AS top_artists_per_hour
FROM agg LEFT JOIN top ON agg.date = top.date AND agg.hour = top.hour
"""


# Reference SQL (DuckDB): daily KPIs over the enriched plays.
DAILY_KPIS_SQL = daily_kpis_sql(ENRICHED_PLAYS_SQL)

# Reference SQL (DuckDB): daily KPIs per genre plus one all-genre row per date.
DAILY_KPIS_WITH_TOTALS_SQL = f"""
WITH e AS ({ENRICHED_PLAYS_SQL}), m AS (SELECT * FROM e WHERE track_genre IS NOT NULL),
agg AS (SELECT date, count(track_id) AS n, avg(duration_ms) AS d, avg(popularity) AS p FROM m GROUP BY 1),
tc AS (SELECT date, track_id, count(*) AS c FROM m GROUP BY 1, 2),
top AS (SELECT date, track_id FROM (
          SELECT *, row_number() OVER (PARTITION BY date ORDER BY c DESC, track_id) AS rn FROM tc) WHERE rn = 1)
SELECT *, false AS is_total FROM ({DAILY_KPIS_SQL})
UNION ALL
SELECT agg.date, NULL AS track_genre, CAST(n AS DOUBLE), CAST(d AS DOUBLE), CAST(p AS DOUBLE), top.track_id, true
FROM agg LEFT JOIN top ON agg.date = top.date
"""

# Reference SQL (DuckDB): hourly KPIs over the enriched plays.
HOURLY_KPIS_SQL = hourly_kpis_sql(ENRICHED_PLAYS_SQL)

# Reference SQL (DuckDB): top artist per date over all joined rows.
TOP_ARTISTS_PER_DAY_SQL = f"""
WITH e AS ({ENRICHED_PLAYS_SQL}),
d AS (SELECT DISTINCT date FROM e),
ac AS (SELECT date, artists, count(*) AS c FROM e WHERE artists IS NOT NULL GROUP BY 1, 2),
top AS (SELECT date, artists FROM (
          SELECT *, row_number() OVER (PARTITION BY date ORDER BY c DESC, artists) AS rn FROM ac) WHERE rn = 1)
SELECT d.date, top.artists AS top_artists_per_day FROM d LEFT JOIN top ON d.date = top.date
"""
