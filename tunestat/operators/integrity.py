"""Checks of the loaded KPI tables, and the path from raw plays to the daily KPI total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.missing import any_missing

CHECKS = ("repeated_key", "missing_date", "bad_value", "unknown_reference")


def _outside(name: str, low: float, high: float) -> Column:
    """Whether a number lies outside a range; NaN always does."""
    return F.isnan(name) | (F.col(name) < low) | (F.col(name) > high)


def bad_daily() -> Column:
    return (_outside("listen_count", 1, float("inf")) | _outside("avg_track_duration", 0, float("inf"))
            | _outside("popularity_index", 0, 100))


def bad_hourly() -> Column:
    return (_outside("unique_listeners", 1, float("inf")) | _outside("hour", 0, 23) | (F.col("hour") != F.floor("hour"))
            | _outside("track_diversity_index", 0, 1) | (F.col("track_diversity_index") == 0))


def kpi_table_checks(kind: str, table: DataFrame, key: list[str], bad: Column, reference: str, known: DataFrame) -> DataFrame:
    """Four checks of one KPI table, each with its violations, from one grouping of its rows.

    ``known`` holds the values that the column ``reference`` may have; a null
    reference is no violation.
    """
    known = known.where(F.col(reference).isNotNull()).distinct().withColumn("is_known", F.lit(True))
    unknown = F.col("is_known").isNull() & F.col(reference).isNotNull()
    per_key = (table.withColumn("bad", F.coalesce(bad, F.lit(False))).join(known, reference, "left").groupBy(*key)
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("bad"), F.count_if(unknown).alias("unknown")))
    found = per_key.agg(
        F.count_if(F.col("n") > 1).alias("repeated_key"),
        (F.date_diff(F.max("date"), F.min("date")) + 1 - F.countDistinct("date")).alias("missing_date"),
        F.sum("bad").alias("bad_value"), F.sum("unknown").alias("unknown_reference"))
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"))
                       for c in CHECKS])
    return (found.select(F.lit(kind).alias("kpi_table"), F.explode(checks).alias("c"))
            .select("kpi_table", "c.*", (F.col("c.violations") == 0).alias("passed")))


def warehouse_checks(daily: DataFrame, hourly: DataFrame, tracks: DataFrame) -> DataFrame:
    """Repeated keys, missing dates, impossible values and unknown references in both KPI tables."""
    ids = tracks.select(F.col("track_id").alias("most_popular_track"))
    artists = tracks.select(F.col("artists").alias("top_artists_per_hour"))
    return (kpi_table_checks("daily", daily, ["date", "track_genre"], bad_daily(), "most_popular_track", ids)
            .unionByName(kpi_table_checks("hourly", hourly, ["date", "hour"], bad_hourly(), "top_artists_per_hour", artists)))


def play_bridge(streams: DataFrame, clean_tracks: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per date: how the raw plays become the daily KPI total.

    ``repeats`` holds the user ids with several users rows and their number
    (``user_rows``). Plays without a time share one row with a null date. Plays
    are counted per date, track id and number of users rows before the catalog
    join, so a much-played track reaches it as a few rows.
    """
    counted = (streams.withColumn("incomplete", any_missing(streams)).join(repeats, "user_id", "left")
               .groupBy(F.to_date("listen_time").alias("date"), "incomplete", "track_id",
                        F.coalesce("user_rows", F.lit(1)).alias("user_rows")).agg(F.count(F.lit(1)).alias("plays")))
    rows = clean_tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("track_rows"))
    plays, users = F.col("plays"), F.col("user_rows")
    matched = F.when(F.col("incomplete"), 0).otherwise(F.coalesce("track_rows", F.lit(0)))
    total = lambda value, name: F.sum(value).cast("bigint").alias(name)
    return counted.join(rows, "track_id", "left").groupBy("date").agg(
        total(plays, "raw_plays"), total(F.when(F.col("incomplete"), plays).otherwise(0), "incomplete_plays"),
        total(F.when(~F.col("incomplete") & (matched == 0), plays).otherwise(0), "unmatched_plays"),
        total(F.when(matched > 0, plays * (matched - 1)).otherwise(0), "added_by_tracks"),
        total(plays * matched * (users - 1), "added_by_users"), total(plays * matched * users, "kpi_plays"))


def _integrity_sql() -> tuple[str, str]:
    from .kpis import DAILY_KPIS_SQL
    from .sql_views import CLEAN_STREAMS_SQL, CLEAN_TRACKS_SQL

    def checks(kind, table, key, bad, reference, column):
        gaps = f"(SELECT max(date) - min(date) + 1 - count(DISTINCT date) FROM {table})"
        return f"""
SELECT '{kind}' AS kpi_table, 'repeated_key' AS check_name,
       (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS violations
UNION ALL SELECT '{kind}', 'missing_date', {gaps}
UNION ALL SELECT '{kind}', 'bad_value', (SELECT count(*) FROM {table} WHERE {bad})
UNION ALL SELECT '{kind}', 'unknown_reference', (SELECT count(*) FROM {table} k WHERE {reference} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM tracks t WHERE t.{column} = k.{reference}))"""

    daily = checks("daily", "wh_daily_kpis", "date, track_genre", "NOT (listen_count >= 1 AND avg_track_duration >= 0 "
                   "AND popularity_index BETWEEN 0 AND 100) OR isnan(listen_count) OR isnan(avg_track_duration)",
                   "most_popular_track", "track_id")
    hourly = checks("hourly", "wh_hourly_kpis", "date, hour", "NOT (unique_listeners >= 1 AND hour BETWEEN 0 AND 23 AND hour = floor(hour) "
                    "AND track_diversity_index > 0 AND track_diversity_index <= 1) OR isnan(unique_listeners)",
                    "top_artists_per_hour", "artists")
    bridge = f"""
WITH raw AS (SELECT CAST(listen_time AS DATE) AS date, count(*) AS n FROM streams GROUP BY 1),
t AS (SELECT track_id, count(*) AS n FROM ({CLEAN_TRACKS_SQL}) GROUP BY 1),
u AS (SELECT user_id, count(*) AS n FROM users GROUP BY 1),
c AS (SELECT date, count(*) AS n, count(*) FILTER (WHERE t.n IS NULL) AS unmatched, sum(coalesce(t.n - 1, 0)) AS by_tracks,
             sum(coalesce(t.n, 0) * (coalesce(u.n, 1) - 1)) AS by_users
      FROM ({CLEAN_STREAMS_SQL}) p LEFT JOIN t ON p.track_id = t.track_id LEFT JOIN u ON p.user_id = u.user_id GROUP BY 1),
k AS (SELECT date, sum(listen_count) AS n FROM ({DAILY_KPIS_SQL}) GROUP BY 1)
SELECT raw.date, raw.n AS raw_plays, raw.n - coalesce(c.n, 0) AS incomplete_plays, coalesce(unmatched, 0) AS unmatched_plays,
       coalesce(by_tracks, 0) AS added_by_tracks, coalesce(by_users, 0) AS added_by_users, coalesce(k.n, 0) AS kpi_plays
FROM raw LEFT JOIN c ON raw.date = c.date LEFT JOIN k ON raw.date = k.date
"""
    return f"SELECT *, violations = 0 AS passed FROM ({daily} UNION ALL {hourly})", bridge


# Reference SQL (DuckDB): each check as a query of its own; the bridge checked against the daily KPIs themselves.
WAREHOUSE_CHECKS_SQL, PLAY_BRIDGE_SQL = _integrity_sql()
