"""Declared schemas of the input and output tables, and the columns each job needs."""

from __future__ import annotations

from pyspark.sql import types as T

TRACKS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_age", T.LongType()),
    T.StructField("user_country", T.StringType()),
    T.StructField("signup_time", T.TimestampNTZType()),
])

STREAMS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("listen_time", T.TimestampNTZType()),
    T.StructField("ms_played", T.LongType()),
    T.StructField("platform", T.StringType()),
])

PLAY_FEED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("listen_time", T.StringType()),
])

PLAY_ENDS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("ms_played", T.LongType()),
    T.StructField("platform", T.StringType()),
])

DAILY_KPIS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("listen_count", T.DoubleType()),
    T.StructField("avg_track_duration", T.DoubleType()),
    T.StructField("popularity_index", T.DoubleType()),
    T.StructField("most_popular_track", T.StringType()),
])

HOURLY_KPIS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.DoubleType()),
    T.StructField("unique_listeners", T.DoubleType()),
    T.StructField("track_diversity_index", T.DoubleType()),
    T.StructField("top_artists_per_hour", T.StringType()),
])

# Columns the KPI job reads from each source table; anything else is optional.
REQUIRED_COLUMNS = {
    "tracks": ("track_id", "artists", "track_genre", "duration_ms", "popularity"),
    "users": ("user_id",),
    "streams": ("user_id", "track_id", "listen_time"),
}

# Raw-zone file name of each source table.
RAW_FILE_NAMES = {"tracks": "songs", "users": "users", "streams": "streams"}

KPI_SCHEMAS = {"daily": DAILY_KPIS, "hourly": HOURLY_KPIS}
