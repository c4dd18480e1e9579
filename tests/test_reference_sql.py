"""Every query with a reference SQL statement equals it, on clean-scale and on odd tables."""

import os

import pytest

from tunestat import jobs
from tunestat.operators import (activity, audience, charts, feed, genre, integrity, kpis, listeners, loading, overlap, privacy, quality,
                                reconcile, sequence, songs, sql_views)
from tunestat.plans import batch
from tunestat.sources import csvzone
from tunestat.streaming import completed_plays

from .support import assert_same_rows, duck

CASES = {
    "daily_kpis": (jobs.daily_kpis, kpis.DAILY_KPIS_SQL),
    "hourly_kpis": (jobs.hourly_kpis, kpis.HOURLY_KPIS_SQL),
    "daily_kpis_with_totals": (jobs.daily_kpis_with_totals, kpis.DAILY_KPIS_WITH_TOTALS_SQL),
    "top_artists_per_day": (jobs.top_artists_per_day, kpis.TOP_ARTISTS_PER_DAY_SQL),
    "clean_tracks": (jobs.clean_tracks, sql_views.CLEAN_TRACKS_SQL),
    "clean_streams": (jobs.clean_streams, sql_views.CLEAN_STREAMS_SQL),
    "enriched_plays": (jobs.enriched_plays, sql_views.ENRICHED_PLAYS_SQL),
    "check_required_columns": (jobs.check_required_columns, sql_views.CHECK_REQUIRED_COLUMNS_SQL),
    "batch_dates": (jobs.batch_dates, loading.BATCH_DATES_SQL),
    "staging_repeat_check": (jobs.staging_repeat_check, loading.STAGING_REPEAT_CHECK_SQL),
    "load_daily_kpis": (jobs.load_daily_kpis, loading.LOAD_DAILY_KPIS_SQL),
    "load_hourly_kpis": (jobs.load_hourly_kpis, loading.LOAD_HOURLY_KPIS_SQL),
    "raw_tracks_round_trip": (jobs.raw_tracks_round_trip, csvzone.RAW_TRACKS_ROUND_TRIP_SQL),
    "raw_users_round_trip": (jobs.raw_users_round_trip, csvzone.RAW_USERS_ROUND_TRIP_SQL),
    "raw_streams_round_trip": (jobs.raw_streams_round_trip, csvzone.RAW_STREAMS_ROUND_TRIP_SQL),
    "extract_source_tables": (jobs.extract_source_tables, csvzone.EXTRACT_SOURCE_TABLES_SQL),
    "publish_kpi_files": (jobs.publish_kpi_files, batch.PUBLISH_KPI_FILES_SQL),
    "run_kpi_batch": (jobs.run_kpi_batch, batch.RUN_KPI_BATCH_SQL),
    "backfill_daily_kpis": (jobs.backfill_daily_kpis, batch.BACKFILL_DAILY_KPIS_SQL),
    "parse_feed_times": (jobs.parse_feed_times, feed.PARSE_FEED_TIMES_SQL),
    "validate_feed_times": (jobs.validate_feed_times, feed.VALIDATE_FEED_TIMES_SQL),
    "quarantine_feed_rows": (jobs.quarantine_feed_rows, feed.QUARANTINE_FEED_ROWS_SQL),
    "feed_event_log": (jobs.feed_event_log, feed.FEED_EVENT_LOG_SQL),
    "feed_touched_dates": (jobs.feed_touched_dates, feed.FEED_TOUCHED_DATES_SQL),
    "feed_lateness_report": (jobs.feed_lateness_report, feed.FEED_LATENESS_REPORT_SQL),
    "feed_replayed_batches": (jobs.feed_replayed_batches, feed.FEED_REPLAYED_BATCHES_SQL),
    "streaming_daily_kpis": (jobs.streaming_daily_kpis, feed.STREAMING_DAILY_KPIS_SQL),
    "streaming_hourly_kpis": (jobs.streaming_hourly_kpis, feed.STREAMING_HOURLY_KPIS_SQL),
    "streaming_hourly_play_counts": (jobs.streaming_hourly_play_counts, feed.STREAMING_HOURLY_PLAY_COUNTS_SQL),
    "kpi_reconciliation_daily": (jobs.kpi_reconciliation_daily, reconcile.KPI_RECONCILIATION_DAILY_SQL),
    "kpi_reconciliation_hourly": (jobs.kpi_reconciliation_hourly, reconcile.KPI_RECONCILIATION_HOURLY_SQL),
    "listening_sessions": (jobs.listening_sessions, sequence.LISTENING_SESSIONS_SQL),
    "session_length_daily": (jobs.session_length_daily, sequence.SESSION_LENGTH_DAILY_SQL),
    "load_published_kpis": (jobs.load_published_kpis, batch.LOAD_PUBLISHED_KPIS_SQL),
    "streaming_completed_plays": (jobs.streaming_completed_plays, completed_plays.COMPLETED_PLAYS_SQL),
    "streaming_completion_daily": (jobs.streaming_completion_daily, completed_plays.COMPLETION_DAILY_SQL),
    "streaming_platform_daily": (jobs.streaming_platform_daily, completed_plays.PLATFORM_DAILY_SQL),
    "peak_concurrent_plays": (jobs.peak_concurrent_plays, overlap.PEAK_CONCURRENT_PLAYS_SQL),
    "account_sharing_report": (jobs.account_sharing_report, overlap.ACCOUNT_SHARING_REPORT_SQL),
    "same_song_tracks": (jobs.same_song_tracks, songs.SAME_SONG_TRACKS_SQL),
    "weekly_track_chart": (jobs.weekly_track_chart, charts.WEEKLY_TRACK_CHART_SQL),
    "autoplay_next_tracks": (jobs.autoplay_next_tracks, charts.AUTOPLAY_NEXT_TRACKS_SQL),
    "warehouse_integrity_checks": (jobs.warehouse_integrity_checks, integrity.WAREHOUSE_CHECKS_SQL),
    "daily_kpi_play_bridge": (jobs.daily_kpi_play_bridge, integrity.PLAY_BRIDGE_SQL),
    "erase_listeners": (jobs.erase_listeners, privacy.ERASE_LISTENERS_SQL),
    **{name: (getattr(jobs, name), sql) for name, sql in listeners.LISTENER_SQL.items()},
    **{name: (getattr(jobs, name), sql) for name, sql in audience.AUDIENCE_SQL.items()},
    **{name: (getattr(jobs, name), sql) for name, sql in activity.ACTIVITY_SQL.items()},
    **{name: (getattr(jobs, name), sql) for name, sql in genre.GENRE_SQL.items()},
    **{name: (getattr(jobs, name), sql) for name, sql in quality.QUALITY_SQL.items()},
}

# Folders checked: the odd copy (nulls, repeated rows and keys) and the sf0.01 tables.
FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root).toPandas(), duck(root, sql))
