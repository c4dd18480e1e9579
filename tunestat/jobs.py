"""Jobs: each function takes a SparkSession and the folder holding the tables.

Every job reads whole tables from ``root`` (``<root>/<name>.parquet``) and
returns a DataFrame. Jobs that write (landing zones, warehouse loads, logs)
write under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import workspace
from .operators import cleaning, enrich, kpis
from .sources.tables import read_sources


def _prepared(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Source tables after the required-column check (schemas only, no job)."""
    tables = read_sources(spark, root)
    cleaning.require_columns(tables)
    return tables


def clean_plays(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Clean tracks and clean plays with their time buckets, plus the raw users."""
    t = _prepared(spark, root)
    return {
        "tracks": cleaning.clean_tracks(t["tracks"]),
        "streams": cleaning.clean_streams(t["streams"]),
        "users": t["users"],
    }


def enriched(spark: SparkSession, root: str, layout: enrich.TimeLayout | None = None) -> DataFrame:
    """The enriched play fact table as a lazy DataFrame."""
    c = clean_plays(spark, root)
    return enrich.enrich_plays(c["streams"], c["tracks"], c["users"], layout)


def kpi_plays(spark: SparkSession, root: str) -> DataFrame:
    """Clean plays joined to clean tracks, each carrying its user-join multiplicity ``w``.

    Counts and means over these equal those over the enriched plays, without
    shuffling the plays for the users join; used by every query that needs no
    user column.
    """
    c = clean_plays(spark, root)
    return enrich.weighted_plays(c["streams"], c["tracks"], c["users"])


def track_hours(spark: SparkSession, root: str) -> DataFrame:
    """Weighted clean plays collapsed per (date, hour, track_id) and joined to clean tracks.

    For queries that need only dates, hours, track attributes and play counts:
    hot tracks are combined before the track join instead of inside it.
    """
    c = clean_plays(spark, root)
    return enrich.track_hour_plays(enrich.user_weighted(c["streams"], c["users"]), c["tracks"])


def clean_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct complete catalog rows."""
    return cleaning.clean_tracks(read_sources(spark, root)["tracks"])


def clean_streams(spark: SparkSession, root: str) -> DataFrame:
    """Complete plays with wall-clock date and hour."""
    return cleaning.clean_streams(read_sources(spark, root)["streams"])


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Whether each column the KPI job needs exists in its source table."""
    return cleaning.required_columns_report(spark, read_sources(spark, root))


def enriched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched play table partitioned by date and return it read back."""
    from .plans.batch import write_enriched_plays

    t = _prepared(spark, root)
    layout = enrich.time_layout(t["streams"], t["tracks"])
    path = workspace.new_run_dir(spark, "enriched-plays")
    return write_enriched_plays(spark, enriched(spark, root, layout), path, placed=layout is not None)


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs per date and genre."""
    return kpis.daily_kpis(track_hours(spark, root))


def hourly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Hourly KPIs per date and hour."""
    c = clean_plays(spark, root)
    weighted = enrich.user_weighted(c["streams"], c["users"])
    return kpis.hourly_kpis_from_counts(enrich.track_hour_plays(weighted, c["tracks"]), c["streams"])


def daily_kpis_with_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs per date and genre, plus one all-genre total row per date."""
    return kpis.daily_kpis_with_totals(track_hours(spark, root))


def top_artists_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The most-played artist value of each date."""
    return kpis.top_artists_per_day(track_hours(spark, root))


def weekly_genre_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs computed over whole Monday-based weeks."""
    return kpis.weekly_genre_kpis(track_hours(spark, root))


def monthly_genre_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs computed over whole calendar months."""
    return kpis.monthly_genre_kpis(track_hours(spark, root))


def _warehouse(spark: SparkSession, root: str, label: str, kinds=("daily", "hourly"),
               with_staging: bool = True):
    """A working warehouse under the shared folder holding the given target and staging tables."""
    from .plans.batch import Warehouse
    from .sources.tables import read_table

    run = workspace.new_run_dir(spark, label)
    wh = Warehouse(spark, f"{run}/warehouse")
    for kind in kinds:
        wh.create_target(kind, read_table(spark, root, f"wh_{kind}_kpis"))
        if with_staging:
            wh.put_staging(kind, read_table(spark, root, f"stage_{kind}_kpis"), mode="overwrite")
    return run, wh


def batch_dates(spark: SparkSession, root: str) -> DataFrame:
    """The dates each staged KPI batch will replace in its target."""
    from pyspark.sql import functions as F

    from .operators import loading
    from .sources.tables import read_table

    parts = [loading.batch_dates(read_table(spark, root, f"stage_{kind}_kpis"))
             .select(F.lit(kind).alias("kpi_table"), "date") for kind in ("daily", "hourly")]
    return parts[0].unionByName(parts[1])


def staging_repeat_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged KPI rows staged twice, per table and date."""
    from .operators import loading
    from .sources.tables import read_table

    parts = [loading.staging_repeat_check(read_table(spark, root, f"stage_{kind}_kpis"), kind)
             for kind in ("daily", "hourly")]
    return parts[0].unionByName(parts[1])


def _load(spark: SparkSession, root: str, kind: str) -> DataFrame:
    run, wh = _warehouse(spark, root, f"load-{kind}", kinds=(kind,))
    wh.load(kind)
    return wh.read_target(kind)


def load_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged daily batch into the daily target by replacing whole dates."""
    return _load(spark, root, "daily")


def load_hourly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged hourly batch into the hourly target by replacing whole dates."""
    return _load(spark, root, "hourly")


def backfill_daily_kpis(spark: SparkSession, root: str, first: str = "2024-03-10",
                        last: str = "2024-03-16") -> DataFrame:
    """Recompute daily KPIs of a date range from history and replace exactly those dates."""
    from .plans.batch import backfill_daily

    run, wh = _warehouse(spark, root, "backfill", kinds=("daily",), with_staging=False)
    backfill_daily(_prepared(spark, root), wh, first, last)
    return wh.read_target("daily")


def extract_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land tracks, users and streams as raw CSV files; one row per file with its row count."""
    from .plans.batch import land_raw

    return land_raw(spark, read_sources(spark, root), workspace.new_run_dir(spark, "extract"))


def _round_trip(spark: SparkSession, root: str, table: str) -> DataFrame:
    from .plans.batch import land_raw, read_raw

    run = workspace.new_run_dir(spark, f"raw-{table}")
    land_raw(spark, {table: read_sources(spark, root)[table]}, run)
    return read_raw(spark, run, table)


def raw_tracks_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Tracks landed as the songs CSV file and read back by header names."""
    return _round_trip(spark, root, "tracks")


def raw_users_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Users landed as CSV and read back by header names."""
    return _round_trip(spark, root, "users")


def raw_streams_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Streams landed as CSV and read back by header names."""
    return _round_trip(spark, root, "streams")


def publish_kpi_files(spark: SparkSession, root: str) -> DataFrame:
    """Publish both KPI tables as sorted CSV files; one row per file with its row count."""
    return _publish(spark, root, workspace.new_run_dir(spark, "publish"))


def _publish(spark: SparkSession, root: str, run: str) -> DataFrame:
    from .plans.batch import Warehouse, compute_kpis, publish_kpis, stage_kpis

    computed = compute_kpis(spark, _prepared(spark, root), f"{run}/work")
    return publish_kpis(spark, stage_kpis(computed, Warehouse(spark, f"{run}/computed")), run)


def load_published_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Publish the KPI files, then load both into the warehouse from the files alone; returns the hourly target."""
    from .plans.batch import load_published_kpis as load

    run, wh = _warehouse(spark, root, "load-published")
    _publish(spark, root, run)
    load(spark, run, wh)
    return wh.read_target("hourly")


def run_kpi_batch(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job; returns the daily target after the run."""
    from .plans.batch import run_kpi_batch as run_batch

    run, wh = _warehouse(spark, root, "kpi-batch")
    run_batch(spark, _prepared(spark, root), run, wh)
    return wh.read_target("daily")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    from .sources.tables import read_table

    return read_table(spark, root, "play_feed")


def parse_feed_times(spark: SparkSession, root: str) -> DataFrame:
    """Feed events with their listen_time text and the wall-clock time it states."""
    from .operators import feed

    return feed.parse_feed_times(_feed(spark, root))


def validate_feed_times(spark: SparkSession, root: str) -> DataFrame:
    """The feed time gate: complete events, unparseable ones, passed."""
    from .operators import feed

    return feed.validate_feed_times(_feed(spark, root))


def feed_replayed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Feed batches delivered more than once."""
    from .operators import feed

    return feed.replayed_batches(_feed(spark, root))


def feed_touched_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates touched by accepted feed events, with late counts and whether history has plays then."""
    from .operators import feed

    return feed.touched_dates(feed.accepted_events(_feed(spark, root)), read_sources(spark, root)["streams"])


def feed_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: accepted events, late ones and the worst lateness."""
    from .operators import feed

    return feed.lateness_report(feed.accepted_events(_feed(spark, root)))


def _refresh(spark: SparkSession, root: str, label: str, kinds=(), hourly_counts: bool = False):
    from .sources.tables import read_table, table_path
    from .streaming.feed_refresh import FeedRefresh, read_feed_stream

    refresh = FeedRefresh(
        spark, workspace.new_run_dir(spark, label), _prepared(spark, root),
        {kind: read_table(spark, root, f"wh_{kind}_kpis") for kind in kinds}, hourly_counts,
    )
    refresh.run(read_feed_stream(spark, table_path(root, "play_feed")))
    return refresh


def feed_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the accepted-event log and return the log."""
    return _refresh(spark, root, "feed-log").read_log()


def quarantine_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed and return the quarantined complete events."""
    return _refresh(spark, root, "feed-quarantine").read_quarantine()


def streaming_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The daily target kept current by the feed stream."""
    return _refresh(spark, root, "feed-daily", kinds=("daily",)).read_target("daily")


def streaming_hourly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The hourly target kept current by the feed stream."""
    return _refresh(spark, root, "feed-hourly", kinds=("hourly",)).read_target("hourly")


def streaming_hourly_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Feed plays and listeners per listening hour, kept current by the feed stream."""
    return _refresh(spark, root, "feed-counts", hourly_counts=True).read_hourly_counts()


def _streams_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_plays(spark, root)["streams"]


def daily_listener_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day: plays, distinct listeners and distinct tracks."""
    from .operators import activity

    return activity.daily_listener_counts(_streams_clean(spark, root))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Listening by hour of day across all dates."""
    from .operators import activity

    return activity.hour_of_day_profile(_streams_clean(spark, root))


def peak_hour_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each day's busiest hour."""
    from .operators import activity

    return activity.peak_hour_per_day(_streams_clean(spark, root))


def listener_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and day: plays, distinct tracks, time listened, first and last play."""
    from .operators import activity

    return activity.listener_daily_activity(_streams_clean(spark, root))


def new_listeners_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active listeners and first-time listeners."""
    from .operators import activity

    return activity.new_listeners_daily(_streams_clean(spark, root))


def listener_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohort retention."""
    from .operators import activity

    return activity.listener_weekly_retention(_streams_clean(spark, root))


def track_first_play(spark: SparkSession, root: str) -> DataFrame:
    """When each track id was first played, and how often overall."""
    from .operators import activity

    return activity.track_first_play(_streams_clean(spark, root))


def heavy_listeners_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ten most active accounts."""
    from .operators import activity

    return activity.heavy_listeners_daily(_streams_clean(spark, root))


def track_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per day and track id: plays and distinct listeners."""
    from .operators import activity

    return activity.track_daily_plays(_streams_clean(spark, root))


def orphan_plays_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: plays with no catalog track or no user."""
    from .operators import activity

    c = clean_plays(spark, root)
    return activity.orphan_plays_report(c["streams"], c["tracks"], c["users"])


def genre_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's share of a day's matched plays."""
    from .operators import genre

    return genre.genre_daily_share(track_hours(spark, root))


def genre_completion_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and genre: plays, mean completion and the share of plays under thirty seconds."""
    from .operators import genre

    return genre.genre_completion_daily(kpi_plays(spark, root))


def listener_churn_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per week: last week's listeners, those who did not play this week, and those who came back later."""
    from pyspark.sql import functions as F

    from .functions.calendar import week_start
    from .operators import activity

    plays = _streams_clean(spark, root)
    last_week = plays.agg(week_start(F.max("date"))).first()[0]
    return activity.listener_churn_weekly(plays, last_week)


def country_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per day and user_country: plays, distinct listeners and distinct tracks over plays joined to users."""
    from .operators import audience

    c = clean_plays(spark, root)
    return audience.country_daily_kpis(c["streams"], c["users"])


def age_band_genre_share(spark: SparkSession, root: str) -> DataFrame:
    """Per ten-year age band and genre: matched plays and their share of the band's plays."""
    from .operators import audience

    c = clean_plays(spark, root)
    return audience.age_band_genre_share(c["streams"], c["tracks"], c["users"])


def signup_to_first_play(spark: SparkSession, root: str) -> DataFrame:
    """Per signup week: accounts, accounts that played, and hours from signup to the first play."""
    from .operators import audience

    c = clean_plays(spark, root)
    return audience.signup_to_first_play(c["streams"], c["users"])


def artist_weekly_trending(spark: SparkSession, root: str) -> DataFrame:
    """Per week: the ten artist values whose plays grew most over the week before."""
    from .operators import genre

    return genre.artist_weekly_trending(track_hours(spark, root))


def platform_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per day and client platform: plays, distinct listeners and hours listened."""
    from .operators import activity

    return activity.platform_daily_plays(_streams_clean(spark, root))


def genre_rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: plays per day and over the seven days ending that day."""
    from .operators import genre

    return genre.genre_rolling_7day(track_hours(spark, root))


def genre_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and day: plays against the previous calendar day."""
    from .operators import genre

    return genre.genre_day_over_day(track_hours(spark, root))


def genre_hourly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays per date, hour and genre."""
    from .operators import genre

    return genre.genre_hourly_plays(kpi_plays(spark, root))


def top_tracks_per_genre_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-played tracks of each genre and day."""
    from .operators import genre

    return genre.top_tracks_per_genre_day(track_hours(spark, root))


def top_artists_per_hour_k(spark: SparkSession, root: str) -> DataFrame:
    """The five most-played artist values of each hour."""
    from .operators import genre

    return genre.top_artists_per_hour_k(track_hours(spark, root))


def artist_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per day and artist value: plays and distinct listeners."""
    from .operators import genre

    return genre.artist_daily_plays(kpi_plays(spark, root))


def _source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from .sources.tables import read_table

    return {name: read_table(spark, root, name) for name in ("tracks", "users", "streams", "play_feed")}


def column_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source table and column: nulls and missing-value tokens."""
    from .operators import quality

    return quality.union_all([quality.column_missing_report(n, df) for n, df in _source_tables(spark, root).items()])


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: rows, distinct rows and exact repeats."""
    from .operators import quality

    return quality.union_all([quality.duplicate_rows_report(n, df) for n, df in _source_tables(spark, root).items()])


def multi_row_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Track ids keeping more than one clean catalog row."""
    from .operators import quality

    return quality.multi_row_tracks(read_sources(spark, root)["tracks"])


def repeated_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """User ids with more than one users row."""
    from .operators import quality

    return quality.repeated_user_ids(read_sources(spark, root)["users"])


def kpi_reconciliation_daily(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse daily target against freshly computed daily KPIs."""
    from .operators import reconcile
    from .sources.tables import read_table

    return reconcile.reconcile(read_table(spark, root, "wh_daily_kpis"), daily_kpis(spark, root),
                               ["date", "track_genre"])


def kpi_reconciliation_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse hourly target against freshly computed hourly KPIs."""
    from .operators import reconcile
    from .sources.tables import read_table

    return reconcile.reconcile(read_table(spark, root, "wh_hourly_kpis"), hourly_kpis(spark, root), ["date", "hour"])


def approx_unique_listeners_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per date and hour (the joins keep every clean play, so none is needed)."""
    from .operators import approx

    return approx.approx_distinct(_streams_clean(spark, root), ["date", "hour"], "user_id", "approx_listeners")


def approx_unique_listeners_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per day."""
    from .operators import approx

    return approx.approx_distinct(_streams_clean(spark, root), ["date"], "user_id", "approx_listeners")


def approx_distinct_tracks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tracks per day."""
    from .operators import approx

    return approx.approx_distinct(_streams_clean(spark, root), ["date"], "track_id", "approx_tracks")


def approx_top_tracks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter tracks of each day with estimated plays."""
    from .operators import approx

    return approx.heavy_hitter_tracks(_streams_clean(spark, root))


def track_duration_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quantiles per genre in the clean catalog."""
    from .operators import approx

    return approx.duration_quantiles(clean_plays(spark, root)["tracks"])


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's plays split into sessions by more than thirty minutes of silence."""
    from .operators import sequence

    return sequence.listening_sessions(spark, _streams_clean(spark, root))


def session_length_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: listening sessions, and the median and 90th percentile of their length and plays."""
    from .operators import sequence

    return sequence.session_length_daily(listening_sessions(spark, root))


def track_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of tracks over listeners' play-to-play transitions."""
    from pyspark.sql import functions as F

    from .operators import graph, sequence

    plays = _streams_clean(spark, root)
    nodes = plays.select(F.col("track_id").alias("node"))
    ranks = graph.pagerank(spark, nodes, sequence.track_transitions(spark, plays))
    return ranks.select(F.col("node").alias("track_id"), "score")


def artist_colisten_components(spark: SparkSession, root: str) -> DataFrame:
    """Artist values grouped into communities linked by listeners shared on the same day."""
    from .operators import graph

    return graph.artist_components(spark, kpi_plays(spark, root))


def listener_genre_affinity_model(spark: SparkSession, root: str) -> DataFrame:
    """Implicit-feedback ALS over play counts; the top 10 of all unplayed tracks per listener."""
    from .operators import models

    c = clean_plays(spark, root)
    return models.recommend_tracks(spark, c["streams"], c["tracks"])


def hourly_plays_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of plays per hour and genre for the day after the last day of history."""
    from pyspark.sql import functions as F

    from .operators import models

    # Left joins keep every clean play, so the last date needs no join.
    # Without plays there is no next day, and the forecast over no plays is empty for any date.
    as_of = _streams_clean(spark, root).agg(F.coalesce(F.max("date"), F.lit("1970-01-01").cast("date"))).first()[0]
    return models.forecast_hourly_plays(track_hours(spark, root), as_of)


def _completed(spark: SparkSession, root: str, label: str, daily=None):
    from .sources.tables import read_table, table_path
    from .streaming.completed_plays import CompletedPlays, read_play_streams

    history = read_table(spark, root, "streams") if daily else None
    plays = CompletedPlays(spark, workspace.new_run_dir(spark, label), history, daily or {})
    plays.run(read_play_streams(spark, table_path(root, "play_feed"), table_path(root, "play_ends")))
    return plays


def streaming_completed_plays(spark: SparkSession, root: str) -> DataFrame:
    """Feed plays completed with their end reports, from both streams."""
    return _completed(spark, root, "completed-plays").read_completed()


def streaming_completion_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily completion per genre, kept current by both streams."""
    from .streaming.completed_plays import COMPLETION_DAILY, completion_daily

    t = _prepared(spark, root)
    compute = lambda plays: completion_daily(plays, t["tracks"], t["users"])
    return _completed(spark, root, "completion-daily", {"daily": (COMPLETION_DAILY, compute)}).read_daily("daily")


def streaming_platform_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily plays, listeners and hours per client platform, kept current by both streams."""
    from .streaming.completed_plays import PLATFORM_DAILY, platform_daily

    return _completed(spark, root, "platform-daily", {"daily": (PLATFORM_DAILY, platform_daily)}).read_daily("daily")


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the largest number of plays running at once, and when."""
    from .operators import overlap

    return overlap.peak_concurrent_plays(_streams_clean(spark, root))


def account_sharing_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that play on two platforms at the same time."""
    from .operators import overlap

    return overlap.account_sharing(_streams_clean(spark, root))


def same_song_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Track ids that share their song with other ids, and the plays of both."""
    from .operators import songs

    c = clean_plays(spark, root)
    return songs.same_song_tracks(spark, c["tracks"], c["streams"])


def listener_recap(spark: SparkSession, root: str) -> DataFrame:
    """Every listener's favourites, rank among the artist's fans and longest daily streak."""
    from .operators import listeners

    c = clean_plays(spark, root)
    return listeners.listener_recap(c["streams"], c["tracks"])


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's monthly payout share by all plays and by each listener's own plays."""
    from .operators import listeners

    c = clean_plays(spark, root)
    return listeners.artist_payout_shares(c["streams"], c["tracks"])


def active_listeners_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Listeners active within 1, 7 and 30 days up to each day."""
    from .operators import listeners

    return listeners.active_listeners_rolling(_streams_clean(spark, root))


def weekly_track_chart(spark: SparkSession, root: str) -> DataFrame:
    """The weekly top 100 tracks with their history on the chart."""
    from .operators import charts

    return charts.weekly_track_chart(_streams_clean(spark, root))


def autoplay_next_tracks(spark: SparkSession, root: str) -> DataFrame:
    """For each track, the ten tracks most often played right after it."""
    from .operators import charts

    return charts.next_tracks(spark, _streams_clean(spark, root))


def warehouse_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys, missing dates, impossible values and unknown references in both KPI targets."""
    from .operators import integrity
    from .sources.tables import read_table

    return integrity.warehouse_checks(*(read_table(spark, root, t) for t in ("wh_daily_kpis", "wh_hourly_kpis", "tracks")))


def daily_kpi_play_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Per day: how raw plays become the daily KPI total."""
    from .operators import integrity

    t = _prepared(spark, root)
    return integrity.play_bridge(t["streams"], cleaning.clean_tracks(t["tracks"]), enrich.repeat_weights(t["users"]))


def erase_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Erase the listeners with a US account from all tables; one row per table with what was removed."""
    from pyspark.sql import functions as F

    from .operators import privacy
    from .sources.tables import read_table

    tables = {name: read_table(spark, root, name) for name in ("users", "streams", "play_feed", "play_ends")}
    requests = tables["users"].where(F.col("user_country") == "US")
    return privacy.erase_listeners(spark, tables, requests, workspace.new_run_dir(spark, "erased"))


def anonymous_play_export(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write the play history without user ids, names or exact times, and return it; without a secret, one is drawn."""
    import secrets

    from .operators import privacy

    c = clean_plays(spark, root)
    plays = privacy.anonymous_plays(c["streams"], c["users"], secret or secrets.token_hex(32))
    path = workspace.new_run_dir(spark, "anonymous-plays")
    plays.write.parquet(path)
    return spark.read.schema(plays.schema).parquet(path)


def listener_churn_scores(spark: SparkSession, root: str, as_of: str = "2024-04-23") -> DataFrame:
    """How likely each active listener is to stay away in the week after ``as_of``, and whether they did."""
    import datetime as dt

    from .operators import churn

    return churn.churn_scores(spark, _streams_clean(spark, root), dt.date.fromisoformat(as_of))
