"""The play feed: events that arrive after the snapshot, in delivery batches.

An event is one (batch_id, seq); a batch delivered again repeats its rows
exactly and adds nothing. An event is complete when user_id, track_id and
listen_time are present; it is accepted when its listen_time also parses as an
ISO wall-clock time, and quarantined when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import listen_date, listen_hour
from ..functions.missing import MISSING_TOKENS, present
from ..functions.timeparse import parse_iso_wallclock

EVENT_KEY = ["batch_id", "seq"]
LOG_COLUMNS = ["batch_id", "seq", "arrived_at", "user_id", "track_id", "listen_time", "date", "hour"]
QUARANTINE_COLUMNS = ["batch_id", "seq", "arrived_at", "user_id", "track_id", "listen_time"]


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, seq); redelivered copies collapse map-side."""
    return feed.dropDuplicates(EVENT_KEY)


def complete(tokens=MISSING_TOKENS):
    """Condition: user_id, track_id and listen_time are all present."""
    return (F.col("user_id").isNotNull() & present(F.col("track_id"), tokens=tokens)
            & present(F.col("listen_time"), tokens=tokens))


def parse_feed_times(feed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Events with a present listen_time, the text as given and the wall-clock time it states."""
    return (distinct_events(feed).where(present(F.col("listen_time"), tokens=tokens))
            .select(*EVENT_KEY, "listen_time", parse_iso_wallclock(F.col("listen_time")).alias("listen_time_parsed")))


def classify(feed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Complete events with their parsed time (null when the text does not parse)."""
    return (distinct_events(feed).where(complete(tokens))
            .withColumn("parsed", parse_iso_wallclock(F.col("listen_time"))))


def accepted_of(classified: DataFrame) -> DataFrame:
    """Accepted events in log form from ``classify`` output: parsed time, its date and hour."""
    return classified.where(F.col("parsed").isNotNull()).select(
        *EVENT_KEY, "arrived_at", "user_id", "track_id", F.col("parsed").alias("listen_time"),
        listen_date(F.col("parsed")).alias("date"), listen_hour(F.col("parsed")).alias("hour"),
    )


def quarantined_of(classified: DataFrame) -> DataFrame:
    """Events of ``classify`` output whose listen_time does not parse, fields exactly as given."""
    return classified.where(F.col("parsed").isNull()).select(*QUARANTINE_COLUMNS)


def accepted_events(feed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Accepted events in log form: parsed listen_time, its date and hour, track_id as sent."""
    return accepted_of(classify(feed, tokens))


def quarantined_events(feed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Complete events whose listen_time does not parse, fields exactly as given."""
    return quarantined_of(classify(feed, tokens))


def validate_feed_times(feed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """One row: complete events, unparseable ones, and whether the gate passes."""
    return classify(feed, tokens).agg(
        F.count(F.lit(1)).alias("complete_events"),
        F.count_if(F.col("parsed").isNull()).alias("unparseable_events"),
    ).withColumn("passed", F.col("unparseable_events") == 0)


def require_parseable_feed(feed: DataFrame, tokens=MISSING_TOKENS) -> None:
    """Raise ``ValueError`` when a complete event has an unparseable time; run before any write."""
    row = validate_feed_times(feed, tokens).first()
    if not row["passed"]:
        raise ValueError(f"{row['unparseable_events']} complete feed events have an unparseable listen_time")


def replayed_batches(feed: DataFrame) -> DataFrame:
    """Batches delivered more than once: distinct events, most deliveries of one event, all rows."""
    per_event = feed.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (per_event.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("events"), F.max("n").alias("deliveries"), F.sum("n").alias("row_count"))
            .where(F.col("deliveries") > 1))


def touched_dates(accepted: DataFrame, streams: DataFrame) -> DataFrame:
    """Dates the accepted events touch, how many arrived on a later day, and whether history has plays then."""
    per_date = accepted.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.to_date("arrived_at") > F.col("date")).alias("late_events"),
    )
    history = (streams.where(F.col("listen_time").isNotNull())
               .select(F.to_date("listen_time").alias("date")).distinct()
               .withColumn("in_history", F.lit(True)))
    return (per_date.join(history, "date", "left")
            .select("date", "events", "late_events", F.coalesce("in_history", F.lit(False)).alias("in_history")))


def lateness_report(accepted: DataFrame) -> DataFrame:
    """Per arrival date: events, late by over 1 hour / 24 hours, early, and the largest lateness in seconds."""
    lateness = F.timestamp_diff("MICROSECOND", F.col("listen_time"), F.col("arrived_at"))
    worst = F.max("lateness_us")
    return (accepted.select(F.to_date("arrived_at").alias("arrival_date"), lateness.alias("lateness_us"))
            .groupBy("arrival_date").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("lateness_us") > 3_600_000_000).alias("late_1h"),
                F.count_if(F.col("lateness_us") > 86_400_000_000).alias("late_1d"),
                F.count_if(F.col("lateness_us") < 0).alias("early"),
                ((worst - F.pmod(worst, F.lit(1_000_000))) / 1_000_000).cast("bigint").alias("max_lateness_seconds"),
            ))


def _feed_sql():
    from ..functions.timeparse import ISO_WALLCLOCK_PATTERN as pat
    from .kpis import daily_kpis_sql, hourly_kpis_sql
    from .sql_views import CLEAN_STREAMS_SQL, TOKEN_LIST_SQL, enriched_sql

    def present_sql(c):
        return f"({c} IS NOT NULL AND {c} NOT IN ({TOKEN_LIST_SQL}))"

    events = f"""
SELECT *, CASE WHEN regexp_matches(t, '{pat}')
             AND CAST(substr(regexp_extract(t, '{pat}', 2), 1, 2) AS INTEGER) <= 23
             AND CAST(substr(regexp_extract(t, '{pat}', 2), 4, 2) AS INTEGER) <= 59
             AND CAST(substr(regexp_extract(t, '{pat}', 2), 7, 2) AS INTEGER) <= 59
           THEN TRY_CAST(regexp_extract(t, '{pat}', 1) || ' ' || regexp_extract(t, '{pat}', 2) || '.'
                || rpad(substr(regexp_extract(t, '{pat}', 3), 1, 6), 6, '0') AS TIMESTAMP) END AS parsed,
       user_id IS NOT NULL AND {present_sql('track_id')} AND {present_sql('listen_time')} AS complete
FROM (SELECT *, regexp_replace(listen_time, '^\\s+|\\s+$', '', 'g') AS t
      FROM (SELECT DISTINCT ON (batch_id, seq) * FROM play_feed))
"""
    accepted = f"""
SELECT batch_id, seq, arrived_at, user_id, track_id, parsed AS listen_time, CAST(parsed AS DATE) AS date,
       CAST(hour(parsed) AS INTEGER) AS hour
FROM ({events}) WHERE complete AND parsed IS NOT NULL
"""
    parse = f"SELECT batch_id, seq, listen_time, parsed AS listen_time_parsed FROM ({events}) WHERE {present_sql('listen_time')}"
    validate = f"""
SELECT count(*) AS complete_events, count(*) FILTER (WHERE parsed IS NULL) AS unparseable_events,
       count(*) FILTER (WHERE parsed IS NULL) = 0 AS passed
FROM ({events}) WHERE complete
"""
    quarantine = f"""
SELECT batch_id, seq, arrived_at, user_id, track_id, listen_time FROM ({events}) WHERE complete AND parsed IS NULL
"""
    touched = f"""
WITH a AS ({accepted}),
h AS (SELECT DISTINCT CAST(listen_time AS DATE) AS date FROM streams WHERE listen_time IS NOT NULL)
SELECT a.date, count(*) AS events, count(*) FILTER (WHERE CAST(arrived_at AS DATE) > a.date) AS late_events,
       bool_or(h.date IS NOT NULL) AS in_history
FROM a LEFT JOIN h ON a.date = h.date GROUP BY a.date
"""
    lateness = f"""
WITH a AS (SELECT CAST(arrived_at AS DATE) AS arrival_date,
                  date_diff('microsecond', listen_time, arrived_at) AS us FROM ({accepted}))
SELECT arrival_date, count(*) AS events, count(*) FILTER (WHERE us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE us > 86400000000) AS late_1d, count(*) FILTER (WHERE us < 0) AS early,
       CAST(floor(max(us) / 1000000.0) AS BIGINT) AS max_lateness_seconds
FROM a GROUP BY arrival_date
"""
    replayed = """
WITH e AS (SELECT batch_id, seq, count(*) AS n FROM play_feed GROUP BY 1, 2)
SELECT batch_id, count(*) AS events, max(n) AS deliveries, sum(n) AS row_count
FROM e GROUP BY batch_id HAVING max(n) > 1
"""
    all_plays = enriched_sql(
        f"SELECT user_id, track_id, date, hour FROM ({CLEAN_STREAMS_SQL}) "
        f"UNION ALL SELECT user_id, track_id, date, hour FROM ({accepted})")
    stream_daily = f"""
WITH k AS ({daily_kpis_sql(all_plays)})
SELECT * FROM wh_daily_kpis WHERE date NOT IN (SELECT date FROM k) UNION ALL SELECT * FROM k
"""
    stream_hourly = f"""
WITH k AS ({hourly_kpis_sql(all_plays)})
SELECT * FROM wh_hourly_kpis WHERE date NOT IN (SELECT date FROM k) UNION ALL SELECT * FROM k
"""
    counts = f"""
SELECT date, hour, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM ({accepted}) GROUP BY 1, 2
"""
    return (parse, validate, quarantine, accepted, touched, lateness, replayed, stream_daily, stream_hourly, counts)


# Reference SQL (DuckDB) of the feed queries, in this order: parsed times, the
# time gate, quarantined events, the accepted-event log, touched dates, the
# lateness report, replayed batches, the daily and hourly targets after the
# feed is folded in, and the hourly feed play counts.
(PARSE_FEED_TIMES_SQL, VALIDATE_FEED_TIMES_SQL, QUARANTINE_FEED_ROWS_SQL, FEED_EVENT_LOG_SQL,
 FEED_TOUCHED_DATES_SQL, FEED_LATENESS_REPORT_SQL, FEED_REPLAYED_BATCHES_SQL, STREAMING_DAILY_KPIS_SQL,
 STREAMING_HOURLY_KPIS_SQL, STREAMING_HOURLY_PLAY_COUNTS_SQL) = _feed_sql()
