"""Per-listener ordered scans: the previous play and listening sessions.

A window partitioned by listener would put all plays of one account in one
task, and a looping account may hold a large share of all plays. Instead the
plays are range-partitioned on (user_id, time, track_id), so a heavy account is
split over several partitions, and scanned partition by partition:

1. range-partition, sort within partitions, tag each row with its partition id
   and write the result to the checkpoint folder (lineage is cut there);
2. one pass summarises each partition: first and last row, and the start time
   of the last session that begins inside it;
3. a small window over these summaries (one row per partition) carries the
   previous play and the open session across partition boundaries;
4. a second pass computes, for every play, the previous play of the same
   listener and the start of its session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import wallclock_micros
from ..workspace import ensure_checkpoint_dir, shuffle_partitions
from .running import exact_percentiles


SESSION_GAP_US = 30 * 60 * 1_000_000

_SUMMARY_SCHEMA = ("pid int, first_user bigint, first_us bigint, last_user bigint, last_us bigint, "
                   "last_track string, inner_start_us bigint")
_SCAN_SCHEMA = ("user_id bigint, track_id string, listen_time timestamp_ntz, prev_user bigint, "
                "prev_track string, prev_us bigint, session_start_us bigint")


def _flags(users: np.ndarray, us: np.ndarray, prev_user, prev_us, gap_us: int) -> np.ndarray:
    """New-session flags: first play of a listener, or more than ``gap_us`` after the previous play."""
    pu = np.concatenate([[prev_user if prev_user is not None else -1], users[:-1]])
    pt = np.concatenate([[prev_us if prev_us is not None else 0], us[:-1]])
    flags = (pu != users) | (us - pt > gap_us)
    if prev_user is None:
        flags[0] = True
    return flags


def _summarise(gap_us: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        inner_start = None
        for pdf in batches:
            if pdf.empty:
                continue
            users = pdf["user_id"].to_numpy("int64")
            us = pdf["us"].to_numpy("int64")
            if first is None:
                first = (int(pdf["pid"].iat[0]), int(users[0]), int(us[0]))
                flags = _flags(users, us, None, None, gap_us)
                flags[0] = False
            else:
                flags = _flags(users, us, last[0], last[1], gap_us)
            hits = np.flatnonzero(flags)
            if hits.size:
                inner_start = int(us[hits[-1]])
            last = (int(users[-1]), int(us[-1]), pdf["track_id"].iat[-1])
        if first is not None:
            yield pd.DataFrame([{
                "pid": first[0], "first_user": first[1], "first_us": first[2], "last_user": last[0],
                "last_us": last[1], "last_track": last[2], "inner_start_us": inner_start,
            }])
    return run


def _scan(carry: dict, gap_us: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev = None
        for pdf in batches:
            if pdf.empty:
                continue
            if prev is None:
                info = carry.get(int(pdf["pid"].iat[0]), {})
                prev = (info.get("prev_user"), info.get("prev_us"), info.get("prev_track"), info.get("session_us"))
            users = pdf["user_id"].to_numpy("int64")
            us = pdf["us"].to_numpy("int64")
            tracks = pdf["track_id"].to_numpy(object)
            flags = _flags(users, us, prev[0], prev[1], gap_us)
            starts = pd.Series(np.where(flags, us, np.nan)).ffill()
            if prev[3] is not None:
                starts = starts.fillna(prev[3])
            prev_user = np.concatenate([[prev[0]], users[:-1]]).astype(object)
            prev_us = np.concatenate([[prev[1]], us[:-1]]).astype(object)
            prev_track = np.concatenate([[prev[2]], tracks[:-1]]).astype(object)
            yield pd.DataFrame({
                "user_id": users, "track_id": tracks, "listen_time": pdf["listen_time"],
                "prev_user": pd.array(prev_user, dtype="Int64"), "prev_track": prev_track,
                "prev_us": pd.array(prev_us, dtype="Int64"), "session_start_us": starts.astype("int64"),
            })
            prev = (int(users[-1]), int(us[-1]), tracks[-1], int(starts.iat[-1]))
    return run


def ordered_scan(spark: SparkSession, plays: DataFrame, gap_us: int = SESSION_GAP_US,
                 num_partitions: int | None = None) -> DataFrame:
    """Each play with the previous play of the same listener and the start of its session.

    Order is listen_time, then track_id. prev_user is null (and prev_track
    meaningless) for a listener's first play; session_start_us is the wall-clock
    microsecond of the first play of the session.
    """
    ensure_checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    keyed = plays.select("user_id", "track_id", "listen_time",
                         wallclock_micros(F.col("listen_time")).alias("us"))
    ranged = (keyed.repartitionByRange(n, "user_id", "us", "track_id")
              .sortWithinPartitions("user_id", "us", "track_id")
              .withColumn("pid", F.spark_partition_id())
              .checkpoint())
    summaries = ranged.mapInPandas(_summarise(gap_us), _SUMMARY_SCHEMA)
    # One row per non-empty partition: the carry is resolved by a window over partition ids.
    before = Window.orderBy("pid")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    resolved = (summaries
                .withColumn("prev_user", F.lag("last_user").over(before))
                .withColumn("prev_us", F.lag("last_us").over(before))
                .withColumn("prev_track", F.lag("last_track").over(before))
                .withColumn("first_flag", F.col("prev_user").isNull()
                            | (F.col("prev_user") != F.col("first_user"))
                            | (F.col("first_us") - F.col("prev_us") > gap_us))
                .withColumn("own_start", F.coalesce("inner_start_us", F.when(F.col("first_flag"), F.col("first_us"))))
                .withColumn("session_us", F.last("own_start", ignorenulls=True).over(earlier)))
    carry = {r["pid"]: r.asDict() for r in resolved.select(
        "pid", "prev_user", "prev_us", "prev_track", "session_us").collect()}
    return ranged.mapInPandas(_scan(carry, gap_us), _SCAN_SCHEMA)


def listening_sessions(spark: SparkSession, plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each listener: plays separated by more than ``gap_minutes`` start a new one."""
    scanned = ordered_scan(spark, plays, gap_minutes * 60 * 1_000_000)
    return scanned.groupBy("user_id", "session_start_us").agg(
        F.min("listen_time").alias("session_start"), F.max("listen_time").alias("session_end"),
        F.count(F.lit(1)).alias("plays"), F.countDistinct("track_id").alias("distinct_tracks"),
    ).select("user_id", "session_start", "session_end", "plays", "distinct_tracks")


def session_length_daily(sessions: DataFrame) -> DataFrame:
    """Per date of session start: sessions, and the exact median and 90th percentile of
    session length in seconds and of plays per session.

    ``sessions`` is the output of :func:`listening_sessions`. Lengths have
    fractions of a second, so they are counted per value first and then ranked
    in slots of a minute; plays per session have few values.
    """
    seconds = (wallclock_micros(F.col("session_end")) - wallclock_micros(F.col("session_start"))) / 1_000_000.0
    dated = sessions.select(F.to_date("session_start").alias("date"), seconds.alias("seconds"), "plays")
    lengths = exact_percentiles(dated.groupBy("date", "seconds").agg(F.count(F.lit(1)).alias("n")), "date", "seconds",
                                F.floor(F.col("seconds") / 60), {"median_session_seconds": 0.5, "p90_session_seconds": 0.9})
    counts = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"), F.percentile("plays", 0.5).alias("median_session_plays"),
        F.percentile("plays", 0.9).alias("p90_session_plays"))
    return counts.join(lengths, "date").select("date", "sessions", "median_session_seconds", "p90_session_seconds",
                                               "median_session_plays", "p90_session_plays")


def track_transitions(spark: SparkSession, plays: DataFrame, within_us: int | None = None) -> DataFrame:
    """Weighted play-to-play transitions a -> b (a != b) between consecutive plays of a listener.

    With ``within_us``, only between plays that start at most so many microseconds apart.
    """
    scanned = ordered_scan(spark, plays)
    if within_us is not None:
        scanned = scanned.where(wallclock_micros(F.col("listen_time")) - F.col("prev_us") <= within_us)
    return (scanned.where((F.col("prev_user") == F.col("user_id")) & (F.col("prev_track") != F.col("track_id")))
            .groupBy(F.col("prev_track").alias("src"), F.col("track_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def _sessions_sql():
    from .sql_views import CLEAN_STREAMS_SQL

    return f"""
WITH p AS (SELECT user_id, track_id, listen_time,
                  lag(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time, track_id) AS prev
           FROM ({CLEAN_STREAMS_SQL})),
f AS (SELECT *, CASE WHEN prev IS NULL OR listen_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS flag FROM p),
s AS (SELECT *, sum(flag) OVER (PARTITION BY user_id ORDER BY listen_time, track_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(listen_time) AS session_start, max(listen_time) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks
FROM s GROUP BY user_id, sid
"""


# Reference SQL (DuckDB): listening sessions with a 30-minute gap, by a per-listener window.
LISTENING_SESSIONS_SQL = _sessions_sql()


def _session_length_sql():
    return f"""
WITH s AS ({LISTENING_SESSIONS_SQL})
SELECT CAST(session_start AS DATE) AS date, count(*) AS sessions,
       quantile_cont(epoch(session_end) - epoch(session_start), 0.5) AS median_session_seconds,
       quantile_cont(epoch(session_end) - epoch(session_start), 0.9) AS p90_session_seconds,
       quantile_cont(plays, 0.5) AS median_session_plays,
       quantile_cont(plays, 0.9) AS p90_session_plays
FROM s GROUP BY 1
"""


# Reference SQL (DuckDB): per start date, session count and exact length and size percentiles.
SESSION_LENGTH_DAILY_SQL = _session_length_sql()
