"""The play feed: strict time parsing, the gate, quarantine, the log and the streaming refresh."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunestat import jobs
from tunestat.operators import cleaning, enrich, feed
from tunestat.sources.tables import read_sources, read_table
from tunestat.streaming.feed_refresh import FeedRefresh, read_feed_stream

from .support import assert_same_rows, duck

T = dt.datetime
PARSE_CASES = [
    ("2024-04-29 03:02:01", T(2024, 4, 29, 3, 2, 1)),
    ("2024-04-29T03:02:01", T(2024, 4, 29, 3, 2, 1)),
    ("2024-04-29 03:02:01.5", T(2024, 4, 29, 3, 2, 1, 500000)),
    ("2024-04-29 03:02:01.123456789", T(2024, 4, 29, 3, 2, 1, 123456)),
    ("2024-04-29T23:30:00-05:00", T(2024, 4, 29, 23, 30)),
    ("2024-04-29T23:30:00+05:30", T(2024, 4, 29, 23, 30)),
    ("2024-04-29T23:30:00Z", T(2024, 4, 29, 23, 30)),
    (" 2024-04-29 03:02:01 ", T(2024, 4, 29, 3, 2, 1)),
    ("29/04/2024 03:02", None),
    ("2024/04/29", None),
    ("2024-04-29", None),
    ("2024-02-30 00:00:00", None),
    ("2024-04-29 24:00:00", None),
    ("1714359721", None),
    ("2024-04-29 03.02.01", None),
    ("yesterday evening", None),
    ("2024-04-29  03:02:01", None),
    ("2024-04-29 03:02:01.", None),
]

FEED_SCHEMA = "batch_id bigint, seq bigint, arrived_at timestamp_ntz, user_id bigint, track_id string, listen_time string"


@pytest.mark.parametrize("text,expected", PARSE_CASES)
def test_parse_iso_wallclock(spark, text, expected):
    df = spark.createDataFrame([(1, 0, T(2024, 5, 1), 1, "t", text)], FEED_SCHEMA)
    got = feed.parse_feed_times(df).first()["listen_time_parsed"]
    assert got == expected


def _made_up_feed(spark):
    # Invented feed rows: a redelivered batch, a missing-value token, a null
    # user, an unparseable complete event and a padded track id.
    a = T(2024, 4, 29, 4)
    rows = [
        (1, 0, a, 10, "t1", "2024-04-29 03:00:00"),
        (1, 1, a, 11, "t2 ", "2024-04-28 23:00:00"),
        (1, 2, a, 12, "t3", "NA"),
        (1, 3, a, None, "t3", "2024-04-29 01:00:00"),
        (1, 4, a, 13, "t4", "29/04/2024 03:02"),
        (2, 0, a, 10, "t1", "2024-04-29 03:10:00"),
        (1, 0, a, 10, "t1", "2024-04-29 03:00:00"),
        (1, 4, a, 13, "t4", "29/04/2024 03:02"),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_gate_quarantine_and_log_partition_complete_events(spark):
    df = _made_up_feed(spark)
    gate = feed.validate_feed_times(df).first()
    assert (gate["complete_events"], gate["unparseable_events"], gate["passed"]) == (4, 1, False)
    assert [tuple(r[:2]) for r in feed.quarantined_events(df).collect()] == [(1, 4)]
    log = feed.accepted_events(df)
    assert sorted(tuple(r[:2]) for r in log.collect()) == [(1, 0), (1, 1), (2, 0)]
    assert log.where(F.col("seq") == 1).first()["track_id"] == "t2 "
    with pytest.raises(ValueError):
        feed.require_parseable_feed(df)


def test_replayed_batches(spark):
    got = [tuple(r) for r in feed.replayed_batches(_made_up_feed(spark)).collect()]
    assert got == [(1, 5, 2, 7)]


def _feed_pieces(data_dir, pieces):
    """The odd feed table cut into ``pieces`` slices in table order."""
    table = pq.read_table(os.path.join(data_dir, "odd", "play_feed.parquet"))
    n = table.num_rows
    return [table.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces) for i in range(pieces)]


def _deliver(folder, name, piece, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(piece, path)
    os.utime(path, (stamp, stamp))


def _refresh(spark, root, state):
    return FeedRefresh(spark, state, read_sources(spark, root),
                       {"daily": read_table(spark, root, "wh_daily_kpis"),
                        "hourly": read_table(spark, root, "wh_hourly_kpis")}, hourly_counts=True)


def test_streaming_refresh_any_split_and_restart_equals_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    inbox = os.path.join(scratch, "inbox")
    pieces = _feed_pieces(data_dir, 5)
    for i in range(3):
        _deliver(inbox, f"feed-{i:03d}.parquet", pieces[i], 1_700_000_000 + i)
    state = os.path.join(scratch, "state")
    _refresh(spark, root, state).run(read_feed_stream(spark, inbox, max_files_per_trigger=1))
    # After the stop, the rest arrives, plus a redelivery of the first piece.
    for i in range(3, 5):
        _deliver(inbox, f"feed-{i:03d}.parquet", pieces[i], 1_700_000_000 + i)
    _deliver(inbox, "feed-redelivered.parquet", pieces[0], 1_700_000_010)
    refresh = _refresh(spark, root, state)
    refresh.run(read_feed_stream(spark, inbox, max_files_per_trigger=2))

    assert_same_rows(refresh.read_target("daily").toPandas(), duck(root, feed.STREAMING_DAILY_KPIS_SQL))
    assert_same_rows(refresh.read_target("hourly").toPandas(), duck(root, feed.STREAMING_HOURLY_KPIS_SQL))
    assert_same_rows(refresh.read_hourly_counts().toPandas(), duck(root, feed.STREAMING_HOURLY_PLAY_COUNTS_SQL))
    assert_same_rows(refresh.read_log().toPandas(), duck(root, feed.FEED_EVENT_LOG_SQL))
    assert_same_rows(refresh.read_quarantine().toPandas(), duck(root, feed.QUARANTINE_FEED_ROWS_SQL))


def test_refreshes_do_not_read_users_again(spark, data_dir, scratch):
    # Made-up accounts: one with two rows, two rows without an id.
    path = f"{scratch}/users.parquet"
    spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "user_id bigint, user_name string").write.parquet(path)
    users = spark.read.parquet(path)
    assert [tuple(r) for r in enrich.repeat_weights(users, store=f"{scratch}/repeats").collect()] == [(1, 2)]
    assert enrich.repeat_weights(users.where("user_id = 2"), store=f"{scratch}/none").isEmpty()
    sources = read_sources(spark, os.path.join(data_dir, "odd")) | {"users": users}
    plays = cleaning.clean_streams(sources["streams"])
    for kind in ("daily", "hourly"):
        files = FeedRefresh(spark, f"{scratch}/state", sources)._kpis(kind, plays).inputFiles()
        assert any("streams" in f for f in files) and not any("users.parquet" in f for f in files)


def test_replaying_an_epoch_overwrites_its_own_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    refresh = _refresh(spark, root, os.path.join(scratch, "state"))
    refresh.initialize()
    batch = read_table(spark, root, "play_feed")
    refresh.process(batch, 0)
    refresh.process(batch, 0)
    refresh.process(batch, 1)
    assert_same_rows(refresh.read_log().toPandas(), duck(root, feed.FEED_EVENT_LOG_SQL))
    assert_same_rows(refresh.read_target("daily").toPandas(), duck(root, feed.STREAMING_DAILY_KPIS_SQL))


def _root_with_feed(scratch, data_dir, name):
    """The small tables under a new root, without the feed."""
    root = os.path.join(scratch, name)
    os.makedirs(root)
    for table in ("tracks", "users", "streams", "wh_daily_kpis"):
        os.symlink(f"{data_dir}/sf0.001/{table}.parquet", f"{root}/{table}.parquet")
    return root


def test_feed_as_part_files_gives_the_same_tables(spark, scratch, data_dir):
    parts = _root_with_feed(scratch, data_dir, "parts")
    spark.read.parquet(f"{data_dir}/sf0.001/play_feed.parquet").repartition(3).write.parquet(f"{parts}/play_feed.parquet")
    for job in (jobs.feed_event_log, jobs.quarantine_feed_rows, jobs.streaming_daily_kpis):
        one, several = job(spark, f"{data_dir}/sf0.001"), job(spark, parts)
        assert several.count() == one.count() > 0
        assert one.exceptAll(several).count() == 0


def test_empty_feed_gives_empty_tables(spark, scratch, data_dir):
    root = _root_with_feed(scratch, data_dir, "empty")
    spark.read.parquet(f"{data_dir}/sf0.001/play_feed.parquet").where("false").write.parquet(f"{root}/play_feed.parquet")
    for job in (jobs.feed_event_log, jobs.quarantine_feed_rows):
        assert job(spark, root).count() == 0
