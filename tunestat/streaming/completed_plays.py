"""Completing feed plays with their end reports as both arrive, and the tables kept current from them.

The play feed and the end reports are read as one stream of two kinds of rows.
Either side of a pair may come first and the other any time later, so there is
no watermark: what has arrived is kept in two tables, partitioned by groups of
feed batches, until its counterpart comes. Each micro-batch (``foreachBatch``):

1. adds the accepted events and the complete reports that are new to these
   tables; redelivered ones are already there and add nothing;
2. joins both tables for the batch groups it touched and writes the pairs of
   which one half is new to the table of completed plays, partitioned by date;
3. recomputes the daily tables for the dates of these pairs, over the history
   and all completed plays, and replaces exactly those dates.

All writes carry the micro-batch number as a partition and replace their own
partitions, so a micro-batch that is run again after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.missing import present
from ..operators import activity, cleaning, enrich, feed, genre, loading
from ..plans.batch import write_by_date
from ..schemas import PLAY_ENDS, PLAY_FEED
from ..sources.tables import conform
from ..workspace import holds_data, read_dates, read_folders
from .feed_refresh import read_feed_stream

COMPLETED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("listen_time", T.TimestampNTZType()),
    T.StructField("ms_played", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
])
WRITTEN = T.StructType([*COMPLETED.fields, T.StructField("epoch", T.LongType())])
PLAY_COLUMNS = ["user_id", "track_id", "ms_played", "platform", "date"]
EVENT_COLUMNS = ["user_id", "track_id", "listen_time", "date", "hour"]
#: Feed batches whose rows lie in one folder of the waiting tables.
BATCHES_A_GROUP = 1000
COMPLETION_DAILY = "date date, track_genre string, plays bigint, avg_completion double, short_share double"
PLATFORM_DAILY = "date date, platform string, plays bigint, listeners bigint, hours_listened double"


def read_play_streams(spark: SparkSession, feed_path: str, ends_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed events and end reports as one stream: one struct column for each kind, the other one null."""
    events = read_feed_stream(spark, feed_path, max_files_per_trigger)
    ends = read_feed_stream(spark, ends_path, max_files_per_trigger, PLAY_ENDS)
    event, end = (F.struct("*").cast(schema) for schema in (PLAY_FEED, PLAY_ENDS))
    return (events.select(event.alias("event"), F.lit(None).cast(PLAY_ENDS).alias("end"))
            .unionByName(ends.select(F.lit(None).cast(PLAY_FEED).alias("event"), end.alias("end"))))


def complete_reports(ends: DataFrame) -> DataFrame:
    """One row for each (batch_id, seq) with both ms_played and platform present."""
    both = F.col("ms_played").isNotNull() & present(F.col("platform"))
    return ends.where(both).select(*feed.EVENT_KEY, "ms_played", "platform").dropDuplicates(feed.EVENT_KEY)


def completion_daily(plays: DataFrame, tracks: DataFrame, users: DataFrame) -> DataFrame:
    """Per date and genre: plays, mean completion, and the share of plays under thirty seconds."""
    weighted = enrich.weighted_plays(plays, cleaning.clean_tracks(tracks), users)
    return genre.genre_completion_daily(weighted).withColumnRenamed("skip_share", "short_share")


def platform_daily(plays: DataFrame) -> DataFrame:
    """Per date and client platform: plays, distinct listeners and hours listened."""
    return activity.platform_daily_plays(plays).withColumnRenamed("hours_played", "hours_listened")


@dataclass
class CompletedPlays:
    """Completed plays and the daily tables kept current from them, all under ``root``.

    ``history`` holds the raw plays that the daily tables start from, and
    ``daily`` maps the name of a table to its schema and to the function that
    computes it from clean plays. Without ``daily`` tables only the completed
    plays are kept.
    """

    spark: SparkSession
    root: str
    history: DataFrame | None = None
    daily: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = field(default_factory=dict)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def initialize(self) -> None:
        """Write the clean history by date and compute every daily table from it, once.

        A marker written last makes a restart skip this step; a crash before it redoes it.
        """
        if not self.daily or holds_data(self.spark, self._path("initialized")):
            return
        write_by_date(cleaning.clean_streams(self.history).select(*PLAY_COLUMNS), self._path("history"))
        for name, (_, compute) in self.daily.items():
            loading.write_dates(compute(self._plays()), self._path(name))
        self.spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(self._path("initialized"))

    def _plays(self, epoch: int | None = None, dates: list | None = None) -> DataFrame:
        """Clean history plays, or those of some dates with the plays completed up to a micro-batch."""
        schema = T.StructType([f for f in COMPLETED.fields if f.name in PLAY_COLUMNS])
        if dates is None:
            return self.spark.read.schema(schema).parquet(self._path("history")).select(*PLAY_COLUMNS)
        completed = read_dates(self.spark, self._path("completed"), dates, WRITTEN)
        plays = completed.where(F.col("epoch") <= epoch).select(*PLAY_COLUMNS)
        history = read_dates(self.spark, self._path("history"), dates, schema)
        return plays if history is None else plays.unionByName(history.select(*PLAY_COLUMNS))

    def _keep(self, name: str, rows: DataFrame, groups: list[int], epoch: int) -> DataFrame:
        """Add the rows with new keys to a waiting table; returns its rows in these batch groups."""
        rows = rows.withColumn("batches", F.floor(F.col("batch_id") / BATCHES_A_GROUP))
        schema = T.StructType([*rows.schema.fields, T.StructField("epoch", T.LongType())])

        def held() -> DataFrame | None:
            return read_folders(self.spark, self._path(name), "batches", groups, schema)

        earlier = held()
        if earlier is not None:
            earlier = earlier.where(F.col("epoch") < epoch).select("batches", *feed.EVENT_KEY)
            rows = rows.join(earlier, ["batches", *feed.EVENT_KEY], "left_anti")
        (rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batches", "epoch").parquet(self._path(name)))
        kept = held()
        return self.spark.createDataFrame([], schema) if kept is None else kept.where(F.col("epoch") <= epoch)

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Handle one micro-batch; safe to run again for the same number."""
        batch = batch.persist()
        try:
            key = F.coalesce("event.batch_id", "end.batch_id")
            groups = [r[0] for r in batch.select(F.floor(key / BATCHES_A_GROUP)).distinct().collect()]
            arrived = feed.accepted_events(batch.where("event is not null").select("event.*"))
            events = self._keep("events", arrived.select(*feed.EVENT_KEY, *EVENT_COLUMNS), groups, epoch)
            reports = complete_reports(batch.where("end is not null").select("end.*"))
            ends = self._keep("reports", reports, groups, epoch).withColumnRenamed("epoch", "report_epoch")
        finally:
            batch.unpersist()
        new = F.greatest("epoch", "report_epoch") == epoch
        pairs = conform(events.join(ends, ["batches", *feed.EVENT_KEY]).where(new), COMPLETED).persist()
        try:
            (pairs.withColumn("epoch", F.lit(epoch)).hint("rebalance", "date").write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy("date", "epoch").parquet(self._path("completed")))
            dates = [r["date"] for r in pairs.select("date").distinct().collect()] if self.daily else []
        finally:
            pairs.unpersist()
        if dates:
            for name, (_, compute) in self.daily.items():
                loading.write_dates(compute(self._plays(epoch, dates)), self._path(name))

    def run(self, stream: DataFrame) -> None:
        """Initialize if needed, then process everything available and stop."""
        self.initialize()
        query = (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self._path("checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def read_completed(self) -> DataFrame:
        """All completed plays so far."""
        if not holds_data(self.spark, self._path("completed")):
            return self.spark.createDataFrame([], COMPLETED)
        return self.spark.read.schema(WRITTEN).parquet(self._path("completed")).select(*COMPLETED.fieldNames())

    def read_daily(self, name: str) -> DataFrame:
        schema = T.StructType.fromDDL(self.daily[name][0])
        return loading.read_dated_table(self.spark, self._path(name), schema)


def _completed_sql() -> tuple[str, str, str]:
    from ..operators.feed import FEED_EVENT_LOG_SQL
    from ..operators.sql_views import CLEAN_STREAMS_SQL, TOKEN_LIST_SQL, enriched_sql

    completed = f"""
SELECT e.batch_id, e.seq, user_id, track_id, listen_time, ms_played, platform, date, hour
FROM ({FEED_EVENT_LOG_SQL}) e JOIN (SELECT DISTINCT * FROM play_ends) r ON e.batch_id = r.batch_id AND e.seq = r.seq
WHERE ms_played IS NOT NULL AND platform IS NOT NULL AND platform NOT IN ({TOKEN_LIST_SQL})
"""
    columns = ", ".join(PLAY_COLUMNS)
    plays = f"SELECT {columns} FROM ({CLEAN_STREAMS_SQL}) UNION ALL SELECT {columns} FROM ({completed})"
    completion = f"""
SELECT date, track_genre, count(*) AS plays,
       avg(CASE WHEN duration_ms > 0 THEN least(greatest(ms_played, 0) / duration_ms, 1.0) END) AS avg_completion,
       count(*) FILTER (WHERE ms_played < 30000) / count(*) AS short_share
FROM ({enriched_sql(plays)}) WHERE track_genre IS NOT NULL GROUP BY 1, 2
"""
    platform = f"""
SELECT date, platform, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       sum(ms_played) / 3600000.0 AS hours_listened
FROM ({plays}) GROUP BY 1, 2
"""
    return completed, completion, platform


# Reference SQL (DuckDB): accepted feed events joined to their complete end
# reports; then, over these and the play history, completion per date and genre
# and listening per date and platform.
COMPLETED_PLAYS_SQL, COMPLETION_DAILY_SQL, PLATFORM_DAILY_SQL = _completed_sql()
