"""Folding the play feed into the KPI tables with Structured Streaming.

The feed is read as a file stream. Each micro-batch (``foreachBatch``):

1. keeps one row per (batch_id, seq) and splits complete events into accepted
   and quarantined ones;
2. drops events already logged by earlier micro-batches (an anti-join on
   date, batch_id and seq), so a redelivered batch adds nothing;
3. writes the new accepted events to the event log, partitioned by date and
   micro-batch id, and the new quarantined ones to the quarantine table,
   partitioned by arrival date and micro-batch id. Both use dynamic partition overwrite, so a
   micro-batch that is run again after a failure overwrites its own rows;
4. recomputes every maintained table for the dates the new events touch, over
   all plays of those dates (history plus logged events, late ones included),
   and replaces exactly those dates.

Distinct counts and modes cannot be added up from earlier results, and a
watermark would drop late events, so whole touched dates are recomputed from
the log instead of keeping aggregation state. The stream's checkpoint and the
idempotent writes make a restart resume without loss or double rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning, enrich, feed, kpis, loading
from ..plans.batch import KPI_SCHEMAS, Warehouse, write_by_date
from ..schemas import PLAY_FEED
from ..workspace import holds_data, read_dates

HISTORY_COLUMNS = ["user_id", "track_id", "date", "hour"]
HOURLY_COUNT_COLUMNS = ["date", "hour", "plays", "listeners"]


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     schema: T.StructType = PLAY_FEED) -> DataFrame:
    """The feed (or another table) as a stream of Parquet files: one file, or all that arrive in a folder.

    A plain streaming path must be a folder; a pattern of just its name matches either.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{parent}/{{{name}}}")


def hourly_play_counts(events: DataFrame) -> DataFrame:
    """Accepted feed plays and distinct listeners per date and hour."""
    return events.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))


@dataclass
class FeedRefresh:
    """State and outputs of the feed refresh, all under ``root``.

    ``sources`` holds the current tracks, users and streams tables; ``targets``
    maps a KPI kind ("daily", "hourly") to the warehouse rows the refresh
    starts from. ``hourly_counts`` keeps the per-hour feed play counts.
    """

    spark: SparkSession
    root: str
    sources: dict[str, DataFrame]
    targets: dict[str, DataFrame] = field(default_factory=dict)
    hourly_counts: bool = False
    _repeats: DataFrame | None = field(default=None, init=False, repr=False)

    @property
    def log_path(self) -> str:
        return f"{self.root}/event_log"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history_plays"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/hourly_play_counts"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/warehouse")

    def initialize(self) -> None:
        """Start from the warehouse targets and the play history, once.

        Writes the clean history plays partitioned by date and loads the KPIs of
        the whole history into each target by date. A marker written last makes
        a restart skip this step; a crash before it simply redoes it.
        """
        marker = f"{self.root}/initialized"
        if holds_data(self.spark, marker):
            return
        history = cleaning.clean_streams(self.sources["streams"])
        write_by_date(history.select(*HISTORY_COLUMNS), self.history_path)
        plays = self.spark.read.schema(history.select(*HISTORY_COLUMNS).schema).parquet(self.history_path)
        for kind, rows in self.targets.items():
            self.warehouse.create_target(kind, rows)
            loading.write_dates(self._kpis(kind, plays), self.warehouse.target(kind))
        self.spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(marker)

    def _kpis(self, kind: str, plays: DataFrame) -> DataFrame:
        """A KPI table over clean plays, weighted by user rows and collapsed per track and hour."""
        if self._repeats is None:
            self._repeats = enrich.repeat_weights(self.sources["users"], store=f"{self.root}/repeated_users/{uuid4().hex}")
        weighted = enrich.apply_weights(plays, self._repeats)
        track_hours = enrich.track_hour_plays(weighted, cleaning.clean_tracks(self.sources["tracks"]))
        if kind == "daily":
            return kpis.daily_kpis(track_hours)
        return kpis.hourly_kpis_from_counts(track_hours, plays)

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Handle one micro-batch; safe to run again for the same epoch.

        The micro-batch is deduplicated and classified once; that result is
        read several times, so it is persisted for the duration of the call (a
        lost block is recomputed from the replayable file source).
        """
        classified = feed.classify(batch).persist()
        try:
            self._process(classified, epoch)
        finally:
            classified.unpersist()

    def _process(self, classified: DataFrame, epoch: int) -> None:
        accepted = feed.accepted_of(classified)
        quarantined = feed.quarantined_of(classified)
        # Only log partitions of dates this micro-batch carries can hold its events, and
        # only those folders are read, so the cost follows those dates, not the history.
        # The dates are bounded by the calendar span of the feed.
        carried = [r["date"] for r in accepted.select("date").distinct().collect()]
        logged = read_dates(self.spark, self.log_path, carried)
        if logged is not None:
            logged = logged.where(F.col("epoch") < epoch)
            accepted = accepted.join(logged.select("date", *feed.EVENT_KEY), ["date", *feed.EVENT_KEY], "left_anti")
        # A batch delivered again arrives with its first arrival time, so only those dates can hold its events.
        quarantined = quarantined.withColumn("date", F.to_date("arrived_at"))
        arrivals = [r["date"] for r in quarantined.select("date").distinct().collect()]
        held = read_dates(self.spark, self.quarantine_path, arrivals)
        if held is not None:
            held = held.where(F.col("epoch") < epoch)
            quarantined = quarantined.join(held.select("date", *feed.EVENT_KEY), ["date", *feed.EVENT_KEY], "left_anti")
        (accepted.withColumn("epoch", F.lit(epoch)).hint("rebalance", "date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("date", "epoch").parquet(self.log_path))
        (quarantined.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("date", "epoch").parquet(self.quarantine_path))
        log = read_dates(self.spark, self.log_path, carried)
        if log is None:
            return
        dates = [r["date"] for r in log.where(F.col("epoch") == epoch).select("date").distinct().collect()]
        if not dates:
            return
        events = read_dates(self.spark, self.log_path, dates).where(F.col("epoch") <= epoch)
        if self.targets:
            plays = events.select(*HISTORY_COLUMNS)
            history = read_dates(self.spark, self.history_path, dates)
            if history is not None:
                plays = history.select(*HISTORY_COLUMNS).unionByName(plays)
            for kind in self.targets:
                loading.write_dates(self._kpis(kind, plays), self.warehouse.target(kind))
        if self.hourly_counts:
            loading.write_dates(hourly_play_counts(events), self.counts_path)

    def run(self, stream: DataFrame) -> None:
        """Initialize if needed, then process everything available and stop."""
        self.initialize()
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint_path)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def read_log(self) -> DataFrame:
        return self._read_events(self.log_path, feed.accepted_events)

    def read_quarantine(self) -> DataFrame:
        return self._read_events(self.quarantine_path, feed.quarantined_events)

    def _read_events(self, path: str, form) -> DataFrame:
        """The written events at ``path``; none, with the columns of ``form``, if nothing was written."""
        nothing = form(self.spark.createDataFrame([], PLAY_FEED))
        if not holds_data(self.spark, path):
            return nothing
        return self.spark.read.parquet(path).select(*nothing.columns)

    def read_target(self, kind: str) -> DataFrame:
        return self.warehouse.read_target(kind)

    def read_hourly_counts(self) -> DataFrame:
        return (self.spark.read.schema("date date, hour int, plays bigint, listeners bigint")
                .parquet(self.counts_path).select(*HOURLY_COUNT_COLUMNS))


__all__ = ["FeedRefresh", "read_feed_stream", "hourly_play_counts", "KPI_SCHEMAS"]
