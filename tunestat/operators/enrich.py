"""Joining plays to the catalog and to users: the enriched play fact table."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import shuffle_partitions

# The largest table of repeated user ids that is broadcast (about 16 bytes a row);
# beyond it the weight join is an ordinary shuffled join.
BROADCAST_REPEAT_ROWS = 2_000_000
# About how many plays a task joins to tracks and writes when plays are laid out by time.
SLOT_PLAYS = 500_000
# Into how many ranges of listening time plays are laid out. More ranges give each task
# fewer dates, so fewer and larger files, but every track row is sent once per range.
TIME_RANGES = 16


def row_weight(df: DataFrame) -> Column:
    """How many joined rows each row stands for: ``w`` of weighted plays, else 1."""
    return F.col("w") if "w" in df.columns else F.lit(1).cast("bigint")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` over all shuffle partitions of the session, ahead of a grouping by them.

    For keys with almost as many groups as rows. Combining those before the
    shuffle saves little, and a task would hold the groups of a whole file or
    of a hot track; after it, a task holds its share of the groups only.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def join_with_suffixes(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on ``on`` keeping left columns, then the right's non-key columns.

    Non-key columns present on both sides get the suffixes, so neither is lost.
    Keys need not be unique: matches multiply rows, and with ``how='left'`` an
    unmatched left row keeps nulls for the right side.
    """
    clash = (set(left.columns) & set(right.columns)) - set(on)
    if clash:
        left = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
        right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    out = [left[c] for c in left.columns] + [right[c] for c in right.columns if c not in on]
    cond = [left[k] == right[k] for k in on]
    return left.join(right, cond, how).select(*out)


@dataclass(frozen=True)
class TimeLayout:
    """Partitions for the track join of plays that hold few dates each: one per time range and share of the track ids."""

    starts: tuple[str, ...]  # the first listening time of every range but the earliest
    shares: int

    def place(self, rows: DataFrame, time_range: Column) -> DataFrame:
        """``rows`` with the number of their partition as ``_slot``, moved there."""
        share = F.pmod(F.hash("track_id"), F.lit(self.shares))
        placed = rows.select("*", time_range.alias("_slot")).withColumn("_slot", F.col("_slot") * self.shares + share)
        return placed.repartitionById((len(self.starts) + 1) * self.shares, F.col("_slot"))

    def place_plays(self, plays: DataFrame) -> DataFrame:
        time = plays.schema["listen_time"].dataType
        reached = [F.when(F.col("listen_time") >= F.lit(s).cast(time), 1).otherwise(0) for s in self.starts]
        return self.place(plays, sum(reached, F.lit(0)))

    def place_tracks(self, tracks: DataFrame) -> DataFrame:
        """Every track row once for each time range."""
        return self.place(tracks, F.explode(F.sequence(F.lit(0), F.lit(len(self.starts)))))


def time_layout(plays: DataFrame, tracks: DataFrame, slot_plays: int = SLOT_PLAYS) -> TimeLayout | None:
    """A layout with equal numbers of plays in each time range, and about ``slot_plays`` or fewer in a partition.

    None if one partition is enough, or if the copies of the track rows would
    outnumber the plays. The tables need not be clean: they decide where rows
    go, not which rows there are.
    """
    time = F.col("listen_time").try_cast("timestamp_ntz")
    cuts = [i / TIME_RANGES for i in range(1, TIME_RANGES)]
    count, starts = plays.agg(F.count(time), F.percentile_approx(time, cuts, 1000).cast("array<string>")).first()
    if count <= slot_plays or tracks.count() * TIME_RANGES > count:
        return None
    return TimeLayout(tuple(starts), ceil(count / slot_plays / TIME_RANGES))


def enrich_plays(plays: DataFrame, tracks: DataFrame, users: DataFrame, layout: TimeLayout | None = None) -> DataFrame:
    """Clean plays joined to every clean track row and then every users row.

    Both joins are left joins on exact ids: unmatched plays stay with nulls and
    repeated keys multiply rows. Users are joined uncleaned, repeats included.
    Join strategy is left to the planner: adaptive execution turns a join into a
    broadcast when the measured dimension is small and splits a hot key of the
    play side when it is not.

    With a ``layout`` the same rows come out in partitions of few dates, ready
    to be written by date. The wide track columns are then joined last, where
    the plays already are, and are never shuffled with them.
    """
    joined = join_with_suffixes(join_with_suffixes(plays, tracks, ["track_id"]), users, ["user_id"])
    if layout is None:
        return joined
    with_users = join_with_suffixes(plays, users, ["user_id"])
    placed = join_with_suffixes(layout.place_plays(with_users), layout.place_tracks(tracks), ["track_id", "_slot"])
    n, m, names = len(plays.columns), len(with_users.columns), placed.columns
    return placed.select(*names[:n], *names[m + 1:], *names[n:m]).toDF(*joined.columns)


def user_multiplicity(users: DataFrame) -> DataFrame:
    """User ids with more than one users row, and how many rows each has (``user_rows``)."""
    return (users.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("user_rows")).where(F.col("user_rows") > 1))


def repeat_weights(users: DataFrame, broadcast_rows: int = BROADCAST_REPEAT_ROWS, store: str | None = None) -> DataFrame:
    """The repeated user ids with their row counts, ready to join.

    The table is counted first and marked for broadcast only if it holds at most
    ``broadcast_rows`` rows; beyond that it is joined like any other table. With
    ``store``, a new folder, it is written there, so that users are read once
    however often it is joined.
    """
    repeats = user_multiplicity(users)
    if store:
        repeats.write.parquet(store)
        repeats = users.sparkSession.read.schema(repeats.schema).parquet(store)
    return F.broadcast(repeats) if repeats.count() <= broadcast_rows else repeats


def apply_weights(plays: DataFrame, repeats: DataFrame) -> DataFrame:
    """Plays with ``w``: the number of users rows each joins (1 for unknown or unrepeated ids)."""
    return (plays.join(repeats, "user_id", "left")
            .withColumn("w", F.coalesce(F.col("user_rows"), F.lit(1).cast("bigint"))).drop("user_rows"))


def user_weighted(plays: DataFrame, users: DataFrame, broadcast_rows: int = BROADCAST_REPEAT_ROWS) -> DataFrame:
    """Plays weighted by their user-join multiplicity instead of joined to the whole users table.

    The KPIs use users only for multiplicity: a play joins every users row of
    its id, and a play of an unknown user is kept once. So instead of
    multiplying rows, each play carries ``w``, the number of rows it would
    become. Only repeated ids are joined, and when their table is small it is
    broadcast, so the plays are not shuffled for this join. Aggregates use
    ``sum(w)`` where a row count is meant.
    """
    return apply_weights(plays, repeat_weights(users, broadcast_rows))


def weighted_plays(plays: DataFrame, tracks: DataFrame, users: DataFrame,
                   broadcast_rows: int = BROADCAST_REPEAT_ROWS) -> DataFrame:
    """Clean weighted plays (see :func:`user_weighted`) joined to every clean track row."""
    return join_with_suffixes(user_weighted(plays, users, broadcast_rows), tracks, ["track_id"], "left")


def hour_counts(plays: DataFrame) -> DataFrame:
    """Clean plays collapsed to one row per date, hour and track, and one per date, hour and listener.

    ``by_track`` tells the two kinds apart; ``w`` is the weighted number of
    plays. Both come from one scan, so this small table can be written once
    and read for every KPI. Each play is sent once for its track and once for
    its listener, so that a task counts its share of the groups only. No
    partition holds both kinds: once written to Parquet, a reader of one kind
    skips the files of the other by their statistics.
    """
    kinds = {c: plays.schema[c].dataType for c in ("track_id", "user_id")}
    sides = [F.struct(*[(F.col(c) if c == kept else F.lit(None).cast(t)).alias(c) for c, t in kinds.items()],
                      F.lit(int(kept == "track_id")).alias("_kind")) for kept in kinds]
    each = plays.select("date", "hour", row_weight(plays).alias("w"), F.inline(F.array(*sides)))
    keys = ["date", "hour", *kinds]
    shares = shuffle_partitions(plays.sparkSession)
    slot = 2 * F.pmod(F.hash(*keys), F.lit(shares)) + F.col("_kind")
    placed = each.select(*keys, "w", slot.alias("_slot")).repartitionById(2 * shares, F.col("_slot"))
    return (placed.groupBy(*keys, "_slot").agg(F.sum("w").alias("w"))
            .select(*keys, "w", (F.col("_slot") % 2 == 1).alias("by_track")))


def track_hour_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays collapsed to one weighted row per (date, hour, track_id), joined to every clean track row.

    ``plays`` are clean plays, weighted (``w``) or not. A track holding a large
    share of all plays arrives at the track join as at most one row per date
    and hour, so the join never sees a hot key. The result is a weighted play table for every count, mean and
    most-played value by date, hour or track attribute; it has no user column.
    """
    keys = ["date", "hour", "track_id"]
    narrow = plays.select(*keys, row_weight(plays).alias("w"))
    counts = spread(narrow, *keys).groupBy(*keys).agg(F.sum("w").alias("w"))
    return join_with_suffixes(counts, tracks, ["track_id"], "left")
