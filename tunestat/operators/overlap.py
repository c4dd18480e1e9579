"""Plays that run at the same time, counted by a sweep over their starts and ends.

A play runs from its listen_time, included, until ms_played later, excluded.
Instead of comparing plays with each other, starts and ends are put in order
and counted: what runs at a moment is what has started less what has ended. The
order is cut into time slots; a running total is a window within a slot plus
the total of all slots before, so neither a busy day nor a looping account has
to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import wallclock_micros
from .running import running_totals

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def _moment(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def running_plays(plays: DataFrame) -> DataFrame:
    """Plays that run at all, with the microseconds of their ``start`` and ``end``."""
    start = wallclock_micros(F.col("listen_time"))
    return (plays.where(F.col("ms_played") > 0)
            .withColumns({"start": start, "end": start + 1000 * F.col("ms_played")}))


def peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """Per date with a running play: the most plays running at once, and the earliest moment with that many."""
    running = running_plays(plays)
    # A play still running at midnight has to be counted on the next date as well.
    first, last = (F.floor(F.col("start") / DAY_US) + 1) * DAY_US, (F.ceil(F.col("end") / DAY_US) - 1) * DAY_US
    crossing = (running.where(first <= last)
                .select(F.explode(F.sequence(first, last, F.lit(DAY_US))).alias("at")).distinct())
    changes = (running.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e"))
               .select("e.*").unionByName(crossing.withColumn("change", F.lit(0)))
               .groupBy("at").agg(F.sum("change").alias("change"))
               .withColumn("slot", F.floor(F.col("at") / MINUTE_US)))
    counted = running_totals(changes, [], "at", "slot", ["change"]).where(F.col("change_so_far") > 0)
    best = F.max(F.struct(F.col("change_so_far").alias("plays"), (-F.col("at")).alias("early")))
    return (counted.groupBy(F.to_date(_moment(F.col("at"))).alias("date")).agg(best.alias("best"))
            .select("date", F.col("best.plays").alias("peak_plays"), _moment(-F.col("best.early")).alias("peak_time")))


def meeting_plays(running: DataFrame) -> DataFrame:
    """Distinct running plays, with their ``copies``, without most that meet no play of their account on another platform.

    Plays that run at the same moment start or end in a common time slot, unless
    one of them runs through a whole slot. So a play stays if its account used
    several platforms in a slot where it starts or ends, or has such a long play.
    """
    same = ["user_id", "platform", "start", "end"]
    first, last = F.floor(F.col("start") / HOUR_US), F.floor(F.col("end") / HOUR_US)
    # The join below needs slots that are not null; asked for here, both its sides read the same shuffled plays.
    seen = (running.select(*same, F.explode(F.array_distinct(F.array(first, last))).alias("slot"))
            .where(F.col("slot").isNotNull()).repartition("user_id", "slot")
            .groupBy(*same, "slot").agg(F.count(F.lit(1)).alias("copies")))
    slots = (seen.groupBy("user_id", "slot", "platform").agg(F.max(last - first > 1).alias("long"))
             .groupBy("user_id", "slot").agg((F.count(F.lit(1)) > 1).alias("shared"), F.max("long").alias("long"))
             .withColumn("long", F.max("long").over(Window.partitionBy("user_id"))))
    kept = seen.join(slots.where(F.col("shared") | F.col("long")), ["user_id", "slot"], "left_semi")
    return kept.groupBy(*same).agg(F.first("copies").alias("copies"))


def account_sharing(plays: DataFrame) -> DataFrame:
    """Per account that played on two platforms at once: all plays, clashing plays and the first clash.

    The plays that overlap a play on other platforms are those that started
    there before its end, less those that ended there up to its start.
    """
    same = ["user_id", "platform", "start", "end"]
    distinct = meeting_plays(running_plays(plays))
    # On the doubled time line an end comes before a start of the same moment.
    edge = lambda time, starts: F.struct(time.alias("at"), F.lit(int(starts)).alias("starts"), F.lit(int(not starts)).alias("ends"))
    edges = (distinct.select("*", F.explode(F.array(edge(2 * F.col("start") + 1, True), edge(2 * F.col("end"), False))).alias("e"))
             .select(*same, "copies", "e.*").withColumn("slot", F.floor(F.col("at") / (2 * HOUR_US))))
    totals = running_totals(edges, ["user_id"], "at", "slot", ["starts", "ends"])
    totals = totals.withColumnsRenamed({"starts_so_far": "all_starts", "ends_so_far": "all_ends"})
    totals = running_totals(totals, ["user_id", "platform"], "at", "slot", ["starts", "ends"])
    started, ended = F.col("all_starts") - F.col("starts_so_far"), F.col("all_ends") - F.col("ends_so_far")
    judged = totals.groupBy(*same).agg(
        F.first("copies").alias("copies"),
        (F.max(F.when(F.col("ends") == 1, started)) - F.max(F.when(F.col("starts") == 1, ended))).alias("overlapping"),
        F.max(F.when(F.col("starts") == 1, started - ended)).alias("joined"))
    clashes = (judged.where(F.col("overlapping") > 0).groupBy("user_id")
               .agg(F.sum("copies").alias("clashing_plays"), F.min(F.when(F.col("joined") > 0, F.col("start"))).alias("first")))
    counts = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    return (counts.join(clashes, "user_id")
            .select("user_id", "plays", "clashing_plays", _moment(F.col("first")).alias("first_clash")))


def _overlap_sql() -> tuple[str, str]:
    from .sql_views import CLEAN_STREAMS_SQL

    running = f"""
SELECT row_number() OVER () AS id, user_id, platform, listen_time AS s, listen_time + to_milliseconds(ms_played) AS e
FROM ({CLEAN_STREAMS_SQL}) WHERE ms_played > 0"""
    peak = f"""
WITH r AS ({running}),
m AS (SELECT s AS moment FROM r
      UNION SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM r),
c AS (SELECT moment, (SELECT count(*) FROM r WHERE s <= moment) - (SELECT count(*) FROM r WHERE e <= moment) AS n FROM m),
o AS (SELECT *, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) AS place FROM c WHERE n > 0)
SELECT CAST(moment AS DATE) AS date, n AS peak_plays, moment AS peak_time FROM o WHERE place = 1
"""
    sharing = f"""
WITH r AS ({running}),
c AS (SELECT a.id, a.user_id, min(greatest(a.s, b.s)) AS first
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.platform <> b.platform AND a.s < b.e AND b.s < a.e GROUP BY 1, 2)
SELECT user_id, (SELECT count(*) FROM ({CLEAN_STREAMS_SQL}) p WHERE p.user_id = c.user_id) AS plays,
       count(*) AS clashing_plays, min(first) AS first_clash
FROM c GROUP BY user_id
"""
    return peak, sharing


# Reference SQL (DuckDB): counting plays at every moment, and comparing all pairs of an account's plays.
PEAK_CONCURRENT_PLAYS_SQL, ACCOUNT_SHARING_REPORT_SQL = _overlap_sql()
