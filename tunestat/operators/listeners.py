"""What each listener did over the whole history, and how many listeners were active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _most_played(value: str, plays: str = "plays") -> Column:
    """The value with the most plays, the smallest of several."""
    return F.min(F.struct((-F.col(plays)).alias("fewest"), F.col(value).alias("value")))["value"]


def artist_credits(counts: DataFrame, tracks: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Plays per ``keys`` and value of a catalog column; a play counts once for each value its track id has.

    ``counts`` holds ``plays`` per track id and ``keys``, so a much-played track
    reaches the join as one row for each key.
    """
    values = tracks.select("track_id", column).distinct()
    return counts.join(values, "track_id").groupBy(*keys, column).agg(F.sum("plays").alias("plays"))


def longest_streaks(plays: DataFrame) -> DataFrame:
    """Per listener: the most consecutive dates with a play each."""
    by_date = Window.partitionBy("user_id").orderBy("date")
    return (plays.select("user_id", "date").distinct()
            .withColumn("streak", F.date_sub("date", F.row_number().over(by_date)))
            .groupBy("user_id", "streak").agg(F.count(F.lit(1)).alias("days"))
            .groupBy("user_id").agg(F.max("days").alias("longest_streak_days")))


def listener_recap(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per listener: plays, hours, favourite track, artist and genre, rank among the artist's fans, longest streak."""
    counts = plays.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms"))
    totals = counts.groupBy("user_id").agg(
        F.sum("plays").alias("plays"), (F.sum("ms") / F.lit(3_600_000.0)).alias("hours_listened"),
        _most_played("track_id").alias("top_track"))
    artists = artist_credits(counts, tracks, "artists", ["user_id"])
    genres = artist_credits(counts, tracks, "track_genre", ["user_id"])
    # An artist's fans are counted by their number of plays first, so that a rank needs few rows of each artist.
    more = Window.partitionBy("artists").orderBy(F.desc("artist_plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (artists.groupBy("artists", F.col("plays").alias("artist_plays")).agg(F.count(F.lit(1)).alias("fans"))
             .select(F.col("artists").alias("top_artist"), "artist_plays",
                     (1 + F.coalesce(F.sum("fans").over(more), F.lit(0))).alias("top_artist_rank")))
    favourites = (artists.groupBy("user_id").agg(_most_played("artists").alias("top_artist"), F.max("plays").alias("artist_plays"))
                  .join(ranks, ["top_artist", "artist_plays"]).drop("artist_plays"))
    return (totals.join(favourites, "user_id", "left")
            .join(genres.groupBy("user_id").agg(_most_played("track_genre").alias("top_genre")), "user_id", "left")
            .join(longest_streaks(plays), "user_id")
            .select("user_id", "plays", "hours_listened", "top_track", "top_artist", "top_genre", "top_artist_rank",
                    "longest_streak_days"))


def artist_payout_shares(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per month and artist value: credits, listeners, and the payout share by plays and by listener.

    By listener, everyone with a credit in the month has the same weight and
    divides it over artists by their own credits.
    """
    month = F.trunc("date", "month").alias("month")
    counts = plays.groupBy(month, "user_id", "track_id").agg(F.count(F.lit(1)).alias("plays"))
    credits = artist_credits(counts, tracks, "artists", ["month", "user_id"])
    own = F.sum("plays").over(Window.partitionBy("month", "user_id"))
    artists = (credits.withColumn("part", F.col("plays") / own).groupBy("month", "artists")
               .agg(F.sum("plays").alias("credits"), F.count(F.lit(1)).alias("listeners"), F.sum("part").alias("parts")))
    # All listeners' parts sum to the number of listeners, but only up to rounding.
    months = (credits.groupBy("month", "user_id").agg(F.sum("plays").alias("own"))
              .groupBy("month").agg(F.sum("own").alias("all_credits"), F.count(F.lit(1)).alias("all_listeners")))
    return (artists.join(months, "month")
            .select("month", "artists", "credits", "listeners", (F.col("credits") / F.col("all_credits")).alias("play_share"),
                    (F.col("parts") / F.col("all_listeners")).alias("listener_share")))


def active_listeners_rolling(plays: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per date with plays: listeners with a play in the last 1, 7 and 30 days, the date included.

    A listener counts from each date with a play until the span runs out or
    their next date takes over. Only these changes are summed per date, so no
    listener is repeated for every day of a span.
    """
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    days = plays.select("user_id", "date").distinct().withColumn("next", following)
    zero = F.lit(0)

    def change(date: Column, values: list[Column], played: int) -> Column:
        return F.struct(date.alias("date"), F.lit(played).alias("played"),
                        *[v.alias(f"active_{n}d") for v, n in zip(values, spans)])

    start = change(F.col("date"), [F.lit(1)] * len(spans), 1)
    ends = [change(F.least(F.date_add("date", n), F.col("next")), [F.lit(-1) if m == n else zero for m in spans], 0) for n in spans]
    per_date = (days.select(F.explode(F.array(start, *ends)).alias("c")).groupBy("c.date")
                .agg(F.max("c.played").alias("played"), *[F.sum(f"c.active_{n}d").alias(f"active_{n}d") for n in spans]))
    so_far = Window.orderBy("date")  # one row for each date
    return (per_date.select("date", "played", *[F.sum(f"active_{n}d").over(so_far).alias(f"active_{n}d") for n in spans])
            .where("played = 1").drop("played"))


def _listener_sql() -> dict[str, str]:
    from .sql_views import CLEAN_STREAMS_SQL, CLEAN_TRACKS_SQL

    base = f"WITH p AS ({CLEAN_STREAMS_SQL}), t AS ({CLEAN_TRACKS_SQL})"

    def top(name: str, column: str, rows: str) -> str:
        return f"""{name} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, {column}) AS rn
  FROM (SELECT user_id, {column}, count(*) AS n FROM {rows} GROUP BY 1, 2)) WHERE rn = 1)"""

    by_artist = "(SELECT p.*, a.artists FROM p JOIN (SELECT DISTINCT track_id, artists FROM t) a ON p.track_id = a.track_id)"
    by_genre = "(SELECT p.*, g.track_genre FROM p JOIN (SELECT DISTINCT track_id, track_genre FROM t) g ON p.track_id = g.track_id)"
    recap = f"""{base}, {top('tt', 'track_id', 'p')}, {top('ta', 'artists', by_artist)}, {top('tg', 'track_genre', by_genre)},
f AS (SELECT user_id, artists, rank() OVER (PARTITION BY artists ORDER BY n DESC) AS place
      FROM (SELECT user_id, artists, count(*) AS n FROM {by_artist} GROUP BY 1, 2)),
d AS (SELECT user_id, date, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS run
      FROM (SELECT DISTINCT user_id, date FROM p)),
s AS (SELECT user_id, max(n) AS days FROM (SELECT user_id, run, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1),
u AS (SELECT user_id, count(*) AS plays, sum(ms_played) / 3600000.0 AS hours FROM p GROUP BY 1)
SELECT u.user_id, plays, hours AS hours_listened, tt.track_id AS top_track, ta.artists AS top_artist, tg.track_genre AS top_genre,
       f.place AS top_artist_rank, s.days AS longest_streak_days
FROM u JOIN tt ON u.user_id = tt.user_id JOIN s ON u.user_id = s.user_id LEFT JOIN ta ON u.user_id = ta.user_id
LEFT JOIN tg ON u.user_id = tg.user_id LEFT JOIN f ON f.user_id = ta.user_id AND f.artists = ta.artists"""
    payout = f"""{base}, c AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, user_id, artists, count(*) AS n
                               FROM {by_artist} GROUP BY 1, 2, 3),
w AS (SELECT *, n / sum(n) OVER (PARTITION BY month, user_id) AS part FROM c),
m AS (SELECT month, sum(n) AS n, count(DISTINCT user_id) AS users FROM c GROUP BY 1)
SELECT w.month, artists, sum(w.n) AS credits, count(DISTINCT user_id) AS listeners, sum(w.n) / any_value(m.n) AS play_share,
       sum(part) / any_value(m.users) AS listener_share
FROM w JOIN m ON w.month = m.month GROUP BY 1, 2"""
    within = lambda days: f"(SELECT count(DISTINCT user_id) FROM p WHERE p.date BETWEEN d.date - {days - 1} AND d.date)"
    active = f"""{base}, d AS (SELECT DISTINCT date FROM p)
SELECT date, {within(1)} AS active_1d, {within(7)} AS active_7d, {within(30)} AS active_30d FROM d"""
    return {"listener_recap": recap, "artist_payout_shares": payout, "active_listeners_rolling": active}


# Reference SQL (DuckDB) by job name.
LISTENER_SQL = _listener_sql()
