"""Songs that the catalog lists under several track ids."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components


def plain_form(text: str | None) -> str | None:
    """A text without differences of case, white space and Unicode form; accents and punctuation stay."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", text).lower().split()))


def plain_text(text: Column) -> Column:
    """``plain_form`` of a column; Spark has no function for Unicode forms."""
    return F.arrow_udf(lambda texts: pa.array(map(plain_form, texts.to_pylist()), pa.string()), "string")(text)


def same_song_tracks(spark: SparkSession, tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Track ids that share their song with other ids, directly or through further ids, and the plays of both.

    ``tracks`` are clean catalog rows. Ids with equal title and artists are
    linked to the smallest of them, so a much-repeated title makes no pairs.
    """
    named = (tracks.select("track_id", "track_name", "artists").distinct()
             .select("track_id", plain_text(F.col("track_name")).alias("name"), plain_text(F.col("artists")).alias("by")))
    first = named.groupBy("name", "by").agg(F.min("track_id").alias("b"))
    found = connected_components(spark, named.join(first, ["name", "by"]).select(F.col("track_id").alias("a"), "b"))
    counts = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    ids = (found.select(F.col("node").alias("track_id"), F.col("component").alias("song_id"))
           .join(counts, "track_id", "left").fillna(0, ["plays"]))
    songs = ids.groupBy("song_id").agg(F.count(F.lit(1)).alias("track_ids"), F.sum("plays").alias("song_plays"))
    return ids.join(songs, "song_id").select("track_id", "song_id", "track_ids", "plays", "song_plays")


def _same_song_sql() -> str:
    from .sql_views import CLEAN_STREAMS_SQL, CLEAN_TRACKS_SQL

    plain = lambda c: f"nfc_normalize(trim(regexp_replace(lower(nfc_normalize({c})), '\\s+', ' ', 'g')))"
    return f"""
WITH RECURSIVE n AS (SELECT DISTINCT track_id, {plain('track_name')} AS name, {plain('artists')} AS by FROM ({CLEAN_TRACKS_SQL})),
e AS (SELECT DISTINCT a.track_id AS a, b.track_id AS b FROM n a JOIN n b ON a.name = b.name AND a.by = b.by),
r AS (SELECT a AS track_id, b AS other FROM e UNION SELECT r.track_id, e.b FROM r JOIN e ON r.other = e.a),
s AS (SELECT track_id, min(other) AS song_id FROM r GROUP BY 1 HAVING count(DISTINCT other) > 1),
p AS (SELECT track_id, count(*) AS plays FROM ({CLEAN_STREAMS_SQL}) GROUP BY 1)
SELECT s.track_id, song_id, count(*) OVER (PARTITION BY song_id) AS track_ids, coalesce(plays, 0) AS plays,
       sum(coalesce(plays, 0)) OVER (PARTITION BY song_id) AS song_plays
FROM s LEFT JOIN p ON s.track_id = p.track_id
"""


# Reference SQL (DuckDB): ids reachable over equal titles and artists, by recursion.
SAME_SONG_TRACKS_SQL = _same_song_sql()
