"""Data-quality reports over the source tables: missing values, repeated rows, repeated keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.missing import MISSING_TOKENS, is_token
from .cleaning import clean_tracks


def column_missing_report(table_name: str, df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """One row per column: rows, nulls, missing-value tokens (text only) and their sum.

    All columns are counted in a single pass, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(df[f.name].isNull()).alias(f"n{i}"))
        token = is_token(df[f.name], tokens) if isinstance(f.dataType, T.StringType) else F.lit(False)
        aggs.append(F.count_if(token).alias(f"t{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"t{i}").alias("tokens"))
        for i, f in enumerate(df.schema.fields)
    ])
    return (wide.select(F.col("__rows").alias("row_count"), F.inline(entries))
            .select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "nulls", "tokens",
                    (F.col("nulls") + F.col("tokens")).alias("missing")))


def duplicate_rows_report(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal, text exact) and exact repeats of one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "distinct_rows",
             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def multi_row_tracks(tracks: DataFrame) -> DataFrame:
    """Track ids keeping two or more clean rows, with their sorted distinct genres."""
    return (clean_tracks(tracks).groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_set("track_genre")).alias("genres"))
            .where(F.col("row_count") >= 2))


def repeated_user_ids(users: DataFrame) -> DataFrame:
    """User ids with two or more users rows, and how many of those rows are distinct."""
    per_row = users.groupBy(*users.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("user_id")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2))


def _quality_sql():
    from ..schemas import PLAY_FEED, STREAMS, TRACKS, USERS
    from .sql_views import CLEAN_TRACKS_SQL, TOKEN_LIST_SQL

    tables = {"tracks": TRACKS, "users": USERS, "streams": STREAMS, "play_feed": PLAY_FEED}
    missing = []
    for name, schema in tables.items():
        for f in schema.fields:
            tok = (f"count(*) FILTER (WHERE {f.name} IN ({TOKEN_LIST_SQL}))"
                   if isinstance(f.dataType, T.StringType) else "0")
            missing.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, CAST({tok} AS BIGINT) AS tokens, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) + CAST({tok} AS BIGINT) AS missing FROM {name}")
    dups = [
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
        f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows"
        for name in tables
    ]
    return {
        "column_missing_report": "\nUNION ALL ".join(missing),
        "duplicate_rows_report": "\nUNION ALL ".join(dups),
        "multi_row_tracks": f"""
SELECT track_id, count(*) AS row_count, list_sort(list_distinct(list(track_genre))) AS genres
FROM ({CLEAN_TRACKS_SQL}) GROUP BY track_id HAVING count(*) >= 2""",
        "repeated_user_ids": """
SELECT user_id, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM users v WHERE v.user_id = u.user_id)) AS distinct_rows
FROM users u GROUP BY user_id HAVING count(*) >= 2""",
    }


# Reference SQL (DuckDB) of each data-quality report, by query name.
QUALITY_SQL = _quality_sql()
