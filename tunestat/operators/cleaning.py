"""Cleaning and validating the source tables before they are joined."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import listen_date, listen_hour
from ..functions.missing import MISSING_TOKENS, drop_incomplete
from ..functions.timeparse import parse_iso_wallclock
from ..schemas import REQUIRED_COLUMNS


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column. Map columns are compared by their JSON text."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if maps:
        df = df.withColumns({name: F.to_json(name) for name in maps})
    return df.dropDuplicates()


def clean_tracks(tracks: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Distinct complete catalog rows.

    A row with a missing value in any column is dropped, even in a column no KPI
    reads; rows equal in every column are kept once. Rows are never merged by
    track_id, so a track listed under two genres keeps both rows. Filtering first
    lets the map-side combine of the distinct see fewer rows.
    """
    return dedupe_rows(drop_incomplete(tracks, tokens))


def with_time_buckets(plays: DataFrame, time_col: str = "listen_time") -> DataFrame:
    """Add the wall-clock calendar ``date`` and ``hour`` (0-23) of each play."""
    return plays.withColumns({"date": listen_date(F.col(time_col)), "hour": listen_hour(F.col(time_col))})


def clean_streams(streams: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Complete plays with their date and hour; repeated plays all stay.

    A text ``listen_time`` (as read from the raw CSV zone) is parsed as an ISO
    wall-clock time; text that does not parse becomes null and is caught by
    :func:`require_valid_times`.
    """
    complete = drop_incomplete(streams, tokens)
    if isinstance(complete.schema["listen_time"].dataType, T.StringType):
        complete = complete.withColumn("listen_time", parse_iso_wallclock(F.col("listen_time")))
    return with_time_buckets(complete)


def missing_required_columns(tables: Mapping[str, DataFrame], required=REQUIRED_COLUMNS) -> list[tuple[str, str]]:
    """(table, column) pairs the KPI job needs but the tables lack. Reads schemas only."""
    return [
        (table, column)
        for table, columns in required.items()
        for column in columns
        if column not in tables[table].columns
    ]


def require_columns(tables: Mapping[str, DataFrame], required=REQUIRED_COLUMNS) -> None:
    """Raise ``KeyError`` naming the first absent required column; starts no Spark job."""
    absent = missing_required_columns(tables, required)
    if absent:
        table, column = absent[0]
        raise KeyError(f"'{column}' column is missing from {table}")


def required_columns_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                            required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: table_name, column_name, present (exact, case-sensitive)."""
    rows = [
        (table, column, column in tables[table].columns)
        for table, columns in required.items()
        for column in columns
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def invalid_time_count() -> Column:
    """Aggregate counting kept plays whose time did not parse (their hour is null)."""
    return F.count_if(F.col("hour").isNull()).alias("bad")


def raise_on_invalid_times(bad: int) -> None:
    """Raise ``ValueError`` when ``bad`` kept plays have no valid time."""
    if bad:
        raise ValueError(f"{bad} kept plays have no valid listen_time")


def require_valid_times(plays: DataFrame) -> None:
    """Raise ``ValueError`` if a kept play has no valid time. This is an action, run before writes."""
    raise_on_invalid_times(plays.agg(invalid_time_count()).first()["bad"])
