"""Reading the listening tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def wallclock_timestamps(df: DataFrame) -> DataFrame:
    """Turn zone-aware timestamp columns into wall-clock TIMESTAMP_NTZ.

    Times in these tables carry no zone. Files that declare UTC-adjusted
    timestamps are read as the wall clock of the session time zone.
    """
    if not any(isinstance(f.dataType, T.TimestampType) for f in df.schema.fields):
        return df
    return df.select(*[
        df[f.name].cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, T.TimestampType)
        else df[f.name]
        for f in df.schema.fields
    ])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return wallclock_timestamps(spark.read.parquet(table_path(root, name)))


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three source tables of the KPI job: tracks, users and streams."""
    return {name: read_table(spark, root, name) for name in ("tracks", "users", "streams")}


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
