"""The raw and processed CSV zones.

Files have a header row. Text keeps double quotes (doubled inside quoted
fields), commas, newlines, outer spaces and Unicode; a null is an empty field.
Reads bind columns by header name, turn missing-value tokens into nulls and
cast to declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.missing import MISSING_TOKENS, null_tokens
from ..functions.timeparse import parse_iso_wallclock

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Multi-line CSV cannot be split, so bound the file size and read files in parallel.
MAX_RECORDS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TS_FORMAT,
    "timestampFormat": _TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as CSV with a header, replacing ``path``; return the rows written.

    A null is an empty field, an empty text a quoted one. The row count is
    observed while writing, so the data is read only once. An empty table is
    written as a header; its plan may have nothing left to observe.
    """
    obs = Observation("csv_rows")
    empty = df.isEmpty()
    counted = df if empty else df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).csv(path)
    return 0 if empty else int(obs.get["rows"])


def _whole_number(text: Column) -> Column:
    as_long = text.try_cast("bigint")
    as_dec = text.try_cast("decimal(38,9)")
    from_dec = F.when(as_dec == F.floor(as_dec), as_dec.cast("decimal(38,0)").try_cast("bigint"))
    return F.coalesce(as_long, from_dec)


def cast_text(text: Column, data_type: T.DataType) -> Column:
    """Cast CSV text to a declared type; values that do not fit become null."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return _whole_number(text).try_cast(data_type)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return parse_iso_wallclock(text).cast(data_type)
    return text.try_cast(data_type)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as text columns named by the header."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
            .option("inferSchema", "false").csv(path))


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files whose columns are those of ``schema`` in order, whatever the header line calls them.

    An empty field is null. A value that does not fit its column stops the read.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
            .option("enforceSchema", "true").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             tokens=MISSING_TOKENS) -> DataFrame:
    """Read a CSV zone by header names, nulling missing-value tokens and casting to ``schema``.

    Columns of ``schema`` absent from the file raise ``KeyError``; extra file
    columns are kept as text after the declared ones.
    """
    raw = null_tokens(read_csv_text(spark, path), tokens)
    if schema is None:
        return raw
    absent = [f.name for f in schema.fields if f.name not in raw.columns]
    if absent:
        raise KeyError(f"'{absent[0]}' column is missing from {path}")
    declared = [cast_text(raw[f.name], f.dataType).alias(f.name) for f in schema.fields]
    extra = [raw[c] for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*declared, *extra)


def _token_sql() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _nulled_sql(table: str, schema: T.StructType) -> str:
    cols = [
        f"CASE WHEN {f.name} IN ({_token_sql()}) THEN NULL ELSE {f.name} END AS {f.name}"
        if isinstance(f.dataType, T.StringType) else f.name
        for f in schema.fields
    ]
    return f"SELECT {', '.join(cols)} FROM {table}"


def _round_trip_sql():
    from ..schemas import STREAMS, TRACKS, USERS

    return (_nulled_sql("tracks", TRACKS), _nulled_sql("users", USERS), _nulled_sql("streams", STREAMS))


# Reference SQL (DuckDB): what each raw CSV round trip returns - the table with
# missing-value tokens turned into nulls.
RAW_TRACKS_ROUND_TRIP_SQL, RAW_USERS_ROUND_TRIP_SQL, RAW_STREAMS_ROUND_TRIP_SQL = _round_trip_sql()

# Reference SQL (DuckDB): rows landed per raw file.
EXTRACT_SOURCE_TABLES_SQL = """
SELECT 'songs' AS table_name, count(*) AS row_count FROM tracks
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'streams', count(*) FROM streams
"""
