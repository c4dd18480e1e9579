"""The KPI batch: land, clean, enrich, compute, publish and load by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning, enrich, kpis, loading
from ..schemas import DAILY_KPIS, HOURLY_KPIS, RAW_FILE_NAMES, STREAMS, TRACKS, USERS
from ..sources import csvzone
from ..sources.tables import conform

RAW_SCHEMAS = {"tracks": TRACKS, "users": USERS, "streams": STREAMS}
# The transform reads listen_time as text so that a kept play with an
# unparseable time stops the run instead of being dropped as missing.
STREAMS_AS_TEXT = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "listen_time" else f.dataType) for f in STREAMS.fields
])
TRANSFORM_SCHEMAS = {"tracks": TRACKS, "users": USERS, "streams": STREAMS_AS_TEXT}
KPI_FILE_NAMES = {"daily": "daily_kpi", "hourly": "hourly_kpi"}
KPI_SCHEMAS = {"daily": DAILY_KPIS, "hourly": HOURLY_KPIS}
KPI_KEYS = {"daily": ["date", "track_genre"], "hourly": ["date", "hour"]}


def write_by_date(df: DataFrame, path: str, mode: str = "overwrite", placed: bool = False) -> None:
    """Write a table partitioned by date.

    The rebalance hint lets adaptive execution split a heavy date over several
    files and merge light ones, so a date holding a third of the rows does not
    become one task. Rows already ``placed`` in partitions of few dates are
    written from there, without another shuffle.
    """
    ((df if placed else df.hint("rebalance", "date")).write.mode(mode)
       .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def write_enriched_plays(spark: SparkSession, plays: DataFrame, path: str, placed: bool = False) -> DataFrame:
    """Write the enriched plays partitioned by date; return the table read back in column order.

    ``placed`` tells that they were joined with a :class:`~tunestat.operators.enrich.TimeLayout`.
    """
    columns = list(plays.columns)
    write_by_date(plays, path, placed=placed)
    return spark.read.schema(plays.schema).parquet(path).select(*columns)


def raw_path(root: str, table: str) -> str:
    return f"{root}/raw-data/{RAW_FILE_NAMES[table]}"


def land_raw(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the raw CSV snapshot of tracks (songs), users and streams under ``root/raw-data``.

    Every row and column is written. Returns one row per landed file with the rows written.
    """
    counts = [(RAW_FILE_NAMES[name], csvzone.write_csv(df, raw_path(root, name)))
              for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_raw(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """Read one raw CSV snapshot back by header names with declared types."""
    return csvzone.read_csv(spark, raw_path(root, table), schema or RAW_SCHEMAS[table])


def published_path(root: str, kind: str) -> str:
    return f"{root}/processed-data/{KPI_FILE_NAMES[kind]}"


def publish_kpis(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace processed-data/daily_kpi and processed-data/hourly_kpi with KPI CSV files.

    Columns in KPI order, rows sorted by key. Returns one row per file with the rows written.
    """
    out = []
    for kind, df in tables.items():
        ordered = conform(df, KPI_SCHEMAS[kind]).orderBy(*KPI_KEYS[kind])
        out.append((KPI_FILE_NAMES[kind], csvzone.write_csv(ordered, published_path(root, kind))))
    return spark.createDataFrame(out, "file_name string, row_count bigint")


class Warehouse:
    """Target and staging tables of both KPI kinds; targets are Parquet partitioned by date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def target(self, kind: str) -> str:
        return f"{self.root}/{kind}_kpis"

    def staging(self, kind: str) -> str:
        return f"{self.root}/stage_{kind}_kpis"

    def create_target(self, kind: str, rows: DataFrame) -> None:
        """Create (or fully replace) a target table from existing rows."""
        (conform(rows, KPI_SCHEMAS[kind]).write.mode("overwrite")
            .option("partitionOverwriteMode", "static").partitionBy("date").parquet(self.target(kind)))

    def put_staging(self, kind: str, rows: DataFrame, mode: str = "append") -> None:
        conform(rows, KPI_SCHEMAS[kind]).write.mode(mode).parquet(self.staging(kind))

    def clear_staging(self, kind: str) -> None:
        loading.clear_table(self.spark, self.staging(kind), KPI_SCHEMAS[kind])

    def load(self, kind: str, keep_repeats: bool = False) -> None:
        """Replace the staged dates in the target, then empty staging."""
        loading.load_staged(self.spark, self.staging(kind), self.target(kind), KPI_SCHEMAS[kind], keep_repeats)

    def read_target(self, kind: str) -> DataFrame:
        return loading.read_dated_table(self.spark, self.target(kind), KPI_SCHEMAS[kind])

    def read_staging(self, kind: str) -> DataFrame:
        return conform(self.spark.read.schema(KPI_SCHEMAS[kind]).parquet(self.staging(kind)), KPI_SCHEMAS[kind])


def compute_kpis(spark: SparkSession, tables: dict[str, DataFrame], work: str) -> dict[str, DataFrame]:
    """Clean, validate and enrich, then both KPI tables from one written play table.

    The plays, weighted by their user-join multiplicity, are collapsed to one
    row per date, hour and track and one per date, hour and listener. That
    table is written once to the scratch folder ``work``, and both KPI tables
    read it (lineage is cut there). The count of kept plays with no valid time
    is observed during that same write rather than by a separate pass, and the
    function raises before returning any KPI if it is not zero, so nothing
    reaches a target or a published file.
    """
    cleaning.require_columns(tables)
    plays = cleaning.clean_streams(tables["streams"])
    gate = None
    if isinstance(tables["streams"].schema["listen_time"].dataType, T.StringType):
        gate = Observation("listen_time_gate")
        plays = plays.observe(gate, cleaning.invalid_time_count())
    counts = enrich.hour_counts(enrich.user_weighted(plays, tables["users"]))
    path = f"{work}/hour-counts"
    counts.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(counts.schema).parquet(path)
    if gate is not None and not stored.isEmpty():  # without kept plays there is nothing to observe
        cleaning.raise_on_invalid_times(gate.get["bad"])
    by_track = stored.where("by_track").select("date", "hour", "track_id", "w")
    track_hours = enrich.join_with_suffixes(by_track, cleaning.clean_tracks(tables["tracks"]), ["track_id"])
    return {"daily": kpis.daily_kpis(track_hours),
            "hourly": kpis.hourly_kpis_from_counts(track_hours, stored.where("NOT by_track"))}


def stage_kpis(computed: dict[str, DataFrame], warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the KPI tables to staging, discarding what a failed run left there; returns them read back."""
    for kind, df in computed.items():
        warehouse.clear_staging(kind)
        warehouse.put_staging(kind, df)
    return {kind: warehouse.read_staging(kind) for kind in computed}


def load_published_kpis(spark: SparkSession, root: str, warehouse: Warehouse) -> None:
    """Load the KPI files published under ``root`` into both warehouse targets by replacing whole dates.

    Only the files are read, their columns by position. Staging is cleared
    before both files are staged and emptied after the load, so running it
    again, also after a failure at any step, gives the same targets.
    """
    stage_kpis({kind: csvzone.read_csv_by_position(spark, published_path(root, kind), schema)
                for kind, schema in KPI_SCHEMAS.items()}, warehouse)
    for kind in KPI_SCHEMAS:
        warehouse.load(kind, keep_repeats=True)


def run_kpi_batch(spark: SparkSession, sources: dict[str, DataFrame], root: str, warehouse: Warehouse) -> None:
    """The whole batch job; a failed check leaves targets and published files unchanged.

    1. check required columns (schemas only, no job); 2. land the raw CSV
    snapshot; 3. read it back, clean, validate times, enrich and compute both
    KPI tables; 4. clear staging, discarding rows left by a failed run, and
    stage both KPI tables; 5. publish both KPI CSV files from staging;
    6. replace the staged dates in both targets and empty staging. Running it
    again, or again after a failure at any step, gives the same targets.
    """
    cleaning.require_columns(sources)
    land_raw(spark, sources, root)
    raw = {name: read_raw(spark, root, name, TRANSFORM_SCHEMAS[name]) for name in sources}
    computed = compute_kpis(spark, raw, f"{root}/work")
    publish_kpis(spark, stage_kpis(computed, warehouse), root)
    for kind in computed:
        warehouse.load(kind)


def backfill_daily(tables: dict[str, DataFrame], warehouse: Warehouse, first: str, last: str) -> None:
    """Recompute the daily KPIs of dates first..last (inclusive) and replace exactly those dates.

    The range becomes a filter on listen_time, which reaches the Parquet scan.
    """
    start = F.lit(first).cast("date").cast("timestamp_ntz")
    stop = F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    streams = tables["streams"].where((F.col("listen_time") >= start) & (F.col("listen_time") < stop))
    plays = cleaning.clean_streams(streams)
    weighted = enrich.user_weighted(plays, tables["users"])
    track_hours = enrich.track_hour_plays(weighted, cleaning.clean_tracks(tables["tracks"]))
    loading.write_dates(kpis.daily_kpis(track_hours), warehouse.target("daily"))


def _batch_sql():
    from ..operators.kpis import DAILY_KPIS_SQL, HOURLY_KPIS_SQL

    publish = f"""
SELECT 'daily_kpi' AS file_name, (SELECT count(*) FROM ({DAILY_KPIS_SQL})) AS row_count
UNION ALL SELECT 'hourly_kpi', (SELECT count(*) FROM ({HOURLY_KPIS_SQL}))
"""
    run = f"""
WITH k AS ({DAILY_KPIS_SQL})
SELECT * FROM wh_daily_kpis WHERE date NOT IN (SELECT date FROM k)
UNION ALL SELECT * FROM k
"""
    backfill = f"""
WITH k AS (SELECT * FROM ({DAILY_KPIS_SQL}) WHERE date BETWEEN DATE '2024-03-10' AND DATE '2024-03-16')
SELECT * FROM wh_daily_kpis WHERE date NOT IN (SELECT date FROM k)
UNION ALL SELECT * FROM k
"""
    load = f"""
WITH k AS ({HOURLY_KPIS_SQL})
SELECT * FROM wh_hourly_kpis WHERE date NOT IN (SELECT date FROM k)
UNION ALL SELECT * FROM k
"""
    return publish, run, backfill, load


# Reference SQL (DuckDB): rows per published KPI file; the daily target after a
# batch run; the daily target after backfilling 2024-03-10..2024-03-16; the
# hourly target after loading the published files.
PUBLISH_KPI_FILES_SQL, RUN_KPI_BATCH_SQL, BACKFILL_DAILY_KPIS_SQL, LOAD_PUBLISHED_KPIS_SQL = _batch_sql()
