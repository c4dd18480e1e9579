"""Loading KPI batches into warehouse tables by replacing whole dates.

A load deletes every target row of each date in the batch and inserts the
batch. Staged rows repeated by a retried load are kept once, so loading the
same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import conform


def batch_dates(batch: DataFrame) -> DataFrame:
    """The distinct dates a batch replaces."""
    return batch.select("date").distinct()


def retain_other_dates(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows whose date is not in the batch, repeats included (an anti-join on date)."""
    return target.join(batch_dates(batch), "date", "left_anti")


def replace_by_date(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target after replacing the batch's dates with the batch's rows."""
    return retain_other_dates(target, batch).unionByName(batch.select(*target.columns))


def staged_batch(staging: DataFrame) -> DataFrame:
    """Staging content with exactly repeated rows kept once."""
    return staging.dropDuplicates()


def staging_repeat_check(staging: DataFrame, kpi_table: str) -> DataFrame:
    """Per date of a staging table: rows, distinct rows, and whether any row repeats.

    Distinct rows are counted from a grouping on every column, combined map-side.
    """
    per_row = staging.groupBy(*staging.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("date").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(kpi_table).alias("kpi_table"), "date", "row_count", "distinct_rows",
        (F.col("row_count") > F.col("distinct_rows")).alias("repeated"),
    )


def write_dates(batch: DataFrame, target_path: str) -> None:
    """Replace the batch's dates in a Parquet table partitioned by date.

    Dynamic partition overwrite rewrites only the partitions the batch holds;
    other dates are untouched and an empty batch changes nothing. Writing the
    same batch again gives the same table.
    """
    (batch.hint("rebalance", "date").write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(target_path))


def read_dated_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table partitioned by date back in the schema's column order."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def clear_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Empty a staging table, keeping its schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def load_staged(spark: SparkSession, staging_path: str, target_path: str, schema: T.StructType,
                keep_repeats: bool = False) -> None:
    """Load a staging table into a target table by date, then empty the staging table.

    Rows staged twice are loaded once, unless ``keep_repeats`` says that staging
    was filled in one go and its repeats belong to the batch.
    """
    staged = conform(spark.read.schema(schema).parquet(staging_path), schema)
    write_dates(staged if keep_repeats else staged_batch(staged), target_path)
    clear_table(spark, staging_path, schema)


# Reference SQL (DuckDB): the dates each staged batch replaces.
BATCH_DATES_SQL = """
SELECT DISTINCT 'daily' AS kpi_table, date FROM stage_daily_kpis
UNION ALL
SELECT DISTINCT 'hourly' AS kpi_table, date FROM stage_hourly_kpis
"""

# Reference SQL (DuckDB): rows and distinct rows per staged date.
STAGING_REPEAT_CHECK_SQL = """
WITH d AS (
  SELECT 'daily' AS kpi_table, date, count(*) AS row_count FROM stage_daily_kpis GROUP BY date),
dd AS (SELECT date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM stage_daily_kpis) GROUP BY date),
h AS (
  SELECT 'hourly' AS kpi_table, date, count(*) AS row_count FROM stage_hourly_kpis GROUP BY date),
hd AS (SELECT date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM stage_hourly_kpis) GROUP BY date)
SELECT d.kpi_table, d.date, d.row_count, dd.distinct_rows, d.row_count > dd.distinct_rows AS repeated
FROM d JOIN dd ON d.date = dd.date
UNION ALL
SELECT h.kpi_table, h.date, h.row_count, hd.distinct_rows, h.row_count > hd.distinct_rows AS repeated
FROM h JOIN hd ON h.date = hd.date
"""

# Reference SQL (DuckDB): the daily target after loading the deduplicated staged batch.
LOAD_DAILY_KPIS_SQL = """
SELECT * FROM wh_daily_kpis WHERE date NOT IN (SELECT date FROM stage_daily_kpis)
UNION ALL
SELECT DISTINCT * FROM stage_daily_kpis
"""

# Reference SQL (DuckDB): the hourly target after loading the deduplicated staged batch.
LOAD_HOURLY_KPIS_SQL = """
SELECT * FROM wh_hourly_kpis WHERE date NOT IN (SELECT date FROM stage_hourly_kpis)
UNION ALL
SELECT DISTINCT * FROM stage_hourly_kpis
"""
