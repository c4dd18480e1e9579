"""Erasing listeners on request, and exporting plays without saying whose they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import holds_data

EVENT_KEY = ["batch_id", "seq"]


def requested_rows(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """``tables`` with a column ``erased``: whether a row belongs to a requested ``user_id``.

    End reports carry no user; they belong to whoever played the feed event
    with their key. Rows with a null user_id and reports without an event stay.
    """
    ids = requests.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("erased", F.lit(True))
    marked = {name: tables[name].join(ids, "user_id", "left").select(*tables[name].columns, F.coalesce("erased", F.lit(False)).alias("erased"))
              for name in ("users", "streams", "play_feed")}
    keys = marked["play_feed"].where("erased").select(*EVENT_KEY, "erased").distinct()
    ends = tables["play_ends"]
    marked["play_ends"] = ends.join(keys, EVENT_KEY, "left").select(*ends.columns, F.coalesce("erased", F.lit(False)).alias("erased"))
    return marked


def erase_listeners(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame, root: str) -> DataFrame:
    """Write the kept rows of all four tables under ``root``; returns rows before, erased and kept for each table.

    The original tables are only read. The requests are written first and a
    marker after them, so that a run after a failure takes up the same requests
    and writes every table anew, even if the accounts that they came from are
    gone by then.
    """
    asked, marker = f"{root}/requests", f"{root}/requests_written"
    if not holds_data(spark, marker):
        requests.select("user_id").distinct().write.mode("overwrite").parquet(asked)
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(marker)
    marked = requested_rows(tables, spark.read.schema(requests.select("user_id").schema).parquet(asked))
    report = None
    for name, rows in marked.items():
        rows.where(~F.col("erased")).drop("erased").write.mode("overwrite").parquet(f"{root}/{name}")
        kept = spark.read.schema(tables[name].schema).parquet(f"{root}/{name}")
        for rows_of, before, left in ((tables[name], 1, 0), (kept, 0, 1)):
            counts = rows_of.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), (before * F.col("n")).alias("row_count"), (left * F.col("n")).alias("kept_rows"))
            report = counts if report is None else report.unionByName(counts)
    return (report.groupBy("table_name").agg(F.sum("row_count").alias("row_count"), F.sum("kept_rows").alias("kept_rows"))
            .select("table_name", "row_count", (F.col("row_count") - F.col("kept_rows")).alias("erased_rows"), "kept_rows"))


def pseudonym(user_id: Column, secret: str) -> Column:
    """A name that is the same for equal ids and cannot be worked out from an id without the secret."""
    return F.sha2(F.concat_ws(":", F.lit(secret), user_id.cast("string")), 256)


def listener_groups(plays: DataFrame, users: DataFrame, least: int) -> DataFrame:
    """``user_id, age_band, country`` of the listeners whose plays may be exported.

    Age and country count only where all users rows of an id agree on them.
    Both are hidden in groups of fewer than ``least`` listeners; if fewer than
    that have both hidden then, these listeners are left out.
    """
    def agreed(column: str) -> Column:
        same = (F.min(column) == F.max(column)) & (F.count(column) == F.count(F.lit(1)))
        return F.when(same, F.min(column)).alias(column)

    details = users.groupBy("user_id").agg(agreed("user_age"), agreed("user_country"))
    listeners = (plays.select("user_id").distinct().join(details, "user_id", "left")
                 .select("user_id", F.struct((F.floor(F.col("user_age") / 10) * 10).alias("age_band"),
                                             F.col("user_country").alias("country")).alias("details")))
    hidden = F.struct(F.lit(None).cast("bigint").alias("age_band"), F.lit(None).cast("string").alias("country"))
    groups = (listeners.groupBy("details").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("shown", F.when(F.col("n") >= least, F.col("details")).otherwise(hidden)))
    large = groups.groupBy("shown").agg(F.sum("n").alias("all")).where(F.col("all") >= least)
    kept = groups.select("details", "shown").join(large, "shown", "left_semi")
    return listeners.join(kept, "details").select("user_id", "shown.age_band", "shown.country")


def anonymous_plays(plays: DataFrame, users: DataFrame, secret: str, least: int = 10) -> DataFrame:
    """Clean plays with a pseudonym, and with age band and country where at least ``least`` listeners share them."""
    return (plays.join(listener_groups(plays, users, least), "user_id")
            .select(pseudonym(F.col("user_id"), secret).alias("listener"), "age_band", "country", "date", "track_id",
                    "ms_played", "platform"))


def _privacy_sql() -> tuple[str, str]:
    from .sql_views import CLEAN_STREAMS_SQL

    erased = "(SELECT user_id FROM users WHERE user_country = 'US')"
    keys = f"(SELECT batch_id, seq FROM play_feed WHERE user_id IN {erased})"
    counts = {"users": f"user_id IN {erased}", "streams": f"user_id IN {erased}", "play_feed": f"user_id IN {erased}",
              "play_ends": f"(batch_id, seq) IN {keys}"}
    erase = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {gone}) AS erased_rows, "
        f"count(*) - count(*) FILTER (WHERE {gone}) AS kept_rows FROM {name}" for name, gone in counts.items())
    agreed = lambda c: f"CASE WHEN count(DISTINCT {c}) = 1 AND count({c}) = count(*) THEN min({c}) END"
    export = f"""
WITH p AS ({CLEAN_STREAMS_SQL}),
d AS (SELECT user_id, {agreed('user_age')} AS age, {agreed('user_country')} AS country FROM users GROUP BY 1),
l AS (SELECT x.user_id, CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, country
      FROM (SELECT DISTINCT user_id FROM p) x LEFT JOIN d ON x.user_id = d.user_id),
g AS (SELECT *, count(*) OVER (PARTITION BY age_band, country) AS n FROM l),
h AS (SELECT user_id, CASE WHEN n >= 10 THEN age_band END AS age_band, CASE WHEN n >= 10 THEN country END AS country FROM g),
k AS (SELECT * FROM h WHERE age_band IS NOT NULL OR country IS NOT NULL
                         OR (SELECT count(*) FROM h WHERE age_band IS NULL AND country IS NULL) >= 10)
SELECT age_band, country, date, track_id, ms_played, platform FROM p JOIN k ON p.user_id = k.user_id
"""
    return erase, export


# Reference SQL (DuckDB): rows erased for listeners with a US account, and the exported plays without their pseudonyms.
ERASE_LISTENERS_SQL, ANONYMOUS_PLAYS_SQL = _privacy_sql()
