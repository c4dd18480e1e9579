"""Source and warehouse tables over JDBC.

Extraction reads a whole table in parallel: the bounds of a numeric or date
column are asked of the database, and Spark splits that range over
``num_partitions`` concurrent reads.

Loading by date cannot be done with Spark's JDBC writer alone, which only
appends or truncates. Rows are staged in parallel with ``write.jdbc``; then one
transaction on a driver-side connection deletes the staged dates from the
target, inserts the staged rows and empties staging. Only SQL statements pass
through the driver, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _bounds(spark: SparkSession, url: str, table: str, column: str, props: dict) -> tuple:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props).first()
    return row["lo"], row["hi"]


def extract_table(spark: SparkSession, url: str, table: str, properties: dict,
                  partition_column: str | None = None, num_partitions: int = 64,
                  fetch_size: int = 10_000) -> DataFrame:
    """Every row and column of ``table``, read by ``num_partitions`` parallel queries.

    With no ``partition_column`` the table is read by one query, which suits
    only small dimensions. Timestamps without a zone stay wall-clock values.
    """
    props = dict(properties, fetchsize=str(fetch_size), preferTimestampNTZ="true")
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = _bounds(spark, url, table, partition_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi,
                           numPartitions=num_partitions, properties=props)


def extract_sources(spark: SparkSession, url: str, properties: dict,
                    partition_columns: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """tracks, users and streams read in full; streams split on ``user_id`` unless told otherwise."""
    columns = {"streams": "user_id", "users": "user_id"} if partition_columns is None else partition_columns
    return {name: extract_table(spark, url, name, properties, columns.get(name))
            for name in ("tracks", "users", "streams")}


def stage_rows(rows: DataFrame, url: str, staging: str, properties: dict, batch_size: int = 10_000) -> None:
    """Append rows to a staging table with parallel batched inserts."""
    (rows.write.mode("append").option("batchsize", str(batch_size))
         .jdbc(url, staging, properties=properties))


def clear_staging(spark: SparkSession, url: str, staging: str, properties: dict) -> None:
    """Empty a staging table and keep its definition."""
    _run_transaction(spark, url, properties, [f"DELETE FROM {staging}"])


def replace_dates_from_staging(spark: SparkSession, url: str, target: str, staging: str,
                               properties: dict, columns: list[str]) -> None:
    """In one transaction: delete the staged dates from the target, insert the staged rows, empty staging."""
    names = ", ".join(columns)
    _run_transaction(spark, url, properties, [
        f"DELETE FROM {target} WHERE date IN (SELECT DISTINCT date FROM {staging})",
        f"INSERT INTO {target} ({names}) SELECT DISTINCT {names} FROM {staging}",
        f"DELETE FROM {staging}",
    ])


def _run_transaction(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run statements in one database transaction through the JVM's JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for key, value in properties.items():
        info.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
