"""Folder checks and date-limited reads of partitioned tables."""

import datetime

from tunestat.workspace import holds_data, read_dates

D = datetime.date


def test_holds_data_sees_rows_not_markers(spark, scratch):
    assert not holds_data(spark, f"{scratch}/missing")
    empty = spark.createDataFrame([], "date date, n int")
    empty.write.partitionBy("date").parquet(f"{scratch}/empty")
    assert not holds_data(spark, f"{scratch}/empty")
    spark.createDataFrame([(D(2024, 1, 1), 1)], "date date, n int").write.parquet(f"{scratch}/one")
    assert holds_data(spark, f"{scratch}/one")


def test_read_dates_reads_only_the_dates_asked_for(spark, scratch):
    path = f"{scratch}/by_date"
    rows = [(D(2024, 1, 1), 1), (D(2024, 1, 1), 2), (D(2024, 1, 2), 3), (D(2024, 1, 3), 4)]
    spark.createDataFrame(rows, "date date, n int").write.partitionBy("date").parquet(path)
    got = read_dates(spark, path, [D(2024, 1, 1), D(2024, 1, 3), D(2024, 2, 1), None])
    assert sorted((r["date"], r["n"]) for r in got.collect()) == [
        (D(2024, 1, 1), 1), (D(2024, 1, 1), 2), (D(2024, 1, 3), 4)]
    assert dict(got.dtypes)["date"] == "date"
    assert read_dates(spark, path, [D(2025, 1, 1)]) is None
