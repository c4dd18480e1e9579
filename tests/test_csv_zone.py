"""Raw and processed CSV zones keep values exactly across a write and a read."""

import datetime as dt
import os

from pyspark.sql import types as T

from tunestat.sources import csvzone

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("flag", T.BooleanType()),
    T.StructField("ts", T.TimestampNTZType()),
])

# Made-up values chosen to stress the CSV format.
ROWS = [
    (1, 'say "hi", then\nleave', True, dt.datetime(1970, 1, 1, 0, 0, 0, 1)),
    (2, "  padded  ", False, dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    (2**62 + 1, "Beyoncé;Jay-Z", None, dt.datetime(2024, 4, 30, 12, 0)),
    (None, "NA", True, None),
    (4, " NA ", True, dt.datetime(2024, 3, 1)),
    (5, "", False, dt.datetime(2024, 3, 1)),
    (6, None, False, dt.datetime(2024, 3, 1)),
    (7, "électro", False, dt.datetime(2024, 3, 1)),
    (8, "line\r\nbreak,comma", False, dt.datetime(2024, 3, 1)),
]


def test_round_trip_keeps_values_and_nulls_tokens(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert csvzone.write_csv(df, f"{scratch}/t") == len(ROWS)
    back = sorted(csvzone.read_csv(spark, f"{scratch}/t", SCHEMA).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    want = sorted(ROWS, key=lambda r: (r[0] is None, r[0] or 0))
    for got, exp in zip(back, want):
        text = None if exp[1] in ("NA", "") else exp[1]
        assert tuple(got) == (exp[0], text, exp[2], exp[3])


def test_read_binds_by_header_name(spark, scratch):
    df = spark.createDataFrame([(1, "a", True, dt.datetime(2024, 3, 1))], SCHEMA)
    csvzone.write_csv(df.select("ts", "flag", "text", "id"), f"{scratch}/t")
    got = csvzone.read_csv(spark, f"{scratch}/t", SCHEMA).collect()
    assert tuple(got[0]) == (1, "a", True, dt.datetime(2024, 3, 1))


def test_whole_numbers_written_with_a_fraction_read_back(spark, scratch):
    spark.createDataFrame([("3.0",), ("7",), ("x",)], "id string").write.mode("overwrite").csv(
        f"{scratch}/n", header=True)
    got = [r[0] for r in csvzone.read_csv(spark, f"{scratch}/n", T.StructType([T.StructField("id", T.LongType())]))
           .collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [3, 7, None]


def test_overwrite_replaces_previous_files(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    csvzone.write_csv(df, f"{scratch}/t")
    csvzone.write_csv(df.limit(2), f"{scratch}/t")
    assert csvzone.read_csv(spark, f"{scratch}/t", SCHEMA).count() == 2


def test_a_null_is_an_empty_field_and_columns_bind_by_position(spark, scratch):
    from tunestat.schemas import HOURLY_KPIS

    rows = [(dt.date(2024, 3, 1), 5.0, 1 / 3, 12345678.9, None), (dt.date(2024, 3, 1), 6.0, 2.0, 1.0, ' a "b", c\n '),
            (dt.date(2024, 3, 1), 7.0, 2.0, 1.0, "")]
    table = spark.createDataFrame(rows, HOURLY_KPIS).coalesce(1)
    assert csvzone.write_csv(table, f"{scratch}/kpis") == 3
    part = next(p for p in os.listdir(f"{scratch}/kpis") if p.endswith(".csv"))
    with open(f"{scratch}/kpis/{part}", newline="") as f:
        lines = f.read().split("\n")
    assert lines[1] == "2024-03-01,5.0,0.3333333333333333,1.23456789E7," and lines[4] == '2024-03-01,7.0,2.0,1.0,""'
    renamed = table.toDF("a", "b", "c", "d", "e")
    csvzone.write_csv(renamed, f"{scratch}/renamed")
    got = csvzone.read_csv_by_position(spark, f"{scratch}/renamed", HOURLY_KPIS)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [*rows[:2], (*rows[2][:4], None)]


def test_loading_published_files_twice_equals_once(spark, scratch):
    from tunestat.plans import batch
    from tunestat.schemas import DAILY_KPIS, HOURLY_KPIS

    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    daily = spark.createDataFrame([(day, "pop", 1.0, 2.0, 3.0, "a")], DAILY_KPIS)
    hourly = spark.createDataFrame([(day, 1.0, 2.0, 0.5, None)], HOURLY_KPIS)
    stale = spark.createDataFrame([(day, 9.0, 9.0, 0.9, "old"), (other, 9.0, 9.0, 0.9, "kept"), (other, 9.0, 9.0, 0.9, "kept")], HOURLY_KPIS)
    warehouse = batch.Warehouse(spark, f"{scratch}/warehouse")
    warehouse.create_target("daily", daily.where("false"))
    warehouse.create_target("hourly", stale)
    warehouse.put_staging("hourly", stale)  # left by a load that failed
    batch.publish_kpis(spark, {"daily": daily, "hourly": hourly}, scratch)
    for _ in range(2):
        batch.load_published_kpis(spark, scratch, warehouse)
        assert sorted(map(tuple, warehouse.read_target("hourly").collect()), key=str) == [
            (day, 1.0, 2.0, 0.5, None), (other, 9.0, 9.0, 0.9, "kept"), (other, 9.0, 9.0, 0.9, "kept")]
        assert warehouse.read_target("daily").collect() == daily.collect()
        assert warehouse.read_staging("hourly").count() == 0
