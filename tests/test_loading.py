"""Loading KPI batches by date: replacement, repeats, retries and empty batches."""

import datetime as dt

from pyspark.sql import functions as F

from tunestat.operators import loading
from tunestat.plans.batch import Warehouse

D = dt.date.fromisoformat
TARGET = [("2024-06-24", "pop", 5.0), ("2024-06-25", "pop", 1.0), ("2024-06-25", "jazz", 9.0)]
BATCH = [("2024-06-25", "pop", 6.0), ("2024-06-26", "pop", 2.0)]
EXPECTED = [(D("2024-06-24"), "pop", 5.0), (D("2024-06-25"), "pop", 6.0), (D("2024-06-26"), "pop", 2.0)]


def _daily(spark, rows):
    df = spark.createDataFrame(rows, "d string, track_genre string, listen_count double")
    return df.select(F.col("d").cast("date").alias("date"), "track_genre", "listen_count",
                     F.lit(1.0).alias("avg_track_duration"), F.lit(1.0).alias("popularity_index"),
                     F.lit("t").alias("most_popular_track"))


def _state(wh):
    return sorted((r[0], r[1], r[2]) for r in wh.read_target("daily").collect())


def _warehouse(spark, scratch, batch_rows):
    wh = Warehouse(spark, scratch)
    wh.create_target("daily", _daily(spark, TARGET))
    wh.put_staging("daily", _daily(spark, batch_rows), mode="overwrite")
    return wh


def test_load_replaces_whole_dates_and_empties_staging(spark, scratch):
    wh = _warehouse(spark, scratch, BATCH)
    wh.load("daily")
    assert _state(wh) == EXPECTED
    assert wh.read_staging("daily").count() == 0
    assert wh.read_staging("daily").columns == wh.read_target("daily").columns


def test_loading_the_same_batch_twice_equals_once(spark, scratch):
    wh = _warehouse(spark, scratch, BATCH)
    wh.load("daily")
    wh.put_staging("daily", _daily(spark, BATCH))
    wh.load("daily")
    assert _state(wh) == EXPECTED


def test_retry_after_failure_after_staging_does_not_duplicate(spark, scratch):
    wh = _warehouse(spark, scratch, BATCH)
    wh.put_staging("daily", _daily(spark, BATCH))
    assert wh.read_staging("daily").count() == 4
    wh.load("daily")
    assert _state(wh) == EXPECTED


def test_empty_batch_changes_nothing(spark, scratch):
    wh = _warehouse(spark, scratch, [])
    wh.load("daily")
    assert _state(wh) == sorted((D(d), g, c) for d, g, c in TARGET)


def test_dataframe_form_matches_table_form(spark):
    got = loading.replace_by_date(_daily(spark, TARGET), _daily(spark, BATCH))
    assert sorted((r[0], r[1], r[2]) for r in got.collect()) == EXPECTED


def test_target_repeats_outside_batch_dates_are_kept(spark):
    got = loading.replace_by_date(_daily(spark, TARGET + [TARGET[0]]), _daily(spark, BATCH))
    assert sorted((r[0], r[1], r[2]) for r in got.collect()).count((D("2024-06-24"), "pop", 5.0)) == 2


def test_staging_repeat_check(spark):
    staged = _daily(spark, BATCH + [BATCH[1]])
    got = {r["date"]: (r["row_count"], r["distinct_rows"], r["repeated"])
           for r in loading.staging_repeat_check(staged, "daily").collect()}
    assert got == {D("2024-06-25"): (1, 1, False), D("2024-06-26"): (2, 1, True)}



def test_batch_run_twice_equals_once_and_bad_time_changes_nothing(spark, data_dir, scratch):
    import os

    import pytest

    from tunestat.plans.batch import run_kpi_batch
    from tunestat.sources.tables import read_sources, read_table

    root = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, f"{scratch}/wh")
    for kind in ("daily", "hourly"):
        wh.create_target(kind, read_table(spark, root, f"wh_{kind}_kpis"))

    def state():
        return {kind: sorted(map(tuple, wh.read_target(kind).collect())) for kind in ("daily", "hourly")}

    run_kpi_batch(spark, read_sources(spark, root), f"{scratch}/run1", wh)
    once = state()
    run_kpi_batch(spark, read_sources(spark, root), f"{scratch}/run2", wh)
    assert state() == once

    # A complete play whose time text does not parse must stop the run.
    sources = read_sources(spark, root)
    streams = sources["streams"].withColumn("listen_time", F.col("listen_time").cast("string"))
    sources["streams"] = streams.unionByName(
        spark.createDataFrame([(1, "t1", "junk", 1000, "web")],
                              "user_id bigint, track_id string, listen_time string, ms_played bigint, platform string")
        .select(*streams.columns))
    with pytest.raises(ValueError):
        run_kpi_batch(spark, sources, f"{scratch}/run3", wh)
    assert state() == once
    assert not os.path.exists(f"{scratch}/run3/processed-data")
