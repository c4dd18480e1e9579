"""Jobs over a play history without any play."""

import os

import pytest

from tunestat import jobs


@pytest.fixture(scope="module")
def root(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-plays"))
    for name in os.listdir(f"{data_dir}/sf0.001"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}")
        (table.where("false") if name.startswith("streams") else table).write.parquet(f"{folder}/{name}")
    return folder


def test_published_files_are_empty_and_targets_stay(spark, root):
    assert {r["row_count"] for r in jobs.publish_kpi_files(spark, root).collect()} == {0}
    for job, target in ((jobs.run_kpi_batch, "wh_daily_kpis"), (jobs.load_published_kpis, "wh_hourly_kpis")):
        assert sorted(job(spark, root).collect(), key=str) == sorted(spark.read.parquet(f"{root}/{target}.parquet").collect(), key=str)


@pytest.mark.parametrize("name", ["listener_genre_affinity_model", "hourly_plays_forecast", "peak_concurrent_plays", "account_sharing_report",
                                  "listener_recap", "autoplay_next_tracks", "listener_churn_scores", "anonymous_play_export"])
def test_no_plays_give_no_rows(spark, root, name):
    assert getattr(jobs, name)(spark, root).count() == 0


@pytest.mark.parametrize("name", ["streaming_daily_kpis", "streaming_platform_daily"])
def test_feed_alone_fills_the_targets(spark, root, name):
    assert getattr(jobs, name)(spark, root).count() > 0
