"""A new installation: feed B has brought nothing yet."""

import pytest

from stratus.jobs import models, refresh
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def one_feed_dir(spark, small_dir, tmp_path_factory):
    d = tmp_path_factory.mktemp("one_feed")
    for name in ("obs_feed_a", "obs_feed_b", "locations"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (rows.limit(0) if name == "obs_feed_b" else rows).write.parquet(str(d / f"{name}.parquet"))
    return str(d)


@pytest.mark.parametrize("job", [
    models.climate_clusters, models.next_hour_temp_forecast, models.condition_from_measures, refresh.refresh_daily_for_new_loads,
], ids=lambda job: job.__name__)
def test_without_a_feed_there_are_no_rows(spark, one_feed_dir, small_dir, job):
    got = job(spark, one_feed_dir)
    assert spark_rows(got) == [] and got.columns == job(spark, small_dir).columns
