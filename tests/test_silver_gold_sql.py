"""Silver and gold jobs agree with independent DuckDB SQL over the same inputs."""

import os

import pytest

from stratus.jobs import gold, silver
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (silver.silver_feed_a, silver.SILVER_FEED_A_SQL),
    (silver.silver_feed_b, silver.SILVER_FEED_B_SQL),
    (silver.silver_joined, silver.SILVER_JOINED_SQL),
    (silver.blend_all_measures, silver.BLEND_ALL_MEASURES_SQL),
    (silver.complete_hours, silver.COMPLETE_HOURS_SQL),
    (silver.incomplete_hours, silver.INCOMPLETE_HOURS_SQL),
    (silver.null_counts_silver_a, silver.NULL_COUNTS_SILVER_A_SQL),
    (silver.null_counts_bronze_b, silver.NULL_COUNTS_BRONZE_B_SQL),
    (gold.gold_daily_aggregates, gold.GOLD_DAILY_AGGREGATES_SQL),
    (gold.gold_hourly_timeseries, gold.GOLD_HOURLY_TIMESERIES_SQL),
    (gold.gold_condition_stats, gold.GOLD_CONDITION_STATS_SQL),
    (gold.gold_wind_vis_metrics, gold.GOLD_WIND_VIS_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(sql, d))
