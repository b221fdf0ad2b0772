"""Quality and analytics jobs agree with independent DuckDB SQL over the same inputs."""

import os

import pytest

from stratus.jobs import analytics as an
from stratus.jobs import quality as qa
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (qa.high_watermark, qa.HIGH_WATERMARK_SQL),
    (qa.duplicate_load_report, qa.DUPLICATE_LOAD_REPORT_SQL),
    (qa.conflicting_revisions, qa.CONFLICTING_REVISIONS_SQL),
    (qa.missing_hours_report, qa.MISSING_HOURS_REPORT_SQL),
    (qa.feed_coverage_daily, qa.FEED_COVERAGE_DAILY_SQL),
    (qa.table_shapes, qa.TABLE_SHAPES_SQL),
    (qa.duplicate_locations, qa.DUPLICATE_LOCATIONS_SQL),
    (an.extreme_hours, an.EXTREME_HOURS_SQL),
    (an.temperature_anomaly, an.TEMPERATURE_ANOMALY_SQL),
    (an.daily_wind_dir_mode, an.DAILY_WIND_DIR_MODE_SQL),
    (an.monthly_climate_rollup, an.MONTHLY_CLIMATE_ROLLUP_SQL),
    (an.degree_days, an.DEGREE_DAYS_SQL),
    (an.hottest_locations_per_day, an.HOTTEST_LOCATIONS_PER_DAY_SQL),
    (an.current_conditions, an.CURRENT_CONDITIONS_SQL),
    (an.wind_rose, an.WIND_ROSE_SQL),
    (an.condition_transitions, an.CONDITION_TRANSITIONS_SQL),
    (an.rolling_24h_precip, an.ROLLING_24H_PRECIP_SQL),
    (an.fill_short_gaps, an.FILL_SHORT_GAPS_SQL),
    (an.storm_episodes, an.STORM_EPISODES_SQL),
    (an.outlier_readings, an.OUTLIER_READINGS_SQL),
    (an.local_time_labels, an.LOCAL_TIME_LABELS_SQL),
    (an.preview_earliest_hours, an.PREVIEW_EARLIEST_HOURS_SQL),
    (an.feed_temperature_bias, an.FEED_TEMPERATURE_BIAS_SQL),
    (an.feed_disagreement_by_condition, an.FEED_DISAGREEMENT_BY_CONDITION_SQL),
    (qa.stale_locations, qa.STALE_LOCATIONS_SQL),
    (an.daily_feed_agreement, an.DAILY_FEED_AGREEMENT_SQL),
    (an.condition_hours_by_month, an.CONDITION_HOURS_BY_MONTH_SQL),
    (an.seasonal_feed_bias, an.SEASONAL_FEED_BIAS_SQL),
    (qa.feed_outage_days, qa.FEED_OUTAGE_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(sql, d))
