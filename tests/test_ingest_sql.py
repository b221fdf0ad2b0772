"""Ingest jobs over the landed responses agree with DuckDB's JSON functions."""

import pytest

from stratus.jobs import ingest
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (ingest.parse_feed_a_responses, ingest.PARSE_FEED_A_RESPONSES_SQL),
    (ingest.parse_feed_b_responses, ingest.PARSE_FEED_B_RESPONSES_SQL),
    (ingest.split_failed_responses, ingest.SPLIT_FAILED_RESPONSES_SQL),
    (ingest.geocode_locations, ingest.GEOCODE_LOCATIONS_SQL),
    (ingest.retry_failed_chunks, ingest.RETRY_FAILED_CHUNKS_SQL),
    (ingest.replay_raw_archive, ingest.REPLAY_RAW_ARCHIVE_SQL),
    (ingest.backfill_feed_a, ingest.BACKFILL_FEED_A_SQL),
    (ingest.backfill_feed_b, ingest.BACKFILL_FEED_B_SQL),
    (ingest.increment_feed_a, ingest.INCREMENT_FEED_A_SQL),
    (ingest.increment_feed_b, ingest.INCREMENT_FEED_B_SQL),
    (ingest.landed_bronze_overlap, ingest.LANDED_BRONZE_OVERLAP_SQL),
    (ingest.lookback_ranges, ingest.LOOKBACK_RANGES_SQL),
    (ingest.chunk_week_ranges, ingest.CHUNK_WEEK_RANGES_SQL),
    (ingest.chunk_day_ranges, ingest.CHUNK_DAY_RANGES_SQL),
    (ingest.chunk_month_ranges, ingest.CHUNK_MONTH_RANGES_SQL),
    (ingest.resume_backfill_feed_b, ingest.RESUME_BACKFILL_FEED_B_SQL),
    (ingest.build_requests, ingest.BUILD_REQUESTS_SQL),
    (ingest.location_timezone_check, ingest.LOCATION_TIMEZONE_CHECK_SQL),
    (ingest.hourly_feed_lag, ingest.HOURLY_FEED_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    import os

    d = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(sql, d))
