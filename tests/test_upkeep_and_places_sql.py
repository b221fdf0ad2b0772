"""Upkeep and place reports agree with independent DuckDB SQL over the same inputs."""

import os

import pytest
from pyspark.sql import functions as F

from stratus.jobs import ingest, places, upkeep
from stratus.session import stored
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (upkeep.compact_bronze, upkeep.COMPACT_BRONZE_SQL),
    (upkeep.undo_last_load, upkeep.UNDO_LAST_LOAD_SQL),
    (upkeep.merge_registrations, upkeep.MERGE_REGISTRATIONS_SQL),
    (upkeep.restated_monthly_close, upkeep.RESTATED_MONTHLY_CLOSE_SQL),
    (upkeep.load_size_trend, upkeep.LOAD_SIZE_TREND_SQL),
    (places.todays_weather, places.TODAYS_WEATHER_SQL),
    (places.neighbour_check, places.NEIGHBOUR_CHECK_SQL),
    (ingest.plan_geocode_requests, ingest.PLAN_GEOCODE_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(sql, d))


def test_rows_drawn_from_a_large_table_are_known_to_be_few(spark):
    few = spark.range(10**7).groupBy((F.col("id") % 3).alias("k")).agg(F.max("id").alias("last"))
    sizes = [int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for df in (few, stored(few))]
    assert sizes[0] > 10 << 20 > sizes[1]
