"""The scheduled run and its published tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from stratus.jobs import refresh, update
from stratus.jobs.gold import GOLD_DAILY_AGGREGATES_SQL
from tests.compare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_matches_sql_and_repeats(spark, data_root, folder, tmp_path):
    d, lasting = os.path.join(data_root, folder), str(tmp_path / "bronze")
    want = duck_rows(update.SCHEDULED_UPDATE_SQL, d)
    assert_same_rows(spark_rows(update.scheduled_update(spark, d, lasting)), want)
    first = spark.read.parquet(f"{lasting}/feed_a").count()
    assert_same_rows(spark_rows(update.scheduled_update(spark, d, lasting)), want)
    assert spark.read.parquet(f"{lasting}/feed_a").count() > first or folder == "odd"


def test_layers_are_readable_by_name_and_pruned_by_month(spark, small_dir):
    counts = dict(spark_rows(refresh.refresh_all_layers(spark, small_dir)))
    assert len(counts) == 7
    for name, rows in counts.items():
        assert spark.table(f"weather.{name}").count() == rows
    month = spark.table("weather.silver_joined").agg(F.max("month")).first()[0]
    one = spark.table("weather.silver_joined").where(F.col("month") == month)
    assert 0 < one.count() < counts["silver_joined"]
    assert len(one.inputFiles()) < len(spark.table("weather.silver_joined").inputFiles())


def _response(rid, seq, temps, status=200):
    """A made-up feed A answer whose records all describe one hour."""
    records = [{"dt": 1710201600, "main": {"temp": t, "feels_like": t, "pressure": 1013, "humidity": 50, "temp_min": t, "temp_max": t},
                "wind": {"speed": 1.0, "deg": 90}, "clouds": {"all": 10},
                "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}]} for t in temps]
    return (rid, "feed_a", 1, seq, {}, status, json.dumps({"list": records}), None)


def test_the_winner_among_copies_of_an_hour(spark, small_dir, tmp_path):
    """Largest stamp, then landed before stored, then the larger response, then its later hour."""
    stored = spark.read.parquet(f"{small_dir}/obs_feed_a.parquet").limit(1)
    stored = stored.withColumns({"location_id": F.lit(1).cast("long"), "ingest_seq": F.lit(7).cast("long"), "dt": F.lit(1710201600).cast("long")})
    b = spark.read.parquet(f"{small_dir}/obs_feed_b.parquet")
    answers = [
        (_response(5, 7, [280.0, 281.0]), _response(4, 7, [290.0]), _response(9, 7, [300.0], 500), 281.0),
        (_response(5, None, [280.0]), _response(6, 8, [282.0]), _response(7, 7, [283.0]), 282.0),
    ]
    for k, (*batch, kelvin) in enumerate(answers):
        d = tmp_path / str(k)
        stored.write.parquet(str(d / "obs_feed_a.parquet"))
        b.limit(0).write.parquet(str(d / "obs_feed_b.parquet"))
        schema = "response_id long, feed string, location_id long, ingest_seq long, params map<string,string>, status int, body string, fetched_at timestamp"
        spark.createDataFrame(batch, schema).write.parquet(str(d / "landed_responses.parquet"))
        assert update.scheduled_update(spark, str(d)).count() == 0  # feed B has nothing
        silver = spark.table("weather.silver_feed_a").select("main_temp").collect()
        assert [r[0] for r in silver] == [round((kelvin - 273.15) * 9 / 5 + 32, 2)]


def test_without_landed_hours_the_report_is_the_stored_one(spark, small_dir, tmp_path):
    for name in ("obs_feed_a", "obs_feed_b", "landed_responses"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (rows.where("status != 200") if name == "landed_responses" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(spark_rows(update.scheduled_update(spark, str(tmp_path))), duck_rows(GOLD_DAILY_AGGREGATES_SQL, small_dir))
