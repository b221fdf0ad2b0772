"""Fetching through a transport on executors, then parsing what was fetched; SQL over a
temporary view."""

import json

from pyspark.sql import functions as F

from stratus.jobs._io import table_path
from stratus.jobs.ingest import archive_raw, increment_feed_a
from stratus.sources.fetch import fetch_responses
from stratus.sources.responses import parse_feed_a, split_failed_responses
from stratus.sources.tables import append_rows, query_temp_view
from tests.compare import spark_rows


def made_up_transport(feed, params, timeout_s):
    """Answers like a provider would; all values are made up for the test."""
    if params.get("lat") == "0.0":
        raise ConnectionError("no route to host")
    start, end = int(params["start"]), int(params["end"])
    records = [{"dt": t, "main": {"temp": 280.0 + (t - start) / 3600, "pressure": 1013.0, "humidity": 50},
                "wind": {"speed": 2.0, "deg": 90}, "clouds": {"all": 10},
                "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}]}
               for t in range(start, end + 1, 3600)]
    return 200, json.dumps({"cod": "200", "cnt": len(records), "list": records})


def test_fetch_then_parse(spark):
    reqs = spark.createDataFrame(
        [("feed_a", 1, {"lat": "32.9", "lon": "-96.7", "type": "hour", "start": "0", "end": "7200"}),
         ("feed_a", 2, {"lat": "0.0", "lon": "0.0", "type": "hour", "start": "0", "end": "3600"})],
        "feed string, location_id bigint, params map<string,string>",
    )
    landed = fetch_responses(reqs, made_up_transport, ingest_seq=77, parallelism=2, pause_s=0).cache()
    assert landed.count() == 2
    rows = sorted(spark_rows(parse_feed_a(landed).select("location_id", "ingest_seq", "dt", "main_pressure")))
    assert rows == [(1, 77, 0, 1013), (1, 77, 3600, 1013), (1, 77, 7200, 1013)]
    failed = spark_rows(split_failed_responses(landed).select("location_id", "status", "reason"))
    assert failed == [(2, 0, "http_status")]
    ids = [r[0] for r in spark_rows(landed.select("response_id"))]
    again = [r[0] for r in spark_rows(fetch_responses(reqs, made_up_transport, 77, 2, 0).select("response_id"))]
    assert sorted(ids) == sorted(again) and len(set(ids)) == 2


def test_sql_over_a_temp_view(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 1.0)], "location_id bigint, v double")
    out = query_temp_view(df, "readings", "SELECT location_id, avg(v) AS m FROM readings GROUP BY 1")
    assert sorted(spark_rows(out.orderBy(F.col("location_id")))) == [(1, 3.0), (2, 1.0)]


def test_catalog_table_round_trip(spark, tmp_path):
    from stratus.sources.tables import create_namespace, overwrite_table, read_table

    create_namespace(spark, "weather_test")
    df = spark.createDataFrame([(1, "a"), (2, None)], "location_id bigint, note string")
    overwrite_table(df, "weather_test.notes", path=str(tmp_path / "notes"))
    overwrite_table(df.limit(1), "weather_test.notes", path=str(tmp_path / "notes"))
    assert spark_rows(read_table(spark, "weather_test.notes")) == [(1, "a")]
    spark.catalog.setCurrentDatabase("default")


def test_appends_leave_each_others_unfinished_files(spark, tmp_path):
    path, df = tmp_path / "archive", spark.createDataFrame([(1, "a"), (2, "b")], "location_id bigint, feed string")
    # Made up: what another load, still running, has written so far.
    other = path / "_temporary" / "0" / "_temporary" / "attempt_of_another_load"
    other.mkdir(parents=True)
    append_rows(df, str(path), ["feed"])
    append_rows(df, str(path), ["feed"])
    assert other.is_dir()
    assert sorted(spark_rows(spark.read.parquet(str(path)))) == [(1, "a"), (1, "a"), (2, "b"), (2, "b")]


def test_increment_fetches_its_plan(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/obs_feed_a.parquet")
    last = before.agg(F.max("ingest_seq")).first()[0]
    after = increment_feed_a(spark, small_dir, as_of="2025-03-12 00:00:00", transport=made_up_transport, pause_s=0)
    new = after.where(F.col("ingest_seq") == max(last + 1, 1741737600))  # the run's second
    plan = spark.read.parquet(table_path(spark, "requests_feed_a"))
    start, end = (F.col("params")[c].cast("long") for c in ("start", "end"))
    hours = plan.select(F.sum(F.floor((end - start) / 3600) + 1)).first()[0]
    assert hours > 0 and new.count() == hours
    assert after.count() == before.count() + hours


def test_archived_bodies_take_little_space(spark, tmp_path):
    # Made-up responses: distinct hours under the same field names.
    hour = F.expr("transform(sequence(1, 200), k -> struct(id * 999983 + k * 3600 as dt, struct(hash(id, k) as temp, k % 90 as humidity) as main))")
    raw = spark.range(300).select(F.col("id").alias("response_id"), F.lit("feed_a").alias("feed"), F.to_json(F.struct(hour.alias("list"))).alias("body"))
    archive_raw(raw, str(tmp_path / "archive"))
    raw.write.parquet(str(tmp_path / "plain"))
    archived, plain = (sum(f.stat().st_size for f in (tmp_path / d).rglob("*.parquet")) for d in ("archive", "plain"))
    assert archived < 0.7 * plain
