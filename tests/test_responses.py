"""Parsing and quarantine of made-up provider responses, including malformed ones."""

import datetime as dt
import os
import tempfile

from stratus.jobs import ingest
from stratus.schemas import LANDED
from tests.compare import assert_same_rows, duck_rows, spark_rows

T = dt.datetime(2024, 6, 1, 12, 0, 0)

# All bodies below are made up for the test.
A_GOOD = ('{"cod":"200","cnt":2,"list":[{"dt":1717200000.0,"main":{"temp":290.15,"feels_like":289.0,'
          '"pressure":1013.0,"humidity":55,"temp_min":289.5,"temp_max":291.0},"wind":{"speed":3.5,"deg":180},'
          '"clouds":{"all":40},"weather":[{"id":800,"main":"Clear","description":"clear sky","icon":"01d"},'
          '{"id":701,"main":"Mist","description":"mist","icon":"50d"}],"rain":{"1h":0.25}},'
          '{"dt":1717203600,"main":{"temp":291.0},"wind":{"speed":1.0,"deg":90.0,"gust":null},'
          '"clouds":{"all":null},"weather":[]}]}')
A_NO_LIST = '{"cod":"200","message":"nothing"}'
A_EMPTY_LIST = '{"cod":"200","cnt":0,"list":[]}'
A_TRUNCATED = '{"cod":"200","list":[{"dt":1717200000,"main":{"temp":29'
B_GOOD = ('{"location":{"name":"X"},"forecast":{"forecastday":[{"date":"2024-06-01","hour":['
          '{"time_epoch":1717200000,"time":"2024-06-01 00:00","temp_c":17.0,"temp_f":62.6,"humidity":80.0,'
          '"condition":{"text":"Partly cloudy ","icon":"//x/116.png","code":1003.0},"uv":4.0},'
          '{"time_epoch":1717203600,"time":"2024-06-01 01:00","temp_f":61.0}]},{"date":"2024-06-02"}]}}')
B_NO_FORECAST = '{"location":{"name":"X"}}'
ERROR_BODY = '{"error":{"code":1006,"message":"No matching location found."}}'
GEO_GOOD = '{"zip":"75080","name":"Y","coord":{"lat":32.95,"lon":-96.73},"country":"US"}'
GEO_TEXT = '{"zip":"75080","name":"Y","coord":{"lat":"32.95","lon":-96.73},"country":"US"}'
GEO_NAN = '{"zip":"75082","name":"W","coord":{"lat":"NaN","lon":-96.73},"country":"US"}'

ROWS = [
    (1, "feed_a", 10, 100, {"start": "1", "end": "2"}, 200, A_GOOD, T),
    (2, "feed_a", 10, 100, {"start": "2", "end": "3"}, 200, A_NO_LIST, T),
    (3, "feed_a", 10, 100, {"start": "3", "end": "4"}, 200, A_EMPTY_LIST, T),
    (4, "feed_a", 10, 100, {"start": "4", "end": "5"}, 200, A_TRUNCATED, T),
    (5, "feed_a", 10, 100, {"start": "5", "end": "6"}, 429, ERROR_BODY, T),
    (6, "feed_b", 10, 100, {"q": "75080", "dt": "2024-06-01", "end_dt": "2024-06-02"}, 200, B_GOOD, T),
    (7, "feed_b", 10, 100, {"q": "75080", "dt": "2024-06-03", "end_dt": "2024-06-04"}, 200, B_NO_FORECAST, T),
    (8, "feed_b", 11, 100, {"q": "75081", "dt": "2024-06-01", "end_dt": "2024-06-02"}, 400, ERROR_BODY, T),
    (9, "geocode", 10, None, {"zip": "75080,us"}, 200, GEO_GOOD, T),
    (10, "geocode", 11, None, {"zip": "75081,us"}, 200, GEO_TEXT, T),
    (11, "feed_b", 11, 100, {"q": "75081", "dt": "2024-06-01", "end_dt": "2024-06-02"}, 200, "not json", T),
    (12, "geocode", 11, None, {"zip": "75081,us"}, 404, GEO_NAN, T + dt.timedelta(hours=1)),
    (13, "geocode", 12, None, {"zip": "75082,us"}, 200, GEO_NAN, T),
]


def _landed_dir(spark):
    d = tempfile.mkdtemp(prefix="landed-")
    spark.createDataFrame(ROWS, LANDED).write.parquet(os.path.join(d, "landed_responses.parquet"))
    spark.createDataFrame(
        [(10, "75080", "US", "Y", "America/Chicago", T), (11, "75081", "US", "Z", "America/Chicago", T),
         (12, "75082", "US", "W", "America/Chicago", T)],
        "location_id bigint, postal_code string, country string, place_name string, tz_name string, added_at timestamp",
    ).write.parquet(os.path.join(d, "locations.parquet"))
    return d


def test_reasons(spark):
    d = _landed_dir(spark)
    got = {r[0]: r[5] for r in spark_rows(ingest.split_failed_responses(spark, d))}
    assert got == {2: "no_records", 4: "malformed_json", 5: "http_status", 7: "no_records", 8: "http_status",
                   10: "no_records", 11: "malformed_json", 12: "http_status", 13: "no_records"}
    assert_same_rows(spark_rows(ingest.split_failed_responses(spark, d)), duck_rows(ingest.SPLIT_FAILED_RESPONSES_SQL, d))


def test_feed_a_records(spark):
    d = _landed_dir(spark)
    rows = spark_rows(ingest.parse_feed_a_responses(spark, d).orderBy("dt"))
    assert len(rows) == 2
    first, second = rows
    assert first[3] == 1717200000 and first[4] == 290.15 and first[6] == 1013
    assert first[14:18] == (800, "Clear", "clear sky", "01d") and first[18] == 0.25
    assert second[13] is None and second[14:18] == (None, None, None, None) and second[11] == 90
    assert_same_rows(rows, duck_rows(ingest.PARSE_FEED_A_RESPONSES_SQL, d))


def test_feed_b_hours(spark):
    d = _landed_dir(spark)
    rows = spark_rows(ingest.parse_feed_b_responses(spark, d).orderBy("time_epoch"))
    assert [r[3] for r in rows] == [1717200000, 1717203600]
    assert rows[0][6] == "Partly cloudy " and rows[0][8] == 1003 and rows[0][18] == 80
    assert rows[0][-2:] == ("2024-06-01 00:00", "2024-06-01")
    assert_same_rows(rows, duck_rows(ingest.PARSE_FEED_B_RESPONSES_SQL, d))


def test_geocode_rejects_only_the_failed_location(spark):
    d = _landed_dir(spark)
    got = sorted(spark_rows(ingest.geocode_locations(spark, d)))
    assert got == [(10, "75080", "US", 32.95, -96.73, True), (11, "75081", "US", None, None, False),
                   (12, "75082", "US", None, None, False)]


def test_lookups_are_planned_for_new_and_failed_locations(spark):
    d = _landed_dir(spark)
    new = spark.createDataFrame([(13, "75001 ", "us")], "location_id bigint, postal_code string, country string")
    new.write.mode("append").parquet(os.path.join(d, "locations.parquet"))
    got = sorted(spark_rows(ingest.plan_geocode_requests(spark, d)), key=lambda r: r[0])
    assert got == [(11, {"zip": "75081,US"}, 2, 404), (12, {"zip": "75082,US"}, 1, 200), (13, {"zip": "75001 ,us"}, 0, None)]


def test_retry_lists_requests_without_success(spark):
    d = _landed_dir(spark)
    got = sorted(spark_rows(ingest.retry_failed_chunks(spark, d)))
    keys = {(r[0], r[1], r[2]) for r in got}
    assert ("feed_a", 10, "end=5&start=4") in keys
    assert ("feed_b", 11, "dt=2024-06-01&end_dt=2024-06-02&q=75081") in keys
    for r in got:
        if r[2] == "dt=2024-06-01&end_dt=2024-06-02&q=75081":
            assert r[3] == 2
    assert_same_rows(got, duck_rows(ingest.RETRY_FAILED_CHUNKS_SQL, d))
