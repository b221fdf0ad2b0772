"""Rules of the reports, gaps, loads and refreshes on small tables.  All rows are made up
for the tests, and every expected value was worked out by hand."""

import datetime as dt
import os
import tempfile

from stratus.jobs import ingest, refresh
from stratus.operators.ranges import plain_decimal
from stratus.plans import analytics as A
from stratus.plans import gold as G
from stratus.plans import loads, quality
from stratus.plans import models as M
from stratus.plans import silver as S
from stratus.schemas import BRONZE_A, BRONZE_B, LANDED
from stratus.sources import responses as resp
from tests.compare import spark_rows

T0 = 1710201600  # 2024-03-12 00:00 UTC
HOUR, DAY = 3600, 86400


def _a(loc, t, seq=100, temp=280.0):
    return (loc, seq, t, temp, temp, 1013, 50, temp, temp, 1.0, 90, None, 10, 800, "Clear", "clear sky", "01d")


def _b(loc, t, seq=100, temp=45.0, precip=0.0, gust=10.0, text="Sunny", cloud=0):
    return (loc, seq, t, 7.2, temp, text, "//icon", 1000, 5.0, 8.0, 100, "E", 1016.0, 30.0, 2.5, precip, 0.0,
            40, cloud, 7.0, temp, 7.0, 7.0, 1.0, 20, 0, 16.0, 10.0, gust, 16.0, 5.0)


def _bronze(spark, a, b):
    return spark.createDataFrame(a, BRONZE_A), spark.createDataFrame(b, BRONZE_B)


def test_sums_keep_every_digit(spark):
    a, b = _bronze(spark, [_a(1, T0 + h * HOUR) for h in range(3)], [_b(1, T0 + h * HOUR, precip=0.00004) for h in range(3)])
    row = G.daily_aggregates(S.reconcile_complete(S.silver_feed_a(a), S.silver_feed_b(b))).first()
    assert abs(row.total_precip_in - 0.00012) < 1e-15


def test_gaps_ignore_rows_off_the_hour(spark):
    times = [T0, T0 + HOUR + 1800, T0 + 3 * HOUR, T0 + 5 * HOUR + 60]
    a, b = _bronze(spark, [_a(1, t) for t in times], [])
    assert sorted(spark_rows(quality.missing_hours(a, b))) == [
        ("feed_a", 1, T0 + HOUR, T0 + 2 * HOUR, 2),
        ("feed_a", 1, T0 + 4 * HOUR, T0 + 5 * HOUR, 2),
    ]


def test_episodes_need_hours_in_a_row(spark):
    times = [T0, T0 + HOUR + 1800, T0 + 2 * HOUR, T0 + 3 * HOUR]
    silver = S.silver_feed_b(spark.createDataFrame([_b(1, t, precip=0.1) for t in times], BRONZE_B))
    got = sorted((r.start_epoch, r.end_epoch, r.hours) for r in A.storm_episodes(silver).collect())
    assert got == [(T0, T0, 1), (T0 + HOUR + 1800, T0 + HOUR + 1800, 1), (T0 + 2 * HOUR, T0 + 3 * HOUR, 2)]


def _landed(spark, bodies, feed="feed_a", params=None):
    when = dt.datetime(2024, 3, 13)
    rows = [(k, feed, 1, 100, (params or [{}] * len(bodies))[k], 200, x, when) for k, x in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED)


def test_bad_responses_do_not_stop_the_others(spark):
    good = '{"list":[{"dt":%d,"main":{"temp":280.0,"pressure":1013}}]}' % T0
    odd = '{"list":[{"dt":%d,"main":{"temp":281.0,"pressure":"NaN"}}]}' % (T0 + HOUR)
    landed = _landed(spark, [good, good + " oops", '{"list":[]}, {}', odd, None])
    assert sorted((r.response_id, r.reason) for r in resp.split_failed_responses(landed).collect()) == [
        (1, "malformed_json"), (2, "malformed_json"), (4, "malformed_json")]
    assert sorted((r.response_id, r.main_pressure) for r in resp.parse_feed_a(landed).collect()) == [(0, 1013), (3, None)]


def test_unreadable_request_dates_are_fetched_again(spark):
    locations = spark.createDataFrame([(1, "x")], "location_id bigint, postal_code string")
    body = '{"forecast":{"forecastday":[]}}'
    landed = _landed(spark, [body, body], "feed_b", [{"dt": "soon", "end_dt": "later"}, {"dt": "2024-03-10", "end_dt": "2024-04-09"}])
    left = loads.resume_backfill_feed_b(locations, landed, dt.date(2024, 3, 10), dt.date(2024, 5, 1))
    assert [str(r.chunk_start) for r in left.collect()] == ["2024-04-10"]


def test_coordinates_have_no_exponent(spark):
    df = spark.createDataFrame([(0.0005,), (-12.25,), (7.0,)], "x double")
    assert [r[0] for r in df.select(plain_decimal(df.x)).collect()] == ["0.0005", "-12.25", "7.0"]


def test_outage_of_a_silent_feed(spark):
    added = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 13, 5)
    locations = spark.createDataFrame([(1, added[0]), (2, added[1])], "location_id bigint, added_at timestamp")
    a, b = _bronze(spark, [_a(1, T0), _a(9, T0), _a(1, T0 + DAY)], [_b(1, T0)])
    got = {(r.feed, r.date.day): (r.locations_registered, r.locations_reporting, r.outage_share)
           for r in quality.feed_outage_days(locations, a, b).collect()}
    assert got == {("feed_a", 12): (1, 1, 0.0), ("feed_b", 12): (1, 1, 0.0), ("feed_a", 13): (2, 1, 0.5), ("feed_b", 13): (2, 0, 1.0)}


def test_refresh_removes_a_day_that_lost_its_hours(spark):
    daily = os.path.join(tempfile.mkdtemp(prefix="daily-"), "t")
    old_a, b = _bronze(spark, [_a(1, T0), _a(1, T0 + DAY)], [_b(1, T0), _b(1, T0 + DAY)])
    refresh.overwrite_path(refresh.daily_from_bronze(old_a, b), daily, partition_by=["date"])
    # The later load withdraws the temperature, so the day's only hour is no longer complete.
    new = spark.createDataFrame([_a(1, T0, seq=200, temp=None)], BRONZE_A)
    refresh.refresh_daily(old_a.unionByName(new), b, new, b.limit(0), daily)
    assert [str(r.date) for r in refresh.read_partitioned(spark, daily, refresh.DAILY_DDL).collect()] == ["2024-03-13"]


def test_every_location_is_forecast_from_its_latest_hour(spark):
    rows = [(1, T0 + h * HOUR, 50.0 + h % 24) for h in range(60)] + [(2, T0, 40.0), (2, T0 + 5 * HOUR, 42.0)]
    hours = spark.createDataFrame(rows, "location_id bigint, time_unix bigint, Temp double")
    got = {r.location_id: r.base_time_unix for r in M.next_hour_temp_forecast(hours).collect()}
    assert got == {1: T0 + 59 * HOUR, 2: T0 + 5 * HOUR}


def test_every_feed_a_hour_gets_a_condition(spark):
    b = [_b(1, T0 + h * HOUR, text=("Sunny", "sunny ", "Rain")[h % 3], cloud=90 * (h % 3 == 2)) for h in range(60)]
    lone = _a(1, T0 + 100 * HOUR)
    lone = (*lone[:12], None, *lone[13:])  # without cloud cover
    bronze_a, bronze_b = _bronze(spark, [lone], b)
    got = M.condition_from_measures(S.silver_feed_a(bronze_a), S.silver_feed_b(bronze_b)).collect()
    assert len(got) == 1 and got[0].predicted_condition in ("Sunny", "Rain")


def test_archive_keeps_every_response(spark, small_dir):
    landed = spark.read.parquet(os.path.join(small_dir, "landed_responses.parquet"))
    assert ingest.archive_raw_responses(spark, small_dir).count() == landed.count()
