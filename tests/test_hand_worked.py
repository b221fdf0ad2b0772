"""A hand-worked example from bronze to gold: every expected value below was computed
by hand from the rows (all made up for the test)."""

import datetime as dt

from stratus.plans import gold as G
from stratus.plans import silver as S
from stratus.schemas import BRONZE_A, BRONZE_B
from tests.compare import spark_rows

T0 = 1710201600  # 2024-03-12 00:00 UTC
T1 = T0 + 3600


def _a(loc, seq, t, temp, feels, clouds):
    return (loc, seq, t, temp, feels, 1013, 50, temp, temp + 1.0, 1.0, 90, None, clouds, 800, "Clear",
            "clear sky", "01d")


def _b(loc, seq, t, temp_f, cond, gust):
    return (loc, seq, t, 11.1, temp_f, cond, "//icon", 1000, 5.0, 8.0, 100, "E", 1016.0, 30.0, 2.5, 0.1, 0.0,
            40, 0, 10.0, 50.0, 10.0, 11.0, 1.0, 20, 0, 16.0, 10.0, gust, 16.0, 5.0)


def test_bronze_to_gold_by_hand(spark):
    bronze_a = spark.createDataFrame([
        _a(1, 100, T0, 273.15, 272.15, 10),
        _a(1, 200, T0, 283.15, 281.15, 10),   # later load wins: 50.0 F, feels 46.4 F
        _a(1, 200, T0, 283.15, 281.15, 10),   # exact repeat
        _a(1, 100, T1, 280.0, 280.0, None),   # cloud cover missing: hour not complete
    ], BRONZE_A)
    bronze_b = spark.createDataFrame([
        _b(1, 150, T0, 52.0, "Sunny", 10.0),
        _b(1, 150, T1, 45.0, "Sunny ", 60.0),
    ], BRONZE_B)

    sa = S.silver_feed_a(bronze_a)
    a0 = [r for r in spark_rows(sa) if r[1] == T0][0]
    # 283.15 K -> 50.0 F; 281.15 K -> 46.4 F; 1013 hPa -> 29.91389 -> 29.91 inHg; 1 m/s -> 2.24 mph
    assert a0[2:8] == (50.0, 46.4, 29.91, 50, 50.0, 51.8)
    assert a0[8] == 2.24
    sb = S.silver_feed_b(bronze_b)
    labels = sorted((r[1], r[-3], r[-2], r[-1]) for r in spark_rows(sb))
    assert labels == [(T0, "2024-03-12 00", "2024-03-12", "00"), (T1, "2024-03-12 01", "2024-03-12", "01")]

    joined = S.reconcile_complete(sa, sb)
    rows = spark_rows(joined)
    assert len(rows) == 1
    j = rows[0]
    assert j[0] == 1 and j[1] == "Sunny" and j[12] == "2024-03-12 00"
    assert j[14:] == (51.0, 48.2, 29.955)

    daily = spark_rows(G.daily_aggregates(joined))
    assert daily == [(1, dt.date(2024, 3, 12), 51.0, 51.0, 51.0, 0.1, 0.0, 5.0, 48.2, 29.955, 10.0)]
    cond = spark_rows(G.condition_stats(joined))
    assert cond == [(1, dt.date(2024, 3, 12), "Sunny", 1, 20.0, 0.0, 0)]
    wind = spark_rows(G.wind_vis_metrics(joined))
    assert wind == [(1, dt.datetime(2024, 3, 12, 0, 0), 0.0, "E", 10.0, 10.0)]
    hourly = spark_rows(G.hourly_timeseries(joined))
    assert hourly == [(1, dt.date(2024, 3, 12), 0, 51.0, 48.2, 0.1, "E", 10.0, 0, "Sunny")]

    full = {r[1]: r for r in spark_rows(S.blend_all_measures(sa, sb))}
    # Hour T1: feed A 280.0 K -> 44.33 F blended with 45.0 F; feed B's text kept as sent.
    assert abs(full[T1][15] - (44.33 + 45.0) / 2) < 1e-9 and full[T1][2] == "Sunny "
