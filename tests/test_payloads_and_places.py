"""Payload fields, neighbours, revised months and load sizes on small rows made up for the tests."""

import datetime as dt
import json
import math
import statistics
import os
from collections import defaultdict

import pytest

from stratus.jobs import ingest, upkeep
from stratus.plans import places as P
from stratus.plans import silver as S
from stratus.plans.payloads import payload_field_drift
from stratus.plans.quality import load_sizes
from stratus.plans.restated import restated_figures
from stratus.schemas import BRONZE_A, BRONZE_A_COLUMNS, BRONZE_B, BRONZE_B_COLUMNS, LANDED
from tests.compare import assert_same_rows, spark_rows
from tests.test_hand_worked import _a, _b

DECLARED = {"feed_a": BRONZE_A_COLUMNS, "feed_b": BRONZE_B_COLUMNS}


def _walk(feed, element):
    """Every field and JSON type of one element."""
    stack = [("", element)]
    while stack:
        name, value = stack.pop()
        if feed == "feed_a" and name == "weather" and isinstance(value, list):
            if not value:
                continue
            value = value[0]
        if isinstance(value, dict):
            stack += [(f"{name}_{k}" if name else k, v) for k, v in value.items()]
        else:
            kind = {bool: "boolean", str: "string", list: "array", type(None): "null"}.get(type(value), "number")
            yield name, kind


def _drift(rows):
    count, kinds = defaultdict(int), defaultdict(set)
    for feed, status, body in rows:
        try:
            body = json.loads(body)
            if feed == "feed_a":
                elements = body["list"]
            else:
                elements = [h for d in body["forecast"]["forecastday"] for h in d.get("hour", [])]
        except (ValueError, KeyError, TypeError):
            continue
        if status == 200 and feed in DECLARED:
            for element in elements:
                fields = list(_walk(feed, element))
                for name in {n for n, _ in fields}:
                    count[feed, name] += 1
                for name, kind in fields:
                    kinds[feed, name].add(kind)
    declared = {(f, n) for f, columns in DECLARED.items() for n, _ in columns if n not in ("location_id", "ingest_seq")}
    return {(*k, k in declared, count[k], ",".join(sorted(kinds[k]))) for k in declared | set(count)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_fields_of_landed_responses(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{d}/landed_responses.parquet").select("feed", "status", "body").collect()
    assert set(spark_rows(ingest.payload_field_drift(spark, d))) == _drift(rows)


def test_payload_fields_at_any_depth(spark):
    bodies = [
        ("feed_a", {"list": [
            {"dt": 1, "Dt": "x", "main": {"temp": None, "deep": {"er": {"still": True}}}, "weather": [], "rain": {"1h": 0.5}},
            {"dt": 2.5, "main": {"temp": 1}, "main_temp": "twice", "weather": [{"id": 1}, {"other": 2}], "tags": [{"a": 1}]},
        ]}),
        ("feed_b", {"forecast": {"forecastday": [{"hour": [{"time_epoch": 1, "condition": {"text": "Sunny"}}]}, {"date": "none"}]}}),
        ("feed_a", {"list": {}}),
    ]
    rows = [(k, f, 1, 1, {}, 200, json.dumps(b), dt.datetime(2025, 1, 1)) for k, (f, b) in enumerate(bodies)]
    got = {r[:2]: r[2:] for r in spark_rows(payload_field_drift(spark.createDataFrame(rows, LANDED)))}
    assert {(*k, *v) for k, v in got.items()} == _drift([(f, 200, json.dumps(b)) for f, b in bodies])
    assert got["feed_a", "main_temp"] == (True, 2, "null,number,string")
    assert got["feed_a", "Dt"] == (False, 1, "string") and got["feed_a", "main_deep_er_still"] == (False, 1, "boolean")
    assert got["feed_a", "wind_speed"] == (True, 0, "")


def test_neighbours_across_the_meridian_and_at_the_pole(spark):
    spots = [(1, 0.0, 179.5), (2, 0.0, -179.5), (3, 0.0, 170.0), (4, 89.5, 0.0), (5, 89.5, 180.0), (6, 0.0, 179.5), (7, None, None)]
    places = spark.createDataFrame([(*s, s[1] is not None) for s in spots], "location_id long, lat double, lon double, resolved boolean")
    hours = [(k, 0, 10.0 * k) for k in range(1, 8)] + [(1, 3600, 5.0)]
    got = P.neighbour_check(spark.createDataFrame(hours, "location_id long, time_unix long, Temp double"), places)
    assert set(spark_rows(got)) == {
        (1, 0, 10.0, 2, 40.0, -30.0), (2, 0, 20.0, 2, 35.0, -15.0), (6, 0, 60.0, 2, 15.0, 45.0), (3, 0, 30.0, 0, None, None),
        (4, 0, 40.0, 1, 50.0, -10.0), (5, 0, 50.0, 1, 40.0, 10.0), (1, 3600, 5.0, 0, None, None),
    }


def test_close_neighbours_do_not_become_rows(spark):
    # Made-up places around one point, which lie in several blocks and have up to 79 neighbours.
    spots = [(k, 33.0 + k % 9 / 2, 17.0 + k % 13 / 2) for k in range(80)]
    temps = {(k, 3600 * hour): float(k * 37 % 101 + hour) for k in range(80) for hour in range(30) if (k + hour) % 4}
    places = spark.createDataFrame([(*s, True) for s in spots], "location_id long, lat double, lon double, resolved boolean")
    got = P.neighbour_check(spark.createDataFrame([(*k, t) for k, t in temps.items()], "location_id long, time_unix long, Temp double"), places)

    def km(a, b):
        (_, lat, lon), (_, lat2, lon2) = ((k, math.radians(x), math.radians(y)) for k, x, y in (a, b))
        h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    near = {a[0]: [b[0] for b in spots if b != a and km(a, b) <= 250] for a in spots}
    want = []
    for (k, time), temp in temps.items():
        others = [temps[n, time] for n in near[k] if (n, time) in temps]
        middle = statistics.median(others) if others else None
        want.append((k, time, temp, len(others), middle, temp - middle if others else None))
    assert_same_rows(spark_rows(got), want)
    assert "neighbour#" not in got._jdf.queryExecution().sparkPlan().toString()  # no join with pairs


JAN31, FEB1 = 1738281600, 1738368000  # 2025, 00:00 UTC


def test_figures_restated_after_the_close(spark):
    a = [_a(1, JAN31 + 9, t, 283.15, 283.15, 10) for t in (JAN31, JAN31 + 3600)] + [_a(1, FEB1 + 99, FEB1, 283.15, 283.15, 10)]
    b = [_b(1, JAN31 + 9, JAN31, 50.0, "Sunny", 10.0), _b(1, FEB1 + 99, FEB1, 50.0, "Sunny", 10.0)]
    later = [_b(1, FEB1, JAN31 + 3600, 50.0, "Sunny", 12.0)]  # at the close, so no longer in it
    frames = spark.createDataFrame(a, BRONZE_A), spark.createDataFrame(b, BRONZE_B)
    assert spark_rows(restated_figures(*frames)) == []
    day = dt.date(2025, 1, 31)
    want = {(1, day, "total_precip_in", 0.1, 0.2), (1, day, "max_gust_mph", 10.0, 12.0)}
    for copies in (later, later * 2):
        assert set(spark_rows(restated_figures(frames[0], spark.createDataFrame(b + copies, BRONZE_B)))) == want


def test_load_sizes_by_hand(spark):
    start = 1738281600
    hours = [(start + 3600 * k) for k in range(3)]
    a = [_a(1, hours[2] + 60, t, 280.0, 280.0, 1) for t in hours]
    # Planned from five days before hour 2 to hour 5; holds hours 2 and 4, one of them twice.
    a += [_a(1, hours[2] + 3 * 3600 + 5, t, 280.0, 280.0, 1) for t in (hours[2], hours[2], start + 4 * 3600)]
    got = load_sizes(spark.createDataFrame(a, BRONZE_A), spark.createDataFrame([], BRONZE_B))
    monday = dt.date(2025, 1, 27)
    assert set(spark_rows(got)) == {("feed_a", monday, hours[2] + 60, 3, 3, 0, 0), ("feed_a", monday, hours[2] + 10805, 3, 2, 5 * 24 + 4, 2)}


def test_compacting_keeps_silver_and_repeats(spark, small_dir, tmp_path):
    first = spark_rows(upkeep.compact_bronze(spark, small_dir))
    for feed, silver in (("feed_a", S.silver_feed_a), ("feed_b", S.silver_feed_b)):
        compact = spark.table(f"weather.bronze_{feed}").drop("month")
        compact.write.parquet(str(tmp_path / f"obs_{feed}.parquet"))
        before = spark.read.parquet(f"{small_dir}/obs_{feed}.parquet")
        assert compact.columns == before.columns and compact.count() < before.count()
        assert_same_rows(spark_rows(silver(compact)), spark_rows(silver(before)))
    assert_same_rows(spark_rows(upkeep.compact_bronze(spark, str(tmp_path))), first)


def _stored(spark, folder, a, b, places):
    spark.createDataFrame(a, BRONZE_A).write.parquet(str(folder / "obs_feed_a.parquet"))
    spark.createDataFrame(b, BRONZE_B).write.parquet(str(folder / "obs_feed_b.parquet"))
    spark.createDataFrame(places, "location_id long, postal_code string, country string").write.parquet(str(folder / "locations.parquet"))
    return str(folder)


def test_undone_loads_can_be_restored(spark, tmp_path):
    a = [_a(1, 5, JAN31, 283.15, 283.15, 10), _a(1, 6, JAN31, 303.15, 303.15, 10), _a(1, 6, JAN31 + 3600, 303.15, 303.15, 10)]
    b = [_b(1, seq, t, 50.0, "Sunny", 10.0) for seq, t in ((5, JAN31), (5, JAN31 + 3600), (6, FEB1))]
    folder = _stored(spark, tmp_path, a, b + b[-1:], [(1, "x", "US")])
    assert [r[2:4] for r in spark_rows(upkeep.undo_last_load(spark, folder))] == [(50.0, 50.0)]
    for feed, stored in (("a", a), ("b", b + b[-1:])):
        parts = [spark.table(f"weather.{part}_feed_{feed}").drop("month") for part in ("bronze", "withdrawn")]
        assert [p.count() for p in parts] == {"a": [1, 2], "b": [2, 2]}[feed]
        assert_same_rows(spark_rows(parts[0].unionByName(parts[1])), stored)


def test_places_registered_twice_become_one(spark, tmp_path):
    a = [_a(3, 5, JAN31, 283.15, 283.15, 10), _a(7, 5, JAN31, 303.15, 303.15, 10), _a(9, 5, JAN31, 283.15, 283.15, 10)]
    b = [_b(7, 5, JAN31, 50.0, "Sunny", 10.0)]
    folder = _stored(spark, tmp_path, a, b, [(3, "m1 a", "CA"), (7, " M1A ", "ca"), (9, "M1B", "CA")])
    # Feed A of the first registration meets feed B of the second.
    assert [r[:3] for r in spark_rows(upkeep.merge_registrations(spark, folder))] == [(3, dt.date(2025, 1, 31), 50.0)]
    assert spark_rows(spark.table("weather.merged_registrations")) == [(7, 3)]
    assert sorted(r[0] for r in spark_rows(spark.table("weather.locations"))) == [3, 9]
    assert sorted(r[0] for r in spark_rows(spark.table("weather.bronze_feed_a"))) == [3, 9]
