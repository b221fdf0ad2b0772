"""Properties: blends are symmetric, dedup is idempotent, chunks tile their ranges,
loading a batch twice changes no report, and no job evaluates Python per row."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions import blend
from stratus.jobs import analytics, gold, ingest, quality, silver
from stratus.operators import ranges as R
from stratus.operators.dedup import latest_per_key
from stratus.plans import gold as G
from stratus.plans import silver as S
from tests.compare import assert_same_rows, spark_rows

readings = st.one_of(st.none(), st.just(float("nan")), st.floats(-100, 150, allow_nan=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(readings, readings), min_size=1, max_size=40))
def test_blend_is_symmetric(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double")
    for ab, ba in df.select(blend(F.col("a"), F.col("b")), blend(F.col("b"), F.col("a"))).collect():
        assert (ab is None and ba is None) or (math.isnan(ab) and math.isnan(ba)) or ab == ba


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5), st.integers(1, 4), st.integers(0, 9)),
                min_size=1, max_size=60))
def test_dedup_is_idempotent_and_keeps_the_latest(spark, rows):
    df = spark.createDataFrame(rows, "loc int, hour int, seq int, v int")
    once = latest_per_key(df, ["loc", "hour"], [F.col("seq").desc(), F.col("v")])
    twice = latest_per_key(once, ["loc", "hour"], [F.col("seq").desc(), F.col("v")])
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))
    best = {}
    for loc, hour, seq, v in rows:
        key = (loc, hour)
        if key not in best or (seq, -v) > (best[key][0], -best[key][1]):
            best[key] = (seq, v)
    assert sorted(spark_rows(once)) == sorted((k[0], k[1], s, v) for k, (s, v) in best.items())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 90 * 86400), st.integers(-86400, 90 * 86400)), min_size=1, max_size=8))
def test_week_chunks_tile_each_range(spark, spans):
    base = int(dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc).timestamp())
    rows = [(i, dt.datetime.fromtimestamp(base + s, dt.timezone.utc).replace(tzinfo=None),
             dt.datetime.fromtimestamp(base + s + d, dt.timezone.utc).replace(tzinfo=None))
            for i, (s, d) in enumerate(spans)]
    df = spark.createDataFrame(rows, "location_id bigint, range_start timestamp, range_end timestamp")
    chunks = spark_rows(R.chunk_week_ranges(df))
    for i, (s, d) in enumerate(spans):
        mine = sorted((c[1], c[2], c[3]) for c in chunks if c[0] == i)
        if d <= 0:
            assert mine == []
            continue
        assert mine[0][1] == base + s and mine[-1][2] == base + s + d
        for k, (no, a, b) in enumerate(mine):
            assert no == k and 0 < b - a <= 7 * 86400
            if k:
                assert a == mine[k - 1][2]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 200), st.integers(-3, 200)), min_size=1, max_size=8))
def test_day_chunks_partition_each_date_range(spark, spans):
    day0 = dt.date(2024, 3, 12)
    rows = [(i, dt.datetime.combine(day0 + dt.timedelta(days=s), dt.time(5)),
             dt.datetime.combine(day0 + dt.timedelta(days=s + d), dt.time(1))) for i, (s, d) in enumerate(spans)]
    df = spark.createDataFrame(rows, "location_id bigint, range_start timestamp, range_end timestamp")
    chunks = spark_rows(R.chunk_day_ranges(df))
    for i, (s, d) in enumerate(spans):
        mine = sorted((c[1], c[2], c[3]) for c in chunks if c[0] == i)
        covered = [x for _, a, b in mine for x in range((a - day0).days, (b - day0).days + 1)]
        want = list(range(s, s + d + 1)) if d >= 0 else []
        assert covered == want
        assert all((b - a).days < 30 for _, a, b in mine)


def test_loading_a_batch_twice_changes_no_report(spark, medium_dir):
    a = spark.read.parquet(f"{medium_dir}/obs_feed_a.parquet")
    b = spark.read.parquet(f"{medium_dir}/obs_feed_b.parquet")
    once = G.daily_aggregates(S.reconcile_complete(S.silver_feed_a(a), S.silver_feed_b(b)))
    twice = G.daily_aggregates(S.reconcile_complete(S.silver_feed_a(a.unionByName(a)),
                                                    S.silver_feed_b(b.unionByName(b))))
    assert_same_rows(spark_rows(twice), spark_rows(once))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [
    silver.silver_joined, silver.blend_all_measures, gold.gold_daily_aggregates, gold.gold_condition_stats,
    quality.missing_hours_report, quality.duplicate_load_report, analytics.storm_episodes,
    analytics.rolling_24h_precip, analytics.fill_short_gaps, analytics.temperature_anomaly,
    ingest.parse_feed_a_responses, ingest.parse_feed_b_responses, ingest.build_requests,
], ids=lambda f: f.__name__)
def test_plans_run_no_python(spark, medium_dir, job):
    plan = job(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedup_plans_a_map_side_limit(spark, medium_dir):
    df = silver.silver_feed_b(spark, medium_dir)
    plan = S.silver_feed_b(spark.read.parquet(f"{medium_dir}/obs_feed_b.parquet"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
    assert df.count() > 0


def test_local_labels_repeat_in_the_autumn_hour(spark):
    b = spark.createDataFrame([(1, 1730613600), (1, 1730617200)], "location_id bigint, time_unix bigint")
    locs = spark.createDataFrame([(1, "America/Chicago")], "location_id bigint, tz_name string")
    from stratus.plans.analytics import local_time_labels

    got = sorted(spark_rows(local_time_labels(b, locs)))
    assert [r[3] for r in got] == ["2024-11-03 01", "2024-11-03 01"]
    assert [r[5] for r in got] == [1, 1]
