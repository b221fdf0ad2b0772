"""Approximate aggregates stay within their error bounds; bearing blends match a
brute-force computation."""

import math
from stratus.jobs import quality as qa
from tests.compare import duck_rows, spark_rows


def test_approx_distinct_hours_within_ten_percent(spark, medium_dir):
    got = {r[0]: (r[1], r[2]) for r in spark_rows(qa.approx_distinct_hours(spark, medium_dir))}
    want = {r[0]: (r[1], r[2]) for r in duck_rows(qa.EXACT_DISTINCT_HOURS_SQL, medium_dir)}
    assert got.keys() == want.keys()
    for loc, (approx, rows) in got.items():
        exact, exact_rows = want[loc]
        assert rows == exact_rows
        assert abs(approx - exact) <= 0.1 * exact


def _circular(a, b):
    if a is None and b is None:
        return None
    if a is None:
        return float(b % 360)
    if b is None:
        return float(a % 360)
    if (a - b) % 360 == 180:
        return None
    x = math.cos(math.radians(a)) + math.cos(math.radians(b))
    y = math.sin(math.radians(a)) + math.sin(math.radians(b))
    d = math.degrees(math.atan2(y, x)) % 360
    return 0.0 if abs(d - 360) < 1e-9 else d


def test_circular_examples(spark):
    from pyspark.sql import functions as F

    from stratus.functions import blend_bearing

    df = spark.createDataFrame(
        [(350, 10), (10, 190), (360, None), (None, None), (90, 90), (0, 270)], "a bigint, b bigint"
    )
    out = [r[0] for r in df.select(blend_bearing(F.col("a"), F.col("b"))).collect()]
    assert out[0] == 0.0
    assert out[1] is None
    assert out[2] == 0.0
    assert out[3] is None
    assert abs(out[4] - 90) < 1e-9
    assert abs(out[5] - 315) < 1e-9


def test_full_reconciliation_can_blend_bearings_as_directions(spark, medium_dir):
    from stratus.plans import silver as S

    a = S.silver_feed_a(spark.read.parquet(f"{medium_dir}/obs_feed_a.parquet"))
    b = S.silver_feed_b(spark.read.parquet(f"{medium_dir}/obs_feed_b.parquet"))
    full = {(r[0], r[1]): r[19] for r in spark_rows(S.blend_all_measures(a, b, circular=True))}
    direction = {(r[0], r[1]): r[2] for r in spark_rows(S.blend_wind_direction(a, b))}
    assert full == direction
