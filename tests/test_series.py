"""Bucketed series operators equal brute-force scans, including runs and gaps that cross
bucket edges and one key holding most of the rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.operators.series import BUCKET, HALO, neighbour_times, series_row_number, with_halo
from tests.compare import spark_rows

H = 3600
hour_sets = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 400)), min_size=1, max_size=300)


def _frame(spark, pairs):
    rows = sorted({(k, h * H) for k, h in pairs})
    # Key 1 is made hot: it gets every hour of a long stretch as well.
    rows += [(1, h * H) for h in range(1000, 1300)]
    return spark.createDataFrame(rows, "k bigint, t bigint"), rows


@settings(max_examples=4, deadline=None)
@given(hour_sets)
def test_neighbour_times(spark, pairs):
    df, rows = _frame(spark, pairs)
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(neighbour_times(df, ["k"], "t", bucket_seconds=7 * H))}
    for k in {r[0] for r in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        for i, t in enumerate(ts):
            assert got[(k, t)] == (ts[i - 1] if i else None, ts[i + 1] if i + 1 < len(ts) else None)


@settings(max_examples=4, deadline=None)
@given(hour_sets)
def test_series_row_number(spark, pairs):
    df, rows = _frame(spark, pairs)
    got = {(r[0], r[1]): r[2] for r in spark_rows(series_row_number(df, ["k"], "t", "rn", bucket_seconds=5 * H))}
    for k in {r[0] for r in rows}:
        for i, t in enumerate(sorted(t for kk, t in rows if kk == k)):
            assert got[(k, t)] == i + 1


@settings(max_examples=4, deadline=None)
@given(hour_sets)
def test_halo_trailing_window(spark, pairs):
    df, rows = _frame(spark, pairs)
    bucket, look = 10 * H, 4 * H
    w = Window.partitionBy("k", BUCKET).orderBy("t").rangeBetween(-look, 0)
    got = {
        (r[0], r[1]): r[2]
        for r in spark_rows(
            with_halo(df, "t", bucket, before=look).select("k", "t", HALO, F.count(F.lit(1)).over(w).alias("n"))
            .where(~F.col(HALO)).drop(HALO)
        )
    }
    assert len(got) == len(rows)
    for k, t in rows:
        assert got[(k, t)] == sum(1 for kk, tt in rows if kk == k and t - look <= tt <= t)
