"""Load-range planning: worked examples, edge cases and a brute-force comparison."""

import datetime as dt

from pyspark.sql import functions as F

from stratus.jobs import ingest
from stratus.operators import ranges as R
from tests.compare import spark_rows

D = dt.date


def _ranges(spark, rows):
    df = spark.createDataFrame(rows, "location_id bigint, range_start timestamp, range_end timestamp")
    return df


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_week_chunks_share_end_points(spark):
    out = spark_rows(R.chunk_week_ranges(_ranges(spark, [
        (1, _ts("2024-03-12 00:00:00"), _ts("2024-03-28 00:00:00")),
        (2, _ts("2024-03-12 00:00:00"), _ts("2024-03-12 00:00:00")),
        (3, _ts("2024-03-13 00:00:00"), _ts("2024-03-12 00:00:00")),
    ])).orderBy("location_id", "chunk_no"))
    day = 86400
    s = int(_ts("2024-03-12 00:00:00").replace(tzinfo=dt.timezone.utc).timestamp())
    assert out == [(1, 0, s, s + 7 * day), (1, 1, s + 7 * day, s + 14 * day), (1, 2, s + 14 * day, s + 16 * day)]


def test_day_chunks_are_disjoint_and_inclusive(spark):
    out = spark_rows(R.chunk_day_ranges(_ranges(spark, [
        (1, _ts("2024-03-12 05:00:00"), _ts("2024-05-15 01:00:00")),
        (2, _ts("2024-03-12 00:00:00"), _ts("2024-03-12 23:00:00")),
        (3, _ts("2024-03-13 00:00:00"), _ts("2024-03-12 00:00:00")),
    ])).orderBy("location_id", "chunk_no"))
    assert out == [
        (1, 0, D(2024, 3, 12), D(2024, 4, 10)),
        (1, 1, D(2024, 4, 11), D(2024, 5, 10)),
        (1, 2, D(2024, 5, 11), D(2024, 5, 15)),
        (2, 0, D(2024, 3, 12), D(2024, 3, 12)),
    ]


def test_month_chunks_count_from_the_start_day(spark):
    starts = spark.createDataFrame([(1, D(2024, 3, 12)), (2, D(2024, 1, 31))], "location_id bigint, start_date date")
    out = spark_rows(R.chunk_month_ranges(starts, F.lit(D(2024, 5, 15))).orderBy("location_id", "chunk_no"))
    assert out[:3] == [
        (1, 0, D(2024, 3, 12), D(2024, 4, 11)),
        (1, 1, D(2024, 4, 12), D(2024, 5, 11)),
        (1, 2, D(2024, 5, 12), D(2024, 5, 15)),
    ]
    assert [r[2] for r in out if r[0] == 2] == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30)]
    assert out[-1] == (2, 3, D(2024, 4, 30), D(2024, 5, 15))


def test_lookback_starts_five_days_before_the_mark(spark, medium_dir):
    ranges = spark_rows(ingest.lookback_ranges(spark, medium_dir, "2025-03-12 00:00:00"))
    locs = {r[0] for r in spark_rows(spark.read.parquet(f"{medium_dir}/locations.parquet").select("location_id"))}
    assert {(r[0], r[1]) for r in ranges} == {(f, l) for f in ("feed_a", "feed_b") for l in locs}
    marks = {(r[0], r[1]): r[2] for r in spark_rows(ingest.high_watermark_rows(spark, medium_dir))}
    for feed, loc, s, e in ranges:
        start = int(s.replace(tzinfo=dt.timezone.utc).timestamp())
        if (feed, loc) in marks:
            assert start == marks[(feed, loc)] - 432000
        else:
            assert s == dt.datetime(2024, 3, 12)
        assert e == dt.datetime(2025, 3, 12)


def test_week_chunks_cover_ranges_brute_force(spark, medium_dir):
    ranges = spark_rows(ingest.lookback_ranges(spark, medium_dir, "2025-03-12 00:00:00"))
    chunks = spark_rows(ingest.chunk_week_ranges(spark, medium_dir, "2025-03-12 00:00:00"))
    want = []
    for feed, loc, s, e in ranges:
        if feed != "feed_a":
            continue
        s = int(s.replace(tzinfo=dt.timezone.utc).timestamp())
        e = int(e.replace(tzinfo=dt.timezone.utc).timestamp())
        k, cur = 0, s
        while cur < e:
            nxt = min(cur + 7 * 86400, e)
            want.append((loc, k, cur, nxt))
            cur, k = nxt, k + 1
    assert sorted(chunks) == sorted(want)


def test_requests_carry_no_credentials(spark, medium_dir):
    reqs = spark_rows(ingest.build_requests(spark, medium_dir))
    assert reqs
    for feed, _, _, params in reqs:
        keys = set(params)
        assert keys == ({"lat", "lon", "type", "start", "end"} if feed == "feed_a" else {"q", "dt", "end_dt"})
        assert not any("key" in k.lower() or "appid" in k.lower() for k in keys)


def test_gap_plan_covers_exactly_the_gaps(spark, medium_dir):
    from stratus.jobs import quality

    gaps = spark_rows(quality.missing_hours_report(spark, medium_dir))
    plan = spark_rows(ingest.gap_refetch_plan(spark, medium_dir))
    coded = {r[0] for r in spark_rows(ingest.geocode_locations(spark, medium_dir)) if r[5]}
    by_gap = {}
    for feed, loc, gap_start, chunk_no, params in plan:
        by_gap.setdefault((feed, loc, gap_start), []).append((chunk_no, params))
    for feed, loc, gap_start, gap_end, _ in gaps:
        chunks = sorted(by_gap.get((feed, loc, gap_start), []), key=lambda c: c[0])
        if feed == "feed_a":
            if loc not in coded:
                assert not chunks
                continue
            spans = [(int(p["start"]), int(p["end"])) for _, p in chunks]
            assert spans[0][0] == gap_start and spans[-1][1] == gap_end + 3600
            assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        else:
            days = [(dt.date.fromisoformat(p["dt"]), dt.date.fromisoformat(p["end_dt"])) for _, p in chunks]
            first = dt.datetime.fromtimestamp(gap_start, dt.timezone.utc).date()
            last = dt.datetime.fromtimestamp(gap_end, dt.timezone.utc).date()
            assert days[0][0] == first and days[-1][1] == last
            assert all((b[0] - a[1]).days == 1 for a, b in zip(days, days[1:]))
    assert sum(len(v) for v in by_gap.values()) == len(plan)
