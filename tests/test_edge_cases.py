"""Edge cases: empty inputs, runs that fetched nothing, NaN versus null."""

import os
import shutil
import tempfile

from stratus.jobs import ingest
from stratus.operators.profile import complete_rows, null_counts, rows_with_nulls
from stratus.schemas import BRONZE_B
from tests.compare import spark_rows


def test_null_counts_of_an_empty_table_are_zeros(spark):
    empty = spark.createDataFrame([], BRONZE_B)
    row = spark_rows(null_counts(empty))
    assert row == [tuple([0] * len(empty.columns))]


def test_nan_is_neither_complete_nor_null(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "k int, v double")
    assert [r[0] for r in spark_rows(complete_rows(df))] == [1]
    assert [r[0] for r in spark_rows(rows_with_nulls(df))] == [3]


def test_increment_with_nothing_fetched_keeps_bronze(spark, small_dir):
    d = tempfile.mkdtemp(prefix="empty-run-")
    for t in ("obs_feed_a", "obs_feed_b", "locations"):
        shutil.copy(os.path.join(small_dir, f"{t}.parquet"), d)
    landed = spark.read.parquet(os.path.join(small_dir, "landed_responses.parquet"))
    landed.where("feed = 'geocode'").write.parquet(os.path.join(d, "landed_responses.parquet"))
    got = spark_rows(ingest.increment_feed_a(spark, d, as_of="2025-03-12 00:00:00"))
    want = spark_rows(spark.read.parquet(os.path.join(small_dir, "obs_feed_a.parquet")))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_backfill_floor_is_a_parameter(spark, medium_dir):
    all_rows = ingest.backfill_feed_b(spark, medium_dir, floor=0).count()
    later = ingest.backfill_feed_b(spark, medium_dir, floor=1735689600).count()
    assert all_rows >= later and later == spark_rows(
        ingest.parse_feed_b_responses(spark, medium_dir).where("time_epoch >= 1735689600").selectExpr("count(*)")
    )[0][0]


def test_increment_without_run_time_or_responses(spark, small_dir):
    d = tempfile.mkdtemp(prefix="empty-run-")
    for t in ("obs_feed_a", "obs_feed_b", "locations"):
        shutil.copy(os.path.join(small_dir, f"{t}.parquet"), d)
    landed = spark.read.parquet(os.path.join(small_dir, "landed_responses.parquet"))
    landed.where("feed = 'geocode'").write.parquet(os.path.join(d, "landed_responses.parquet"))
    got = ingest.increment_feed_b(spark, d).count()
    assert got == spark.read.parquet(os.path.join(small_dir, "obs_feed_b.parquet")).count()
