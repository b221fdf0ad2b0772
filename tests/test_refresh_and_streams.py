"""Refresh, upsert and streaming jobs agree with DuckDB SQL; upserts obey their laws."""

import os
import shutil
import tempfile

import pytest

from stratus.jobs import refresh
from stratus.schemas import BRONZE_A_COLUMNS, BRONZE_B_COLUMNS
from tests.compare import assert_same_rows, duck_rows, spark_rows

A_COLS = ", ".join(n for n, _ in BRONZE_A_COLUMNS)
B_COLS = ", ".join(n for n, _ in BRONZE_B_COLUMNS)


@pytest.mark.parametrize("job,sql", [
    (refresh.merge_silver_feed_a, refresh.MERGE_SILVER_FEED_A_SQL),
    (refresh.merge_silver_feed_b, refresh.MERGE_SILVER_FEED_B_SQL),
    (refresh.refresh_daily_for_new_loads, refresh.REFRESH_DAILY_FOR_NEW_LOADS_SQL),
], ids=["merge_a", "merge_b", "daily"])
def test_every_cutoff_gives_the_full_rebuild(spark, medium_dir, job, sql):
    seqs = sorted(r[0] for r in duck_rows(
        "SELECT DISTINCT ingest_seq FROM obs_feed_a UNION SELECT DISTINCT ingest_seq FROM obs_feed_b", medium_dir))
    want = duck_rows(sql, medium_dir)
    for cutoff in (seqs[0], seqs[len(seqs) // 2], seqs[-1] + 1):
        assert_same_rows(spark_rows(job(spark, medium_dir, cutoff=cutoff)), want)


def test_repeated_merge_changes_nothing(spark, medium_dir):
    d = tempfile.mkdtemp(prefix="merge-")
    bronze = spark.read.parquet(os.path.join(medium_dir, "obs_feed_b.parquet"))
    refresh.upsert_silver_b(bronze, d)
    first = spark_rows(spark.read.parquet(d))
    refresh.upsert_silver_b(bronze.where("ingest_seq >= 0"), d)
    assert_same_rows(spark_rows(spark.read.parquet(d)), first)


def test_extract_round_trips(spark, medium_dir):
    from stratus.jobs import gold

    target = tempfile.mkdtemp(prefix="extract-")
    back = spark_rows(refresh.export_gold_extract(spark, medium_dir, target=os.path.join(target, "daily")))
    want = spark_rows(gold.gold_daily_aggregates(spark, medium_dir))
    assert_same_rows(back, want)


def test_bucketed_bronze_reconciles_without_shuffle(spark, medium_dir):
    from stratus.jobs import silver as sv

    counts = {r[0]: r[1] for r in spark_rows(refresh.bucket_bronze(spark, medium_dir, buckets=8))}
    assert counts["weather.bronze_feed_a_bucketed"] == spark.read.parquet(f"{medium_dir}/obs_feed_a.parquet").count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = refresh.reconcile_bucketed(spark)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "SortMergeJoin" in plan
        assert_same_rows(spark_rows(joined), spark_rows(sv.silver_joined(spark, medium_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert spark.catalog.currentDatabase() == "default"
