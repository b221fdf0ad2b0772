"""Scheduled refreshes: full layer rebuild, silver upserts, incremental daily gold and
the reporting extract."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import epoch_date
from stratus.jobs import sqlparts as q
from stratus.jobs._io import DATABASE, bronze_a, bronze_b, start, table_path
from stratus.jobs.gold import DAILY_SQL
from stratus.plans import gold as G
from stratus.plans import silver as S
from stratus.plans.gold import daily_from_bronze
from stratus.session import cut_lineage, run_path
from stratus.sources.tables import (
    create_namespace,
    export_csv,
    overwrite_path,
    read_csv,
    read_partitioned,
    replace_partitions,
    save_bucketed,
    upsert_partitions,
)
from stratus.sources.versions import MONTH, Version, publish_versions, write_version

GOLD_TABLES = {
    "gold_daily_aggregates": G.daily_aggregates,
    "gold_hourly_timeseries": G.hourly_timeseries,
    "gold_condition_stats": G.condition_stats,
    "gold_wind_vis_metrics": G.wind_vis_metrics,
}


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver A, silver B, the joined table and the four gold tables from bronze and
    publish them by name; returns rows written per table."""
    start(spark)
    written = rebuild_layers(S.silver_feed_a(bronze_a(spark, data_dir)), S.silver_feed_b(bronze_b(spark, data_dir)))
    counts = [(version.name, version.rows.count()) for version in written]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def rebuild_layers(silver_a: DataFrame, silver_b: DataFrame) -> list[Version]:
    """Write both silver tables, the joined and the four gold tables, each layer from the one
    stored before it, and then publish all seven in the weather database."""
    spark = silver_a.sparkSession
    create_namespace(spark, DATABASE, make_current=False)
    hour = epoch_date(F.col("time_unix"))
    silvers = _write_all({"silver_feed_a": (silver_a, hour), "silver_feed_b": (silver_b, hour)})
    joined = write_version(
        S.reconcile_complete(*(version.rows.drop(MONTH) for version in silvers)), "silver_joined", F.to_date(F.col("Date_Hour").substr(1, 10))
    )
    days = {"gold_wind_vis_metrics": F.to_date("date_hour")}
    golds = _write_all({name: (build(joined.rows), days.get(name, F.col("date"))) for name, build in GOLD_TABLES.items()})
    written = [*silvers, joined, *golds]
    publish_versions(spark, DATABASE, written)
    return written


def _write_all(tables: dict[str, tuple[DataFrame, Column]]) -> list[Version]:
    """Write independent tables concurrently (one Spark job per thread), so small
    tables do not leave the cluster idle while they are written one after another."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return [f.result() for f in [pool.submit(write_version, df, name, day) for name, (df, day) in tables.items()]]


REFRESH_ALL_LAYERS_SQL = q.with_silver("""
SELECT 'silver_feed_a' AS table_name, count(*) AS row_count FROM silver_a
UNION ALL SELECT 'silver_feed_b', count(*) FROM silver_b
UNION ALL SELECT 'silver_joined', count(*) FROM joined
UNION ALL SELECT 'gold_daily_aggregates', count(*) FROM (SELECT DISTINCT location_id, substr(Date_Hour, 1, 10) FROM joined)
UNION ALL SELECT 'gold_hourly_timeseries', count(*) FROM joined
UNION ALL SELECT 'gold_condition_stats', count(*) FROM (SELECT DISTINCT location_id, substr(Date_Hour, 1, 10), condition_text FROM joined)
UNION ALL SELECT 'gold_wind_vis_metrics', count(*) FROM (SELECT DISTINCT location_id, Date_Hour, wind_dir FROM joined)
""")


# ------------------------------------------------------------------------ silver upserts

def _latest_load(bronze: DataFrame) -> int:
    """The largest load stamp; 0 if there is none."""
    return bronze.agg(F.max("ingest_seq")).first()[0] or 0


def upsert_silver_a(batch_bronze: DataFrame, table_dir: str) -> None:
    """Upsert a bronze A batch into silver A, partitioned by observation date."""
    rows = S.silver_feed_a(batch_bronze, keep_ingest_seq=True).withColumn(
        "obs_date", epoch_date(F.col("time_unix"))
    )
    upsert_partitions(rows, table_dir, S.KEY, [F.col("ingest_seq").desc()], "obs_date")


def upsert_silver_b(batch_bronze: DataFrame, table_dir: str) -> None:
    """Upsert a bronze B batch into silver B, partitioned by its Date label."""
    rows = S.silver_feed_b(batch_bronze, keep_ingest_seq=True)
    upsert_partitions(rows, table_dir, S.KEY, [F.col("ingest_seq").desc()], "Date")


def merge_silver_feed_a(
    spark: SparkSession, data_dir: str, cutoff: int | None = None, table_dir: str | None = None
) -> DataFrame:
    """Silver A built from loads before ``cutoff``, then the loads from ``cutoff`` on
    upserted into it (default cutoff: the latest load)."""
    start(spark)
    bronze = bronze_a(spark, data_dir)
    cutoff = _latest_load(bronze) if cutoff is None else cutoff
    table_dir = table_dir or run_path(spark, "silver_feed_a")
    upsert_silver_a(bronze.where(F.col("ingest_seq") < cutoff), table_dir)
    upsert_silver_a(bronze.where(F.col("ingest_seq") >= cutoff), table_dir)
    return read_partitioned(spark, table_dir, S.SILVER_A_STORED_DDL).select(*S.SILVER_A_COLUMNS, "ingest_seq")


MERGE_SILVER_FEED_A_SQL = f"SELECT * FROM ({q.SILVER_A})"


def merge_silver_feed_b(
    spark: SparkSession, data_dir: str, cutoff: int | None = None, table_dir: str | None = None
) -> DataFrame:
    """Silver B built from loads before ``cutoff``, then the later loads upserted."""
    start(spark)
    bronze = bronze_b(spark, data_dir)
    cutoff = _latest_load(bronze) if cutoff is None else cutoff
    table_dir = table_dir or run_path(spark, "silver_feed_b")
    upsert_silver_b(bronze.where(F.col("ingest_seq") < cutoff), table_dir)
    upsert_silver_b(bronze.where(F.col("ingest_seq") >= cutoff), table_dir)
    return read_partitioned(spark, table_dir, S.SILVER_B_STORED_DDL).select(*S.SILVER_B_COLUMNS, "ingest_seq")


MERGE_SILVER_FEED_B_SQL = f"SELECT * FROM ({q.SILVER_B})"


# ------------------------------------------------------------------ incremental daily gold

DAILY_DDL = (
    "location_id bigint, date date, min_temp double, max_temp double, avg_temp double, "
    "total_precip_in double, total_snow_cm double, avg_uv_index double, avg_feels_like double, "
    "avg_pressure double, max_gust_mph double"
)


def refresh_daily(bronze_a_all: DataFrame, bronze_b_all: DataFrame, new_a: DataFrame, new_b: DataFrame,
                  daily_dir: str) -> None:
    """Recompute the daily rows of the location-days a new load touched and rewrite only
    those date partitions of the stored daily table; other days stay as stored.

    Bronze is cut to the touched location-days with a semi-join before the dedup, so the
    work is proportional to the new load, not to the history.
    """
    spark = bronze_a_all.sparkSession
    touched = (
        new_a.select("location_id", epoch_date(F.col("dt")).alias("date"))
        .unionByName(new_b.select("location_id", epoch_date(F.col("time_epoch")).alias("date")))
        .distinct()
    )
    a = bronze_a_all.withColumn("date", epoch_date(F.col("dt"))).join(touched, ["location_id", "date"], "left_semi")
    b = bronze_b_all.withColumn("date", epoch_date(F.col("time_epoch"))).join(
        touched, ["location_id", "date"], "left_semi"
    )
    fresh = daily_from_bronze(a.drop("date"), b.drop("date")).select(*G.DAILY_COLUMNS)
    stored = read_partitioned(spark, daily_dir, DAILY_DDL).select(*G.DAILY_COLUMNS)
    keep = stored.join(touched.select("date").distinct(), "date", "left_semi").join(
        touched, ["location_id", "date"], "left_anti"
    )
    rewritten = cut_lineage(keep.unionByName(fresh))
    emptied = stored.select("date").distinct().join(touched, "date", "left_semi").join(rewritten, "date", "left_anti").collect()
    replace_partitions(rewritten, daily_dir, ["date"])
    for row in emptied:  # a day left without rows is not among the partitions written
        rewritten.drop("date").limit(0).write.mode("overwrite").parquet(os.path.join(daily_dir, f"date={row.date}"))


def refresh_daily_for_new_loads(
    spark: SparkSession, data_dir: str, cutoff: int | None = None, daily_dir: str | None = None
) -> DataFrame:
    """The daily table as stored from loads before ``cutoff``, refreshed for the location-
    days touched by the loads from ``cutoff`` on (default cutoff: the latest load)."""
    start(spark)
    a, b = bronze_a(spark, data_dir), bronze_b(spark, data_dir)
    if cutoff is None:
        cutoff = max(_latest_load(a), _latest_load(b))
    daily_dir = daily_dir or run_path(spark, "gold_daily_aggregates")
    old_a, old_b = a.where(F.col("ingest_seq") < cutoff), b.where(F.col("ingest_seq") < cutoff)
    overwrite_path(daily_from_bronze(old_a, old_b), daily_dir, partition_by=["date"])
    refresh_daily(a, b, a.where(F.col("ingest_seq") >= cutoff), b.where(F.col("ingest_seq") >= cutoff), daily_dir)
    return read_partitioned(spark, daily_dir, DAILY_DDL).select(*G.DAILY_COLUMNS)


REFRESH_DAILY_FOR_NEW_LOADS_SQL = q.with_silver(DAILY_SQL)


# ------------------------------------------------------------------------ extract

def export_gold_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the daily gold table as a CSV folder with a header for a reporting tool,
    replacing the previous extract, and return the rows read back from the files."""
    start(spark)
    a, b = bronze_a(spark, data_dir), bronze_b(spark, data_dir)
    target = target or table_path(spark, "extracts/gold_daily_aggregates_csv")
    export_csv(daily_from_bronze(a, b).select(*G.DAILY_COLUMNS), target)
    return read_csv(spark, target, DAILY_DDL)


EXPORT_GOLD_EXTRACT_SQL = q.with_silver(DAILY_SQL)


# ------------------------------------------------------------------------ bucketed bronze

BRONZE_TABLES = {"feed_a": ("bronze_feed_a_bucketed", "dt"), "feed_b": ("bronze_feed_b_bucketed", "time_epoch")}


def bucket_bronze(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Lay bronze A and B out as catalog tables bucketed on (location_id, hour), both with
    the same bucket count.  Silver dedup, the reconciliation join and per-hour audits over
    these tables then run without any shuffle; increments append with
    ``save_bucketed(..., mode="append")``.  Returns rows written per table."""
    start(spark)
    create_namespace(spark, DATABASE, make_current=False)
    out = []
    for feed, frame in (("feed_a", bronze_a(spark, data_dir)), ("feed_b", bronze_b(spark, data_dir))):
        name, epoch = BRONZE_TABLES[feed]
        table = save_bucketed(frame, f"{DATABASE}.{name}", table_path(spark, name), buckets, ["location_id", epoch])
        out.append((f"{DATABASE}.{name}", table.count(), buckets))
    return spark.createDataFrame(out, "table_name string, row_count bigint, buckets int")


def reconcile_bucketed(spark: SparkSession) -> DataFrame:
    """The reconciled hours computed from the bucketed bronze tables (no shuffle)."""
    a = spark.read.table(f"{DATABASE}.{BRONZE_TABLES['feed_a'][0]}")
    b = spark.read.table(f"{DATABASE}.{BRONZE_TABLES['feed_b'][0]}")
    return S.reconcile_complete(S.silver_feed_a(a), S.silver_feed_b(b))


BUCKET_BRONZE_SQL = """
SELECT 'weather.bronze_feed_a_bucketed' AS table_name, count(*) AS row_count, CAST(64 AS INTEGER) AS buckets FROM obs_feed_a
UNION ALL SELECT 'weather.bronze_feed_b_bucketed', count(*), CAST(64 AS INTEGER) FROM obs_feed_b
"""
