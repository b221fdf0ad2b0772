"""Running aggregates over the bronze B stream: extreme-hour alerts and hourly peak gusts.

Streams keep no unbounded in-memory state: every micro-batch is pre-aggregated per
(location, hour) and merged into a table partitioned by observation date, rewriting only
the dates the batch touches.  The stored table is the state -- it grows on storage with
the distinct hours, and re-fetches weeks late still merge correctly (no watermark).
Merges use max/min, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions import epoch_date, is_extreme
from stratus.sources.tables import merge_partitions, read_partitioned

HOUR_KEY = ["location_id", "time_epoch", "obs_date"]

ALERT_SCHEMA = (
    "location_id bigint, time_epoch bigint, obs_date date, first_ingest_seq bigint, "
    "max_gust_mph double, min_temp_f double"
)
ALERT_COLUMNS = ["location_id", "time_epoch", "first_ingest_seq", "max_gust_mph", "min_temp_f"]


def _alerts(rows: DataFrame, seq: str, gust: str, temp: str) -> DataFrame:
    return rows.groupBy(*HOUR_KEY).agg(
        F.min(seq).alias("first_ingest_seq"), F.max(gust).alias("max_gust_mph"), F.min(temp).alias("min_temp_f")
    )


def alert_batch(bronze_b: DataFrame) -> DataFrame:
    """One alert row per (location, hour) with an extreme reading in this batch."""
    extreme = bronze_b.where(is_extreme(F.col("gust_mph"), F.col("temp_f"))).withColumn(
        "obs_date", epoch_date(F.col("time_epoch"))
    )
    return _alerts(extreme, "ingest_seq", "gust_mph", "temp_f")


def merge_alerts(batch: DataFrame, table_dir: str) -> None:
    merge_partitions(
        alert_batch(batch), table_dir, "obs_date",
        lambda df: _alerts(df, "first_ingest_seq", "max_gust_mph", "min_temp_f"), ALERT_SCHEMA,
    )


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_partitioned(spark, table_dir, ALERT_SCHEMA).select(*ALERT_COLUMNS)


GUST_SCHEMA = "location_id bigint, time_epoch bigint, obs_date date, max_gust_mph double"


def _gusts(rows: DataFrame, gust: str) -> DataFrame:
    return rows.groupBy(*HOUR_KEY).agg(F.max(gust).alias("max_gust_mph"))


def merge_hourly_gusts(batch: DataFrame, table_dir: str) -> None:
    """Peak gust per (location, hour) over all loads seen so far."""
    rows = batch.withColumn("obs_date", epoch_date(F.col("time_epoch")))
    merge_partitions(_gusts(rows, "gust_mph"), table_dir, "obs_date", lambda df: _gusts(df, "max_gust_mph"),
                     GUST_SCHEMA)


def daily_max_gust(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily peak gust and distinct hours per location from the hourly gust table."""
    hourly = read_partitioned(spark, table_dir, GUST_SCHEMA)
    return hourly.groupBy("location_id", F.col("obs_date").alias("date")).agg(
        F.max("max_gust_mph").alias("max_gust_mph"), F.count(F.lit(1)).alias("hours_seen")
    )


def start_merging(
    stream: DataFrame, merge, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``merge(batch, table_dir)`` for every micro-batch of ``stream``."""
    w = (
        stream.writeStream.foreachBatch(lambda batch, _id: merge(batch, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
