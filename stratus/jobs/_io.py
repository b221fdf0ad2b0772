"""Shared input and publishing helpers for jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratus.session import lake_path, use_utc
from stratus.sources.tables import overwrite_path, read_input

DATABASE = "weather"


def start(spark: SparkSession) -> SparkSession:
    return use_utc(spark)


def bronze_a(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "obs_feed_a")


def bronze_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "obs_feed_b")


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landed_responses")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "locations")


def table_path(spark: SparkSession, name: str) -> str:
    return lake_path(spark, DATABASE, name)


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace lake table ``name`` with ``df`` (rows ordered by location within each file)
    and return the table as written."""
    spark = df.sparkSession
    path = table_path(spark, name)
    overwrite_path(df, path, partition_by, sort_by=["location_id"] if "location_id" in df.columns else ())
    if partition_by:
        return spark.read.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
