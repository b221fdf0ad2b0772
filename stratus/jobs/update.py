"""The scheduled run: what has landed goes into bronze, every layer is rebuilt, and reports are
readable by name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.jobs import ingest
from stratus.jobs import sqlparts as q
from stratus.jobs._io import DATABASE, bronze_a, bronze_b, landed, start
from stratus.jobs.gold import DAILY_SQL
from stratus.jobs.refresh import rebuild_layers
from stratus.plans import gold as G
from stratus.plans import silver as S
from stratus.schemas import BRONZE_A_COLUMNS, BRONZE_B_COLUMNS, ddl
from stratus.session import run_path
from stratus.sources import responses as resp
from stratus.sources.tables import append_by_name, conform, overwrite_path, path_exists

#: Columns that tell which response, and which of its hours, a bronze row came from.
ORIGIN = [("response_id", "bigint"), resp.ELEMENT]


def newest() -> list[Column]:
    """Order of an hour's copies of one load: landed ones before stored ones, later responses
    before earlier ones, and later elements of a response before earlier ones."""
    return [F.desc_nulls_last(name) for name, _ in ORIGIN]


def load_batch(batch: DataFrame, data_dir: str, bronze_dir: str) -> tuple[DataFrame, DataFrame]:
    """Quarantine the responses of ``batch`` that can't be loaded and append the hours of the others
    to the bronze tables in ``bronze_dir``, which start from ``data_dir``; returns both tables."""
    spark, tables = batch.sparkSession, []
    for feed, stored, columns, hours in (
        (resp.FEED_A, bronze_a, BRONZE_A_COLUMNS, resp.parse_feed_a), (resp.FEED_B, bronze_b, BRONZE_B_COLUMNS, resp.parse_feed_b),
    ):
        path, columns = os.path.join(bronze_dir, feed), [*columns, *ORIGIN]
        if not path_exists(spark, path):
            overwrite_path(conform(stored(spark, data_dir), columns), path)
        ingest.stage_batch(batch.where(F.col("feed") == feed), feed)
        append_by_name(hours(batch, with_element=True), path, columns)
        tables.append(spark.read.schema(ddl(columns)).parquet(path))
    return tables[0], tables[1]


def scheduled_update(spark: SparkSession, data_dir: str, bronze_dir: str | None = None) -> DataFrame:
    """One run from newly landed responses to the daily report.

    Rejected responses are quarantined, accepted hours are appended to both bronze tables, and the
    silver, joined and gold tables are rebuilt and published together.  ``bronze_dir`` is the
    folder of the lasting bronze tables; without one, or on its first use, they start from
    ``data_dir``.  Loading a batch again changes no report.
    """
    start(spark)
    a, b = load_batch(landed(spark, data_dir), data_dir, bronze_dir or run_path(spark, "bronze"))
    rebuild_layers(S.silver_feed_a(a, ties=newest()), S.silver_feed_b(b, ties=newest()))
    return spark.read.table(f"{DATABASE}.gold_daily_aggregates").select(*G.DAILY_COLUMNS)


_ORDER = "ingest_seq DESC NULLS LAST, response_id DESC NULLS LAST, element DESC"


def _all_rows(table: str, parsed: str, columns: list[tuple[str, str]]) -> str:
    names = ", ".join(name for name, _ in columns)
    return (
        f"(SELECT {names}, NULL AS response_id, NULL AS element FROM {table} "
        f"UNION ALL SELECT {names}, response_id, element FROM ({parsed}))"
    )


SCHEDULED_UPDATE_SQL = q.with_silver(
    DAILY_SQL,
    q.silver_a(_all_rows("obs_feed_a", ingest.PARSE_FEED_A_ELEMENTS_SQL, BRONZE_A_COLUMNS), _ORDER),
    q.silver_b(_all_rows("obs_feed_b", ingest.PARSE_FEED_B_ELEMENTS_SQL, BRONZE_B_COLUMNS), _ORDER),
)
