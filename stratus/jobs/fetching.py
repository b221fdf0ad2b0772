"""Loads that fetch: plan requests, send each one once, keep the raw answers and fill bronze.

How requests are sent is a parameter, ``send`` (see ``stratus.sources.fetch``);
``over_transport`` makes one from a function that calls a provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import epoch_date
from stratus.jobs._io import DATABASE, bronze_a, bronze_b, landed, locations, start
from stratus.jobs.ingest import DEFAULT_AS_OF, RAW_COMPRESSION, build_requests, load_stamp, stage_batch
from stratus.jobs.update import load_batch
from stratus.operators.ranges import BACKFILL_START
from stratus.plans import loads as L
from stratus.plans.quality import feed_hours
from stratus.session import run_path
from stratus.sources import responses as resp
from stratus.sources.fetch import Sender, Transport, fetch_responses, response_id
from stratus.sources.tables import create_namespace
from stratus.sources.versions import publish_versions, write_version


def over_transport(transport: Transport, parallelism: int = 8, pause_s: float = 1.0) -> Sender:
    """Send requests through ``transport``, so many at a time, each followed by a pause."""
    return lambda requests, load: fetch_responses(requests, transport, load, parallelism, pause_s)


def _sent(requests: DataFrame, send: Sender, load: int) -> tuple[DataFrame, DataFrame]:
    """The plan (with the id of each response) and the answers.  Both are stored before anything
    reads them, so no later step plans anew or sends a request again."""
    spark, run = requests.sparkSession, run_path(requests.sparkSession, "fetched")
    requests.withColumn("response_id", response_id(load)).write.parquet(f"{run}/requests")
    plan = spark.read.parquet(f"{run}/requests")
    send(plan.drop("response_id"), load).write.parquet(f"{run}/responses", compression=RAW_COMPRESSION)
    return plan, spark.read.parquet(f"{run}/responses")


def _hours(answers: DataFrame) -> DataFrame:
    """(response_id, epoch) of every hour that the accepted answers hold."""
    a = resp.parse_feed_a(answers).select("response_id", F.col("dt").alias("epoch"))
    return a.unionByName(resp.parse_feed_b(answers).select("response_id", F.col("time_epoch").alias("epoch")))


def fetch_and_load(
    spark: SparkSession, data_dir: str, send: Sender, as_of: str = DEFAULT_AS_OF, bronze_dir: str | None = None
) -> DataFrame:
    """Fetch what both feeds have had since five days before each location's latest stored hour,
    and append it to bronze (``bronze_dir`` as for the scheduled update).

    Returns one row per request with the rows it brought and their first and last hour; a request
    that failed or found nothing has 0.
    """
    start(spark)
    stored = feed_hours(bronze_a(spark, data_dir), bronze_b(spark, data_dir), ("ingest_seq",))
    plan, answers = _sent(build_requests(spark, data_dir, as_of), send, load_stamp(stored, as_of))
    load_batch(answers, data_dir, bronze_dir or run_path(spark, "bronze"))
    brought = _hours(answers).groupBy("response_id").agg(
        F.count("*").alias("records"), F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch")
    )
    return plan.join(brought, "response_id", "left").select(
        "feed", "location_id", "chunk_no", F.coalesce("records", F.lit(0)).alias("records"), "first_epoch", "last_epoch"
    )


def fetch_full_history(
    spark: SparkSession, data_dir: str, send: Sender, since: dt.datetime = BACKFILL_START, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """First load of a new installation: fetch the whole history of every registered location and
    publish the bronze tables ``bronze_feed_a`` and ``bronze_feed_b``, which hold nothing else.

    Feed A is asked by coordinates, so locations without any have no feed A requests yet.  Returns
    one row per feed and location: requests sent, rows and distinct hours stored, first and last
    hour.
    """
    start(spark)
    places, end = locations(spark, data_dir), dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    requests = L.history_requests(places, resp.geocode_locations(places, landed(spark, data_dir)), since, end)
    plan, answers = _sent(requests, send, int(end.timestamp()))
    for feed in (resp.FEED_A, resp.FEED_B):
        stage_batch(answers.where(F.col("feed") == feed), feed)
    a = write_version(resp.bronze_rows_a(answers), "bronze_feed_a", epoch_date(F.col("dt")))
    b = write_version(resp.bronze_rows_b(answers), "bronze_feed_b", epoch_date(F.col("time_epoch")))
    create_namespace(spark, DATABASE, make_current=False)
    publish_versions(spark, DATABASE, [a, b])
    sent = plan.groupBy("feed", "location_id").agg(F.count("*").alias("requests"))
    # Copies of an hour meet first, so a location's hours are counted without a distinct set.
    copies = feed_hours(a.rows, b.rows).groupBy("feed", "location_id", "epoch").agg(F.count("*").alias("copies"))
    held = copies.groupBy("feed", "location_id").agg(
        F.sum("copies").alias("records"), F.count("*").alias("hours"), F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch")
    )
    every = places.select(F.explode(F.array(F.lit(resp.FEED_A), F.lit(resp.FEED_B))).alias("feed"), "location_id")
    joined = every.join(sent, ["feed", "location_id"], "left").join(held, ["feed", "location_id"], "left")
    return joined.select("feed", "location_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "records", "hours")], "first_epoch", "last_epoch")
