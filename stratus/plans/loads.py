"""Bronze loads: request planning, retries, backfills, increments and overlap audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators import ranges as R
from stratus.operators.dedup import latest_per_key
from stratus.plans.quality import high_watermark, missing_hours
from stratus.sources import responses as resp

HOUR = 3600


def lookback(locations: DataFrame, bronze_a: DataFrame, bronze_b: DataFrame, as_of: Column) -> DataFrame:
    """Incremental load ranges per location and feed (five days before the mark to as_of)."""
    return R.lookback_ranges(locations, high_watermark(bronze_a, bronze_b), as_of)


def week_chunks(ranges: DataFrame) -> DataFrame:
    return R.chunk_week_ranges(ranges.where(F.col("feed") == "feed_a"))


def day_chunks(ranges: DataFrame) -> DataFrame:
    return R.chunk_day_ranges(ranges.where(F.col("feed") == "feed_b"))


def month_chunks(locations: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Backfill month chunks of feed B for every location."""
    starts = locations.select("location_id", F.lit(start).cast("date").alias("start_date"))
    return R.chunk_month_ranges(starts, F.lit(as_of).cast("date"))


def build_requests(
    locations: DataFrame, bronze_a: DataFrame, bronze_b: DataFrame, landed: DataFrame, as_of: Column
) -> DataFrame:
    """Request parameters of every planned chunk of both feeds (no credentials)."""
    ranges = lookback(locations, bronze_a, bronze_b, as_of)
    coords = resp.geocode_locations(locations, landed)
    return R.feed_a_params(week_chunks(ranges), coords).unionByName(
        R.feed_b_params(day_chunks(ranges), locations)
    )


def plan_geocode_requests(locations: DataFrame, landed: DataFrame) -> DataFrame:
    """One lookup per location without usable coordinates, by postal code and country as stored,
    with its attempts so far and the status of the latest (null for a new location)."""
    tried = landed.where(F.col("feed") == resp.GEOCODE).groupBy("location_id").agg(
        F.count("*").alias("attempts"), F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status")
    )
    missing = resp.geocode_locations(locations, landed).where(~F.col("resolved"))
    return missing.join(tried, "location_id", "left").select(
        "location_id", F.create_map(F.lit("zip"), F.concat_ws(",", "postal_code", "country")).alias("params"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status",
    )


def history_requests(locations: DataFrame, coordinates: DataFrame, start: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Requests for both feeds' whole history: feed A by weeks for locations with ``coordinates``,
    feed B by months for all."""
    span = locations.select("location_id", R.ts_literal(start).alias("range_start"), R.ts_literal(as_of).alias("range_end"))
    months = month_chunks(locations, start.date(), as_of.date())
    return R.feed_a_params(R.chunk_week_ranges(span), coordinates).unionByName(R.feed_b_params(months, locations))


def retry_failed_chunks(landed: DataFrame) -> DataFrame:
    """Requests whose landed responses all failed: attempts and the latest status."""
    v = resp.with_verdict(landed.where(F.col("feed").isin(resp.FEED_A, resp.FEED_B))).withColumn(
        "request_key", resp.request_key(F.col("params"))
    )
    latest = F.max_by(F.col("status"), F.struct("fetched_at", "response_id"))
    return (
        v.groupBy("feed", "location_id", "request_key")
        .agg(
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("attempts"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("_ok"),
            latest.alias("last_status"),
        )
        .where((F.col("attempts") > 0) & (F.col("_ok") == 0))
        .drop("_ok")
    )


def resume_backfill_feed_b(locations: DataFrame, landed: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Month chunks per location still lacking an accepted feed B response."""
    done = resp.loadable(landed, resp.FEED_B).select(
        "location_id",
        F.col("params")["dt"].alias("dt"), F.col("params")["end_dt"].alias("end_dt"),
    )
    planned = month_chunks(locations, start, as_of).withColumns(
        {"dt": F.date_format("chunk_start", "yyyy-MM-dd"), "end_dt": F.date_format("chunk_end", "yyyy-MM-dd")}
    )
    return planned.join(done, ["location_id", "dt", "end_dt"], "left_anti").select("location_id", "chunk_no", "chunk_start", "chunk_end")


def landed_bronze_overlap(landed: DataFrame, bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """For landed hours already in bronze: the latest stored reading against the latest
    landed one, and whether it changed (NaN equals NaN)."""
    la = resp.parse_feed_a(landed).select(
        F.lit("feed_a").alias("feed"), "location_id", F.col("dt").alias("epoch"),
        "ingest_seq", "response_id", F.col("main_temp").alias("v"),
    )
    lb = resp.parse_feed_b(landed).select(
        F.lit("feed_b").alias("feed"), "location_id", F.col("time_epoch").alias("epoch"),
        "ingest_seq", "response_id", F.col("temp_f").alias("v"),
    )
    key = ["feed", "location_id", "epoch"]
    landed_latest = latest_per_key(
        la.unionByName(lb), key, [F.col("ingest_seq").desc(), F.col("response_id").desc()]
    ).select(*key, F.col("v").alias("landed_value"))
    ba = bronze_a.select(F.lit("feed_a").alias("feed"), "location_id", F.col("dt").alias("epoch"),
                         "ingest_seq", F.col("main_temp").alias("v"))
    bb = bronze_b.select(F.lit("feed_b").alias("feed"), "location_id", F.col("time_epoch").alias("epoch"),
                         "ingest_seq", F.col("temp_f").alias("v"))
    stored = (
        ba.unionByName(bb)
        .join(landed_latest.select(*key), key, "left_semi")
        .groupBy(*key)
        .agg(F.max_by("v", "ingest_seq").alias("bronze_value"))
    )
    return stored.join(landed_latest, key, "inner").select(
        *key, "bronze_value", "landed_value",
        (~F.col("bronze_value").eqNullSafe(F.col("landed_value"))).alias("changed"),
    )


def gap_refetch_plan(
    locations: DataFrame, bronze_a: DataFrame, bronze_b: DataFrame, landed: DataFrame
) -> DataFrame:
    """Requests that re-fetch exactly the gaps of each location's stored series: feed A
    gaps as seven-day epoch chunks ending one hour after the last missing hour, feed B
    gaps as thirty-day date chunks.  One row per (feed, location, gap, chunk)."""
    gaps = missing_hours(bronze_a, bronze_b)
    coords = resp.geocode_locations(locations, landed)
    a = gaps.where(F.col("feed") == "feed_a").select(
        "location_id", "gap_start",
        F.timestamp_seconds("gap_start").alias("range_start"),
        F.timestamp_seconds(F.col("gap_end") + HOUR).alias("range_end"),
    )
    b = gaps.where(F.col("feed") == "feed_b").select(
        "location_id", "gap_start",
        F.timestamp_seconds("gap_start").alias("range_start"),
        F.timestamp_seconds("gap_end").alias("range_end"),
    )
    a_chunks = R.chunk_week_ranges(a, keys=["location_id", "gap_start"])
    b_chunks = R.chunk_day_ranges(b, keys=["location_id", "gap_start"])
    return R.feed_a_params(a_chunks, coords, keys=["gap_start"]).unionByName(
        R.feed_b_params(b_chunks, locations, keys=["gap_start"])
    ).select("feed", "location_id", "gap_start", "chunk_no", "params")


def feed_lag(landed: DataFrame) -> DataFrame:
    """Per feed, location and load: the newest hour the load's accepted responses carried,
    the load's latest fetch time, and the hours between them (provider latency)."""
    a = resp.parse_feed_a(landed).select(F.lit("feed_a").alias("feed"), "response_id", "location_id",
                                         "ingest_seq", F.col("dt").alias("epoch"))
    b = resp.parse_feed_b(landed).select(F.lit("feed_b").alias("feed"), "response_id", "location_id",
                                         "ingest_seq", F.col("time_epoch").alias("epoch"))
    fetched = landed.select("response_id", "fetched_at")
    return (
        a.unionByName(b)
        .join(fetched, "response_id", "inner")
        .groupBy("feed", "location_id", "ingest_seq")
        .agg(F.max("epoch").alias("newest_epoch"), F.max("fetched_at").alias("fetched_at"))
        .withColumn(
            "lag_hours",
            (F.unix_micros("fetched_at") - F.col("newest_epoch") * F.lit(1_000_000)) / F.lit(HOUR * 1e6),
        )
    )
