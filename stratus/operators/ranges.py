"""Load-range planning as DataFrames: one row per location and feed, cut into request
chunks with ``sequence`` + ``explode`` so any number of locations plan in parallel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.timefmt import shift_and_clamp
from stratus.operators.joins import join_dimension

DAY = 86400
WEEK = 7 * DAY
# Re-fetch window before the stored mark (five days) and the first day of any backfill.
LOOKBACK_SECONDS = 5 * DAY
BACKFILL_START = dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc)


def ts_literal(value: dt.datetime | str) -> Column:
    """A UTC instant literal from a datetime (naive = UTC) or 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def lookback_ranges(
    locations: DataFrame,
    marks: DataFrame,
    as_of: Column,
    start: dt.datetime = BACKFILL_START,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Per location and feed: from the mark minus the lookback (or the backfill start when
    the feed has nothing stored) until ``as_of``.  ``marks`` holds (feed, location_id,
    mark_epoch).  Every location is listed for both feeds, even when start >= end.
    """
    feeds = locations.select(
        "location_id", F.explode(F.array(F.lit("feed_a"), F.lit("feed_b"))).alias("feed")
    )
    return feeds.join(marks.select("feed", "location_id", "mark_epoch"), ["feed", "location_id"], "left").select(
        "feed",
        "location_id",
        F.coalesce(
            F.timestamp_seconds(F.col("mark_epoch") - F.lit(lookback_seconds)),
            ts_literal(start),
        ).alias("range_start"),
        as_of.alias("range_end"),
    )


def chunk_week_ranges(
    ranges: DataFrame, chunk_seconds: int = WEEK, keys: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Cut [range_start, range_end) into chunks of seven days that share end points; the
    last is clipped to the range end; an empty or inverted range gives no chunk."""
    keys = list(keys)
    s = F.unix_seconds(F.col("range_start"))
    e = F.unix_seconds(F.col("range_end"))
    n = F.ceil((e - s) / F.lit(chunk_seconds)).cast("int")
    return (
        ranges.select(*keys, s.alias("_s"), e.alias("_e"), n.alias("_n"))
        .where(F.col("_e") > F.col("_s"))
        .select(*keys, "_s", "_e", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("chunk_no"))
        .select(
            *keys,
            F.col("chunk_no").cast("int"),
            (F.col("_s") + F.col("chunk_no") * F.lit(chunk_seconds)).alias("start_epoch"),
            shift_and_clamp(F.col("_s"), (F.col("chunk_no") + 1) * F.lit(chunk_seconds), F.col("_e")).alias("end_epoch"),
        )
    )


def chunk_day_ranges(ranges: DataFrame, days: int = 30, keys: Sequence[str] = ("location_id",)) -> DataFrame:
    """Cut the UTC dates of [range_start, range_end] into disjoint inclusive chunks of
    ``days`` days; equal dates give one one-day chunk, an inverted range none."""
    keys = list(keys)
    s = F.to_date(F.col("range_start"))
    e = F.to_date(F.col("range_end"))
    return (
        ranges.select(*keys, s.alias("_s"), e.alias("_e"))
        .where(F.col("_s") <= F.col("_e"))
        .select(
            *keys, "_s", "_e",
            F.explode(F.sequence(F.lit(0), F.floor(F.datediff("_e", "_s") / F.lit(days)).cast("int"))).alias("chunk_no"),
        )
        .select(
            *keys,
            F.col("chunk_no").cast("int"),
            F.date_add("_s", F.col("chunk_no") * days).alias("chunk_start"),
            F.least(F.date_add("_s", F.col("chunk_no") * days + days - 1), F.col("_e")).alias("chunk_end"),
        )
    )


def chunk_month_ranges(starts: DataFrame, as_of_date: Column) -> DataFrame:
    """Cut [start_date, as_of_date] into inclusive month-long chunks counted from the start
    day (chunk i starts at start + i months, clamped to month end, never chained)."""
    s, e = F.col("start_date"), as_of_date
    return (
        starts.select("location_id", s.alias("_s"), e.alias("_e"))
        .where(F.col("_s") <= F.col("_e"))
        .select(
            "location_id", "_s", "_e",
            F.explode(F.sequence(F.lit(0), F.floor(F.months_between("_e", "_s")).cast("int") + 1)).alias("chunk_no"),
        )
        .select(
            "location_id",
            F.col("chunk_no").cast("int"),
            F.add_months("_s", F.col("chunk_no")).alias("chunk_start"),
            F.least(F.date_sub(F.add_months("_s", F.col("chunk_no") + 1), 1), F.col("_e")).alias("chunk_end"),
        )
        .where(F.col("chunk_start") <= F.col("chunk_end"))
    )


def plain_decimal(x: Column) -> Column:
    """A double's text with all its digits and without an exponent."""
    text = x.cast("string")
    spelled = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), spelled).otherwise(text)


def feed_a_params(chunks: DataFrame, coords: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Feed A request parameters: coordinates as decimal text, hourly type, epoch range.
    Chunks of unresolved locations are omitted."""
    resolved = coords.where(F.col("resolved")).select("location_id", "lat", "lon")
    return join_dimension(chunks, resolved, ["location_id"]).select(
        F.lit("feed_a").alias("feed"),
        "location_id",
        *keys,
        "chunk_no",
        F.create_map(
            F.lit("lat"), plain_decimal(F.col("lat")),
            F.lit("lon"), plain_decimal(F.col("lon")),
            F.lit("type"), F.lit("hour"),
            F.lit("start"), F.col("start_epoch").cast("string"),
            F.lit("end"), F.col("end_epoch").cast("string"),
        ).alias("params"),
    )


def feed_b_params(chunks: DataFrame, locations: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Feed B request parameters: the postal code as stored and the chunk's dates."""
    return join_dimension(chunks, locations.select("location_id", "postal_code"), ["location_id"]).select(
        F.lit("feed_b").alias("feed"),
        "location_id",
        *keys,
        "chunk_no",
        F.create_map(
            F.lit("q"), F.col("postal_code"),
            F.lit("dt"), F.date_format("chunk_start", "yyyy-MM-dd"),
            F.lit("end_dt"), F.date_format("chunk_end", "yyyy-MM-dd"),
        ).alias("params"),
    )
