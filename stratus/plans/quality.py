"""Load-quality audits over bronze: cursors, duplication, revisions, gaps and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import epoch_date
from stratus.operators.profile import table_shape
from stratus.operators.series import neighbour_times

HOUR = 3600

# (feed name, bronze epoch column, reading compared across loads)
FEED_A = ("feed_a", "dt", "main_temp")
FEED_B = ("feed_b", "time_epoch", "temp_f")


def feed_hours(bronze_a: DataFrame, bronze_b: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Both bronze tables as (feed, location_id, epoch, *extra) rows, all loads included."""
    a = bronze_a.select(F.lit(FEED_A[0]).alias("feed"), "location_id", F.col(FEED_A[1]).alias("epoch"), *extra)
    b = bronze_b.select(F.lit(FEED_B[0]).alias("feed"), "location_id", F.col(FEED_B[1]).alias("epoch"), *extra)
    return a.unionByName(b)


def high_watermark(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Latest stored epoch per feed and location (partial max before the shuffle)."""
    return (
        feed_hours(bronze_a, bronze_b)
        .groupBy("feed", "location_id")
        .agg(F.max("epoch").alias("mark_epoch"))
        .withColumn("mark_ts", F.timestamp_seconds("mark_epoch"))
    )


def duplicate_load_report(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Rows, distinct hours, loads, extra copies and exact repeats per feed and location.

    Rows of one location, hour and load are copies of each other, so they are grouped by
    those three alone before the per-location counts.
    """
    def per_feed(feed: str, epoch_col: str, bronze: DataFrame) -> DataFrame:
        copies = bronze.groupBy("location_id", epoch_col, "ingest_seq").agg(F.count(F.lit(1)).alias("_n"))
        return copies.groupBy("location_id").agg(
            F.sum("_n").alias("rows"),
            F.countDistinct(epoch_col).alias("hours"),
            F.countDistinct("ingest_seq").alias("loads"),
            F.count(F.lit(1)).alias("_distinct_rows"),
        ).select(
            F.lit(feed).alias("feed"), "location_id", "rows", "hours", "loads",
            (F.col("rows") - F.col("hours")).alias("extra_copies"),
            (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
        )

    return per_feed(FEED_A[0], FEED_A[1], bronze_a).unionByName(per_feed(FEED_B[0], FEED_B[1], bronze_b))


def conflicting_revisions(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Hours whose reading differs between loads: distinct versions (null and NaN count as
    one each), range of the real readings, and the reading of the latest load."""
    a = bronze_a.select(F.lit(FEED_A[0]).alias("feed"), "location_id", F.col(FEED_A[1]).alias("epoch"),
                        "ingest_seq", F.col(FEED_A[2]).alias("v"))
    b = bronze_b.select(F.lit(FEED_B[0]).alias("feed"), "location_id", F.col(FEED_B[1]).alias("epoch"),
                        "ingest_seq", F.col(FEED_B[2]).alias("v"))
    v = F.col("v")
    real = F.when(~F.isnan(v), v)
    return (
        a.unionByName(b)
        .groupBy("feed", "location_id", "epoch")
        .agg(
            (F.countDistinct(v) + F.max(v.isNull().cast("int"))).alias("versions"),
            F.min(real).alias("min_value"),
            F.max(real).alias("max_value"),
            F.max_by(v, F.col("ingest_seq")).alias("latest_value"),
        )
        .where(F.col("versions") >= 2)
    )


def missing_hours(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Each maximal run of missing on-the-hour epochs between a feed's first and last
    stored hour per location."""
    stored = feed_hours(bronze_a, bronze_b)
    span = stored.groupBy("feed", "location_id").agg(F.array(F.min("epoch"), F.max("epoch")).alias("ends"))
    # Rows off the hour fill no gap, but may begin or end the span.
    hours = (
        stored.where(F.col("epoch") % HOUR == 0)
        .unionByName(span.select("feed", "location_id", F.explode("ends").alias("epoch")))
        .distinct()
    )
    t, n = F.col("epoch"), F.col("next_time")
    gap_start = (F.floor(t / HOUR) + 1) * HOUR
    gap_end = (F.ceil(n / HOUR) - 1) * HOUR
    return (
        neighbour_times(hours, ["feed", "location_id"], "epoch")
        .where(n.isNotNull())
        .select("feed", "location_id", gap_start.alias("gap_start"), gap_end.alias("gap_end"))
        .where(F.col("gap_start") <= F.col("gap_end"))
        .withColumn("gap_hours", ((F.col("gap_end") - F.col("gap_start")) / HOUR + 1).cast("bigint"))
    )


def feed_coverage_daily(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Per location and UTC day: hours seen by both feeds, by A only, by B only.

    A union and two aggregations (distinct hour flags, then daily counts), no join.
    """
    hours = (
        feed_hours(bronze_a, bronze_b)
        .groupBy("location_id", "epoch")
        .agg(
            F.max((F.col("feed") == FEED_A[0]).cast("int")).alias("in_a"),
            F.max((F.col("feed") == FEED_B[0]).cast("int")).alias("in_b"),
        )
    )
    both = (F.col("in_a") == 1) & (F.col("in_b") == 1)
    return (
        hours.withColumn("date", epoch_date(F.col("epoch")))
        .groupBy("location_id", "date")
        .agg(
            F.count(F.when(both, 1)).alias("hours_both"),
            F.count(F.when((F.col("in_a") == 1) & (F.col("in_b") == 0), 1)).alias("hours_a_only"),
            F.count(F.when((F.col("in_a") == 0) & (F.col("in_b") == 1), 1)).alias("hours_b_only"),
        )
    )


def approx_distinct_hours(bronze_a: DataFrame, bronze_b: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct hours per location over both feeds (HyperLogLog++ sketches
    merged across tasks), plus the exact row count."""
    return (
        feed_hours(bronze_a, bronze_b)
        .groupBy("location_id")
        .agg(
            F.approx_count_distinct("epoch", rsd).cast("bigint").alias("approx_hours"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names of each table."""
    shapes = [table_shape(name, df) for name, df in tables.items()]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def normalise_postal_code(c):
    return F.regexp_replace(F.upper(F.trim(c)), r"\s+", "")


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Locations registered more than once under one postal code and country, after
    trimming, upper-casing and removing inner spaces; the smallest id is canonical."""
    norm = locations.select(
        "location_id",
        normalise_postal_code(F.col("postal_code")).alias("norm_postal_code"),
        F.upper(F.trim(F.col("country"))).alias("norm_country"),
    )
    groups = norm.groupBy("norm_postal_code", "norm_country").agg(
        F.min("location_id").alias("canonical_location_id"),
        F.count(F.lit(1)).alias("group_size"),
    ).where(F.col("group_size") >= 2)
    return norm.join(groups, ["norm_postal_code", "norm_country"], "inner").select(
        "location_id", "norm_postal_code", "norm_country", "canonical_location_id", "group_size"
    )


def stale_locations(locations: DataFrame, bronze_a: DataFrame, bronze_b: DataFrame, as_of, window_seconds: int = 5 * 86400) -> DataFrame:
    """Per location and feed: hours between the latest stored hour and the run time, and
    whether that lag exceeds the re-fetch window (so an increment would leave a gap that
    needs a backfill).  Locations with nothing stored in a feed are stale."""
    marks = high_watermark(bronze_a, bronze_b)
    feeds = locations.select(
        "location_id", F.explode(F.array(F.lit(FEED_A[0]), F.lit(FEED_B[0]))).alias("feed")
    )
    lag = F.unix_seconds(as_of) - F.col("mark_epoch")
    return feeds.join(marks, ["feed", "location_id"], "left").select(
        "feed", "location_id", "mark_ts",
        (lag / HOUR).cast("bigint").alias("lag_hours"),
        F.coalesce(lag > window_seconds, F.lit(True)).alias("stale"),
    )


def feed_outage_days(locations: DataFrame, bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Per feed and UTC day on which either feed has a stored hour: locations registered by
    that day, those of them with a stored hour of the feed, and the share without any, so a
    provider outage (most locations silent) can be told from single-location gaps.  The share
    is null before the first registration."""
    joined = locations.groupBy("location_id").agg(F.to_date(F.min("added_at")).alias("joined"))
    seen = feed_hours(bronze_a, bronze_b).select("feed", epoch_date(F.col("epoch")).alias("date"), "location_id").distinct()
    days = seen.select("date").distinct()
    # Registrations up to each day: one row per day, so the running sum is small.
    steps = days.withColumn("n", F.lit(0)).unionByName(joined.groupBy(F.col("joined").alias("date")).agg(F.count("*").cast("int").alias("n")))
    running = Window.orderBy("date")
    registered = steps.withColumn("locations_registered", F.sum("n").over(running)).groupBy("date").agg(F.max("locations_registered").alias("locations_registered"))
    reporting = (
        seen.join(joined, "location_id").where("joined <= date")
        .groupBy("feed", "date").agg(F.count("*").alias("locations_reporting"))
    )
    feeds = days.select(F.explode(F.array(F.lit(FEED_A[0]), F.lit(FEED_B[0]))).alias("feed"), "date")
    silent = F.col("locations_registered") - F.col("locations_reporting")
    return (
        feeds.join(registered, "date").join(reporting, ["feed", "date"], "left").fillna(0, ["locations_reporting"])
        .select("feed", "date", "locations_registered", "locations_reporting",
                F.try_divide(silent.cast("double"), F.col("locations_registered")).alias("outage_share"))
    )


#: How far before a location's latest stored hour an incremental load starts.
REFETCHED = 5 * 24 * HOUR


def load_sizes(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Per feed and load: rows, distinct hours, the hours it should have fetched and how many of
    those it holds.

    A load should fetch every location it knows from five days before that location's latest hour
    of earlier loads (feed B: from the start of that day) to its own run; locations new to it have
    no plan.  The latest hour before each load is a running maximum over a location's loads, and
    planned hours are counted from the ends of their range.
    """
    key = ["feed", "location_id", "ingest_seq"]
    hours = feed_hours(bronze_a, bronze_b, ("ingest_seq",)).groupBy(*key, "epoch").agg(F.count("*").alias("copies"))
    loads = hours.groupBy(*key).agg(F.sum("copies").alias("rows"), F.count("*").alias("hours"), F.max("epoch").alias("newest"))
    earlier = Window.partitionBy("feed", "location_id").orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    since = F.max("newest").over(earlier) - REFETCHED
    since = F.when(F.col("feed") == FEED_A[0], since).otherwise(since - F.pmod(since, F.lit(24 * HOUR)))
    first, last = F.ceil(F.col("since") / HOUR), F.floor(F.col("ingest_seq") / HOUR)
    loads = loads.withColumn("since", since).withColumn("planned", F.greatest(last - first + 1, F.lit(0)))
    planned = loads.where("planned > 0").select(*key, "since")
    held = hours.where(F.col("epoch") % HOUR == 0).join(planned, key).where("epoch between since and ingest_seq")
    held = held.groupBy("feed", "ingest_seq").agg(F.count("*").alias("fetched"))
    sizes = loads.groupBy("feed", "ingest_seq").agg(*[F.sum(c).alias(c) for c in ("rows", "hours", "planned")])
    return sizes.join(held, ["feed", "ingest_seq"], "left").select(
        "feed", F.date_trunc("week", F.timestamp_seconds("ingest_seq")).cast("date").alias("week_start"), "ingest_seq", "rows", "hours",
        F.coalesce("planned", F.lit(0)).alias("planned_hours"), F.coalesce("fetched", F.lit(0)).alias("fetched_hours"),
    )
