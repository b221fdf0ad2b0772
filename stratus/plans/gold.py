"""Gold reports over the reconciled table (one row per location and hour).

Every report groups on ``location_id`` plus a time key, so the aggregation shuffles on a key
that spreads a large location over many days or hours; Spark's partial aggregation
combines rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import date_hour_timestamp, is_extreme, label_date, label_hour
from stratus.plans.silver import reconcile_complete, silver_feed_a, silver_feed_b, thinned

DAILY_COLUMNS = [
    "location_id", "date", "min_temp", "max_temp", "avg_temp", "total_precip_in",
    "total_snow_cm", "avg_uv_index", "avg_feels_like", "avg_pressure", "max_gust_mph",
]

#: Bronze columns whose values the daily report needs (with those that are converted); it takes only complete hours.
DAILY_FROM_A = ["location_id", "dt", "ingest_seq", "main_temp", "main_feels_like", "main_pressure", "main_temp_min", "main_temp_max", "wind_speed"]
DAILY_FROM_B = [
    "location_id", "time_epoch", "ingest_seq", "temp_f", "feelslike_f", "pressure_in", "precip_in", "snow_cm", "uv", "gust_mph",
]


def daily_from_bronze(a: DataFrame, b: DataFrame) -> DataFrame:
    """The daily report built from both feeds' bronze rows."""
    a, b = thinned(a, DAILY_FROM_A), thinned(b, DAILY_FROM_B)
    return daily_aggregates(reconcile_complete(silver_feed_a(a), silver_feed_b(b)))


def daily_aggregates(joined: DataFrame) -> DataFrame:
    """Per location and UTC date: temperature range and mean, totals, means, peak gust."""
    return (
        joined.withColumn("date", label_date(F.col("Date_Hour")))
        .groupBy("location_id", "date")
        .agg(
            F.min("Temp").alias("min_temp"),
            F.max("Temp").alias("max_temp"),
            F.avg("Temp").alias("avg_temp"),
            F.sum("precip_in").alias("total_precip_in"),
            F.sum("snow_cm").alias("total_snow_cm"),
            F.avg("uv").alias("avg_uv_index"),
            F.avg("Feels_Like").alias("avg_feels_like"),
            F.avg("Pressure").alias("avg_pressure"),
            F.max("gust_mph").alias("max_gust_mph"),
        )
    )


def hourly_timeseries(joined: DataFrame) -> DataFrame:
    """Per reconciled hour: date, hour of day and the dashboard measures (no shuffle)."""
    dh = F.col("Date_Hour")
    return joined.select(
        "location_id",
        label_date(dh).alias("date"),
        label_hour(dh).alias("hour_of_day"),
        F.col("Temp").alias("temp"),
        F.col("Feels_Like").alias("feels_like"),
        "precip_in", "wind_dir", "gust_mph", "cloud", "condition_text",
    )


def condition_stats(joined: DataFrame) -> DataFrame:
    """Per location, date and exact condition text: hours, mean chances, extreme flag."""
    return (
        joined.withColumn("date", label_date(F.col("Date_Hour")))
        .groupBy("location_id", "date", "condition_text")
        .agg(
            F.count(F.lit(1)).alias("condition_count"),
            F.avg("chance_of_rain").alias("avg_chance_of_rain"),
            F.avg("chance_of_snow").alias("avg_chance_of_snow"),
            F.max(F.when(is_extreme(F.col("gust_mph"), F.col("Temp")), 1).otherwise(0))
            .cast("int")
            .alias("extreme_event_flag"),
        )
    )


def wind_vis_metrics(joined: DataFrame) -> DataFrame:
    """Per location, hour and wind direction: mean cloud, mean visibility, peak gust.

    ``primary_wind_dir`` is the group's wind direction (a grouping key).
    """
    return (
        joined.withColumn("date_hour", date_hour_timestamp(F.col("Date_Hour")))
        .groupBy("location_id", "date_hour", "wind_dir")
        .agg(
            F.avg("cloud").alias("avg_cloud_cover"),
            F.avg("vis_miles").alias("avg_vis_miles"),
            F.max("gust_mph").alias("max_gust_mph"),
        )
        .select(
            "location_id", "date_hour", "avg_cloud_cover",
            F.col("wind_dir").alias("primary_wind_dir"), "avg_vis_miles", "max_gust_mph",
        )
    )
