"""Gold jobs: the four dashboard tables, each rebuilt from bronze and replaced whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.jobs import sqlparts as q
from stratus.jobs._io import bronze_a, bronze_b, publish, start
from stratus.plans import gold as G
from stratus.plans import silver as S


def reconciled(spark: SparkSession, data_dir: str, keep_time: bool = False) -> DataFrame:
    """The reconciled hourly table (silver_joined) computed from bronze."""
    start(spark)
    a = S.silver_feed_a(bronze_a(spark, data_dir))
    b = S.silver_feed_b(bronze_b(spark, data_dir))
    return S.reconcile_complete(a, b, keep_time=keep_time)


def gold_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report per location; replaces the daily gold table."""
    return publish(G.daily_aggregates(reconciled(spark, data_dir)), "gold_daily_aggregates")


DAILY_SQL = f"""
SELECT location_id, CAST(substr(Date_Hour, 1, 10) AS DATE) AS date,
  min(Temp) AS min_temp, max(Temp) AS max_temp, {q.xavg('Temp')} AS avg_temp,
  {q.xsum('precip_in')} AS total_precip_in, {q.xsum('snow_cm')} AS total_snow_cm, {q.xavg('uv')} AS avg_uv_index,
  {q.xavg('Feels_Like')} AS avg_feels_like, {q.xavg('Pressure')} AS avg_pressure, max(gust_mph) AS max_gust_mph
FROM joined GROUP BY 1, 2
"""
GOLD_DAILY_AGGREGATES_SQL = q.with_silver(DAILY_SQL)


def gold_hourly_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly dashboard series per location; replaces the hourly gold table."""
    return publish(G.hourly_timeseries(reconciled(spark, data_dir)), "gold_hourly_timeseries")


GOLD_HOURLY_TIMESERIES_SQL = q.with_silver("""
SELECT location_id, CAST(substr(Date_Hour, 1, 10) AS DATE) AS date,
  CAST(substr(Date_Hour, 12, 2) AS INTEGER) AS hour_of_day, Temp AS temp, Feels_Like AS feels_like,
  precip_in, wind_dir, gust_mph, cloud, condition_text
FROM joined
""")


def gold_condition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, day and condition; replaces the condition gold table."""
    return publish(G.condition_stats(reconciled(spark, data_dir)), "gold_condition_stats")


GOLD_CONDITION_STATS_SQL = q.with_silver("""
SELECT location_id, CAST(substr(Date_Hour, 1, 10) AS DATE) AS date, condition_text,
  count(*) AS condition_count, avg(chance_of_rain) AS avg_chance_of_rain,
  avg(chance_of_snow) AS avg_chance_of_snow,
  CAST(max(CASE WHEN gust_mph > 50 OR Temp < 32 THEN 1 ELSE 0 END) AS INTEGER) AS extreme_event_flag
FROM joined GROUP BY 1, 2, 3
""")


def gold_wind_vis_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, hour and wind direction; replaces the wind and visibility gold table."""
    return publish(G.wind_vis_metrics(reconciled(spark, data_dir)), "gold_wind_vis_metrics")


GOLD_WIND_VIS_METRICS_SQL = q.with_silver(f"""
SELECT location_id, strptime(Date_Hour, '%Y-%m-%d %H') AS date_hour, avg(cloud) AS avg_cloud_cover,
  wind_dir AS primary_wind_dir, {q.xavg('vis_miles')} AS avg_vis_miles, max(gust_mph) AS max_gust_mph
FROM joined GROUP BY location_id, Date_Hour, wind_dir
""")
