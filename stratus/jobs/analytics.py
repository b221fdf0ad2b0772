"""Analytics jobs over the cleaned and reconciled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.jobs import sqlparts as q
from stratus.jobs._io import bronze_a, bronze_b, locations, start
from stratus.jobs.gold import DAILY_SQL, reconciled
from stratus.plans import analytics as A
from stratus.plans import gold as G
from stratus.plans import silver as S


def _silver_a(spark, data_dir):
    start(spark)
    return S.silver_feed_a(bronze_a(spark, data_dir))


def _silver_b(spark, data_dir):
    start(spark)
    return S.silver_feed_b(bronze_b(spark, data_dir))


def _with_daily(body: str) -> str:
    """Wrap ``body`` so it can also read ``daily`` (the daily gold rows)."""
    return q.with_silver("").rstrip() + f", daily AS ({DAILY_SQL})\n{body}"


# ------------------------------------------------------------------ reconciled-hour reports

def extreme_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled hours with high gusts or freezing temperature, and which test fired."""
    return A.extreme_hours(reconciled(spark, data_dir))


EXTREME_HOURS_SQL = q.with_silver("""
SELECT location_id, Date_Hour, gust_mph, Temp, coalesce(gust_mph > 50, false) AS high_gust,
  coalesce(Temp < 32, false) AS freezing
FROM joined WHERE gust_mph > 50 OR Temp < 32
""")


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reconciled hour's departure from its location's hour-of-day mean."""
    return A.temperature_anomaly(reconciled(spark, data_dir))


TEMPERATURE_ANOMALY_SQL = q.with_silver(f"""
SELECT location_id, Date_Hour, Temp, baseline, Temp - baseline AS anomaly,
  CASE WHEN sd <> 0 THEN (Temp - baseline) / sd END AS z
FROM (SELECT *, {q.xavg('Temp', ' OVER (PARTITION BY location_id, Hour)')} AS baseline,
        stddev_pop(Temp) OVER (PARTITION BY location_id, Hour) AS sd FROM joined)
""")


def daily_wind_dir_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent wind direction per location and day."""
    return A.daily_wind_dir_mode(reconciled(spark, data_dir))


DAILY_WIND_DIR_MODE_SQL = q.with_silver("""
SELECT location_id, date, wind_dir AS mode_wind_dir, n AS mode_hours, day_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY n DESC, wind_dir) AS rk,
    sum(n) OVER (PARTITION BY location_id, date) AS day_hours
  FROM (SELECT location_id, CAST(substr(Date_Hour, 1, 10) AS DATE) AS date, wind_dir, count(*) AS n
        FROM joined GROUP BY 1, 2, 3))
WHERE rk = 1
""")


def monthly_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate per location with location and grand totals."""
    return A.monthly_climate_rollup(reconciled(spark, data_dir))


MONTHLY_CLIMATE_ROLLUP_SQL = q.with_silver(f"""
SELECT location_id, month, count(*) AS hours, {q.xavg('Temp')} AS avg_temp, min(Temp) AS min_temp,
  max(Temp) AS max_temp, {q.xsum('precip_in')} AS total_precip_in
FROM (SELECT *, CAST(date_trunc('month', CAST(substr(Date_Hour, 1, 10) AS DATE)) AS DATE) AS month FROM joined)
GROUP BY ROLLUP (location_id, month)
""")


def approx_monthly_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of blended temperature per location and month."""
    return A.approx_monthly_temp_quantiles(reconciled(spark, data_dir))


# ---------------------------------------------------------------------- daily reports

def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling degree days (base 65 F) per location and day."""
    return A.degree_days(G.daily_aggregates(reconciled(spark, data_dir)))


DEGREE_DAYS_SQL = _with_daily("""
SELECT location_id, date, (min_temp + max_temp) / 2 AS mean_temp,
  greatest(0.0, 65 - (min_temp + max_temp) / 2) AS hdd, greatest(0.0, (min_temp + max_temp) / 2 - 65) AS cdd
FROM daily
""")


def hottest_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hottest locations of each day by daily maximum temperature."""
    return A.hottest_locations_per_day(G.daily_aggregates(reconciled(spark, data_dir)))


HOTTEST_LOCATIONS_PER_DAY_SQL = _with_daily("""
SELECT date, CAST(rk AS INTEGER) AS rank, location_id, max_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY max_temp DESC, location_id) AS rk FROM daily)
WHERE rk <= 5
""")


# ------------------------------------------------------------------- feed B series

def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known feed B observation of every location."""
    start(spark)
    return A.current_conditions(bronze_b(spark, data_dir))


CURRENT_CONDITIONS_SQL = f"""
SELECT location_id, time_unix, temp_f, condition_text, wind_mph, wind_dir FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY time_unix DESC) AS rk FROM ({q.SILVER_B}))
WHERE rk = 1
"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours by compass direction and speed band per location."""
    return A.wind_rose(_silver_b(spark, data_dir))


WIND_ROSE_SQL = f"""
SELECT location_id, wind_dir, band, count(*) AS hours,
  count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share
FROM (SELECT *, CASE WHEN wind_mph < 5 THEN '0-5' WHEN wind_mph < 10 THEN '5-10'
        WHEN wind_mph < 20 THEN '10-20' WHEN wind_mph < 30 THEN '20-30' ELSE '30+' END AS band
      FROM ({q.SILVER_B}) WHERE wind_dir IS NOT NULL AND wind_mph IS NOT NULL AND NOT isnan(wind_mph))
GROUP BY 1, 2, 3
"""


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the condition text changes between consecutive hours, per location."""
    return A.condition_transitions(_silver_b(spark, data_dir))


CONDITION_TRANSITIONS_SQL = f"""
WITH s AS ({q.SILVER_B})
SELECT a.location_id, a.condition_text AS from_condition, b.condition_text AS to_condition,
  count(*) AS transitions
FROM s a JOIN s b ON a.location_id = b.location_id AND b.time_unix = a.time_unix + 3600
WHERE a.condition_text IS DISTINCT FROM b.condition_text
GROUP BY 1, 2, 3
"""


def rolling_24h_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour precipitation and snow at every feed B hour."""
    return A.rolling_24h_precip(_silver_b(spark, data_dir))


ROLLING_24H_PRECIP_SQL = f"""
SELECT location_id, time_unix,
  {q.xsum('precip_in', ' OVER w')} AS precip_24h, {q.xsum('snow_cm', ' OVER w')} AS snow_24h,
  count(*) OVER w AS hours_present
FROM ({q.SILVER_B})
WINDOW w AS (PARTITION BY location_id ORDER BY time_unix RANGE BETWEEN 82800 PRECEDING AND CURRENT ROW)
"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated temp_f for gaps of one to three missing hours."""
    return A.fill_short_gaps(_silver_b(spark, data_dir))


FILL_SHORT_GAPS_SQL = f"""
WITH v AS (SELECT location_id, time_unix AS t0, temp_f AS v0,
             lead(time_unix) OVER (PARTITION BY location_id ORDER BY time_unix) AS t1,
             lead(temp_f) OVER (PARTITION BY location_id ORDER BY time_unix) AS v1
           FROM ({q.SILVER_B}) WHERE temp_f IS NOT NULL AND NOT isnan(temp_f))
SELECT location_id, t AS time_unix, v0 + (v1 - v0) * (t - t0) / (t1 - t0) AS temp_f
FROM v, LATERAL (SELECT unnest(range(t0 + 3600, t1, 3600)) AS t)
WHERE t1 - t0 BETWEEN 7200 AND 14400
"""


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive wet hours per location with duration, totals and peak gust."""
    return A.storm_episodes(_silver_b(spark, data_dir))


STORM_EPISODES_SQL = f"""
WITH w AS (SELECT location_id, time_unix, precip_in, snow_cm, gust_mph,
             lag(time_unix) OVER (PARTITION BY location_id, time_unix % 3600 ORDER BY time_unix) AS prev
           FROM ({q.SILVER_B}) WHERE precip_in > 0 OR snow_cm > 0),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_unix - prev <> 3600 THEN 1 ELSE 0 END)
        OVER (PARTITION BY location_id, time_unix % 3600 ORDER BY time_unix) AS grp FROM w)
SELECT location_id, min(time_unix) AS start_epoch, max(time_unix) AS end_epoch, count(*) AS hours,
  {q.xsum('precip_in')} AS total_precip_in, {q.xsum('snow_cm')} AS total_snow_cm, max(gust_mph) AS max_gust_mph
FROM g GROUP BY location_id, time_unix % 3600, grp
"""


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed B temperatures far (> 5 MAD) from the location's monthly median."""
    return A.outlier_readings(_silver_b(spark, data_dir))


OUTLIER_READINGS_SQL = f"""
WITH v AS (SELECT location_id, time_unix, temp_f,
             date_trunc('month', CAST(make_timestamp(time_unix * 1000000) AS DATE)) AS month
           FROM ({q.SILVER_B}) WHERE temp_f IS NOT NULL AND NOT isnan(temp_f)),
m AS (SELECT location_id, month, median(temp_f) AS median FROM v GROUP BY 1, 2),
d AS (SELECT v.*, m.median, abs(v.temp_f - m.median) AS dev FROM v JOIN m USING (location_id, month)),
a AS (SELECT location_id, month, median(dev) AS mad FROM d GROUP BY 1, 2)
SELECT location_id, time_unix, temp_f, median, mad, dev / mad AS score
FROM d JOIN a USING (location_id, month) WHERE mad > 0 AND dev > 5 * mad
"""


def local_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed B hour labelled in its location's own time zone."""
    return A.local_time_labels(_silver_b(spark, data_dir), locations(spark, data_dir))


LOCAL_TIME_LABELS_SQL = f"""
WITH s AS ({q.SILVER_B}),
l AS (SELECT s.location_id, s.time_unix, loc.tz_name,
        timezone(loc.tz_name, to_timestamp(s.time_unix)) AS lt
      FROM s JOIN locations loc USING (location_id))
SELECT location_id, time_unix, tz_name, strftime(lt, '%Y-%m-%d %H') AS local_date_hour,
  CAST(lt AS DATE) AS local_date, CAST(hour(lt) AS INTEGER) AS local_hour
FROM l
"""


# ------------------------------------------------------------------- feed A series

def preview_earliest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest cleaned feed A hours of every location."""
    return A.preview_earliest_hours(_silver_a(spark, data_dir))


PREVIEW_EARLIEST_HOURS_SQL = f"""
SELECT * EXCLUDE (ingest_seq, rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY time_unix) AS rk FROM ({q.SILVER_A}))
WHERE rk <= 5
"""


# --------------------------------------------------------------- two-feed comparisons

def feed_temperature_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the two providers disagree on temperature per location."""
    return A.feed_temperature_bias(_silver_a(spark, data_dir), _silver_b(spark, data_dir))


PAIRED_SQL = f"""
WITH sa AS ({q.SILVER_A}), sb AS ({q.SILVER_B}),
p AS (SELECT a.location_id, a.main_temp AS x, b.temp_f AS y FROM sa a JOIN sb b
        ON a.location_id = b.location_id AND a.time_unix = b.time_unix
      WHERE a.main_temp IS NOT NULL AND NOT isnan(a.main_temp) AND b.temp_f IS NOT NULL AND NOT isnan(b.temp_f))
"""

FEED_TEMPERATURE_BIAS_SQL = PAIRED_SQL + f"""
SELECT location_id, count(*) AS n_hours, {q.xavg('y - x')} AS mean_diff, {q.xavg('abs(y - x)')} AS mean_abs_diff,
  max(abs(y - x)) AS max_abs_diff
FROM p GROUP BY 1
"""


def feed_disagreement_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and condition, how far the two feeds disagree on temperature and wind."""
    return A.feed_disagreement_by_condition(_silver_a(spark, data_dir), _silver_b(spark, data_dir))


FEED_DISAGREEMENT_BY_CONDITION_SQL = f"""
WITH sa AS ({q.SILVER_A}), sb AS ({q.SILVER_B}),
p AS (SELECT b.location_id, b.condition_text, abs(b.temp_f - a.main_temp) AS dt, abs(b.wind_mph - a.wind_speed) AS dw
      FROM sa a JOIN sb b ON a.location_id = b.location_id AND a.time_unix = b.time_unix)
SELECT location_id, condition_text, count(*) AS n_hours,
  {q.xavg('CASE WHEN NOT isnan(dt) THEN dt END')} AS mean_abs_temp_diff,
  {q.xavg('CASE WHEN NOT isnan(dw) THEN dw END')} AS mean_abs_wind_diff,
  max(dt) FILTER (WHERE NOT isnan(dt)) AS max_abs_temp_diff
FROM p GROUP BY 1, 2
"""


def daily_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day, the share of hours where the feeds agree within tolerance."""
    return A.daily_feed_agreement(_silver_a(spark, data_dir), _silver_b(spark, data_dir))


DAILY_FEED_AGREEMENT_SQL = f"""
WITH sa AS ({q.SILVER_A}), sb AS ({q.SILVER_B}),
p AS (SELECT a.location_id, CAST(make_timestamp(a.time_unix * 1000000) AS DATE) AS date,
        a.main_temp, b.temp_f, a.wind_speed, b.wind_mph, a.main_pressure, b.pressure_in
      FROM sa a JOIN sb b ON a.location_id = b.location_id AND a.time_unix = b.time_unix)
SELECT location_id, date, count(*) AS paired_hours,
  avg(CASE WHEN NOT isnan(main_temp) AND NOT isnan(temp_f) THEN CAST(abs(main_temp - temp_f) <= 2.0 AS DOUBLE) END)
    AS temp_agree_share,
  avg(CASE WHEN NOT isnan(wind_speed) AND NOT isnan(wind_mph) THEN CAST(abs(wind_speed - wind_mph) <= 5.0 AS DOUBLE) END)
    AS wind_agree_share,
  avg(CASE WHEN NOT isnan(main_pressure) AND NOT isnan(pressure_in)
      THEN CAST(abs(main_pressure - pressure_in) <= 0.1 AS DOUBLE) END) AS pressure_agree_share
FROM p GROUP BY 1, 2
"""


def condition_hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per location, month and normalised condition text."""
    return A.condition_hours_by_month(_silver_b(spark, data_dir))


CONDITION_HOURS_BY_MONTH_SQL = f"""
SELECT location_id, CAST(date_trunc('month', CAST(make_timestamp(time_unix * 1000000) AS DATE)) AS DATE) AS month,
  lower(trim(condition_text)) AS condition, count(*) AS hours
FROM ({q.SILVER_B}) GROUP BY 1, 2, 3
"""


def seasonal_feed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and calendar month, the mean temperature difference between the feeds."""
    return A.seasonal_feed_bias(_silver_a(spark, data_dir), _silver_b(spark, data_dir))


SEASONAL_FEED_BIAS_SQL = f"""
WITH sa AS ({q.SILVER_A}), sb AS ({q.SILVER_B})
SELECT a.location_id, CAST(month(make_timestamp(a.time_unix * 1000000)) AS INTEGER) AS month, count(*) AS n_hours,
  {q.xavg('b.temp_f - a.main_temp')} AS mean_diff
FROM sa a JOIN sb b ON a.location_id = b.location_id AND a.time_unix = b.time_unix
WHERE a.main_temp IS NOT NULL AND NOT isnan(a.main_temp) AND b.temp_f IS NOT NULL AND NOT isnan(b.temp_f)
GROUP BY 1, 2
"""
