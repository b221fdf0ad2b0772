"""Reports by place: today's weather, and readings beside those nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.jobs import sqlparts as q
from stratus.jobs.gold import reconciled
from stratus.jobs.ingest import GEOCODE_LOCATIONS_SQL, geocode_locations
from stratus.plans import places as P


def todays_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's latest hour, its day so far and the change since yesterday."""
    return P.todays_weather(reconciled(spark, data_dir, keep_time=True))


TODAYS_WEATHER_SQL = q.with_silver(""", last AS (SELECT * FROM joined_t QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY time_unix DESC) = 1)
SELECT l.location_id, CAST(substr(l.Date_Hour, 1, 10) AS DATE) AS date, l.time_unix AS latest_epoch, l.Temp AS temp, l.Feels_Like AS feels_like,
  l.condition_text, l.wind_dir, min(d.Temp) AS min_temp, max(d.Temp) AS max_temp, sum(d.precip_in) AS total_precip_in,
  max(d.gust_mph) AS max_gust_mph, bool_or(d.gust_mph > 50 OR d.Temp < 32) AS extreme, min(l.Temp) - any_value(y.Temp) AS temp_change
FROM last l JOIN joined_t d ON d.location_id = l.location_id AND substr(d.Date_Hour, 1, 10) = substr(l.Date_Hour, 1, 10)
LEFT JOIN joined_t y ON y.location_id = l.location_id AND y.time_unix = l.time_unix - 86400
GROUP BY ALL
""")


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reconciled hour's temperature beside that of places within 250 km."""
    return P.neighbour_check(reconciled(spark, data_dir, keep_time=True), geocode_locations(spark, data_dir))


NEIGHBOUR_CHECK_SQL = q.with_silver(f""", g AS (SELECT location_id, radians(lat) AS lat, radians(lon) AS lon FROM ({GEOCODE_LOCATIONS_SQL}) WHERE resolved),
pairs AS (SELECT a.location_id, b.location_id AS neighbour FROM g a JOIN g b ON a.location_id <> b.location_id
  WHERE 2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 250)
SELECT h.location_id, h.time_unix, h.Temp, count(o.Temp) AS neighbours, median(o.Temp) AS neighbour_temp, h.Temp - median(o.Temp) AS deviation
FROM joined_t h JOIN g USING (location_id) LEFT JOIN pairs p ON p.location_id = h.location_id
LEFT JOIN joined_t o ON o.location_id = p.neighbour AND o.time_unix = h.time_unix
GROUP BY h.location_id, h.time_unix, h.Temp
""")
