"""Model jobs: feed calibration, climate clusters, next-hour forecast, condition filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.jobs import sqlparts as q
from stratus.jobs._io import bronze_a, bronze_b, start
from stratus.jobs.gold import reconciled
from stratus.plans import models as M
from stratus.plans import silver as S


def _silver(spark: SparkSession, data_dir: str):
    start(spark)
    return S.silver_feed_a(bronze_a(spark, data_dir)), S.silver_feed_b(bronze_b(spark, data_dir))


def feed_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location linear map from feed A to feed B temperature."""
    return M.feed_calibration_fit(*_silver(spark, data_dir))


FEED_CALIBRATION_FIT_SQL = f"""
WITH sa AS ({q.SILVER_A}), sb AS ({q.SILVER_B}),
p AS (SELECT a.location_id, a.main_temp AS x, b.temp_f AS y FROM sa a JOIN sb b
        ON a.location_id = b.location_id AND a.time_unix = b.time_unix
      WHERE a.main_temp IS NOT NULL AND NOT isnan(a.main_temp) AND b.temp_f IS NOT NULL AND NOT isnan(b.temp_f)),
f AS (SELECT location_id, count(*) AS n_hours, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
      FROM p GROUP BY 1 HAVING count(*) >= 3 AND var_pop(x) > 0)
SELECT f.location_id, f.n_hours, f.slope, f.intercept,
  CASE WHEN sum((p.y - m.my) * (p.y - m.my)) = 0 THEN 1.0
       ELSE 1 - sum((p.y - f.intercept - f.slope * p.x) * (p.y - f.intercept - f.slope * p.x))
                / sum((p.y - m.my) * (p.y - m.my)) END AS r2
FROM f JOIN p USING (location_id) JOIN (SELECT location_id, avg(y) AS my FROM p GROUP BY 1) m USING (location_id)
GROUP BY f.location_id, f.n_hours, f.slope, f.intercept
"""


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations grouped into climate types from monthly temperature and precipitation."""
    return M.climate_clusters(reconciled(spark, data_dir))


def next_hour_temp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's next-hour blended temperature from its recent reconciled hours."""
    return M.next_hour_temp_forecast(reconciled(spark, data_dir, keep_time=True))


def condition_from_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed B condition text predicted for hours only feed A reported."""
    return M.condition_from_measures(*_silver(spark, data_dir))
