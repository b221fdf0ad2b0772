"""Silver jobs: clean each feed, reconcile them, and profile the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.jobs import sqlparts as q
from stratus.jobs._io import bronze_a, bronze_b, publish, start
from stratus.operators.profile import complete_rows, null_counts, rows_with_nulls
from stratus.plans import silver as S
from stratus.schemas import BRONZE_B_COLUMNS


def silver_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feed A (latest load per hour, Fahrenheit/mph/inHg); profiles nulls and
    replaces the silver A table."""
    start(spark)
    written = publish(S.silver_feed_a(bronze_a(spark, data_dir)), "silver_feed_a")
    publish(null_counts(written), "silver_feed_a_null_counts")
    return written


SILVER_FEED_A_SQL = f"SELECT * EXCLUDE (ingest_seq) FROM ({q.SILVER_A})"


def silver_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feed B (latest load per hour, metric twins dropped, UTC labels); replaces
    the silver B table."""
    start(spark)
    return publish(S.silver_feed_b(bronze_b(spark, data_dir)), "silver_feed_b")


SILVER_FEED_B_SQL = f"SELECT * EXCLUDE (ingest_seq) FROM ({q.SILVER_B})"


def silver_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours complete in both cleaned feeds, with Temp, Feels_Like and Pressure blended;
    replaces the joined table."""
    start(spark)
    a = S.silver_feed_a(bronze_a(spark, data_dir))
    b = S.silver_feed_b(bronze_b(spark, data_dir))
    return publish(S.reconcile_complete(a, b), "silver_joined")


SILVER_JOINED_SQL = q.with_silver("SELECT * FROM joined")


def blend_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour seen by either feed with all six measures blended."""
    start(spark)
    a = S.silver_feed_a(bronze_a(spark, data_dir))
    b = S.silver_feed_b(bronze_b(spark, data_dir))
    return S.blend_all_measures(a, b)


BLEND_ALL_MEASURES_SQL = q.with_blended("SELECT * FROM blended")


def blend_wind_direction_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour seen by either feed with the two wind bearings blended as directions."""
    start(spark)
    a = S.silver_feed_a(bronze_a(spark, data_dir))
    b = S.silver_feed_b(bronze_b(spark, data_dir))
    return S.blend_wind_direction(a, b)


def complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the full reconciliation with no null and no NaN anywhere."""
    return complete_rows(blend_all_measures(spark, data_dir))


_BLENDED_DOUBLES = ["precip_in", "snow_cm", "uv", "gust_mph", "vis_miles", "Temp", "Feels_Like",
                    "Pressure", "Wind_Speed", "Wind_Degree", "Humidity"]
_BLENDED_OTHER = ["location_id", "time_unix", "condition_text", "condition_code", "wind_dir", "cloud",
                  "chance_of_rain", "chance_of_snow", "Date_Hour", "Hour"]

COMPLETE_HOURS_SQL = q.with_blended(
    f"SELECT * FROM blended WHERE {q.complete(_BLENDED_DOUBLES, _BLENDED_OTHER)}"
)


def incomplete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the full reconciliation with at least one null (NaN is not null)."""
    return rows_with_nulls(blend_all_measures(spark, data_dir))


INCOMPLETE_HOURS_SQL = q.with_blended(
    "SELECT * FROM blended WHERE "
    + " OR ".join(f"{c} IS NULL" for c in _BLENDED_DOUBLES + _BLENDED_OTHER)
)


def null_counts_silver_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of cleaned feed A, in one row."""
    start(spark)
    return null_counts(S.silver_feed_a(bronze_a(spark, data_dir)))


NULL_COUNTS_SILVER_A_SQL = (
    "SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in S.SILVER_A_COLUMNS)
    + f" FROM ({q.SILVER_A})"
)


def null_counts_bronze_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of raw feed B as loaded, repeats included, in one row."""
    start(spark)
    return null_counts(bronze_b(spark, data_dir))


def _null_counts_sql(table: str, columns: list[str]) -> str:
    return "SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in columns) + f" FROM {table}"


def null_counts_bronze_b_sql() -> str:
    return _null_counts_sql("obs_feed_b", [n for n, _ in BRONZE_B_COLUMNS])


NULL_COUNTS_BRONZE_B_SQL = null_counts_bronze_b_sql()
