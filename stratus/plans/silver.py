"""Silver layer: one clean row per location and hour for each feed, and their reconciliation.

Both silver tables are produced by a latest-load-wins dedup keyed on
``(location_id, time_unix)``.  Because the dedup shuffle is hash-partitioned on exactly
the join key, the reconciliation join reuses that partitioning and adds no exchange of
its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import (
    blend,
    blend_bearing,
    epoch_date_hour_label,
    epoch_date_label,
    epoch_hour_label,
    hpa_to_inhg,
    kelvin_to_fahrenheit,
    mps_to_mph,
    round_measure,
)
from stratus.operators.dedup import latest_per_key

KEY = ["location_id", "time_unix"]

TEMPS_A = ["main_temp", "main_feels_like", "main_temp_min", "main_temp_max"]

SILVER_A_COLUMNS = [
    "location_id", "time_unix", "main_temp", "main_feels_like", "main_pressure",
    "main_humidity", "main_temp_min", "main_temp_max", "wind_speed", "wind_deg",
    "clouds_all", "weather_id", "weather_main", "weather_description",
]

LABELS = ["Date_Hour", "Date", "Hour"]

SILVER_B_COLUMNS = [
    "location_id", "time_unix", "temp_f", "condition_text", "condition_code", "wind_mph",
    "wind_degree", "wind_dir", "pressure_in", "precip_in", "snow_cm", "humidity", "cloud",
    "feelslike_f", "chance_of_rain", "chance_of_snow", "vis_miles", "gust_mph", "uv",
    "Date_Hour", "Date", "Hour",
]

# Stored silver tables with the winning load stamp (and silver A's date partition).
SILVER_A_STORED_DDL = (
    "location_id bigint, time_unix bigint, main_temp double, main_feels_like double, main_pressure double, "
    "main_humidity bigint, main_temp_min double, main_temp_max double, wind_speed double, wind_deg bigint, "
    "clouds_all bigint, weather_id bigint, weather_main string, weather_description string, "
    "ingest_seq bigint, obs_date date"
)
SILVER_B_STORED_DDL = (
    "location_id bigint, time_unix bigint, temp_f double, condition_text string, condition_code bigint, "
    "wind_mph double, wind_degree bigint, wind_dir string, pressure_in double, precip_in double, "
    "snow_cm double, humidity bigint, cloud bigint, feelslike_f double, chance_of_rain bigint, "
    "chance_of_snow bigint, vis_miles double, gust_mph double, uv double, Date_Hour string, Date string, "
    "Hour string, ingest_seq bigint"
)

# Feed B measures carried into the reconciled table unchanged.
JOINED_FROM_B = [
    "condition_text", "condition_code", "wind_dir", "precip_in", "snow_cm", "uv", "gust_mph",
    "vis_miles", "cloud", "chance_of_rain", "chance_of_snow", "Date_Hour", "Hour",
]
#: Types of columns that can be cut to a constant.
THINNED = ("string", "bigint", "double")
JOINED_COLUMNS = ["location_id", *JOINED_FROM_B, "Temp", "Feels_Like", "Pressure"]

BLENDED_COLUMNS = [
    "location_id", "time_unix", "condition_text", "condition_code", "wind_dir", "precip_in",
    "snow_cm", "uv", "gust_mph", "vis_miles", "cloud", "chance_of_rain", "chance_of_snow",
    "Date_Hour", "Hour", "Temp", "Feels_Like", "Pressure", "Wind_Speed", "Wind_Degree",
    "Humidity",
]


def latest_load(bronze: DataFrame, epoch_col: str, ties: Sequence[Column] = ()) -> DataFrame:
    """Rename the epoch to ``time_unix`` and keep the largest ``ingest_seq`` per hour; among
    copies of one load the first in the order of ``ties`` stays."""
    df = bronze.withColumnRenamed(epoch_col, "time_unix")
    return latest_per_key(df, KEY, [F.col("ingest_seq").desc(), *ties])


def convert_feed_a(df: DataFrame) -> DataFrame:
    """Kelvin to Fahrenheit, m/s to mph, hPa to inHg, each rounded to 2 places."""
    conv = {c: round_measure(kelvin_to_fahrenheit(F.col(c))) for c in TEMPS_A}
    conv["wind_speed"] = round_measure(mps_to_mph(F.col("wind_speed")))
    conv["main_pressure"] = round_measure(hpa_to_inhg(F.col("main_pressure").cast("double")))
    return df.withColumns(conv)


def silver_feed_a(bronze_a: DataFrame, keep_ingest_seq: bool = False, ties: Sequence[Column] = ()) -> DataFrame:
    """Clean feed A: latest load per hour, converted to feed B's units."""
    out = convert_feed_a(latest_load(bronze_a, "dt", ties))
    cols = SILVER_A_COLUMNS + (["ingest_seq"] if keep_ingest_seq else [])
    return out.select(*cols)


def label_feed_b(df: DataFrame) -> DataFrame:
    """Add the UTC labels Date_Hour ('yyyy-MM-dd HH'), Date and Hour from time_unix."""
    t = F.col("time_unix")
    return df.withColumns(
        {
            "Date_Hour": epoch_date_hour_label(t),
            "Date": epoch_date_label(t),
            "Hour": epoch_hour_label(t),
        }
    )


def silver_feed_b(bronze_b: DataFrame, keep_ingest_seq: bool = False, ties: Sequence[Column] = ()) -> DataFrame:
    """Clean feed B: latest load per hour, metric twins dropped, UTC labels added."""
    out = label_feed_b(latest_load(bronze_b, "time_epoch", ties))
    cols = SILVER_B_COLUMNS + (["ingest_seq"] if keep_ingest_seq else [])
    return out.select(*cols)


def thinned(bronze: DataFrame, needed: Sequence[str]) -> DataFrame:
    """``bronze`` with every column that is not ``needed`` cut to a constant where it holds a value
    (NaN counts as none).  Complete hours stay complete, and there is less to shuffle."""
    def present(name: str, kind: str) -> Column:
        value = F.col(name)
        there = value.isNotNull() & ~F.isnan(value) if kind == "double" else value.isNotNull()
        return F.when(there, F.lit("" if kind == "string" else 0).cast(kind)).alias(name)

    return bronze.select(*[name if name in needed or kind not in THINNED else present(name, kind) for name, kind in bronze.dtypes])


def reconcile_complete(silver_a: DataFrame, silver_b: DataFrame, keep_time: bool = False) -> DataFrame:
    """Hours present in both feeds with no null or NaN in either row, blended.

    The null/NaN filter runs on each side before the join, so the join is a plain inner
    equi-join on (location_id, time_unix); Temp, Feels_Like and Pressure are the means of
    the two feeds' readings, and feed B's other measures are kept.
    """
    a = silver_a.na.drop(how="any").select(*KEY, "main_temp", "main_feels_like", "main_pressure")
    # The labels derive from time_unix, so they are present whenever the hour is; testing
    # the stored columns alone avoids formatting every label twice.
    stored_b = [c for c in silver_b.columns if c not in LABELS]
    b = silver_b.na.drop(how="any", subset=stored_b).select(
        *KEY, "temp_f", "feelslike_f", "pressure_in", *JOINED_FROM_B
    )
    j = a.join(b, KEY, "inner")
    out = j.select(
        "location_id",
        "time_unix",
        *JOINED_FROM_B,
        ((F.col("main_temp") + F.col("temp_f")) / 2).alias("Temp"),
        ((F.col("main_feels_like") + F.col("feelslike_f")) / 2).alias("Feels_Like"),
        ((F.col("main_pressure") + F.col("pressure_in")) / 2).alias("Pressure"),
    )
    return out if keep_time else out.drop("time_unix")


def blend_all_measures(silver_a: DataFrame, silver_b: DataFrame, circular: bool = False) -> DataFrame:
    """Every hour seen by either feed, all six measures blended, labels from the merged key.

    Wind_Degree is the arithmetic mean of the bearings, or with ``circular`` the direction
    of their summed unit vectors."""
    a = silver_a.select(*KEY, "main_temp", "main_feels_like", "main_pressure", "wind_speed", "wind_deg", "main_humidity")
    b = silver_b.select(
        *KEY, "temp_f", "feelslike_f", "pressure_in", "wind_mph", "wind_degree", "humidity",
        *[c for c in JOINED_FROM_B if c not in ("Date_Hour", "Hour")],
    )
    j = a.join(b, KEY, "full_outer")
    t = F.col("time_unix")
    return j.select(
        "location_id",
        "time_unix",
        *[c for c in JOINED_FROM_B if c not in ("Date_Hour", "Hour")],
        epoch_date_hour_label(t).alias("Date_Hour"),
        epoch_hour_label(t).alias("Hour"),
        blend(F.col("main_temp"), F.col("temp_f")).alias("Temp"),
        blend(F.col("main_feels_like"), F.col("feelslike_f")).alias("Feels_Like"),
        blend(F.col("main_pressure"), F.col("pressure_in")).alias("Pressure"),
        blend(F.col("wind_speed"), F.col("wind_mph")).alias("Wind_Speed"),
        (blend_bearing if circular else blend)(F.col("wind_deg"), F.col("wind_degree")).alias("Wind_Degree"),
        blend(F.col("main_humidity"), F.col("humidity")).alias("Humidity"),
    )


def blend_wind_direction(silver_a: DataFrame, silver_b: DataFrame) -> DataFrame:
    """Every hour seen by either feed, with the two bearings blended as directions."""
    a = silver_a.select(*KEY, "wind_deg")
    b = silver_b.select(*KEY, "wind_degree")
    return a.join(b, KEY, "full_outer").select(
        *KEY, blend_bearing(F.col("wind_deg"), F.col("wind_degree")).alias("Wind_Degree")
    )
