"""Declared schemas of the bronze tables and of the provider payloads.

Payload measures are parsed as DOUBLE, because providers write whole numbers as
``1013.0``; integer columns are cast afterwards when the bronze schema is applied.
"""

from __future__ import annotations

# Bronze A: one row per hourly record of feed A per load (metric units, Kelvin).
BRONZE_A_COLUMNS: list[tuple[str, str]] = [
    ("location_id", "bigint"), ("ingest_seq", "bigint"), ("dt", "bigint"),
    ("main_temp", "double"), ("main_feels_like", "double"), ("main_pressure", "bigint"),
    ("main_humidity", "bigint"), ("main_temp_min", "double"), ("main_temp_max", "double"),
    ("wind_speed", "double"), ("wind_deg", "bigint"), ("wind_gust", "double"),
    ("clouds_all", "bigint"), ("weather_id", "bigint"), ("weather_main", "string"),
    ("weather_description", "string"), ("weather_icon", "string"),
]

# Bronze B: one row per hourly record of feed B per load (dual units).
BRONZE_B_COLUMNS: list[tuple[str, str]] = [
    ("location_id", "bigint"), ("ingest_seq", "bigint"), ("time_epoch", "bigint"),
    ("temp_c", "double"), ("temp_f", "double"), ("condition_text", "string"),
    ("condition_icon", "string"), ("condition_code", "bigint"), ("wind_mph", "double"),
    ("wind_kph", "double"), ("wind_degree", "bigint"), ("wind_dir", "string"),
    ("pressure_mb", "double"), ("pressure_in", "double"), ("precip_mm", "double"),
    ("precip_in", "double"), ("snow_cm", "double"), ("humidity", "bigint"), ("cloud", "bigint"),
    ("feelslike_c", "double"), ("feelslike_f", "double"), ("windchill_c", "double"),
    ("heatindex_c", "double"), ("dewpoint_c", "double"), ("chance_of_rain", "bigint"),
    ("chance_of_snow", "bigint"), ("vis_km", "double"), ("vis_miles", "double"),
    ("gust_mph", "double"), ("gust_kph", "double"), ("uv", "double"),
]

# Landed responses: one row per provider request.
LANDED_COLUMNS: list[tuple[str, str]] = [
    ("response_id", "bigint"), ("feed", "string"), ("location_id", "bigint"),
    ("ingest_seq", "bigint"), ("params", "map<string,string>"), ("status", "int"),
    ("body", "string"), ("fetched_at", "timestamp"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)


BRONZE_A = ddl(BRONZE_A_COLUMNS)
BRONZE_B = ddl(BRONZE_B_COLUMNS)
LANDED = ddl(LANDED_COLUMNS)

# Feed A response body.  Every number is read as double and cast later.
FEED_A_RECORD = (
    "dt double, "
    "main struct<temp: double, feels_like: double, pressure: double, humidity: double, "
    "temp_min: double, temp_max: double>, "
    "wind struct<speed: double, deg: double, gust: double>, "
    "clouds struct<`all`: double>, "
    "weather array<struct<id: double, main: string, description: string, icon: string>>, "
    "rain struct<`1h`: double>, "
    "snow struct<`1h`: double>"
)
FEED_A_BODY = f"struct<list: array<struct<{FEED_A_RECORD}>>>"

# Feed B hour element: bronze B's measure columns plus the local time text and condition.
_FEED_B_HOUR_FIELDS = [
    (n, "double" if t in ("bigint", "double") else t)
    for n, t in BRONZE_B_COLUMNS
    if n not in ("location_id", "ingest_seq", "condition_text", "condition_icon", "condition_code")
]
FEED_B_HOUR = (
    ", ".join(f"`{n}`: {t}" for n, t in _FEED_B_HOUR_FIELDS)
    + ", `time`: string, condition: struct<text: string, icon: string, code: double>"
)
FEED_B_BODY = (
    f"struct<forecast: struct<forecastday: array<struct<date: string, "
    f"hour: array<struct<{FEED_B_HOUR}>>>>>>"
)

# Geocode response body.
GEOCODE_BODY = "struct<zip: string, name: string, country: string, coord: struct<lat: double, lon: double>>"
