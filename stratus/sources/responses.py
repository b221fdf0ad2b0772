"""Landed provider responses: validation, quarantine and parsing into typed rows.

Bodies are parsed once with ``from_json`` against declared schemas (all numbers read as
double, cast to the bronze types afterwards) and validated with ``json_object_keys``,
which is null for anything that is not a well-formed JSON object.  Arrays are unnested
with ``explode``, so a missing level yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.schemas import (
    BRONZE_A_COLUMNS,
    BRONZE_B_COLUMNS,
    FEED_A_BODY,
    FEED_B_BODY,
    GEOCODE_BODY,
)
from stratus.operators.dedup import latest_per_key
from stratus.operators.nested import (
    expand_with_prefix,
    explode_records,
    extract_fields,
    first_element,
    flatten_structs,
)
from stratus.sources.tables import conform

FEED_A = "feed_a"
FEED_B = "feed_b"
GEOCODE = "geocode"

# Earliest epochs kept by a backfill, per feed (2024-03-11 05:00 UTC and 2024-03-10 00:00 UTC).
BACKFILL_FLOOR = {FEED_A: 1710133200, FEED_B: 1710028800}

LANDED_META = ["response_id", "location_id", "ingest_seq"]


def is_json_object(body):
    """Whether ``body`` is one JSON object and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def is_number(x: Column) -> Column:
    """Whether a parsed number is one: not null, NaN or infinite."""
    return F.coalesce(F.abs(x) < float("inf"), F.lit(False))


def with_verdict(landed: DataFrame) -> DataFrame:
    """Add ``_parsed`` (the body parsed for its feed) and ``reason`` (null when accepted).

    Reasons, first that applies: ``http_status`` (status is not 200), ``malformed_json``
    (body is not a JSON object), ``no_records`` (feed A without an array ``list``, feed B
    without ``forecast.forecastday``, geocode without numeric ``coord.lat``/``coord.lon``).
    """
    feed, body = F.col("feed"), F.col("body")
    a = F.from_json(body, FEED_A_BODY)
    b = F.from_json(body, FEED_B_BODY)
    g = F.from_json(body, GEOCODE_BODY)
    has_records = (
        F.when(feed == FEED_A, a["list"].isNotNull())
        .when(feed == FEED_B, b["forecast"]["forecastday"].isNotNull())
        .when(feed == GEOCODE, is_number(g["coord"]["lat"]) & is_number(g["coord"]["lon"]))
        .otherwise(F.lit(True))
    )
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(~is_json_object(body), F.lit("malformed_json"))
        .when(~has_records, F.lit("no_records"))
    )
    return landed.withColumn("reason", reason)


def split_failed_responses(landed: DataFrame) -> DataFrame:
    """The responses that cannot be loaded, one row each, with the first reason that applies."""
    return with_verdict(landed).where(F.col("reason").isNotNull()).select(
        "response_id", "feed", "location_id", "ingest_seq", "status", "reason"
    )


def accepted(landed: DataFrame) -> DataFrame:
    """Responses that pass all checks (used where the record check cannot come for free)."""
    return with_verdict(landed).where(F.col("reason").isNull()).drop("reason")


def loadable(landed: DataFrame, feed: str) -> DataFrame:
    """Responses of ``feed`` with status 200 and a well-formed JSON object body.

    The record check is left to ``explode``: a body without records yields no rows, so
    each body is parsed into objects only once.
    """
    return landed.where(
        (F.col("feed") == feed) & (F.col("status") == 200) & is_json_object(F.col("body"))
    )


# Feed A weather fields kept from the first entry of the record's weather list.
WEATHER_FIELDS = ["id", "main", "description", "icon"]
# Columns of a parsed feed A record and their types.
FEED_A_PARSED = [
    ("dt", "bigint"), ("main_temp", "double"), ("main_feels_like", "double"), ("main_pressure", "bigint"),
    ("main_humidity", "bigint"), ("main_temp_min", "double"), ("main_temp_max", "double"),
    ("wind_speed", "double"), ("wind_deg", "bigint"), ("wind_gust", "double"), ("clouds_all", "bigint"),
    ("weather_id", "bigint"), ("weather_main", "string"), ("weather_description", "string"),
    ("weather_icon", "string"), ("rain_1h", "double"), ("snow_1h", "double"),
]


#: Where a parsed hour stood in its response, for loads that must tell its copies apart.
ELEMENT = ("element", "bigint")


def parse_feed_a(landed: DataFrame, with_element: bool = False) -> DataFrame:
    """One typed row per hourly record of accepted feed A responses.

    Records are exploded from ``list``, nested objects flattened with '_' (``main.temp``
    to ``main_temp``, ``rain.1h`` to ``rain_1h``), and ``weather_*`` taken from the first
    weather entry (null when the list is empty or absent; the row is kept).
    """
    ok = loadable(landed, FEED_A).select(*LANDED_META, F.from_json("body", FEED_A_BODY)["list"].alias("list"))
    records = explode_records(ok, "list", LANDED_META).select(*LANDED_META, F.col("_position").cast("bigint").alias("element"), "r.*")
    with_weather = records.withColumn("weather", first_element(F.col("weather")))
    flat = flatten_structs(expand_with_prefix(with_weather, "weather", "weather_", WEATHER_FIELDS))
    return flat.select(
        *LANDED_META, *[F.col(f"`{n}`").try_cast(t).alias(n) for n, t in FEED_A_PARSED], *(["element"] if with_element else [])
    )


def parse_feed_b(landed: DataFrame, with_element: bool = False) -> DataFrame:
    """One typed row per ``forecast.forecastday[].hour[]`` element of accepted feed B
    responses, with the condition fields extracted and the hour's local time text and
    day date kept."""
    ok = loadable(landed, FEED_B).select(
        *LANDED_META, F.from_json("body", FEED_B_BODY)["forecast"]["forecastday"].alias("days")
    )
    days = explode_records(ok, "days", LANDED_META, "d", "_day").select(
        *LANDED_META, "_day", F.col("d.date").alias("day_date"), F.col("d.hour").alias("hours")
    )
    hours = explode_records(days, "hours", [*LANDED_META, "_day", "day_date"], "h").select(
        *LANDED_META, "day_date", (F.shiftleft(F.col("_day").cast("bigint"), 32) + F.col("_position")).alias("element"), "h.*"
    )
    flat = extract_fields(
        hours, "condition", {"condition_text": "text", "condition_icon": "icon", "condition_code": "code"}
    )
    measures = [(n, t) for n, t in BRONZE_B_COLUMNS if n not in ("location_id", "ingest_seq")]
    return flat.select(
        *LANDED_META, *[F.col(f"`{n}`").try_cast(t).alias(n) for n, t in measures],
        F.col("time"), F.col("day_date"), *(["element"] if with_element else []),
    )


def bronze_rows_a(landed: DataFrame, floor: int | None = None) -> DataFrame:
    """Accepted feed A records in bronze A's declared schema, optionally from an epoch floor."""
    rows = parse_feed_a(landed)
    if floor is not None:
        rows = rows.where(F.col("dt") >= floor)
    return conform(rows, BRONZE_A_COLUMNS)


def bronze_rows_b(landed: DataFrame, floor: int | None = None) -> DataFrame:
    """Accepted feed B hours in bronze B's declared schema, optionally from an epoch floor."""
    rows = parse_feed_b(landed)
    if floor is not None:
        rows = rows.where(F.col("time_epoch") >= floor)
    return conform(rows, BRONZE_B_COLUMNS)


def geocode_locations(locations: DataFrame, landed: DataFrame) -> DataFrame:
    """Latitude and longitude per location from its latest usable geocode response
    (ties: larger response_id); locations without one are kept, unresolved."""
    g = accepted(landed.where(F.col("feed") == GEOCODE)).select(
        "location_id", "fetched_at", "response_id",
        F.from_json("body", GEOCODE_BODY)["coord"].alias("coord"),
    )
    best = latest_per_key(g, ["location_id"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    return locations.select("location_id", "postal_code", "country").join(
        best.select("location_id", F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon")),
        "location_id",
        "left",
    ).withColumn("resolved", F.col("lat").isNotNull() & F.col("lon").isNotNull())


def request_key(params):
    """Parameters sorted by key and written ``key=value``, joined by '&'."""
    entries = F.array_sort(F.map_entries(params))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), "&")


FEED_B_LOCATION = "struct<location: struct<name: string, tz_id: string>>"


def provider_time_zones(locations: DataFrame, landed: DataFrame) -> DataFrame:
    """Per registered location: its registered zone, the zone feed B reported in the
    location's latest loadable response (latest fetched_at, then larger response_id), and
    whether they agree (null when feed B never answered for the location)."""
    reported = loadable(landed, FEED_B).select(
        "location_id", "fetched_at", "response_id",
        F.from_json("body", FEED_B_LOCATION)["location"]["tz_id"].alias("provider_tz"),
    ).where(F.col("provider_tz").isNotNull())
    latest = latest_per_key(reported, ["location_id"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    return locations.select("location_id", "tz_name").join(
        latest.select("location_id", "provider_tz"), "location_id", "left"
    ).withColumn("agrees", F.when(F.col("provider_tz").isNotNull(), F.col("provider_tz") == F.col("tz_name")))
