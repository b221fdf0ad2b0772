"""Ingest jobs: landed responses to bronze, request planning, geocoding, the raw archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.jobs._io import DATABASE, bronze_a, bronze_b, landed, locations, publish, start, table_path
from stratus.operators.ranges import BACKFILL_START, ts_literal
from stratus.plans import loads as L
from stratus.plans.payloads import payload_field_drift as fields_against_columns
from stratus.plans.quality import high_watermark
from stratus.schemas import BRONZE_A_COLUMNS, BRONZE_B_COLUMNS, LANDED_COLUMNS
from stratus.session import run_path
from stratus.sources import responses as resp
from stratus.sources.fetch import Transport, fetch_responses
from stratus.sources.tables import append_by_name, append_rows, conform, create_namespace, overwrite_path, path_exists

# Run time assumed by planning jobs when none is given: the end of the stored span.
DEFAULT_AS_OF = "2025-03-12 00:00:00"


# ------------------------------------------------------------------------ raw archive

#: Bodies repeat the names of their fields for every hour, which this makes far smaller than the default.
RAW_COMPRESSION = "zstd"


def archive_raw(landed_df: DataFrame, archive_dir: str) -> None:
    """Append fetched responses, unchanged, to the raw archive partitioned by feed."""
    append_rows(conform(landed_df, LANDED_COLUMNS), archive_dir, ["feed"], compression=RAW_COMPRESSION)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return conform(spark.read.parquet(archive_dir), LANDED_COLUMNS)


def replay_raw(archive: DataFrame, feed: str, ingest_seq: int | None = None) -> DataFrame:
    """Archived responses of one feed (and optionally one load run); on a feed-partitioned
    archive the feed test prunes partitions."""
    out = archive.where(F.col("feed") == feed)
    if ingest_seq is not None:
        out = out.where(F.col("ingest_seq") == ingest_seq)
    return out


def archive_raw_responses(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Append the landed batch to the raw archive (partitioned by feed) and read it back.

    Without ``archive_dir`` a new archive folder is started under the lake."""
    start(spark)
    archive_dir = archive_dir or run_path(spark, "raw_archive")
    archive_raw(landed(spark, data_dir), archive_dir)
    return read_archive(spark, archive_dir)


def replay_raw_archive(
    spark: SparkSession, data_dir: str, feed: str = "feed_a", ingest_seq: int | None = None
) -> DataFrame:
    """Reload archived responses of one feed, optionally one load run, without fetching."""
    start(spark)
    return replay_raw(landed(spark, data_dir), feed, ingest_seq)


ARCHIVE_RAW_RESPONSES_SQL = "SELECT * FROM landed_responses"

REPLAY_RAW_ARCHIVE_SQL = "SELECT * FROM landed_responses WHERE feed = 'feed_a'"


# ------------------------------------------------------------------------ parsing

def split_failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that cannot be loaded, each with the first reason that applies."""
    start(spark)
    return resp.split_failed_responses(landed(spark, data_dir))


def parse_feed_a_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed A responses flattened to one typed row per hourly record."""
    start(spark)
    return resp.parse_feed_a(landed(spark, data_dir))


def parse_feed_b_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed B responses unnested to one typed row per hour."""
    start(spark)
    return resp.parse_feed_b(landed(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that providers send beside the declared bronze columns."""
    start(spark)
    return fields_against_columns(landed(spark, data_dir))


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every registered location from its latest usable geocode response."""
    start(spark)
    return resp.geocode_locations(locations(spark, data_dir), landed(spark, data_dir))


def plan_geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate lookups to send: those of new locations and of ones whose lookups all failed."""
    start(spark)
    return L.plan_geocode_requests(locations(spark, data_dir), landed(spark, data_dir))


# ------------------------------------------------------------------------ planning

def lookback_ranges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per location and feed, the range an incremental load must fetch."""
    start(spark)
    return L.lookback(
        locations(spark, data_dir), bronze_a(spark, data_dir), bronze_b(spark, data_dir), ts_literal(as_of)
    )


def chunk_week_ranges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Feed A load ranges cut into seven-day request chunks sharing end points."""
    return L.week_chunks(lookback_ranges(spark, data_dir, as_of))


def chunk_day_ranges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Feed B load ranges cut into disjoint inclusive thirty-day date chunks."""
    return L.day_chunks(lookback_ranges(spark, data_dir, as_of))


def chunk_month_ranges(
    spark: SparkSession, data_dir: str, start_date: dt.date = BACKFILL_START.date(), as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Each location's feed B backfill range cut into month-long chunks from the start day."""
    start(spark)
    return L.month_chunks(locations(spark, data_dir), start_date, dt.datetime.fromisoformat(as_of).date())


def build_requests(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Request parameters of every planned chunk of both feeds."""
    start(spark)
    return L.build_requests(
        locations(spark, data_dir), bronze_a(spark, data_dir), bronze_b(spark, data_dir),
        landed(spark, data_dir), ts_literal(as_of),
    )


def retry_failed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose landed responses all failed, to fetch again."""
    start(spark)
    return L.retry_failed_chunks(landed(spark, data_dir))


def resume_backfill_feed_b(
    spark: SparkSession, data_dir: str, start_date: dt.date = BACKFILL_START.date(), as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill month chunks still lacking an accepted feed B response."""
    start(spark)
    return L.resume_backfill_feed_b(
        locations(spark, data_dir), landed(spark, data_dir), start_date, dt.datetime.fromisoformat(as_of).date()
    )


def gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that re-fetch exactly the gaps in each location's stored series."""
    start(spark)
    return L.gap_refetch_plan(
        locations(spark, data_dir), bronze_a(spark, data_dir), bronze_b(spark, data_dir), landed(spark, data_dir)
    )


def landed_bronze_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the five-day re-fetch: latest stored against latest landed readings."""
    start(spark)
    return L.landed_bronze_overlap(landed(spark, data_dir), bronze_a(spark, data_dir), bronze_b(spark, data_dir))


# ------------------------------------------------------------------------ bronze loads

def _landed_batch(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return landed(spark, data_dir).where(F.col("feed") == feed)


def stage_batch(batch: DataFrame, feed: str, archive_dir: str | None = None) -> None:
    """Archive a feed's responses raw and quarantine the rejected ones."""
    spark = batch.sparkSession
    archive_raw(batch, archive_dir or table_path(spark, "raw_archive"))
    append_rows(resp.split_failed_responses(batch), table_path(spark, f"quarantine_{feed}"))


def backfill_feed_a(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None, floor: int = resp.BACKFILL_FLOOR[resp.FEED_A]
) -> DataFrame:
    """Load all landed feed A history from epoch ``floor`` on into bronze A, replacing its rows."""
    start(spark)
    create_namespace(spark, DATABASE, make_current=False)
    batch = _landed_batch(spark, data_dir, resp.FEED_A)
    stage_batch(batch, resp.FEED_A, archive_dir)
    return publish(resp.bronze_rows_a(batch, floor), "bronze_feed_a")


def backfill_feed_b(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None, floor: int = resp.BACKFILL_FLOOR[resp.FEED_B]
) -> DataFrame:
    """Load all landed feed B history from epoch ``floor`` on into bronze B, replacing its rows."""
    start(spark)
    create_namespace(spark, DATABASE, make_current=False)
    batch = _landed_batch(spark, data_dir, resp.FEED_B)
    stage_batch(batch, resp.FEED_B, archive_dir)
    return publish(resp.bronze_rows_b(batch, floor), "bronze_feed_b")


def load_stamp(bronze: DataFrame, as_of: str | None = None) -> int:
    """The stamp of a new load: the epoch second of its run (``as_of``, else now), or the one after
    the last load's if that is later."""
    run = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc) if as_of else dt.datetime.now(dt.timezone.utc)
    return max(int(run.timestamp()), (bronze.agg(F.max("ingest_seq")).first()[0] or 0) + 1)


def _increment(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    bronze_path: str | None,
    as_of: str | None,
    transport: Transport | None,
    pause_s: float,
) -> DataFrame:
    is_a = feed == resp.FEED_A
    columns = BRONZE_A_COLUMNS if is_a else BRONZE_B_COLUMNS
    stored = bronze_a(spark, data_dir) if is_a else bronze_b(spark, data_dir)
    if bronze_path is None or not path_exists(spark, bronze_path):
        # No live bronze table yet: start one from the stored rows.
        bronze_path = bronze_path or run_path(spark, f"bronze_{feed}")
        overwrite_path(conform(stored, columns), bronze_path)
    bronze_now = spark.read.parquet(bronze_path)
    batch = _landed_batch(spark, data_dir, feed)
    if as_of:
        run_time = ts_literal(as_of)
    elif transport:
        run_time = F.current_timestamp()
    else:
        # The run time is when this run's responses arrived (now, if it fetched nothing).
        latest = batch.agg(F.max("fetched_at")).first()[0]
        run_time = F.lit(latest).cast("timestamp") if latest is not None else F.current_timestamp()
    # This run's request plan (marks minus five days to the run time), kept for audit and retries.
    other = bronze_b(spark, data_dir) if is_a else bronze_a(spark, data_dir)
    plan = L.build_requests(
        locations(spark, data_dir),
        bronze_now if is_a else other,
        other if is_a else bronze_now,
        landed(spark, data_dir),
        run_time,
    ).where(F.col("feed") == feed)
    plan.write.mode("overwrite").parquet(table_path(spark, f"requests_{feed}"))
    if transport:
        # Stored at once, so that no later step sends a request again.
        load = load_stamp(bronze_now, as_of)
        fetched, requests = run_path(spark, f"fetched_{feed}"), spark.read.parquet(table_path(spark, f"requests_{feed}"))
        fetch_responses(requests, transport, load, pause_s=pause_s).write.parquet(fetched)
        batch = spark.read.parquet(fetched)
    stage_batch(batch, feed)
    rows = resp.bronze_rows_a(batch) if is_a else resp.bronze_rows_b(batch)
    append_by_name(rows, bronze_path, columns)
    return spark.read.parquet(bronze_path)


def increment_feed_a(
    spark: SparkSession, data_dir: str, bronze_path: str | None = None, as_of: str | None = None,
    transport: Transport | None = None, pause_s: float = 1.0,
) -> DataFrame:
    """Incremental feed A load: plan requests from each location's mark minus five days,
    quarantine rejected responses, append accepted hours to bronze A by column name.

    With a ``transport`` the planned requests are sent, each followed by a pause of
    ``pause_s`` seconds; without one the landed responses are loaded."""
    start(spark)
    return _increment(spark, data_dir, resp.FEED_A, bronze_path, as_of, transport, pause_s)


def increment_feed_b(
    spark: SparkSession, data_dir: str, bronze_path: str | None = None, as_of: str | None = None,
    transport: Transport | None = None, pause_s: float = 1.0,
) -> DataFrame:
    """Incremental feed B load: plan 30-day requests from each location's mark minus five
    days, quarantine rejected responses, append accepted hours to bronze B by name.
    ``transport`` and ``pause_s`` are as for feed A."""
    start(spark)
    return _increment(spark, data_dir, resp.FEED_B, bronze_path, as_of, transport, pause_s)


# ------------------------------------------------------------------ DuckDB statements of results

_A_FIELDS = [
    ("dt", "rec->>'dt'", "BIGINT"),
    ("main_temp", "rec->'main'->>'temp'", "DOUBLE"),
    ("main_feels_like", "rec->'main'->>'feels_like'", "DOUBLE"),
    ("main_pressure", "rec->'main'->>'pressure'", "BIGINT"),
    ("main_humidity", "rec->'main'->>'humidity'", "BIGINT"),
    ("main_temp_min", "rec->'main'->>'temp_min'", "DOUBLE"),
    ("main_temp_max", "rec->'main'->>'temp_max'", "DOUBLE"),
    ("wind_speed", "rec->'wind'->>'speed'", "DOUBLE"),
    ("wind_deg", "rec->'wind'->>'deg'", "BIGINT"),
    ("wind_gust", "rec->'wind'->>'gust'", "DOUBLE"),
    ("clouds_all", "rec->'clouds'->>'all'", "BIGINT"),
    ("weather_id", "rec->'weather'->0->>'id'", "BIGINT"),
    ("weather_main", "rec->'weather'->0->>'main'", "VARCHAR"),
    ("weather_description", "rec->'weather'->0->>'description'", "VARCHAR"),
    ("weather_icon", "rec->'weather'->0->>'icon'", "VARCHAR"),
    ("rain_1h", "rec->'rain'->>'1h'", "DOUBLE"),
    ("snow_1h", "rec->'snow'->>'1h'", "DOUBLE"),
]


def _cast(expr: str, typ: str) -> str:
    if typ == "BIGINT":
        return f"CAST(CAST({expr} AS DOUBLE) AS BIGINT)"
    if typ == "DOUBLE":
        return f"CAST({expr} AS DOUBLE)"
    return expr


_FEED_A_RECORDS = """
SELECT response_id, location_id, ingest_seq, unnest(from_json(json_extract(body, '$.list'), '["json"]')) AS rec,
  unnest(range(CAST(json_array_length(body, '$.list') AS BIGINT))) AS element
FROM landed_responses
WHERE feed = 'feed_a' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.list') = 'ARRAY'
"""

PARSE_FEED_A_ELEMENTS_SQL = (
    "SELECT response_id, location_id, ingest_seq, "
    + ", ".join(f"{_cast(e, t)} AS {n}" for n, e, t in _A_FIELDS)
    + f", element FROM ({_FEED_A_RECORDS})"
)
PARSE_FEED_A_RESPONSES_SQL = f"SELECT * EXCLUDE (element) FROM ({PARSE_FEED_A_ELEMENTS_SQL})"

_B_FIELDS = [(n, f"h->>'{n}'", "DOUBLE" if t == "double" else "BIGINT" if t == "bigint" else "VARCHAR")
             for n, t in BRONZE_B_COLUMNS if n not in ("location_id", "ingest_seq")]
_B_FIELDS = [
    (n, {"condition_text": "h->'condition'->>'text'", "condition_icon": "h->'condition'->>'icon'",
         "condition_code": "h->'condition'->>'code'"}.get(n, e), t)
    for n, e, t in _B_FIELDS
]

_FEED_B_HOURS = """
WITH days AS (
  SELECT response_id, location_id, ingest_seq,
    unnest(from_json(json_extract(body, '$.forecast.forecastday'), '["json"]')) AS d,
    unnest(range(CAST(json_array_length(body, '$.forecast.forecastday') AS BIGINT))) AS day_no
  FROM landed_responses
  WHERE feed = 'feed_b' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.forecast.forecastday') = 'ARRAY')
SELECT response_id, location_id, ingest_seq, d->>'date' AS day_date,
  unnest(from_json(json_extract(d, '$.hour'), '["json"]')) AS h,
  day_no * 4294967296 + unnest(range(CAST(json_array_length(d, '$.hour') AS BIGINT))) AS element
FROM days WHERE json_type(d, '$.hour') = 'ARRAY'
"""

PARSE_FEED_B_ELEMENTS_SQL = (
    "SELECT response_id, location_id, ingest_seq, "
    + ", ".join(f"{_cast(e, t)} AS {n}" for n, e, t in _B_FIELDS)
    + f", h->>'time' AS time, day_date, element FROM ({_FEED_B_HOURS})"
)
PARSE_FEED_B_RESPONSES_SQL = f"SELECT * EXCLUDE (element) FROM ({PARSE_FEED_B_ELEMENTS_SQL})"

BACKFILL_FEED_A_SQL = (
    "SELECT " + ", ".join(n for n, _ in BRONZE_A_COLUMNS)
    + f" FROM ({PARSE_FEED_A_RESPONSES_SQL}) WHERE dt >= {resp.BACKFILL_FLOOR[resp.FEED_A]}"
)

BACKFILL_FEED_B_SQL = (
    "SELECT " + ", ".join(n for n, _ in BRONZE_B_COLUMNS)
    + f" FROM ({PARSE_FEED_B_RESPONSES_SQL}) WHERE time_epoch >= {resp.BACKFILL_FLOOR[resp.FEED_B]}"
)

SPLIT_FAILED_RESPONSES_SQL = """
SELECT response_id, feed, location_id, ingest_seq, status, reason FROM (
  SELECT *, CASE
    WHEN status <> 200 THEN 'http_status'
    WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed_json'
    WHEN feed = 'feed_a' AND json_type(body, '$.list') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
    WHEN feed = 'feed_b' AND json_type(body, '$.forecast.forecastday') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
    WHEN feed = 'geocode' AND (json_type(body, '$.coord.lat') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      OR json_type(body, '$.coord.lon') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      OR json_type(body, '$.coord.lat') IS NULL OR json_type(body, '$.coord.lon') IS NULL) THEN 'no_records'
  END AS reason FROM landed_responses)
WHERE reason IS NOT NULL
"""

GEOCODE_LOCATIONS_SQL = """
WITH g AS (
  SELECT location_id, CAST(json_extract(body, '$.coord.lat') AS DOUBLE) AS lat,
    CAST(json_extract(body, '$.coord.lon') AS DOUBLE) AS lon,
    row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) AS rk
  FROM landed_responses
  WHERE feed = 'geocode' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.coord.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(body, '$.coord.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT l.location_id, l.postal_code, l.country, g.lat, g.lon, g.lat IS NOT NULL AS resolved
FROM locations l LEFT JOIN (SELECT * FROM g WHERE rk = 1) g USING (location_id)
"""

PLAN_GEOCODE_REQUESTS_SQL = f"""
WITH tried AS (
  SELECT location_id, count(*) AS attempts, arg_max(status, (fetched_at, response_id)) AS last_status
  FROM landed_responses WHERE feed = 'geocode' GROUP BY 1)
SELECT location_id, MAP {{'zip': postal_code || ',' || country}} AS params, coalesce(attempts, 0) AS attempts, last_status
FROM ({GEOCODE_LOCATIONS_SQL}) LEFT JOIN tried USING (location_id) WHERE NOT resolved
"""

RETRY_FAILED_CHUNKS_SQL = f"""
WITH v AS (
  SELECT s.*, f.reason,
    array_to_string(list_transform(list_sort(map_entries(s.params)), lambda e: e.key || '=' || e.value), '&') AS request_key
  FROM landed_responses s LEFT JOIN ({SPLIT_FAILED_RESPONSES_SQL}) f USING (response_id)
  WHERE s.feed IN ('feed_a', 'feed_b'))
SELECT feed, location_id, request_key, count(*) FILTER (WHERE reason IS NOT NULL) AS attempts,
  arg_max(status, (fetched_at, response_id)) AS last_status
FROM v GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE reason IS NOT NULL) > 0 AND count(*) FILTER (WHERE reason IS NULL) = 0
"""


def high_watermark_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-feed, per-location marks the planning jobs start from."""
    start(spark)
    return high_watermark(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


INCREMENT_FEED_A_SQL = (
    "SELECT " + ", ".join(n for n, _ in BRONZE_A_COLUMNS) + " FROM obs_feed_a UNION ALL SELECT "
    + ", ".join(n for n, _ in BRONZE_A_COLUMNS) + f" FROM ({PARSE_FEED_A_RESPONSES_SQL})"
)

INCREMENT_FEED_B_SQL = (
    "SELECT " + ", ".join(n for n, _ in BRONZE_B_COLUMNS) + " FROM obs_feed_b UNION ALL SELECT "
    + ", ".join(n for n, _ in BRONZE_B_COLUMNS) + f" FROM ({PARSE_FEED_B_RESPONSES_SQL})"
)

LANDED_BRONZE_OVERLAP_SQL = f"""
WITH l AS (
  SELECT 'feed_a' AS feed, location_id, dt AS epoch, ingest_seq, response_id, main_temp AS v
  FROM ({PARSE_FEED_A_RESPONSES_SQL})
  UNION ALL
  SELECT 'feed_b', location_id, time_epoch, ingest_seq, response_id, temp_f FROM ({PARSE_FEED_B_RESPONSES_SQL})),
ll AS (SELECT feed, location_id, epoch, first(v ORDER BY ingest_seq DESC, response_id DESC) AS landed_value
       FROM l GROUP BY 1, 2, 3),
b AS (SELECT 'feed_a' AS feed, location_id, dt AS epoch, ingest_seq, main_temp AS v FROM obs_feed_a
      UNION ALL SELECT 'feed_b', location_id, time_epoch, ingest_seq, temp_f FROM obs_feed_b),
bb AS (SELECT feed, location_id, epoch, first(v ORDER BY ingest_seq DESC) AS bronze_value FROM b GROUP BY 1, 2, 3)
SELECT feed, location_id, epoch, bronze_value, landed_value,
  bronze_value IS DISTINCT FROM landed_value AS changed
FROM bb JOIN ll USING (feed, location_id, epoch)
"""

LOOKBACK_RANGES_SQL = f"""
WITH marks AS (
  SELECT 'feed_a' AS feed, location_id, max(dt) AS m FROM obs_feed_a GROUP BY 2
  UNION ALL SELECT 'feed_b', location_id, max(time_epoch) FROM obs_feed_b GROUP BY 2),
f AS (SELECT l.location_id, f.feed FROM locations l, (VALUES ('feed_a'), ('feed_b')) f(feed))
SELECT f.feed, f.location_id,
  coalesce(make_timestamp((m.m - 432000) * 1000000), TIMESTAMP '2024-03-12 00:00:00') AS range_start,
  TIMESTAMP '{DEFAULT_AS_OF}' AS range_end
FROM f LEFT JOIN marks m USING (feed, location_id)
"""

CHUNK_WEEK_RANGES_SQL = f"""
WITH r AS ({LOOKBACK_RANGES_SQL}),
e AS (SELECT location_id, CAST(epoch(range_start) AS BIGINT) AS s, CAST(epoch(range_end) AS BIGINT) AS e
      FROM r WHERE feed = 'feed_a')
SELECT location_id, CAST(k AS INTEGER) AS chunk_no, s + k * 604800 AS start_epoch,
  least(s + (k + 1) * 604800, e) AS end_epoch
FROM e, LATERAL (SELECT unnest(range(0, CAST(ceil((e - s) / 604800.0) AS BIGINT))) AS k)
WHERE e > s
"""

CHUNK_DAY_RANGES_SQL = f"""
WITH r AS ({LOOKBACK_RANGES_SQL}),
d AS (SELECT location_id, CAST(range_start AS DATE) AS s, CAST(range_end AS DATE) AS e FROM r WHERE feed = 'feed_b')
SELECT location_id, CAST(k AS INTEGER) AS chunk_no, CAST(s + CAST(k * 30 AS INTEGER) AS DATE) AS chunk_start,
  least(CAST(s + CAST(k * 30 + 29 AS INTEGER) AS DATE), e) AS chunk_end
FROM d, LATERAL (SELECT unnest(range(0, datediff('day', s, e) // 30 + 1)) AS k)
WHERE s <= e
"""

CHUNK_MONTH_RANGES_SQL = f"""
WITH c AS (
  SELECT location_id, i, CAST(DATE '{BACKFILL_START.date()}' + to_months(CAST(i AS INTEGER)) AS DATE) AS s,
    CAST(DATE '{BACKFILL_START.date()}' + to_months(CAST(i + 1 AS INTEGER)) AS DATE) AS nxt
  FROM locations, range(0, 1200) t(i))
SELECT location_id, CAST(i AS INTEGER) AS chunk_no, s AS chunk_start,
  least(CAST(nxt - 1 AS DATE), CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE)) AS chunk_end
FROM c WHERE s <= CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE)
"""

RESUME_BACKFILL_FEED_B_SQL = f"""
WITH c AS ({CHUNK_MONTH_RANGES_SQL}),
done AS (SELECT location_id, CAST(params['dt'] AS DATE) AS chunk_start, CAST(params['end_dt'] AS DATE) AS chunk_end
         FROM landed_responses
         WHERE feed = 'feed_b' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT c.* FROM c WHERE NOT EXISTS (
  SELECT 1 FROM done d WHERE d.location_id = c.location_id AND d.chunk_start = c.chunk_start
    AND d.chunk_end = c.chunk_end)
"""

BUILD_REQUESTS_SQL = f"""
WITH w AS ({CHUNK_WEEK_RANGES_SQL}), d AS ({CHUNK_DAY_RANGES_SQL}), g AS ({GEOCODE_LOCATIONS_SQL})
SELECT 'feed_a' AS feed, w.location_id, w.chunk_no,
  MAP {{'lat': CAST(g.lat AS VARCHAR), 'lon': CAST(g.lon AS VARCHAR), 'type': 'hour',
       'start': CAST(w.start_epoch AS VARCHAR), 'end': CAST(w.end_epoch AS VARCHAR)}} AS params
FROM w JOIN g USING (location_id) WHERE g.resolved
UNION ALL
SELECT 'feed_b', d.location_id, d.chunk_no,
  MAP {{'q': l.postal_code, 'dt': strftime(d.chunk_start, '%Y-%m-%d'), 'end_dt': strftime(d.chunk_end, '%Y-%m-%d')}}
FROM d JOIN locations l USING (location_id)
"""


def location_timezone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether feed B's reported zone agrees with each location's registered zone."""
    start(spark)
    return resp.provider_time_zones(locations(spark, data_dir), landed(spark, data_dir))


LOCATION_TIMEZONE_CHECK_SQL = """
WITH r AS (
  SELECT location_id, json_extract_string(body, '$.location.tz_id') AS provider_tz,
    row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) AS rk
  FROM landed_responses
  WHERE feed = 'feed_b' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.location.tz_id') IS NOT NULL)
SELECT l.location_id, l.tz_name, r.provider_tz,
  CASE WHEN r.provider_tz IS NOT NULL THEN r.provider_tz = l.tz_name END AS agrees
FROM locations l LEFT JOIN (SELECT * FROM r WHERE rk = 1) r USING (location_id)
"""


def hourly_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, location and load, hours between the newest hour carried and the fetch."""
    start(spark)
    return L.feed_lag(landed(spark, data_dir))


HOURLY_FEED_LAG_SQL = f"""
WITH r AS (
  SELECT 'feed_a' AS feed, response_id, location_id, ingest_seq, dt AS epoch FROM ({PARSE_FEED_A_RESPONSES_SQL})
  UNION ALL
  SELECT 'feed_b', response_id, location_id, ingest_seq, time_epoch FROM ({PARSE_FEED_B_RESPONSES_SQL}))
SELECT r.feed, r.location_id, r.ingest_seq, max(r.epoch) AS newest_epoch, max(l.fetched_at) AS fetched_at,
  (epoch_us(max(l.fetched_at)) - max(r.epoch) * 1000000) / 3600000000.0 AS lag_hours
FROM r JOIN landed_responses l USING (response_id)
GROUP BY 1, 2, 3
"""
