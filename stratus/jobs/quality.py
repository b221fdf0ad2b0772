"""Quality jobs: load cursors, duplication and revision audits, gaps, coverage, shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.jobs._io import bronze_a, bronze_b, landed, locations, start
from stratus.operators.ranges import ts_literal
from stratus.plans import quality as Q
from stratus.schemas import BRONZE_A_COLUMNS, BRONZE_B_COLUMNS, LANDED_COLUMNS


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored hour per feed and location: the cursor of incremental loads."""
    start(spark)
    return Q.high_watermark(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


HIGH_WATERMARK_SQL = """
SELECT 'feed_a' AS feed, location_id, max(dt) AS mark_epoch, make_timestamp(max(dt) * 1000000) AS mark_ts
FROM obs_feed_a GROUP BY location_id
UNION ALL
SELECT 'feed_b', location_id, max(time_epoch), make_timestamp(max(time_epoch) * 1000000)
FROM obs_feed_b GROUP BY location_id
"""


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-fetch duplication per feed and location."""
    start(spark)
    return Q.duplicate_load_report(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


def _dup_sql(feed: str, table: str, epoch: str) -> str:
    return f"""
SELECT '{feed}' AS feed, t.location_id, count(*) AS rows, count(DISTINCT {epoch}) AS hours,
  count(DISTINCT ingest_seq) AS loads, count(*) - count(DISTINCT {epoch}) AS extra_copies,
  count(*) - any_value(d.n) AS exact_repeats
FROM {table} t JOIN (SELECT location_id, count(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) d
  ON t.location_id = d.location_id
GROUP BY t.location_id"""


DUPLICATE_LOAD_REPORT_SQL = _dup_sql("feed_a", "obs_feed_a", "dt") + "\nUNION ALL" + _dup_sql(
    "feed_b", "obs_feed_b", "time_epoch"
)


def conflicting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose temperature differs between loads, with spread and winning value."""
    start(spark)
    return Q.conflicting_revisions(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


CONFLICTING_REVISIONS_SQL = """
WITH r AS (
  SELECT 'feed_a' AS feed, location_id, dt AS epoch, ingest_seq, main_temp AS v FROM obs_feed_a
  UNION ALL SELECT 'feed_b', location_id, time_epoch, ingest_seq, temp_f FROM obs_feed_b)
SELECT feed, location_id, epoch,
  count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS versions,
  min(v) FILTER (WHERE NOT isnan(v)) AS min_value,
  max(v) FILTER (WHERE NOT isnan(v)) AS max_value,
  first(v ORDER BY ingest_seq DESC) AS latest_value
FROM r GROUP BY 1, 2, 3
HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) >= 2
"""


def missing_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gap in a location's hourly series per feed, for re-fetching."""
    start(spark)
    return Q.missing_hours(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


MISSING_HOURS_REPORT_SQL = """
WITH h AS (
  SELECT DISTINCT 'feed_a' AS feed, location_id, dt AS epoch FROM obs_feed_a
  UNION SELECT DISTINCT 'feed_b', location_id, time_epoch FROM obs_feed_b),
s AS (SELECT *, min(epoch) OVER k AS low, max(epoch) OVER k AS high FROM h WINDOW k AS (PARTITION BY feed, location_id)),
n AS (SELECT *, lead(epoch) OVER (PARTITION BY feed, location_id ORDER BY epoch) AS nxt FROM s
      WHERE epoch % 3600 = 0 OR epoch IN (low, high)),
g AS (SELECT feed, location_id, CAST((floor(epoch / 3600) + 1) * 3600 AS BIGINT) AS gap_start,
        CAST((ceil(nxt / 3600) - 1) * 3600 AS BIGINT) AS gap_end FROM n WHERE nxt IS NOT NULL)
SELECT feed, location_id, gap_start, gap_end, (gap_end - gap_start) // 3600 + 1 AS gap_hours
FROM g WHERE gap_start <= gap_end
"""


def feed_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day: hours in both feeds, in feed A only, in feed B only."""
    start(spark)
    return Q.feed_coverage_daily(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


FEED_COVERAGE_DAILY_SQL = """
WITH h AS (
  SELECT location_id, epoch, max(in_a) AS in_a, max(in_b) AS in_b FROM (
    SELECT location_id, dt AS epoch, 1 AS in_a, 0 AS in_b FROM obs_feed_a
    UNION ALL SELECT location_id, time_epoch, 0, 1 FROM obs_feed_b) GROUP BY 1, 2)
SELECT location_id, CAST(make_timestamp(epoch * 1000000) AS DATE) AS date,
  count(*) FILTER (WHERE in_a = 1 AND in_b = 1) AS hours_both,
  count(*) FILTER (WHERE in_a = 1 AND in_b = 0) AS hours_a_only,
  count(*) FILTER (WHERE in_a = 0 AND in_b = 1) AS hours_b_only
FROM h GROUP BY 1, 2
"""


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hours per location over both feeds, and exact rows."""
    start(spark)
    return Q.approx_distinct_hours(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


EXACT_DISTINCT_HOURS_SQL = """
SELECT location_id, count(DISTINCT epoch) AS exact_hours, count(*) AS rows FROM (
  SELECT location_id, dt AS epoch FROM obs_feed_a UNION ALL SELECT location_id, time_epoch FROM obs_feed_b)
GROUP BY 1
"""


INPUT_TABLES = ["locations", "obs_feed_a", "obs_feed_b", "landed_responses"]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of each input table."""
    start(spark)
    readers = {"locations": locations, "obs_feed_a": bronze_a, "obs_feed_b": bronze_b, "landed_responses": landed}
    return Q.table_shapes({name: readers[name](spark, data_dir) for name in INPUT_TABLES})


def table_shapes_sql() -> str:
    cols = {
        "locations": ["location_id", "postal_code", "country", "place_name", "tz_name", "added_at"],
        "obs_feed_a": [n for n, _ in BRONZE_A_COLUMNS],
        "obs_feed_b": [n for n, _ in BRONZE_B_COLUMNS],
        "landed_responses": [n for n, _ in LANDED_COLUMNS],
    }
    parts = []
    for t in INPUT_TABLES:
        names = ", ".join(f"'{c}'" for c in cols[t])
        parts.append(
            f"SELECT '{t}' AS table_name, count(*) AS row_count, "
            f"CAST({len(cols[t])} AS INTEGER) AS column_count, [{names}] AS column_names FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_SHAPES_SQL = table_shapes_sql()


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations registered more than once under one normalised postal code and country."""
    start(spark)
    return Q.duplicate_locations(locations(spark, data_dir))


DUPLICATE_LOCATIONS_SQL = r"""
WITH n AS (
  SELECT location_id, regexp_replace(upper(trim(postal_code)), '\s+', '', 'g') AS norm_postal_code,
    upper(trim(country)) AS norm_country FROM locations),
g AS (SELECT norm_postal_code, norm_country, min(location_id) AS canonical_location_id,
        count(*) AS group_size FROM n GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT n.location_id, n.norm_postal_code, n.norm_country, g.canonical_location_id, g.group_size
FROM n JOIN g USING (norm_postal_code, norm_country)
"""


def stale_locations(spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:00:00") -> DataFrame:
    """Locations whose latest stored hour in a feed lags the run time by more than the
    five-day re-fetch window."""
    start(spark)
    return Q.stale_locations(locations(spark, data_dir), bronze_a(spark, data_dir), bronze_b(spark, data_dir),
                             ts_literal(as_of))


STALE_LOCATIONS_SQL = """
WITH marks AS (
  SELECT 'feed_a' AS feed, location_id, max(dt) AS m FROM obs_feed_a GROUP BY 2
  UNION ALL SELECT 'feed_b', location_id, max(time_epoch) FROM obs_feed_b GROUP BY 2),
f AS (SELECT l.location_id, f.feed FROM locations l, (VALUES ('feed_a'), ('feed_b')) f(feed))
SELECT f.feed, f.location_id, make_timestamp(m.m * 1000000) AS mark_ts,
  CAST(trunc((1741737600 - m.m) / 3600) AS BIGINT) AS lag_hours,
  coalesce(1741737600 - m.m > 432000, true) AS stale
FROM f LEFT JOIN marks m USING (feed, location_id)
"""


def feed_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, the share of registered locations with no stored hour."""
    start(spark)
    return Q.feed_outage_days(locations(spark, data_dir), bronze_a(spark, data_dir), bronze_b(spark, data_dir))


FEED_OUTAGE_DAYS_SQL = """
WITH l AS (SELECT location_id, CAST(min(added_at) AS DATE) AS joined FROM locations GROUP BY 1),
h AS (
  SELECT 'feed_a' AS feed, CAST(make_timestamp(dt * 1000000) AS DATE) AS date, location_id FROM obs_feed_a
  UNION SELECT 'feed_b', CAST(make_timestamp(time_epoch * 1000000) AS DATE), location_id FROM obs_feed_b),
d AS (SELECT DISTINCT f.feed, h.date FROM h, (VALUES ('feed_a'), ('feed_b')) f(feed)),
c AS (SELECT feed, date, (SELECT count(*) FROM l WHERE joined <= d.date) AS locations_registered,
        (SELECT count(*) FROM h JOIN l USING (location_id) WHERE h.feed = d.feed AND h.date = d.date AND joined <= d.date)
          AS locations_reporting FROM d)
SELECT *, (locations_registered - locations_reporting) / CAST(nullif(locations_registered, 0) AS DOUBLE) AS outage_share FROM c
"""
