"""Upkeep of the bronze tables and of reports that later loads change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import epoch_date
from stratus.jobs import sqlparts as q
from stratus.jobs._io import DATABASE, bronze_a, bronze_b, locations, start
from stratus.jobs.gold import DAILY_SQL
from stratus.jobs.quality import DUPLICATE_LOCATIONS_SQL
from stratus.operators.dedup import latest_per_key
from stratus.plans import quality as Q
from stratus.plans.gold import DAILY_COLUMNS, daily_from_bronze
from stratus.plans.restated import restated_figures
from stratus.session import cut_lineage, stored
from stratus.sources.tables import create_namespace
from stratus.sources.versions import publish_versions, write_version


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite both bronze tables with one row per location and hour, that of the latest load, and
    publish them as ``bronze_feed_a`` and ``bronze_feed_b``.

    Silver tables built from them are the same as before, and compacting again changes nothing.
    Returns every kept hour with its load and temperature, read back from the new tables.
    """
    start(spark)
    create_namespace(spark, DATABASE, make_current=False)
    versions, kept = [], []
    for (feed, epoch, reading), bronze in ((Q.FEED_A, bronze_a(spark, data_dir)), (Q.FEED_B, bronze_b(spark, data_dir))):
        once = latest_per_key(bronze, ["location_id", epoch], [F.col("ingest_seq").desc()])
        versions.append(write_version(once, f"bronze_{feed}", epoch_date(F.col(epoch))))
        kept.append(versions[-1].rows.select(
            F.lit(feed).alias("feed"), "location_id", F.col(epoch).alias("epoch"), "ingest_seq", F.col(reading).alias("reading")
        ))
    publish_versions(spark, DATABASE, versions)
    return kept[0].unionByName(kept[1])


COMPACT_BRONZE_SQL = """
SELECT DISTINCT 'feed_a' AS feed, location_id, dt AS epoch, ingest_seq, main_temp AS reading FROM obs_feed_a
QUALIFY row_number() OVER (PARTITION BY location_id, dt ORDER BY ingest_seq DESC) = 1
UNION ALL
SELECT DISTINCT 'feed_b', location_id, time_epoch, ingest_seq, temp_f FROM obs_feed_b
QUALIFY row_number() OVER (PARTITION BY location_id, time_epoch ORDER BY ingest_seq DESC) = 1
"""


def _published_with_report(spark: SparkSession, a: DataFrame, b: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Write both bronze tables and the daily report built from them, publish all three together
    with the ``others``, and return the report."""
    create_namespace(spark, DATABASE, make_current=False)
    bronze = [write_version(a, "bronze_feed_a", epoch_date(F.col("dt"))), write_version(b, "bronze_feed_b", epoch_date(F.col("time_epoch")))]
    daily = write_version(daily_from_bronze(*(table.rows for table in bronze)).select(*DAILY_COLUMNS), "gold_daily_aggregates", F.col("date"))
    publish_versions(spark, DATABASE, [*bronze, daily, *(write_version(df, name) for name, df in others.items())])
    return spark.read.table(f"{DATABASE}.gold_daily_aggregates").select(*DAILY_COLUMNS)


def undo_last_load(spark: SparkSession, data_dir: str, loads: DataFrame | None = None) -> DataFrame:
    """Take faulty loads out of both bronze tables and let the daily report return to what the
    others say.

    ``loads`` (feed, location_id, ingest_seq) names them; by default it is each location's latest of
    each feed.  The rows taken out stay readable as ``withdrawn_feed_a`` and ``withdrawn_feed_b``,
    with all their columns, so appending them to bronze again undoes the job.
    """
    start(spark)
    a, b = bronze_a(spark, data_dir), bronze_b(spark, data_dir)
    if loads is None:
        loads = Q.feed_hours(a, b, ("ingest_seq",)).groupBy("feed", "location_id").agg(F.max("ingest_seq").alias("ingest_seq"))
    loads = stored(loads.select("feed", "location_id", "ingest_seq"))

    def split(bronze: DataFrame, feed: str, how: str) -> DataFrame:
        own = loads.where(F.col("feed") == feed).drop("feed")
        return bronze.join(own, ["location_id", "ingest_seq"], how).select(*bronze.columns)

    withdrawn = {f"withdrawn_{feed}": split(bronze, feed, "left_semi") for feed, bronze in (("feed_a", a), ("feed_b", b))}
    return _published_with_report(spark, split(a, "feed_a", "left_anti"), split(b, "feed_b", "left_anti"), withdrawn)


def _without_latest(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY ingest_seq < max(ingest_seq) OVER (PARTITION BY location_id))"


UNDO_LAST_LOAD_SQL = q.with_silver(DAILY_SQL, q.silver_a(_without_latest("obs_feed_a")), q.silver_b(_without_latest("obs_feed_b")))


def merge_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the history of places registered more than once into their first registration.

    Publishes both bronze tables under the remaining ids, the ``locations`` that remain,
    ``merged_registrations`` (which id went into which) and the daily report, which is returned.
    Where several registrations hold one hour of one load, the first one's rows stay.
    """
    start(spark)
    places = locations(spark, data_dir)
    groups = cut_lineage(Q.duplicate_locations(places).select("location_id", "canonical_location_id"))

    def merged(bronze: DataFrame, epoch: str) -> DataFrame:
        alone = bronze.join(groups, "location_id", "left_anti")
        same_hour = Window.partitionBy("canonical_location_id", epoch, "ingest_seq")
        shared = bronze.join(groups, "location_id").withColumn("first", F.min("location_id").over(same_hour)).where("location_id = first")
        shared = shared.withColumn("location_id", F.col("canonical_location_id"))
        return alone.select(*bronze.columns).unionByName(shared.select(*bronze.columns))

    gone = groups.where("location_id != canonical_location_id")
    return _published_with_report(
        spark, merged(bronze_a(spark, data_dir), "dt"), merged(bronze_b(spark, data_dir), "time_epoch"),
        {"locations": places.join(gone, "location_id", "left_anti"), "merged_registrations": gone},
    )


def _merged(table: str, epoch: str) -> str:
    return f"""(
  SELECT b.* REPLACE (coalesce(g.canonical_location_id, b.location_id) AS location_id)
  FROM {table} b LEFT JOIN ({DUPLICATE_LOCATIONS_SQL}) g ON g.location_id = b.location_id
  QUALIFY b.location_id = min(b.location_id) OVER (PARTITION BY coalesce(g.canonical_location_id, b.location_id), b.{epoch}, b.ingest_seq))"""


MERGE_REGISTRATIONS_SQL = q.with_silver(DAILY_SQL, q.silver_a(_merged("obs_feed_a", "dt")), q.silver_b(_merged("obs_feed_b", "time_epoch")))


def restated_monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report figures that changed after their month was closed."""
    start(spark)
    return restated_figures(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


def _before_close(table: str, epoch: str) -> str:
    closing = f"epoch(date_trunc('month', make_timestamp({epoch} * 1000000)) + INTERVAL 1 MONTH)"
    return f"(SELECT * FROM {table} WHERE ingest_seq < {closing})"


_CLOSED_SQL = q.with_silver(
    DAILY_SQL, q.silver_a(_before_close("obs_feed_a", "dt")), q.silver_b(_before_close("obs_feed_b", "time_epoch"))
)
RESTATED_MONTHLY_CLOSE_SQL = f"WITH now AS ({q.with_silver(DAILY_SQL)}), old AS ({_CLOSED_SQL})\n" + "UNION ALL\n".join(
    f"""SELECT coalesce(now.location_id, old.location_id) AS location_id, coalesce(now.date, old.date) AS date, '{m}' AS measure,
  old.{m} AS closed_value, now.{m} AS current_value
FROM now FULL JOIN old ON now.location_id = old.location_id AND now.date = old.date
WHERE now.date IS NULL OR old.date IS NULL OR abs(now.{m} - old.{m}) > 0.000001
"""
    for m in DAILY_COLUMNS[2:]
)


def load_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load brought, beside the hours it should have fetched."""
    start(spark)
    return Q.load_sizes(bronze_a(spark, data_dir), bronze_b(spark, data_dir))


LOAD_SIZE_TREND_SQL = """
WITH h AS (SELECT 'feed_a' AS feed, location_id, ingest_seq, dt AS epoch FROM obs_feed_a
           UNION ALL SELECT 'feed_b', location_id, ingest_seq, time_epoch FROM obs_feed_b),
l AS (SELECT feed, location_id, ingest_seq, max(epoch) AS newest FROM h GROUP BY 1, 2, 3),
m AS (SELECT l.*, (SELECT max(o.newest) FROM l o WHERE o.feed = l.feed AND o.location_id = l.location_id AND o.ingest_seq < l.ingest_seq) AS mark FROM l),
p AS (SELECT feed, location_id, ingest_seq, unnest(range(
        CAST(ceil((CASE feed WHEN 'feed_a' THEN mark - 432000 ELSE (mark - 432000) // 86400 * 86400 END) / 3600.0) AS BIGINT) * 3600,
        ingest_seq + 1, 3600)) AS epoch FROM m WHERE mark IS NOT NULL),
d AS (SELECT DISTINCT * FROM h),
f AS (SELECT p.feed, p.ingest_seq, count(*) AS planned, count(d.epoch) AS fetched
      FROM p LEFT JOIN d USING (feed, location_id, ingest_seq, epoch) GROUP BY 1, 2),
s AS (SELECT feed, ingest_seq, count(*) AS rows, count(DISTINCT (location_id, epoch)) AS hours FROM h GROUP BY 1, 2)
SELECT feed, CAST(date_trunc('week', make_timestamp(ingest_seq * 1000000)) AS DATE) AS week_start, ingest_seq, rows, hours,
  coalesce(planned, 0) AS planned_hours, coalesce(fetched, 0) AS fetched_hours
FROM s LEFT JOIN f USING (feed, ingest_seq)
"""
