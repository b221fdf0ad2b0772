"""stratus: hourly weather observations from two providers, cleaned, reconciled and
reported with Spark DataFrames, SQL and Structured Streaming.

Layers:

* ``sources``   -- reading input tables, parsing landed provider responses, table sinks.
* ``functions`` -- Column expressions (unit conversions, blends, time labels).
* ``operators`` -- generic DataFrame operators (latest-per-key dedup, null profiles,
  skew-safe time-series scans, load-range chunking).
* ``plans``     -- the weather transforms: bronze loads, silver cleaning, reconciliation,
  gold reports, quality audits, analytics and models.
* ``streaming`` -- Structured Streaming ingest, alerting and upserts.
* ``jobs``      -- runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
