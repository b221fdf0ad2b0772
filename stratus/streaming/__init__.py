"""Structured Streaming jobs: landed responses to bronze, alerts, running aggregates and
silver upserts.  All sinks are exactly-once: file sinks keep their own commit log, and
``foreachBatch`` sinks merge each micro-batch into date-partitioned tables with idempotent
merges (latest load wins, max, min), so a replayed batch changes nothing.
"""
