"""Session helpers: UTC pinning and the shared storage locations jobs write to.

Every location is derived from the session so that a cluster's configuration decides
where data lands: tables go under ``stratus.lake.dir`` (default: the session's
warehouse directory) and lineage cuts and stream checkpoints go under the cluster's
``spark.checkpoint.dir``.  Both must be shared storage on a cluster.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "stratus.lake.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all stored labels and dates are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def lake_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    root = spark.conf.get(LAKE_CONF, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "stratus")
    return root


def lake_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(lake_root(spark), *parts)


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the lake for one run of a job (never reused, never removed)."""
    return lake_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; when the session names none, one under the lake."""
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir()
    if not ckpt:
        sc.setCheckpointDir(lake_path(spark, "_checkpoints"))
        ckpt = sc.getCheckpointDir()
    return ckpt


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a folder of its own under the lake and read it back.  Joins then know its size
    from its files, so a few rows drawn from a large table are broadcast and don't make the
    other side shuffle."""
    path = run_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
