"""Table I/O: input tables by name, catalog namespaces, overwrite, append by name,
partition-level replace, and CSV extracts.

Inputs are Parquet tables named ``<name>.parquet`` in a data folder.  Outputs are
Parquet (the format is a parameter): overwrite replaces a table whole, append inserts
by column name, and partition replace rewrites only the partitions a batch touches
(dynamic partition overwrite).  Parquet replaces are not atomic; readers of a table
being replaced may see it empty for a moment.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.dedup import latest_per_key
from stratus.session import cut_lineage


def input_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` (whole table; pruning is left to Catalyst)."""
    return spark.read.parquet(input_path(data_dir, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table."""
    return spark.read.table(name)


def create_namespace(
    spark: SparkSession, db: str, location: str | None = None, make_current: bool = True
) -> None:
    """Create a database if absent and (by default) make it current."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")
    if make_current:
        spark.catalog.setCurrentDatabase(db)


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and all folders above it, whatever the working directory."""
    fs, jpath = _file_system(spark, path)
    return str(fs.makeQualified(jpath).toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select declared columns by name, in declared order and types; absent ones are null."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{n}`") if n in have else F.lit(None)).cast(t).alias(n)
            for n, t in columns
        ]
    )


def overwrite_path(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    sort_by: Sequence[str] = (),
) -> None:
    """Replace the whole table at ``path``; ``sort_by`` orders rows within each file
    (tight min/max statistics for later filters; free when the rows arrive sorted)."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet", **options: str) -> None:
    """Append ``df`` to the table at ``path``, also while other loads append to it.

    Files in progress lie in a temporary folder of this append alone.  By default all appends to a
    table share one, which the first to end removes together with the files of the others.  The
    folders stay, emptied, under ``_temporary``, which readers skip.
    """
    own = {"mapreduce.job.application.attempt.id": uuid.uuid4().int >> 97, "mapreduce.fileoutputcommitter.cleanup.skipped": True}
    df.write.mode("append").options(**own, **options).partitionBy(*partition_by).format(fmt).save(path)


def append_by_name(df: DataFrame, path: str, columns: Sequence[tuple[str, str]], fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``, matching columns by name to the declared schema."""
    append_rows(conform(df, columns), path, fmt=fmt)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet"
) -> None:
    """Rewrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table with its declared schema, so partition values keep their
    types (a 'yyyy-MM-dd' text partition stays text)."""
    return spark.read.schema(schema).parquet(path)


def query_temp_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Expose ``df`` to SQL as temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def overwrite_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Create or replace catalog table ``name`` (optionally stored at ``path``)."""
    w = df.write.mode("overwrite").format(fmt)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def export_csv(df: DataFrame, folder: str) -> None:
    """Write a CSV folder with a header row, replacing any previous extract there.

    Dates are written as yyyy-MM-dd; doubles in Java's shortest round-trip text.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(folder)
    )


def read_csv(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .schema(ddl)
        .csv(folder)
    )


def merge_partitions(batch: DataFrame, path: str, partition_col: str, combine, schema) -> None:
    """Merge ``batch`` into the partitioned table at ``path``: the partitions the batch
    touches are read (partition pruning through a semi-join), unioned with the batch,
    reduced by ``combine`` and rewritten (dynamic partition overwrite).  The merged rows
    are checkpointed first, so the rewrite never reads the files it replaces.  With an
    idempotent ``combine`` (latest wins, max, min) replaying a batch changes nothing.
    """
    spark = batch.sparkSession
    if path_exists(spark, path):
        stored = read_partitioned(spark, path, schema).select(*batch.columns)
        touched = batch.select(partition_col).distinct()
        merged = combine(stored.join(touched, partition_col, "left_semi").unionByName(batch))
    else:
        merged = combine(batch)
    replace_partitions(cut_lineage(merged), path, [partition_col])


def upsert_partitions(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence,
    partition_col: str,
) -> None:
    """Upsert ``batch`` into the partitioned table at ``path``: per key, the first row in
    ``order_by`` among stored and new rows wins; only touched partitions are rewritten."""
    def latest(df: DataFrame) -> DataFrame:
        return latest_per_key(df, keys, order_by)

    merge_partitions(latest(batch), path, partition_col, latest, batch.schema)


def save_bucketed(
    df: DataFrame,
    name: str,
    path: str,
    buckets: int,
    by: Sequence[str],
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> DataFrame:
    """Write catalog table ``name`` (stored at ``path``) hash-bucketed and sorted on
    ``by``; appends keep the bucketing.  Tables bucketed the same way on their join or
    grouping keys are read already partitioned, so dedup and joins on those keys need no
    shuffle.  Requires a persistent catalog to be shared across sessions."""
    (
        df.write.mode(mode)
        .format(fmt)
        .bucketBy(buckets, *by)
        .sortBy(*by)
        .option("path", path)
        .saveAsTable(name)
    )
    return df.sparkSession.read.table(name)
