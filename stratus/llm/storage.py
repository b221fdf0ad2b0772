"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from stratus.session import lake_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the table read
    back: later steps neither repeat its work nor depend on the executors that did it."""
    path = _new_path(df)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, for large tables that a few steps need: removes the table at the end of
    the ``with`` block, so what is drawn from it must be stored by then."""
    spark, path = df.sparkSession, _new_path(df)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _new_path(df: DataFrame) -> str:
    root = df.sparkSession.sparkContext.getCheckpointDir() or lake_path(df.sparkSession, "_checkpoints")
    return f"{root}/table-{uuid.uuid4().hex}"
