"""Time-series scans per key that stay balanced when one key holds a large share of rows.

A window partitioned by the series key alone would send a whole location to one task.
These operators partition by ``(*keys, time bucket)`` instead, so a task holds at most one
bucket of one series, and stitch buckets together in one of two ways:

* **halo** -- rows near a bucket edge are copied into the neighbouring bucket as context,
  for windows bounded in time (trailing sums, short look-ahead);
* **bucket summaries** -- one row per ``(key, bucket)`` carries the bucket's first/last
  time or row count to its neighbours, for scans that may reach arbitrarily far (next
  stored hour, position in the series).  A summary has one row per bucket, so its own per-key window is
  bounded by the time span, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
MONTH = 30 * DAY

BUCKET = "_bucket"
HALO = "_halo"


def with_halo(
    df: DataFrame, time_col: str, bucket_seconds: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign each row to its time bucket and copy it, flagged ``_halo``, into neighbouring
    buckets whose windows can reach it: the next bucket when it lies within ``before``
    seconds of that bucket's start, the previous one when within ``after`` seconds of its end.
    ``before`` and ``after`` must not exceed ``bucket_seconds``.
    """
    if before > bucket_seconds or after > bucket_seconds:
        raise ValueError("halo wider than one bucket")
    t = F.col(time_col)
    b = F.floor(t / F.lit(bucket_seconds))
    offset = t - b * F.lit(bucket_seconds)
    own = F.struct(b.alias("b"), F.lit(False).alias("h"))
    nxt = F.struct((b + 1).alias("b"), F.lit(True).alias("h"))
    prv = F.struct((b - 1).alias("b"), F.lit(True).alias("h"))
    copies = F.array(own)
    if before > 0:
        copies = F.when(offset >= F.lit(bucket_seconds - before), F.array_append(copies, nxt)).otherwise(copies)
    if after > 0:
        copies = F.when(offset < F.lit(after), F.array_append(copies, prv)).otherwise(copies)
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn(BUCKET, F.col("_copy.b"))
        .withColumn(HALO, F.col("_copy.h"))
        .drop("_copy")
    )


def neighbour_times(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket_seconds: int = MONTH
) -> DataFrame:
    """Add ``prev_time`` and ``next_time``: the neighbouring stored times of the same key.

    ``df`` should hold one row per ``(*keys, time_col)``.
    """
    t = F.col(time_col)
    keyed = df.withColumn(BUCKET, F.floor(t / F.lit(bucket_seconds)))
    w = Window.partitionBy(*keys, BUCKET).orderBy(time_col)
    local = keyed.withColumns({"_lp": F.lag(t).over(w), "_ln": F.lead(t).over(w)})
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = (
        keyed.groupBy(*keys, BUCKET)
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .select(
            *keys, BUCKET,
            F.lag("_last").over(ws).alias("_bp"),
            F.lead("_first").over(ws).alias("_bn"),
        )
    )
    return (
        local.join(summary, [*keys, BUCKET], "inner")
        .withColumns(
            {"prev_time": F.coalesce("_lp", "_bp"), "next_time": F.coalesce("_ln", "_bn")}
        )
        .drop("_lp", "_ln", "_bp", "_bn", BUCKET)
    )


def series_row_number(
    df: DataFrame, keys: Sequence[str], time_col: str, out_col: str = "series_rn", bucket_seconds: int = MONTH
) -> DataFrame:
    """Add the 1-based position of each row in its key's time order.

    Positions are counted within (key, bucket) and offset by the row counts of the key's
    earlier buckets (a running sum over one summary row per bucket).
    """
    t = F.col(time_col)
    keyed = df.withColumn(BUCKET, F.floor(t / F.lit(bucket_seconds)))
    w = Window.partitionBy(*keys, BUCKET).orderBy(time_col)
    local = keyed.withColumn("_lrn", F.row_number().over(w))
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*keys, BUCKET)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, BUCKET, F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_off"))
    )
    return (
        local.join(offsets, [*keys, BUCKET], "inner")
        .withColumn(out_col, F.col("_lrn") + F.col("_off"))
        .drop("_lrn", "_off", BUCKET)
    )
