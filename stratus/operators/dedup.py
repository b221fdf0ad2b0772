"""Keep one row per key: the latest version wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """One whole row per ``keys``: the first in ``order_by`` (e.g. the largest load stamp).

    Planned as ``row_number() = 1``, which Spark splits into a map-side
    ``WindowGroupLimit`` before the shuffle on ``keys`` and a final one after it, so at
    most one row per key and map partition crosses the network.  The key includes the
    hour, so a location holding a large share of rows still spreads over many tasks.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
