"""Joins against dimension tables (locations, geocodes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a large table with a dimension.

    Adaptive execution broadcasts the dimension when its measured size is small; otherwise
    it shuffles both sides and splits the partitions of a hot key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a dimension join: {how}")
    return fact.join(dim, list(on), how)
