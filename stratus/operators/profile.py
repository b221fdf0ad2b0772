"""Data profiles: null counts, table shapes, complete and incomplete rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame) -> DataFrame:
    """One row: for each column, how many rows hold null there (NaN is not null).

    One global aggregate with partial counts per task; an empty input gives zeros.
    """
    return df.agg(*[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(c) for c in df.columns])


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, row count, column count and column names in schema order."""
    names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        F.col("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        names.alias("column_names"),
    )


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any floating column."""
    return df.na.drop(how="any")


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a null in at least one column (NaN is not null)."""
    cond = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in df.columns])
    return df.where(cond)
