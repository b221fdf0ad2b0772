"""Catalog tables whose whole content is replaced at once.

A new version of a table is written to a folder of its own while readers go on with the present
one; then the table's name is pointed at the new folder.  Tables that belong together are written
first and switched together, so readers never see one layer of a run without the others for
longer than the few catalog calls take.  The folders of earlier versions stay (running queries may
still read them); give them a retention rule.

Large tables are partitioned by calendar month, with rows ordered by location inside each file.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import ddl
from stratus.session import run_path

MONTH = "month"


@dataclass(frozen=True)
class Version:
    """New content of table ``name``, stored at ``path`` and not yet readable by name."""

    name: str
    path: str
    rows: DataFrame


def write_version(df: DataFrame, name: str, day: Column | None = None) -> Version:
    """Write the next version of table ``name``.  With ``day``, a date of each row, the table is
    partitioned by month (an added column, yyyy-MM)."""
    path = run_path(df.sparkSession, name)
    if day is not None:
        # Rebalancing gives each month files of even size, also if one month holds most rows.
        df = df.withColumn(MONTH, F.date_format(day, "yyyy-MM")).hint("rebalance", MONTH)
    order = [c for c in (MONTH, "location_id") if c in df.columns]
    sorted_rows = df.sortWithinPartitions(*order) if order else df
    writer = sorted_rows.write if day is None else sorted_rows.write.partitionBy(MONTH)
    writer.parquet(path)
    return Version(name, path, df.sparkSession.read.schema(df.schema).parquet(path))


def publish_versions(spark: SparkSession, database: str, versions: Iterable[Version]) -> None:
    """Let the tables' names in ``database`` stand for their new versions."""
    for version in versions:
        name, columns = f"`{database}`.`{version.name}`", version.rows.dtypes
        partitioned = MONTH in version.rows.columns
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({ddl(columns)}) USING parquet "
            + (f"PARTITIONED BY ({MONTH}) " if partitioned else "") + f"LOCATION '{version.path}'"
        )
        if partitioned:
            spark.catalog.recoverPartitions(name)
