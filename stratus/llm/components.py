"""Connected components of large graphs, and numbering rows without one-task windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``links`` (columns ``a``, ``b``); a
    component is named by its smallest vertex.

    Alternating large-star and small-star steps turn the graph into stars.  Each step only
    takes minima per vertex and joins them back, so a vertex with many links is
    pre-aggregated and its join partition can be split.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "v")).where("u != v").distinct())
    centres = edges.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(centres)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every vertex that has a smaller neighbour has just one, itself a centre."""
    ends = edges.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    mixed = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return mixed.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def numbered(df: DataFrame, groups: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the order of ``bucket`` and
    then ``order``.

    Only the rows of one bucket of a group are sorted together; the buckets' sizes, one row
    each, give where each bucket starts.
    """
    sizes = df.groupBy(*groups, bucket).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"))
    inside = Window.partitionBy(*groups, bucket).orderBy(*order)
    return (
        df.withColumn("_at", F.row_number().over(inside) - 1)
        .join(starts, [*groups, bucket])
        .withColumn(name, F.col("_from") + F.col("_at"))
        .drop("_from", "_at")
    )
