"""What providers really send: the fields of landed payloads against the declared bronze columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import BRONZE_A_COLUMNS, BRONZE_B_COLUMNS
from stratus.session import cut_lineage
from stratus.sources import responses as resp

#: JSON types by the beginning of a value's schema; all others are numbers.
TYPES = {"ARRAY": "array", "BOOLEAN": "boolean", "VOID": "null", "STRING": "string"}


def hourly_elements(landed: DataFrame) -> DataFrame:
    """(feed, element) for every hourly element of the loadable responses, as it was sent."""
    def of(feed: str) -> DataFrame:
        return resp.loadable(landed, feed).select(F.lit(feed).alias("feed"), F.try_parse_json("body").alias("body"))

    a = of(resp.FEED_A).select("feed", F.explode(F.try_variant_get("body", "$.list", "array<variant>")).alias("element"))
    days = of(resp.FEED_B).select("feed", F.explode(F.try_variant_get("body", "$.forecast.forecastday", "array<variant>")).alias("day"))
    return a.unionByName(days.select("feed", F.explode(F.try_variant_get("day", "$.hour", "array<variant>")).alias("element")))


def sent_fields(elements: DataFrame) -> DataFrame:
    """(feed, field, records, types) of every value that isn't an object, at any depth.

    Elements of one shape (the same fields and types) are counted first, and only one of each shape
    is walked, level by level, so the walk's cost doesn't grow with the number of hours.
    """
    first = F.try_variant_get("element", "$.weather[0]", "variant")
    # Numbers of every width are one type.
    shape = F.regexp_replace(F.concat_ws(" ", F.schema_of_variant("element"), F.schema_of_variant(first)), r": (DECIMAL\(\d+,\d+\)|BIGINT|DOUBLE)", ": N")
    shapes = elements.groupBy("feed", shape.alias("shape")).agg(F.count("*").alias("records"), F.first("element").alias("value"))
    level = cut_lineage(shapes.withColumn("field", F.lit("")))
    found = []
    while not level.isEmpty():
        inner = level.select("feed", "shape", "records", F.col("field").alias("above"), F.explode(F.col("value").cast("map<string,variant>")).alias("key", "value"))
        inner = inner.withColumn("field", F.concat_ws("_", F.nullif("above", F.lit("")), "key")).drop("above", "key")
        # A list of weather entries counts as its first entry, or as nothing when empty.
        is_list = (F.col("feed") == resp.FEED_A) & (F.col("field") == "weather") & F.schema_of_variant("value").startswith("ARRAY")
        inner = inner.withColumn("value", F.when(is_list, F.try_variant_get("value", "$[0]", "variant")).otherwise(F.col("value")))
        inner = cut_lineage(inner.where("value is not null").withColumn("type", F.schema_of_variant("value")))
        level = inner.where("type like 'OBJECT%'").drop("type")
        found.append(inner.where("type not like 'OBJECT%'").drop("value"))
    kind = F.lit("number")
    for beginning, name in TYPES.items():
        kind = F.when(F.col("type").startswith(beginning), name).otherwise(kind)
    fields = elements.sparkSession.createDataFrame([], "feed string, shape string, records bigint, field string, type string")
    for part in found:
        fields = fields.unionByName(part)
    # Two ways to one name within an element are one record.
    once = fields.groupBy("feed", "field", "shape").agg(F.first("records").alias("records"), F.collect_set(kind).alias("types"))
    return once.groupBy("feed", "field").agg(
        F.sum("records").alias("records"), F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))), ",").alias("types")
    )


def payload_field_drift(landed: DataFrame) -> DataFrame:
    """Every field that hourly elements hold or bronze declares, per feed: whether it is declared
    (letter case counts), in how many elements it occurs and with which JSON types."""
    declared = [
        (feed, name) for feed, columns in ((resp.FEED_A, BRONZE_A_COLUMNS), (resp.FEED_B, BRONZE_B_COLUMNS))
        for name, _ in columns if name not in ("location_id", "ingest_seq")
    ]
    columns = landed.sparkSession.createDataFrame(declared, "feed string, field string").withColumn("declared", F.lit(True))
    return columns.join(sent_fields(hourly_elements(landed)), ["feed", "field"], "full_outer").select(
        "feed", "field", F.coalesce("declared", F.lit(False)).alias("declared"), F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("types", F.lit("")).alias("types"),
    )
