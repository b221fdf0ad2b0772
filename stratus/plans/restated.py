"""Daily figures as they stood when their month was closed, against those of today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import epoch_date
from stratus.plans.gold import DAILY_COLUMNS, DAILY_FROM_A, DAILY_FROM_B, daily_from_bronze
from stratus.plans.silver import thinned
from stratus.session import stored

#: Smaller differences come from the order of summation.
TOLERANCE = 1e-6


def month_close(epoch: Column) -> Column:
    """The first second after the UTC calendar month of ``epoch``."""
    return F.unix_seconds(F.add_months(F.trunc(F.timestamp_seconds(epoch), "month"), 1).cast("timestamp"))


def restated_figures(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """One row per location, date and measure of the daily report whose value changed after its
    month was closed, or whose day only one of the two reports has.

    The closed report knows only loads from before the close.  A figure can change only on a day
    of which a later load holds an hour, so both reports are built for those days alone, all months
    together.
    """
    feeds = [
        bronze.withColumns({"_day": epoch_date(F.col(epoch)), "_late": F.col("ingest_seq") >= month_close(F.col(epoch))})
        for bronze, epoch in ((bronze_a, "dt"), (bronze_b, "time_epoch"))
    ]
    late = [feed.where("_late").select("location_id", "_day") for feed in feeds]
    touched = stored(late[0].unionByName(late[1]).distinct())
    feeds = [thinned(feeds[0], [*DAILY_FROM_A, "_day"]), thinned(feeds[1], [*DAILY_FROM_B, "_day"])]
    a, b = (feed.join(touched, ["location_id", "_day"], "left_semi") for feed in feeds)

    def report(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
        return daily_from_bronze(a.drop("_day", "_late"), b.drop("_day", "_late")).select("location_id", "date", F.struct(*DAILY_COLUMNS[2:]).alias(name))

    both = report(a, b, "now").join(report(a.where("not _late"), b.where("not _late"), "old"), ["location_id", "date"], "full_outer")
    figures = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").alias("closed_value"), F.col(f"now.{m}").alias("current_value"))
        for m in DAILY_COLUMNS[2:]
    ]))
    same = F.abs(F.col("f.current_value") - F.col("f.closed_value")) <= TOLERANCE
    one_sided = F.col("now").isNull() | F.col("old").isNull()
    return both.select("location_id", "date", one_sided.alias("one"), figures.alias("f")).where(F.col("one") | ~same).select("location_id", "date", "f.*")
