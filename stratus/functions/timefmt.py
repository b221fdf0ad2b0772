"""UTC time labels derived from epoch seconds.

Labels are computed arithmetically from the epoch, so they do not depend on the session
time zone; ``label_*`` functions read the ``yyyy-MM-dd HH`` labels back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def epoch_to_timestamp(epoch: Column) -> Column:
    return F.timestamp_seconds(epoch)


def timestamp_to_epoch(ts: Column) -> Column:
    return F.unix_seconds(ts)


def epoch_date(epoch: Column) -> Column:
    """UTC calendar date of an epoch."""
    return F.date_from_unix_date(F.floor(epoch / F.lit(SECONDS_PER_DAY)).cast("int"))


def epoch_hour_label(epoch: Column) -> Column:
    """UTC hour of an epoch as two-digit text."""
    hour = F.floor(F.pmod(epoch, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def epoch_date_label(epoch: Column) -> Column:
    return F.date_format(epoch_date(epoch), "yyyy-MM-dd")


def epoch_date_hour_label(epoch: Column) -> Column:
    """UTC 'yyyy-MM-dd HH' label of an epoch."""
    return F.concat(epoch_date_label(epoch), F.lit(" "), epoch_hour_label(epoch))


def label_date(label: Column) -> Column:
    """Date of a 'yyyy-MM-dd HH' label."""
    return F.to_date(label.substr(1, 10), "yyyy-MM-dd")


def label_hour(label: Column) -> Column:
    """Hour (0-23) of a 'yyyy-MM-dd HH' label."""
    return label.substr(12, 2).cast("int")


def date_hour_timestamp(label: Column) -> Column:
    """A 'yyyy-MM-dd HH' label read as a UTC instant."""
    return F.to_timestamp(F.concat(label, F.lit(":00:00+0000")), "yyyy-MM-dd HH:mm:ssZ")


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def shift_and_clamp(value: Column, step: Column, limit: Column) -> Column:
    """``value + step``, capped at ``limit`` (chunk ends that must not pass the range end)."""
    return F.least(value + step, limit)
