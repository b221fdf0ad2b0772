"""Unit conversions used to bring feed A to the units of feed B."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion constants: metres per second to miles per hour, hectopascal to inches of mercury.
MPS_TO_MPH = 2.23694
HPA_TO_INHG = 0.02953


def kelvin_to_fahrenheit(k: Column) -> Column:
    """(K - 273.15) * 9 / 5 + 32, evaluated left to right so rounding matches."""
    return (k - F.lit(273.15)) * F.lit(9) / F.lit(5) + F.lit(32)


def mps_to_mph(c: Column) -> Column:
    return c * F.lit(MPS_TO_MPH)


def hpa_to_inhg(c: Column) -> Column:
    return c * F.lit(HPA_TO_INHG)


def round_measure(c: Column, scale: int = 2) -> Column:
    """Round half away from zero on the double's decimal text (1.005 -> 1.01)."""
    return F.round(c, scale)
