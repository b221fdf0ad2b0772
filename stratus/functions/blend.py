"""Blending two providers' readings of one hour, and the extreme-hour test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of an extreme hour: gusts above 50 mph, temperature below freezing (F).
EXTREME_GUST_MPH = 50
FREEZING_F = 32


def blend(a: Column, b: Column) -> Column:
    """Mean of two readings when both exist, else whichever exists (NaN is a value)."""
    return F.coalesce((a + b) / F.lit(2), a.cast("double"), b.cast("double"))


def blend_bearing(a: Column, b: Column) -> Column:
    """Blend two compass bearings as directions.

    One bearing: that bearing.  Two: the direction of the sum of their unit vectors,
    in [0, 360).  Null when they are exactly opposite or both are missing.
    """
    a_n = F.pmod(a.cast("double"), F.lit(360.0))
    b_n = F.pmod(b.cast("double"), F.lit(360.0))
    ra, rb = F.radians(a_n), F.radians(b_n)
    deg = F.degrees(F.atan2(F.sin(ra) + F.sin(rb), F.cos(ra) + F.cos(rb)))
    # Rounding to 1e-9 degrees removes atan2 noise such as -5e-15, which would wrap to 360.
    both = F.pmod(F.round(deg, 9) + F.lit(0.0), F.lit(360.0))
    opposite = F.pmod(a_n - b_n, F.lit(360.0)) == F.lit(180.0)
    return (
        F.when(a.isNull(), b_n)
        .when(b.isNull(), a_n)
        .when(opposite, F.lit(None).cast("double"))
        .otherwise(both)
    )


def is_extreme(gust_mph: Column, temp_f: Column) -> Column:
    """Strict tests: gust > 50 mph or temperature < 32 F (null tests count as false)."""
    high_gust = F.coalesce(gust_mph > F.lit(EXTREME_GUST_MPH), F.lit(False))
    freezing = F.coalesce(temp_f < F.lit(FREEZING_F), F.lit(False))
    return high_gust | freezing
