"""Column expressions built only from Spark's built-in functions (JVM-side, codegen'd)."""

from stratus.functions.blend import blend, blend_bearing, is_extreme
from stratus.functions.timefmt import (
    date_hour_timestamp,
    epoch_date,
    epoch_date_label,
    epoch_date_hour_label,
    epoch_hour_label,
    epoch_to_timestamp,
    label_date,
    label_hour,
    month_start,
    shift_and_clamp,
    timestamp_to_epoch,
)
from stratus.functions.units import hpa_to_inhg, kelvin_to_fahrenheit, mps_to_mph, round_measure

__all__ = [
    
    "blend", "blend_bearing", "is_extreme",
    "date_hour_timestamp", "epoch_date", "epoch_date_label", "epoch_date_hour_label", "epoch_hour_label",
    "epoch_to_timestamp", "label_date", "label_hour", "month_start", "shift_and_clamp", "timestamp_to_epoch",
    "hpa_to_inhg", "kelvin_to_fahrenheit", "mps_to_mph", "round_measure",
]
