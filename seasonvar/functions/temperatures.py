"""Range validation, unit inference and unit conversion for air temperatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

ZERO_CELSIUS = 273.15

# The lowest and highest air temperatures recorded on Earth, rounded outward.
CELSIUS_RANGE = (-90, 60)
KELVIN_RANGE = (183, 334)


def infer_temperature_unit(temperature: Column) -> Column:
    """Classify the value as ``kelvin``, ``celsius`` or ``neither`` based on its range.

    Failed sensors report exactly zero, so zero is classified as ``neither``. Null stays null.
    """
    return (
        when(temperature.between(*KELVIN_RANGE), "kelvin")
        .when(temperature.between(*CELSIUS_RANGE) & (temperature != 0), "celsius")
        .when(temperature.isNotNull(), "neither")
    )


def to_kelvin(temperature: Column) -> Column:
    """Convert to kelvin, returning null if the value is not a valid temperature in either unit."""
    unit = infer_temperature_unit(temperature)
    return when(unit == "kelvin", temperature).when(
        unit == "celsius", temperature + ZERO_CELSIUS
    )
