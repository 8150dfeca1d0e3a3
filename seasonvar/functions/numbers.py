"""Guards against floating-point noise in reported and ranked values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

ZERO_TOLERANCE = 1e-9
RANKING_DECIMALS = 6


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def for_ranking(value: Column | str) -> Column:
    """Round the value for ordering so that floating-point noise does not break ties."""
    return F.round(value, RANKING_DECIMALS)
