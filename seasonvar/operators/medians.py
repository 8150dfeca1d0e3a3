"""Exact medians of groups too large to hold in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, median, percentile_approx, when

from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

# Quantiles on either side of the median, offset by ten times the error of ``percentile_approx``.
_MEDIAN_BRACKET_QUANTILES = [0.499, 0.501]


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` of a double column per key, averaging the middle two for even counts.

    Spark's median buffers every distinct value in a group. A first pass brackets the median, and
    values are then clamped to that bracket, which preserves the median and leaves about one value
    in 500. ``df`` is read twice and should be pinned. Rows with null keys are dropped.
    """
    bracket = percentile_approx(value_col, _MEDIAN_BRACKET_QUANTILES, 10_000).alias(
        "bracket"
    )
    bracketed = lookup_join(df, pinned(df.groupBy(*keys).agg(bracket)), keys)
    low = col("bracket")[0]
    high = col("bracket")[1]
    clamped = when(col(value_col).isNotNull(), least(greatest(value_col, low), high))
    return bracketed.groupBy(*keys).agg(median(clamped).alias("median"))
