"""Split a backlog into batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` batches of similar size.

    Batches cover ascending ranges of the numeric ``sort_key``. Every row is in exactly one batch.
    """
    sort_key = coalesce(sort_key, lit(0))
    percentiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(sort_key, percentiles, 100)).first()[0]
        if percentiles
        else None
    )
    batches = []
    for boundary in sorted(set(boundaries or [])):
        batches.append(df.filter(sort_key < boundary))
        df = df.filter(sort_key >= boundary)
    return [*batches, df]
