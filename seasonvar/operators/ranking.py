"""Row lookup by exact position in a global sort order, without a single-partition sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from seasonvar.workspace import pinned


def get_rows_at_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    positions: Callable[[int], Sequence[int]],
) -> list[Row]:
    """Return the rows at a few zero-based positions in ``order``, or ``[]`` if ``df`` is empty.

    ``positions`` is called with the row count. The sort is range-partitioned, and the partition
    sizes are used to map each position to a partition and an offset within it.
    """
    indexed = pinned(
        df.orderBy(*order).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    if not partition_stats:
        return []
    offsets = [0, *accumulate(size for _, _, size in partition_stats)]
    row_ids = []
    for position in positions(offsets[-1]):
        index = bisect_right(offsets, position) - 1
        row_ids.append(partition_stats[index][1] + position - offsets[index])
    selected = indexed.filter(col("_id").isin(row_ids)).select(
        "_id", struct(*df.columns)
    )
    rows_by_id = dict(selected.collect())
    return [rows_by_id[row_id] for row_id in row_ids]
