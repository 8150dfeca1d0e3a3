"""Skew-tolerant group aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

Aggregation = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, key: str, salt_col: str, **aggregations: Aggregation
) -> DataFrame:
    """Add aggregates over each row's ``key`` group as columns, such as ``min_id=(F.min, "id")``.

    A plain window would send each group to a single task. Instead, groups are salted by a hash of
    ``salt_col`` into as many buckets as there are shuffle partitions, and only one partial
    aggregate per bucket enters the window. Each function must be able to merge its own partial
    results, as sum, min and max can. ``df`` is read twice, and rows with a null key are dropped.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_share", pmod(xxhash64(salt_col), lit(num_salts)))
    partial_aggs = salted_df.groupBy(key, "_share").agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(final_aggs, [key, "_share"]).drop("_share")
