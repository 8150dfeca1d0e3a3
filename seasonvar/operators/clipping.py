"""Iterative sigma clipping: remove readings far from their group's mean until convergence.

Clipping operates on histograms (rows of ``reading`` and ``weight``), so its cost is independent of
the number of readings in a group. The retained values always form a contiguous range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from seasonvar.functions.numbers import ZERO_TOLERANCE
from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

CLIP_SIGMAS = 3.0
MAX_BINS_PER_ROW = 2_048


def _is_within_clip_bounds(
    reading: Column, mean: Column, sum_squares: Column, count: Column
) -> Column:
    stddev = sqrt(try_divide(sum_squares, count - 1))
    return (count == 1) | (
        F.abs(reading - mean) <= CLIP_SIGMAS * stddev + ZERO_TOLERANCE
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def _clip_once(bins: Column) -> Column:
    def weighted_sum(term_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            bins, lit(0.0), lambda acc, b: acc + b.weight * term_fn(b.reading)
        )

    def remove_outliers(count: Column, mean: Column) -> Column:
        return _let(
            weighted_sum(lambda reading: (reading - mean) * (reading - mean)),
            lambda sum_squares: F.filter(
                bins,
                lambda b: _is_within_clip_bounds(b.reading, mean, sum_squares, count),
            ),
        )

    return _let(
        weighted_sum(lambda _: lit(1.0)),
        lambda count: _let(
            weighted_sum(lambda reading: reading.cast("double")) / count,
            lambda mean: remove_outliers(count, mean),
        ),
    )


def _clip_with_arrays(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group's bins into an array and run all iterations within that row."""

    def make_state(bins: Column, converged: Column) -> Column:
        return struct(bins.alias("bins"), converged.alias("settled"))

    def run_iteration(state: Column, _: Column) -> Column:
        next_state = _let(
            _clip_once(state.bins), lambda b: make_state(b, size(b) == size(state.bins))
        )
        return when(state.settled, state).otherwise(next_state)

    grouped_df = histogram_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("reading", "weight"))).alias("bins")
    )
    # Every iteration before convergence removes a bin, so one iteration per bin is always enough.
    inliers = aggregate(
        "bins", make_state(col("bins"), lit(False)), run_iteration
    ).bins.reading
    return grouped_df.select(*keys, inliers.alias("kept")).select(
        *keys, array_min("kept").alias("lowest"), array_max("kept").alias("highest")
    )


def _clip_with_aggregations(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run each iteration as aggregations over all groups, without collecting bins into arrays."""
    reading = col("reading").cast("double")
    weight = col("weight")
    histogram_df = pinned(histogram_df)
    prev_bin_count = None
    bin_count = histogram_df.count()
    while bin_count != prev_bin_count:
        means_df = histogram_df.groupBy(*keys).agg(
            F.sum(weight).alias("count"),
            (F.sum(weight * reading) / F.sum(weight)).alias("mean"),
        )
        stats_df = (
            lookup_join(histogram_df, means_df, keys)
            .groupBy(*keys, "count", "mean")
            .agg(F.sum(weight * (reading - col("mean")) ** 2).alias("squares"))
        )
        is_inlier = _is_within_clip_bounds(
            reading, col("mean"), col("squares"), col("count")
        )
        inliers_df = lookup_join(histogram_df, pinned(stats_df), keys).filter(is_inlier)
        histogram_df = pinned(inliers_df.select(*histogram_df.columns))
        prev_bin_count = bin_count
        bin_count = histogram_df.count()
    return histogram_df.groupBy(*keys).agg(
        F.min("reading").alias("lowest"), F.max("reading").alias("highest")
    )


def compute_clipped_range(
    histogram_df: DataFrame, keys: Sequence[str], max_bins: int = MAX_BINS_PER_ROW
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` reading retained by sigma clipping for each group.

    Groups with at most ``max_bins`` distinct readings, which covers any real temperature data, are
    clipped in a single step. Wider groups take a few Spark jobs per iteration for the same result.
    """
    bins_df = histogram_df.groupBy(*keys, "reading").agg(
        F.sum("weight").alias("weight")
    )
    bin_count_bound = expr("least(count(*), bigint(max(reading)) - min(reading) + 1)")
    wide_groups_df = (
        histogram_df.groupBy(*keys)
        .agg(bin_count_bound.alias("bins"))
        .filter(col("bins") > max_bins)
    )
    if wide_groups_df.isEmpty():
        return _clip_with_arrays(bins_df, keys)
    bins_df = pinned(bins_df)
    wide_groups_df = pinned(wide_groups_df.drop("bins"))
    narrow_ranges_df = _clip_with_arrays(
        lookup_join(bins_df, wide_groups_df, keys, "left_anti"), keys
    )
    wide_ranges_df = _clip_with_aggregations(
        lookup_join(bins_df, wide_groups_df, keys, "left_semi"), keys
    )
    return narrow_ranges_df.unionByName(wide_ranges_df)
