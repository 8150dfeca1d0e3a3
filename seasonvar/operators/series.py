"""Time series operators for state run detection and change point detection.

A series has at most one row per key and day, so the date range bounds every window's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, var_samp

from seasonvar.functions.numbers import ZERO_TOLERANCE, snap_to_zero


def find_state_runs(
    series: DataFrame, key_col: str, date_col: str, state_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same state into one row per run.

    ``state_col`` must not contain nulls. ``version`` numbers a key's runs from 1, ``previous`` is
    the preceding state, and ``days`` is the run's row count. A run is valid from ``valid_from``
    until ``valid_to``, the next run's start date (null for the last run). Missing dates do not end
    a run.
    """
    date_window = Window.partitionBy(key_col).orderBy(date_col)
    with_previous = series.withColumns(
        {
            "previous": lag(state_col).over(date_window),
            "_before": row_number().over(date_window) - 1,
            "_all": count("*").over(Window.partitionBy(key_col)).cast("int"),
        }
    )
    return with_previous.filter(~col(state_col).eqNullSafe(col("previous"))).select(
        key_col,
        row_number().over(date_window).alias("version"),
        state_col,
        "previous",
        col(date_col).alias("valid_from"),
        lead(date_col).over(date_window).alias("valid_to"),
        (coalesce(lead("_before").over(date_window), "_all") - col("_before")).alias(
            "days"
        ),
    )


def detect_change_points(
    series: DataFrame,
    key_col: str,
    date_col: str,
    value_col: str,
    min_segment_size: int,
) -> DataFrame:
    """Find the most significant mean shift in each key's series.

    Uses the standard normal homogeneity test (Alexandersson, 1986). With ``k`` of ``n`` values
    before the split, a mean difference ``shift`` and overall sample variance ``v``, the ``score``
    is ``k (n - k) shift^2 / (n v)``. ``date_col`` holds the first date after the split, and ties
    go to the earliest split. Both segments need at least ``min_segment_size`` values; keys with
    too few values or zero variance are omitted.
    """
    key_window = Window.partitionBy(key_col)
    preceding_window = key_window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    window_stats = series.select(
        key_col,
        date_col,
        count(value_col).over(preceding_window).alias("k"),
        F.sum(value_col).over(preceding_window).alias("earlier"),
        count(value_col).over(key_window).alias("n"),
        F.sum(value_col).over(key_window).alias("total"),
        var_samp(value_col).over(key_window).alias("v"),
    )
    splits = window_stats.filter(
        f"least(k, n - k) >= {min_segment_size} AND v > {ZERO_TOLERANCE}"
    ).selectExpr(
        key_col,
        "int(n) AS n",
        date_col,
        "(total - earlier) / (n - k) - earlier / k AS shift",
        "k * (n - k) * shift * shift / (n * v) AS score",
    )
    best_splits = splits.withColumn("top", F.max("score").over(key_window)).filter(
        f"score >= top - {ZERO_TOLERANCE}"
    )
    change_points = best_splits.withColumn(
        "place", row_number().over(key_window.orderBy(date_col))
    ).filter("place = 1")
    metric_cols = [snap_to_zero(col(name)).alias(name) for name in ("shift", "score")]
    return change_points.select(key_col, "n", date_col, *metric_cols)
