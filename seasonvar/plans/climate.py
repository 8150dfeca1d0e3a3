"""Temperature analyses: anomalies, trends and robust statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_slope,
    stddev_samp,
    trunc,
    try_divide,
    when,
)

from seasonvar.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from seasonvar.functions.parsing import parse_double
from seasonvar.operators.census import (
    join_towns,
    summarize_large_towns,
    get_large_towns,
)
from seasonvar.operators.clipping import compute_clipped_range
from seasonvar.operators.statistics import (
    STATISTIC_COLUMNS,
    TOWN_MONTH_KEYS,
    TOWN_YEAR_MONTH_KEYS,
    merge_summaries,
    filter_valid_summaries,
    summarize,
)
from seasonvar.plans.tables import Tables
from seasonvar.workspace import pinned

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
PERCENTILE_ACCURACY = 400


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each large town's monthly mean with its climate normal for that calendar month.

    The normal is the unweighted mean across all years. ``z_score`` is the anomaly in standard
    deviations, and is null when the calendar month has no variance.
    """
    town_month_window = Window.partitionBy(*TOWN_MONTH_KEYS)
    mean = col("avg_reading")
    normal = col("normal")
    stddev = col("spread")
    monthly_means = Tables(spark, folder).monthly_means()
    with_normals = monthly_means.withColumns(
        {
            "normal": avg(mean).over(town_month_window),
            "spread": stddev_samp(mean).over(town_month_window),
        }
    )
    return with_normals.select(
        *TOWN_YEAR_MONTH_KEYS,
        snap_to_zero(mean).alias("avg_reading"),
        snap_to_zero(normal).alias("normal"),
        snap_to_zero(mean - normal).alias("anomaly"),
        snap_to_zero((mean - normal) / when(stddev >= ZERO_TOLERANCE, stddev)).alias(
            "z_score"
        ),
    )


def warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the least-squares trend of each town-month's mean, in degrees per year.

    A steady trend and random noise can have the same standard deviation; the slope separates them.
    """
    trends = (
        Tables(spark, folder)
        .monthly_means()
        .groupBy(*TOWN_MONTH_KEYS)
        .agg(
            count("*").cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            snap_to_zero(regr_slope("avg_reading", "year")).alias("slope"),
        )
    )
    return trends.filter(col("years") >= 2)


def population_weighted_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population-weighted monthly mean temperature across large towns.

    Towns are identified by code here and use their largest census population. ``plain_mean`` is
    the unweighted mean, for comparison.
    """
    tables = Tables(spark, folder)
    raw_code_summaries = filter_valid_summaries(
        summarize(tables.readings(), ["code", "year", "month"])
    )
    town_summaries = join_towns(raw_code_summaries, get_large_towns(tables.census()))
    monthly_means = merge_summaries(
        town_summaries, ["town", "population", "year", "month"]
    )
    weighted_mean = F.sum(col("avg_reading") * col("population")) / F.sum("population")
    return monthly_means.groupBy("year", "month").agg(
        count("*").alias("towns"),
        F.sum("population").alias("population"),
        avg("avg_reading").alias("plain_mean"),
        weighted_mean.alias("weighted_mean"),
    )


def temperature_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each large town's temperature statistics by day, month, year and all time.

    Every level is aggregated from the daily summaries, so readings are weighted equally in each.
    """
    tables = Tables(spark, folder)
    obs_date = col("obs_date")
    daily_summaries = summarize_large_towns(
        tables.readings(), tables.census(), ["entity", "obs_date"]
    )
    period_starts = {
        "day": obs_date,
        "month": trunc(obs_date, "month"),
        "year": trunc(obs_date, "year"),
        "all": lit(None).cast("date"),
    }
    level_map = map_from_arrays(
        lit(list(period_starts)), array(*period_starts.values())
    )
    exploded = filter_valid_summaries(daily_summaries, month="month(obs_date)").select(
        "*", explode(level_map).alias("level", "period_start")
    )
    keys = ["entity", "level", "period_start"]
    return merge_summaries(exploded, keys).select(*keys, "readings", *STATISTIC_COLUMNS)


def clipped_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly statistics after removing outliers caused by faulty sensors.

    Readings for each town and calendar month are pooled across years and iteratively sigma-clipped
    at three standard deviations until convergence.
    """
    reading_counts = (
        Tables(spark, folder)
        .readings()
        .groupBy(*TOWN_YEAR_MONTH_KEYS, "reading")
        .count()
    )
    # Materialize before filtering so predicate pushdown does not parse each reading twice.
    histogram = pinned(reading_counts.withColumnRenamed("count", "weight")).dropna()
    is_inlier = col("reading").between(col("lowest"), col("highest"))
    inlier_reading = when(is_inlier, col("reading"))
    inlier_count = F.sum(when(is_inlier, col("weight")).otherwise(0))
    inlier_sum = F.sum(inlier_reading.cast("double") * col("weight"))
    return (
        histogram.join(
            compute_clipped_range(histogram, TOWN_MONTH_KEYS), list(TOWN_MONTH_KEYS)
        )
        .groupBy(*TOWN_YEAR_MONTH_KEYS)
        .agg(
            inlier_count.alias("kept"),
            (F.sum("weight") - inlier_count).alias("discarded"),
            try_divide(inlier_sum, inlier_count).alias("avg_reading"),
            F.min(inlier_reading).alias("min_reading"),
            F.max(inlier_reading).alias("max_reading"),
        )
    )


def approx_temperature_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per town and calendar month.

    Uses mergeable sketches. Each estimate is an observed value within 0.25% of the target rank.
    """
    readings = Tables(spark, folder).readings(
        keep=[parse_double("temperature").alias("degrees")]
    )
    estimates = percentile_approx(
        "degrees", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    town_months = readings.groupBy(*TOWN_MONTH_KEYS).agg(
        count("degrees").alias("readings"),
        *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )
    return filter_valid_summaries(town_months)
