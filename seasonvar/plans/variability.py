"""Interannual variability by other groupings, periods and measures, and similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    explode,
    expr,
    grouping,
    inline,
    isnotnull,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)

from seasonvar.functions.numbers import snap_to_zero, for_ranking
from seasonvar.functions.parsing import parse_double
from seasonvar.functions.temperatures import to_kelvin
from seasonvar.operators.census import (
    POPULATION_THRESHOLD,
    join_towns,
    summarize_large_towns,
    get_large_towns,
    build_town_month_features,
)
from seasonvar.operators.cleaning import filter_threshold
from seasonvar.operators.neighbours import approximate_neighbours, nearest_neighbours
from seasonvar.operators.revisions import build_population_periods
from seasonvar.operators.statistics import (
    DEVIATION_COLUMNS,
    MONTHS,
    STATISTIC_COLUMNS,
    TOWN_MONTH_KEYS,
    TOWN_YEAR_MONTH_KEYS,
    YEAR_PROFILE_COLUMNS,
    merge_summaries,
    build_merge_aggregates,
    filter_valid_summaries,
    build_deviation_aggregates,
    compute_interannual_variability,
    weight_summaries,
    summarize,
    build_summary_aggregates,
    filter_sufficient_history,
    build_year_profiles,
)
from seasonvar.plans.tables import Tables

POPULATION_THRESHOLDS = (0, 500, 1000, 5000, 20000, 100000)
MEASURES = ("temperature", "humidity", "pressure", "wind_speed")
ROLLING_YEARS = 5
NUM_RANKED_TOWNS = 10
NUM_NEIGHBOURS = 5


def variability_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Compute variability per town code, so shared names don't merge towns nor renames split them."""
    tables = Tables(spark, folder)
    summaries = summarize(tables.readings(), ["code", "year", "month"])
    large_town_summaries = join_towns(summaries, get_large_towns(tables.census()))
    monthly_stats = merge_summaries(large_town_summaries, ["town", "year", "month"])
    return monthly_stats.groupBy(col("town").alias("code"), "month").agg(
        *build_deviation_aggregates()
    )


def variability_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the features at several population thresholds in one scan of the readings.

    A name's values differ between thresholds only if it maps to multiple towns or census
    rows.
    """
    tables = Tables(spark, folder)
    towns = (
        tables.census()
        .withColumn("threshold", explode(lit(list(POPULATION_THRESHOLDS))))
        .filter(col("population") >= col("threshold"))
        .groupBy(col("code").alias("town"), "threshold")
        .agg(count("*").alias("copies"))
    )
    summaries = summarize(tables.readings(), ["code", *TOWN_YEAR_MONTH_KEYS])
    monthly_stats = merge_summaries(
        weight_summaries(join_towns(summaries, towns)),
        ["threshold", *TOWN_YEAR_MONTH_KEYS],
    )
    return compute_interannual_variability(
        monthly_stats, ["threshold", *TOWN_MONTH_KEYS]
    )


def variability_all_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute variability of temperature, humidity, pressure and wind speed, parsed as doubles."""
    tables = Tables(spark, folder)
    readings = tables.readings(
        keep=[parse_double(name).alias(name) for name in MEASURES]
    )
    measure_structs = [
        struct(lit(name).alias("measure"), *build_summary_aggregates(name))
        for name in MEASURES
    ]
    wide_df = readings.groupBy("code", *TOWN_YEAR_MONTH_KEYS).agg(
        array(*measure_structs).alias("measures")
    )
    summaries = join_towns(wide_df, get_large_towns(tables.census())).select(
        *TOWN_YEAR_MONTH_KEYS, "copies", inline("measures")
    )
    monthly_stats = filter_valid_summaries(
        merge_summaries(weight_summaries(summaries), ["measure", *TOWN_YEAR_MONTH_KEYS])
    )
    features = monthly_stats.groupBy("entity", "measure", "month").agg(
        *build_deviation_aggregates()
    )
    return features.withColumns(
        {name: snap_to_zero(col(name)) for name in DEVIATION_COLUMNS}
    )


def repaired_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the features with Celsius converted, out-of-range values ignored and decimals kept.

    Otherwise, a single 999.9 gives its town-month a deviation in the hundreds and its own cluster.
    """
    tables = Tables(spark, folder)
    readings = tables.readings(keep=[parse_double("temperature").alias("degrees")])
    kelvin_readings = readings.withColumn("reading", to_kelvin(col("degrees")))
    return build_town_month_features(kelvin_readings, tables.census())


def influential_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return each town-month's most anomalous year and its variability with and without that year.

    Requires three years of data. A sharp drop indicates a one-off event or fault, not a variable climate.
    """
    town_month_window = Window.partitionBy(*TOWN_MONTH_KEYS)
    monthly_mean = col("avg_reading")
    anomaly_window = town_month_window.orderBy(
        for_ranking(F.abs("anomaly")).desc(), "year"
    )
    return (
        Tables(spark, folder)
        .monthly_means()
        .withColumn("anomaly", monthly_mean - avg(monthly_mean).over(town_month_window))
        .withColumn("is_oddest", row_number().over(anomaly_window) == 1)
        .groupBy(*TOWN_MONTH_KEYS)
        .agg(
            count("*").cast("int").alias("years"),
            F.max(when(col("is_oddest"), col("year"))).alias("oddest_year"),
            stddev_samp(monthly_mean).alias("std_avg"),
            stddev_samp(when(~col("is_oddest"), monthly_mean)).alias("std_avg_without"),
        )
        .filter(col("years") >= 3)
    )


def variability_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute variability per calendar month from readings pooled by region and nationally.

    ``level`` distinguishes national rows from those with a null region. Readings are weighted
    equally, so towns with more stations contribute more.
    """
    tables = Tables(spark, folder)
    keys = ["region_name", *TOWN_YEAR_MONTH_KEYS]
    summaries = summarize_large_towns(
        tables.readings(keep=["region_name"]), tables.census(), keys
    )
    # Group each level by year to compute the deviations, and by name to count its towns.
    level_keys = (["region_name", "month"], ["month"])
    grouping_sets = [
        [*base_keys, detail_key]
        for base_keys in level_keys
        for detail_key in ("year", "entity")
    ]
    level = when(grouping("region_name") == 1, "country").otherwise("region")
    rollups = filter_valid_summaries(summaries).groupingSets(grouping_sets, *keys)
    rollups = rollups.agg(level.alias("level"), *build_merge_aggregates()).withColumns(
        {name: when(isnotnull("year"), col(name)) for name in STATISTIC_COLUMNS}
    )
    by_region_month = rollups.groupBy("level", "region_name", "month")
    return by_region_month.agg(
        count("entity").alias("towns"), *build_deviation_aggregates()
    ).drop("years")


def rolling_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each town-month's variability over a trailing window of five calendar years.

    The window is range-based, so it does not extend to make up for missing years; ``years`` counts
    those present.
    """
    rolling_window = (
        Window.partitionBy(*TOWN_MONTH_KEYS)
        .orderBy("year")
        .rangeBetween(1 - ROLLING_YEARS, 0)
    )
    return (
        Tables(spark, folder)
        .monthly_means()
        .select(*TOWN_YEAR_MONTH_KEYS, *build_deviation_aggregates(rolling_window))
    )


def most_variable_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten towns per calendar month by interannual variability of mean temperature."""
    rank_window = Window.partitionBy("month").orderBy(
        for_ranking("std_avg").desc(), "entity"
    )
    ranked_df = filter_sufficient_history(Tables(spark, folder).features()).select(
        "month",
        row_number().over(rank_window).alias("place"),
        "entity",
        *DEVIATION_COLUMNS,
    )
    # Spark applies this limit in every task before the shuffle, so no task sorts a whole month.
    return ranked_df.filter(col("place") <= NUM_RANKED_TOWNS)


def town_variability_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the variability of the twelve monthly means to one row per town, with the peak month."""
    month_columns = {month: f"std_{month:02d}" for month in MONTHS}
    features = compute_interannual_variability(Tables(spark, folder).monthly_means())
    profiles = features.groupBy("entity").agg(
        *[
            F.max(when(col("month") == m, col("std_avg"))).alias(month_columns[m])
            for m in MONTHS
        ],
        count("std_avg").cast("int").alias("known_months"),
    )
    rounded_stddevs = array(*map(for_ranking, month_columns.values()))
    return profiles.withColumn(
        "peak_month",
        array_position(rounded_stddevs, array_max(rounded_stddevs)).cast("int"),
    )


def variability_population_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the features using only the years in which a town had a population of at least 1000.

    Population comes from the latest revision as of each year, falling back to the census figure.
    """
    tables = Tables(spark, folder)
    periods = build_population_periods(
        tables.read("census_towns"), tables.read("census_revisions")
    )
    # Without coalesce, Spark would infer a filter on the year and parse every date a second time.
    in_period = expr("coalesce(year >= first_year AND year < end_year, false)")
    summaries = summarize(tables.readings(), ["code", *TOWN_YEAR_MONTH_KEYS])
    large_town_periods = filter_threshold(periods, POPULATION_THRESHOLD)
    large_town_summaries = join_towns(summaries, large_town_periods).filter(in_period)
    return compute_interannual_variability(
        merge_summaries(large_town_summaries, TOWN_YEAR_MONTH_KEYS)
    )


def similar_town_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five exact nearest neighbours of each town-month within the same calendar month.

    ``distance`` is Euclidean over the three standard deviations, and ties are broken by name.
    """
    points = filter_sufficient_history(Tables(spark, folder).features()).select(
        col("month").alias("pool"),
        "entity",
        array(*DEVIATION_COLUMNS).alias("position"),
    )
    return nearest_neighbours(points, NUM_NEIGHBOURS).select(
        "entity", col("pool").alias("month"), "place", "neighbour", "distance"
    )


def approx_similar_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each town with a complete annual profile.

    A profile has 36 standard deviations, three per month. Nearly all neighbours are among the true
    five nearest, and the reported distances are exact.
    """
    profiles = build_year_profiles(Tables(spark, folder).features())
    points = profiles.select("entity", array(*YEAR_PROFILE_COLUMNS).alias("position"))
    return approximate_neighbours(points, NUM_NEIGHBOURS).drop("place")
