"""Individual steps of the main job, for inspecting the output and cost of each."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seasonvar.operators.census import POPULATION_THRESHOLD, join_population
from seasonvar.operators.cleaning import (
    clean_census,
    clean_observations,
    filter_not_null,
    filter_threshold,
    sanitize_columns,
)
from seasonvar.operators.clustering import assemble_features, fit_clusters
from seasonvar.operators.statistics import (
    STATISTIC_COLUMNS,
    TOWN_MONTH_KEYS,
    TOWN_YEAR_MONTH_KEYS,
    summarize,
    filter_sufficient_history,
)
from seasonvar.plans.clusters import CENTRE_COLUMNS
from seasonvar.plans.tables import Tables
from seasonvar.sources.datasets import (
    FORMATS,
    read_census,
    read_dataset,
    read_output,
    read_weather,
    write_dataset,
)
from seasonvar.sources.layout import REPORT_COLUMNS
from seasonvar.workspace import persisted, pinned, new_scratch_path


def _read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_dataset(spark, Tables(spark, folder).restore(name), "csv")


def _load_typed_readings(
    spark: SparkSession, folder: str, keep: Sequence[Column] = ()
) -> DataFrame:
    return clean_observations(Tables(spark, folder).read("weather_obs"), keep=keep)


def _round_trip(df: DataFrame, file_format: str) -> DataFrame:
    stem = new_scratch_path(df.sparkSession, "dataset")
    write_dataset(df, stem, file_format)
    return read_output(df.sparkSession, stem, file_format, df.schema)


def _union_by_format(dfs_by_format: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(lit(name).alias("file_format"), "*")
        for name, df in dfs_by_format.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def weather_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weather CSV exports using the archive's column names."""
    return read_weather(spark, Tables(spark, folder).restore("weather_csv"), "csv")


def weather_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw Parquet archive."""
    return Tables(spark, folder).read("weather_obs")


def census_in_both_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet and CSV census by path stem and format, and union the results."""
    tables = Tables(spark, folder)
    stems = {
        "parquet": tables.stem("census_towns"),
        "csv": tables.restore("census_csv"),
    }
    return _union_by_format(
        {name: read_census(spark, stem, name) for name, stem in stems.items()}
    )


def readings_through_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all typed readings through Parquet."""
    return _round_trip(_load_typed_readings(spark, folder), "parquet")


def features_through_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the features through CSV. The CSV writer trims town names."""
    return _round_trip(Tables(spark, folder).features(), "csv")


def census_through_both_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the typed census through each output format."""
    census = Tables(spark, folder).census()
    return _union_by_format({name: _round_trip(census, name) for name in FORMATS})


def converted_census(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the census exports to Parquet and return the output with its stored column names."""
    return Tables(spark, folder).converted("census_csv")


def weather_export_with_safe_names(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weather exports and sanitize their column names."""
    return sanitize_columns(_read_export(spark, folder, "weather_csv"))


def typed_census_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parse integer codes and populations from the census exports' original columns."""
    export_df = _read_export(spark, folder, "census_csv")
    return clean_census(export_df, code="CODGEO", population="Population")


def named_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw reports with a non-null town name."""
    raw = Tables(spark, folder).read("weather_obs")
    return filter_not_null(raw, "communes__name_").select(*REPORT_COLUMNS)


def large_census_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the census rows with a population of at least 1000."""
    return filter_threshold(Tables(spark, folder).census(), POPULATION_THRESHOLD)


def _join_readings_to_census(
    spark: SparkSession, folder: str, census_size: str
) -> DataFrame:
    census = Tables(spark, folder).census()
    return join_population(
        _load_typed_readings(spark, folder), census, census_size=census_size
    )


def population_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join all typed readings, named or not, to the census, choosing the strategy by size."""
    return _join_readings_to_census(spark, folder, "auto")


def population_join_by_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the population join as a broadcast join, after verifying that the census is small."""
    return _join_readings_to_census(spark, folder, "small")


def population_join_by_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the population join as a sort-merge join for a large census, spreading out hot keys."""
    return _join_readings_to_census(spark, folder, "large")


def monthly_stats_of_all_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, minimum and maximum per name, year and month, regardless of population."""
    monthly_stats = summarize(Tables(spark, folder).readings(), TOWN_YEAR_MONTH_KEYS)
    return monthly_stats.select(*TOWN_YEAR_MONTH_KEYS, *STATISTIC_COLUMNS)


def _select_raw_and_parsed(
    spark: SparkSession, folder: str, raw: str, typed: str
) -> DataFrame:
    return _load_typed_readings(spark, folder, keep=[col(raw).alias("text")]).select(
        "text", typed
    )


def parsed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw timestamp with its parsed date."""
    return _select_raw_and_parsed(spark, folder, "obs_date", "obs_date")


def parsed_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw timestamp with its parsed year."""
    return _select_raw_and_parsed(spark, folder, "obs_date", "year")


def parsed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw timestamp with its parsed month."""
    return _select_raw_and_parsed(spark, folder, "obs_date", "month")


def parsed_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw temperature with its parsed integer value."""
    return _select_raw_and_parsed(spark, folder, "temperature", "reading")


def names_and_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's town name and code as strings, preserving leading zeros."""
    return _load_typed_readings(spark, folder).select("entity", "code")


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k-means feature vector of each town-month, with one column per element."""
    vectors = assemble_features(
        filter_sufficient_history(Tables(spark, folder).features())
    )
    elements = vector_to_array("features")
    return vectors.select(
        *TOWN_MONTH_KEYS, *[elements[i].alias(f"element_{i}") for i in range(3)]
    )


def fitted_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means and return the cluster centres in ascending order."""
    centres = fit_clusters(Tables(spark, folder).points()).to_frame(spark)
    coordinates = [
        col("centre")[i].alias(name) for i, name in enumerate(CENTRE_COLUMNS)
    ]
    return centres.select("prediction", *coordinates)


def labelled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Label each town-month with its nearest cluster centre."""
    points = Tables(spark, folder).points()
    return fit_clusters(points).assign(points)


def cached_features(
    spark: SparkSession, folder: str, level: str = "MEMORY_AND_DISK"
) -> DataFrame:
    """Persist the features at the given storage level, read them back, then unpersist them."""
    with persisted(Tables(spark, folder).features(), level) as features:
        return pinned(features)
