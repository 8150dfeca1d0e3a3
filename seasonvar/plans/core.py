"""The main clustering job and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonvar.jobs.cluster import ClusterJob, convert_and_cluster, run_cluster_job
from seasonvar.operators import statistics
from seasonvar.operators.census import filter_large_town_readings, join_population
from seasonvar.operators.cleaning import (
    parse_date,
    parse_integer,
    filter_not_null,
    filter_threshold,
    with_year_and_month,
)
from seasonvar.operators.statistics import STATISTIC_COLUMNS, TOWN_YEAR_MONTH_KEYS
from seasonvar.plans.tables import Tables
from seasonvar.workspace import new_scratch_path

BALANCE_THRESHOLD = 1000


def town_month_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the town-months of large towns by interannual temperature variability.

    Returns the rows of the job's Parquet output. Each has the standard deviations across years of
    the monthly mean, minimum and maximum, and its cluster label in ``prediction``.
    """
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "clusters")
    job = ClusterJob(
        tables.stem("weather_obs"), tables.stem("census_towns"), output_path
    )
    return run_cluster_job(spark, job)


def _build_csv_cluster_job(tables: Tables) -> ClusterJob:
    weather_path = tables.restore("weather_csv")
    census_path = tables.restore("census_csv")
    return ClusterJob(
        weather_path,
        census_path,
        new_scratch_path(tables.spark, "clusters"),
        file_format="csv",
    )


def town_month_clusters_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job directly on the CSV exports and write CSV output."""
    return run_cluster_job(spark, _build_csv_cluster_job(Tables(spark, folder)))


def convert_then_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Convert both exports to Parquet, then run the main job on the converted data.

    The conversion pays off on subsequent runs, which read four columns instead of full CSV lines.
    """
    job = _build_csv_cluster_job(Tables(spark, folder))
    return convert_and_cluster(spark, job, new_scratch_path(spark, "converted"))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed readings that have a town name, with year and month columns added.

    Unparseable dates and temperatures become null; their rows are kept.
    """
    return Tables(spark, folder).readings()


def clean_census(spark: SparkSession, folder: str) -> DataFrame:
    """Return every census row with its code and population parsed as integers."""
    return Tables(spark, folder).census()


def observations_with_population(
    spark: SparkSession, folder: str, census_size: str = "auto"
) -> DataFrame:
    """Left join readings that have a town name to the census population (null if unmatched).

    ``census_size`` accepts a ``small`` or ``large`` size hint, which does not affect the result.
    """
    tables = Tables(spark, folder)
    return join_population(tables.readings(), tables.census(), census_size=census_size)


def large_town_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prepared fact table: typed readings for towns with at least 1000 inhabitants.

    A reading appears once per census row that matches its code and meets the threshold.
    """
    tables = Tables(spark, folder)
    return filter_large_town_readings(tables.readings(), tables.census())


def monthly_temperature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, minimum and maximum temperature per large town, year and month.

    Readings without a parseable date are grouped into one row per town with a null year and month.
    """
    return (
        Tables(spark, folder)
        .monthly()
        .select(*TOWN_YEAR_MONTH_KEYS, *STATISTIC_COLUMNS)
    )


def interannual_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three clustering features per large town and calendar month.

    The features are the sample standard deviations across years of the monthly mean, minimum and
    maximum. Town-months with fewer than two years of data are kept, with null features.
    """
    return Tables(spark, folder).features()


def supplier_quantity_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the interannual variability of monthly supplier quantities from typed sales tables.

    A minimum account balance of 1000 replaces the population threshold of the weather analysis.
    """
    tables = Tables(spark, folder)
    line_items = tables.read("lineitem")
    shipments = line_items.select(
        "l_suppkey",
        parse_date(line_items, "l_shipdate").alias("obs_date"),
        parse_integer(line_items, "l_quantity").alias("reading"),
    )
    summaries = statistics.summarize(
        with_year_and_month(shipments), ["l_suppkey", "year", "month"]
    )
    eligible_suppliers = filter_threshold(
        tables.read("supplier"), BALANCE_THRESHOLD, "s_acctbal"
    )
    supplier_names = filter_not_null(
        eligible_suppliers.select("s_suppkey", col("s_name").alias("entity"))
    )
    supplier_summaries = summaries.join(
        supplier_names, col("l_suppkey") == col("s_suppkey")
    )
    return statistics.compute_interannual_variability(
        statistics.merge_summaries(supplier_summaries, TOWN_YEAR_MONTH_KEYS)
    )
