"""Main job: cluster town-months by their year-to-year variability."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonvar.jobs.convert import convert_if_needed
from seasonvar.operators.census import POPULATION_THRESHOLD, build_town_month_features
from seasonvar.operators.cleaning import clean_census, clean_named_readings
from seasonvar.operators.clustering import ClusterModel, KMeansSettings, fit_clusters
from seasonvar.operators.statistics import filter_sufficient_history
from seasonvar.sources import files
from seasonvar.sources.datasets import (
    dataset_path,
    read_census,
    read_output,
    read_weather,
    write_dataset,
)
from seasonvar.workspace import persisted, pinned, storage_level


class InsufficientHistoryError(ValueError):
    """Raised in strict mode when a town-month has too little history for a standard deviation."""


@dataclass(frozen=True)
class ClusterJob:
    """Job configuration. ``weather``, ``census`` and ``output`` are paths without an extension.

    ``output_format`` defaults to the input format. Features are cached at ``storage_level``, or
    materialized to shared storage if it is None. Town-months with temperatures in fewer than two
    years are dropped, or fail the run if ``strict`` is set.

    The fitted model is saved to ``model_path``, if given. With ``reuse_model``, fitting is skipped
    and the model saved at that path assigns the clusters.
    """

    weather: str
    census: str
    output: str
    file_format: str = "parquet"
    output_format: str | None = None
    threshold: float = POPULATION_THRESHOLD
    kmeans: KMeansSettings = KMeansSettings()
    storage_level: str | None = "MEMORY_ONLY"
    strict: bool = False
    model_path: str | None = None
    reuse_model: bool = False

    def __post_init__(self) -> None:
        storage_level(self.storage_level)
        dataset_path(self.weather, self.file_format)
        dataset_path(self.output, self.result_format)
        if self.reuse_model and not self.model_path:
            raise ValueError("A model can only be reused if its path is given.")

    @property
    def result_format(self) -> str:
        return self.output_format or self.file_format


def _features(spark: SparkSession, job: ClusterJob) -> DataFrame:
    readings_df = clean_named_readings(
        read_weather(spark, job.weather, job.file_format)
    )
    census_df = clean_census(read_census(spark, job.census, job.file_format))
    return build_town_month_features(readings_df, census_df, job.threshold)


def _validate_no_path_overlap(spark: SparkSession, job: ClusterJob) -> None:
    input_paths = [
        dataset_path(stem, job.file_format) for stem in (job.weather, job.census)
    ]
    output_path = dataset_path(job.output, job.result_format)
    files.require_disjoint_paths(spark, output_path, *input_paths)
    if job.model_path:
        files.require_disjoint_paths(spark, job.model_path, *input_paths, output_path)


def _validate_history(features: DataFrame) -> None:
    invalid_row = features.filter(col("std_avg").isNull()).first()
    if invalid_row is not None:
        raise InsufficientHistoryError(
            f"{invalid_row.entity!r} has temperatures for month {invalid_row.month} in fewer than two years. "
            "Run without strict mode to leave such town-months out."
        )


def _get_cluster_model(points_df: DataFrame, job: ClusterJob) -> ClusterModel:
    if job.reuse_model:
        return ClusterModel.load(points_df.sparkSession, job.model_path)
    model = fit_clusters(points_df, job.kmeans).required(job.weather)
    if job.model_path:
        model.save(points_df.sparkSession, job.model_path)
    return model


def run_cluster_job(spark: SparkSession, job: ClusterJob) -> DataFrame:
    """Read, clean, aggregate, cluster and write the data, and return the clustered town-months.

    The inputs are scanned once, and existing output is overwritten only after the fit succeeds.
    Parquet results are read back from the output path. CSV trims names, so for CSV output the
    DataFrame passed to the writer is returned instead.
    """
    _validate_no_path_overlap(spark, job)
    with persisted(_features(spark, job), job.storage_level) as features:
        if not job.storage_level:
            features = pinned(features)
        if job.strict:
            _validate_history(features)
        points_df = filter_sufficient_history(features)
        # Caching preserves every shuffle partition, so rebalance to avoid writing many small files.
        clustered_df = (
            _get_cluster_model(points_df, job)
            .assign(points_df)
            .hint("rebalance", "entity")
        )
        if job.result_format == "csv":
            clustered_df = pinned(clustered_df)
        write_dataset(clustered_df, job.output, job.result_format)
    if job.result_format == "csv":
        return clustered_df
    return read_output(spark, job.output, job.result_format, clustered_df.schema)


def convert_and_cluster(
    spark: SparkSession, job: ClusterJob, converted: str
) -> DataFrame:
    """Convert the CSV inputs to Parquet under ``converted``, then run the job on the Parquet data.

    On restart, completed conversions are reused and incomplete ones are rerun.
    """
    _validate_no_path_overlap(spark, job)
    parquet_job = replace(
        job,
        weather=f"{converted}/weather",
        census=f"{converted}/census",
        file_format="parquet",
    )
    for source, target in (job.weather, parquet_job.weather), (
        job.census,
        parquet_job.census,
    ):
        convert_if_needed(
            spark, dataset_path(source, "csv"), dataset_path(target, "parquet")
        )
    return run_cluster_job(spark, parquet_job)
