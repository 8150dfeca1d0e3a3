"""Access to the tables in a data folder and the intermediate stages shared by most analyses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from seasonvar.jobs.convert import convert_csv
from seasonvar.operators.census import (
    compute_monthly_statistics,
    build_town_month_features,
)
from seasonvar.operators.cleaning import clean_census, clean_named_readings
from seasonvar.operators.statistics import (
    filter_valid_summaries,
    filter_sufficient_history,
)
from seasonvar.sources.datasets import dataset_path, read_dataset
from seasonvar.sources.exports import restore_files
from seasonvar.sources.layout import CENSUS_FIELDS, WEATHER_FIELDS
from seasonvar.workspace import pinned, new_scratch_path

EXPORT_FIELDS = {"weather_csv": WEATHER_FIELDS, "census_csv": CENSUS_FIELDS}


@dataclass(frozen=True)
class Tables:
    """A folder with one Parquet file or dataset per table."""

    spark: SparkSession
    folder: str

    def stem(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def path(self, name: str) -> str:
        return dataset_path(self.stem(name), "parquet")

    def read(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.stem(name))

    def restore(self, name: str) -> str:
        """Write a table of export lines as CSV files in scratch storage; return their path stem."""
        stem = new_scratch_path(self.spark, name)
        restore_files(self.read(name), dataset_path(stem, "csv"), EXPORT_FIELDS[name])
        return stem

    def converted(self, name: str) -> DataFrame:
        """Restore a table of export lines as CSV, convert it to Parquet and read the result."""
        output_path = new_scratch_path(self.spark, "converted")
        convert_csv(self.spark, dataset_path(self.restore(name), "csv"), output_path)
        return self.spark.read.parquet(output_path)

    def readings(self, keep: Sequence[str | Column] = ()) -> DataFrame:
        """Return the archive's typed readings that have a town name."""
        return clean_named_readings(self.read("weather_obs"), keep)

    def census(self) -> DataFrame:
        return clean_census(self.read("census_towns"))

    def monthly(self) -> DataFrame:
        """Summarize large towns by name, year and month, including readings with a null date."""
        return compute_monthly_statistics(self.readings(), self.census())

    def monthly_means(self) -> DataFrame:
        """Return the rows of :meth:`monthly` with a non-null month and mean."""
        return filter_valid_summaries(self.monthly())

    def features(self) -> DataFrame:
        """Return the three standard deviations per large town name and month, null if sparse."""
        return build_town_month_features(self.readings(), self.census())

    def points(self) -> DataFrame:
        """Return the features with enough history for clustering, materialized for reuse."""
        return pinned(filter_sufficient_history(self.features()))
