"""Read and write datasets identified by a path stem and a format, which is also the extension.

Input CSV is semicolon-delimited and output CSV is comma-delimited. Both have a header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonvar.sources.export_reader import read_csv
from seasonvar.sources.layout import (
    CENSUS_FIELDS,
    WEATHER_FIELDS,
    rename_to_archive_columns,
)

FORMATS = ("parquet", "csv")
OUTPUT_SEPARATOR = ","

# Escape quotes by doubling them so that backslashes are treated as literal characters.
_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"'}


def dataset_path(stem: str, file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {', '.join(FORMATS)}."
        )
    return f"{stem}.{file_format}"


def read_dataset(
    spark: SparkSession, stem: str, file_format: str = "parquet"
) -> DataFrame:
    path = dataset_path(stem, file_format)
    return read_csv(spark, path) if file_format == "csv" else spark.read.parquet(path)


def read_weather(
    spark: SparkSession, stem: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw weather data (CSV, converted Parquet or archive) with archive column names."""
    return rename_to_archive_columns(
        read_dataset(spark, stem, file_format), WEATHER_FIELDS
    )


def read_census(
    spark: SparkSession, stem: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw census data (CSV, converted Parquet or archive) with archive column names."""
    return rename_to_archive_columns(
        read_dataset(spark, stem, file_format), CENSUS_FIELDS
    )


def write_parquet(
    frame: DataFrame, path: str, compression: str = "uncompressed"
) -> None:
    """Write Parquet, overwriting any complete or partial output at ``path``."""
    frame.write.parquet(path, mode="overwrite", compression=compression)


def write_csv(frame: DataFrame, path: str, separator: str = OUTPUT_SEPARATOR) -> None:
    """Overwrite ``path`` with CSV. Strings are trimmed of spaces and control characters."""
    frame.write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", sep=separator, lineSep="\n"
    )


def write_dataset(frame: DataFrame, stem: str, file_format: str = "parquet") -> str:
    """Write the DataFrame to ``<stem>.<file_format>`` and return that path."""
    path = dataset_path(stem, file_format)
    write_fn = write_csv if file_format == "csv" else write_parquet
    write_fn(frame, path)
    return path


def read_output(
    spark: SparkSession, stem: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a dataset written by :func:`write_dataset` using the given schema."""
    path = dataset_path(stem, file_format)
    reader = spark.read.schema(schema)
    if file_format == "parquet":
        return reader.parquet(path)
    reader = reader.options(**_CSV_OPTIONS)
    return reader.csv(path, sep=OUTPUT_SEPARATOR, lineSep="\n", multiLine=True)
