"""Streaming sources backed by folders and stored tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from seasonvar.sources.export_reader import parse_export_rows
from seasonvar.sources.layout import DELIVERY_SCHEMA, EXPORT_SEPARATOR, WEATHER_FIELDS
from seasonvar.sources.text_lines import stream_lines
from seasonvar.workspace import new_scratch_path

# By default, Spark ignores files modified more than a week before the newest file.
_UNLIMITED_FILE_AGE = "36500d"


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_exports(
    spark: SparkSession,
    folder: str,
    fields: Mapping[str, str] = WEATHER_FIELDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV exports arriving under a folder as string columns with archive column names.

    Files must appear atomically, for example by being moved into the folder.
    """
    header = EXPORT_SEPARATOR.join(fields)
    column_names = list(fields.values())
    return parse_export_rows(
        stream_lines(_create_file_stream_reader(spark, files_per_batch), folder),
        header,
        column_names,
    )


def watch_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed deliveries from Parquet files arriving in a folder."""
    return (
        _create_file_stream_reader(spark, files_per_batch)
        .schema(DELIVERY_SCHEMA)
        .parquet(folder)
    )


def replay_as_stream(
    spark: SparkSession, path: str, columns: Sequence[str], num_batches: int
) -> DataFrame:
    """Replay the given columns of a Parquet table in roughly ``num_batches`` micro-batches.

    Micro-batches consist of whole files. A table with enough files is streamed in place; otherwise
    it is first rewritten as smaller files in the shared folder.
    """
    df = spark.read.parquet(path).select(*columns)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    return (
        _create_file_stream_reader(spark, files_per_batch)
        .schema(df.schema)
        .parquet(path)
    )
