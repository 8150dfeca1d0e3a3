"""File ingestion and export: format conversion, pre-conversion validation and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when

from seasonvar.functions.fields import count_fields, split_fields
from seasonvar.functions.names import ascii_lower, safe_name_column
from seasonvar.functions.parsing import is_blank
from seasonvar.jobs.sample import write_town_sample
from seasonvar.operators.joins import lookup_join
from seasonvar.operators.reconciliation import reconcile_reports
from seasonvar.plans.tables import Tables
from seasonvar.sources.datasets import read_dataset, read_output, write_dataset
from seasonvar.sources.exports import HEADER_LINE, parse_data_rows, get_header_lines
from seasonvar.sources.layout import CENSUS_FIELDS, WEATHER_FIELDS
from seasonvar.workspace import new_scratch_path


def weather_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the weather exports to all-string Parquet; return rows with archive column names."""
    return Tables(spark, folder).converted("weather_csv").toDF(*WEATHER_FIELDS.values())


def census_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the census exports to all-string Parquet; return rows with archive column names."""
    return Tables(spark, folder).converted("census_csv").toDF(*CENSUS_FIELDS.values())


def sanitized_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the sanitized Parquet name of each export column and flag name collisions.

    Returns one row per header field of each file. A collision would fail the conversion, so run
    this check before starting a long one.
    """
    tables = Tables(spark, folder)
    weather_headers, census_headers = (
        get_header_lines(tables.read(f"{source}_csv")).withColumn("source", lit(source))
        for source in ("weather", "census")
    )
    fields = weather_headers.union(census_headers).select(
        "source",
        "file_id",
        posexplode(split_fields(col("header"))).alias("index", "raw_name"),
    )
    clean_name = safe_name_column(col("raw_name"))
    name_window = Window.partitionBy("source", "file_id", ascii_lower(clean_name))
    return fields.select(
        "source",
        "file_id",
        (col("index") + 1).alias("position"),
        "raw_name",
        clean_name.alias("clean_name"),
        (count("raw_name").over(name_window) > 1).alias("collides"),
    )


def csv_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines in each weather export that a CSV reader would silently skip, pad or truncate.

    Each line after the header gets the first matching category: blank, repeated header, short,
    long or good. ``first_bad_line`` is the number of the first malformed line.
    """
    lines = Tables(spark, folder).read("weather_csv")
    line_text = col("line_text")
    field_count_diff = col("fields") - len(WEATHER_FIELDS)
    line_type = (
        when(col("line_no") == HEADER_LINE, None)
        .when(is_blank("line_text"), "blank")
        .when(line_text == col("header"), "header")
        .when(field_count_diff < 0, "short")
        .when(field_count_diff > 0, "long")
        .otherwise("good")
    )
    classified = (
        lookup_join(lines, get_header_lines(lines), ["file_id"], "left")
        .withColumn("fields", count_fields(line_text))
        .select("file_id", "line_no", line_type.alias("kind"))
    )
    is_malformed = col("kind").isin("header", "short", "long")
    return classified.groupBy("file_id").agg(
        *[
            count_if(col("kind") == name).alias(f"{name}_lines")
            for name in ("blank", "header", "short", "long", "good")
        ],
        F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
    )


def export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the exports with the archive to find added, removed and changed reports.

    Returns one row per station and timestamp in either source, for review before a conversion
    overwrites the archive. Formatting differences in the same code or integer temperature do not
    count as changes.
    """
    tables = Tables(spark, folder)
    exported_reports = parse_data_rows(
        tables.read("weather_csv"), list(WEATHER_FIELDS.values())
    )
    # Count raw lines rather than parsed rows to avoid splitting them into fields.
    line_count = tables.read("weather_csv").count()
    return reconcile_reports(
        tables.read("weather_obs"), exported_reports, most_exported=line_count
    )


def observations_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the typed readings as comma-separated files and read them back.

    The round trip trims names and codes but preserves embedded commas, quotes and line breaks.
    """
    readings = Tables(spark, folder).readings()
    base_path = new_scratch_path(spark, "readings")
    write_dataset(readings, base_path, "csv")
    return read_output(spark, base_path, "csv", readings.schema)


def town_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 10% sample of towns with their full histories, and return row counts per town."""
    base_path = new_scratch_path(spark, "sample")
    write_town_sample(Tables(spark, folder).read("weather_obs"), base_path)
    by_town = read_dataset(spark, base_path).groupBy(
        col("communes__name_").alias("entity")
    )
    return by_town.agg(count("*").alias("observations"))
