"""Validate raw readings and quarantine the rows that the main job cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, isnull, struct, when

from seasonvar.functions.parsing import parse_int, parse_local_date
from seasonvar.operators.cleaning import READING_COLUMNS, with_year_and_month
from seasonvar.sources.datasets import write_parquet
from seasonvar.sources.layout import REPORT_COLUMNS

# Rejection reason -> parsed column that must not be null, in the order the checks are applied.
REJECTION_REASONS = {
    "no_name": "entity",
    "bad_date": "day",
    "bad_code": "town",
    "bad_temperature": "reading",
}


def split_readings(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into typed, accepted readings and raw, rejected rows with a reason.

    ``reason`` is the first failed check and ``failed_checks`` is the number of failed checks. Every
    row appears in exactly one output. Values are checked for parseability, not plausibility.
    """
    parsed_struct = struct(
        col("communes__name_").alias("entity"),
        parse_local_date("obs_date").alias("day"),
        parse_int("communes__code_").alias("town"),
        parse_int("temperature").alias("reading"),
    )
    # The generator blocks predicate pushdown, so each value is parsed once rather than per use.
    validated_df = raw_df.select(*REPORT_COLUMNS, inline(array(parsed_struct)))
    failure_conditions = {
        reason: isnull(col_name) for reason, col_name in REJECTION_REASONS.items()
    }
    validated_df = validated_df.withColumns(
        {
            "reason": coalesce(
                *[
                    when(condition, reason)
                    for reason, condition in failure_conditions.items()
                ]
            ),
            "failed_checks": sum(
                condition.cast("int") for condition in failure_conditions.values()
            ),
        }
    )
    accepted_df = validated_df.filter(col("failed_checks") == 0).withColumns(
        {"obs_date": col("day"), "code": col("communes__code_")}
    )
    rejected_df = validated_df.filter(col("failed_checks") > 0)
    return (
        with_year_and_month(accepted_df).select("station_id", *READING_COLUMNS),
        rejected_df.select(*REPORT_COLUMNS, "reason", "failed_checks"),
    )


def quarantine(raw_df: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Write both outputs of :func:`split_readings` as Parquet, overwriting existing data."""
    accepted_df, rejected_df = split_readings(raw_df)
    write_parquet(accepted_df, accepted_path, compression="snappy")
    write_parquet(rejected_df, rejected_path, compression="snappy")
