"""Parse semicolon-delimited exports into string columns, in batch or streaming mode.

Spark's CSV reader treats a carriage return as a line ending, skips lines of control characters and
fails on rows with very many fields. Exports are therefore read as text in one scan and split here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    get,
    lit,
    lower,
    raise_error,
    when,
)

from seasonvar.functions.fields import field_value, split_fields, split_raw_fields
from seasonvar.sources.text_lines import read_first_line, read_lines


def parse_fields(
    lines_df: DataFrame, column_names: Sequence[str], line_col: str = "line"
) -> DataFrame:
    """Split each line into the columns given by ``column_names``.

    Empty and missing fields become null, and extra fields are dropped.
    """
    # Explode so that a downstream filter on a field does not re-evaluate the split.
    fields_df = lines_df.select(
        explode(array(split_raw_fields(col(line_col)))).alias("fields")
    )
    return fields_df.select(
        *[
            field_value(get("fields", i)).alias(name)
            for i, name in enumerate(column_names)
        ]
    )


def parse_export_rows(
    lines_df: DataFrame, header: str, column_names: Sequence[str]
) -> DataFrame:
    """Validate and drop the header of each file, then parse the remaining lines.

    A header repeated later in a file is treated as data. The job fails if a file does not start
    with ``header`` (case-insensitive), since its schema may differ.
    """
    error_message = format_string(
        "CSV header does not conform in %s: expected %s but found %s",
        "file",
        lit(header),
        "line",
    )
    is_data = (
        when(~col("starts_file"), True)
        .when(lower("line") == lower(lit(header)), False)
        .otherwise(raise_error(error_message))
    )
    return parse_fields(lines_df.filter(is_data), column_names)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, or all exports under a folder, as string columns named from the header."""
    header = read_first_line(spark, path)
    if header is None:
        raise ValueError(f"There is no header at {path}.")
    (header_fields,) = spark.sql("VALUES (0)").select(split_fields(lit(header))).head()
    column_names = [name or f"_c{i}" for i, name in enumerate(header_fields)]
    return parse_export_rows(read_lines(spark, path), header, column_names)
