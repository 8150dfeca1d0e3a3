"""Raw exports stored as a table of lines with ``file_id``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, coalesce, col, expr, lit

from seasonvar.functions.parsing import is_blank
from seasonvar.sources import files
from seasonvar.sources.export_reader import parse_fields
from seasonvar.sources.layout import EXPORT_SEPARATOR

HEADER_LINE = 1
LINES_PER_PART = 500_000


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``header`` for each file with a non-blank first line."""
    headers_df = lines_df.filter(
        (col("line_no") == HEADER_LINE) & ~is_blank("line_text")
    )
    return headers_df.select("file_id", col("line_text").alias("header"))


def parse_data_rows(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse data lines into ``column_names``, giving the same rows as reading the export files."""
    data_df = lines_df.filter((col("line_no") != HEADER_LINE) & ~is_blank("line_text"))
    return parse_fields(data_df, column_names, "line_text")


def restore_files(
    lines_df: DataFrame,
    output_path: str,
    default_columns: Iterable[str],
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the exports as text files under a new ``output_path``, preserving line order.

    Large exports are split into parts, each starting with the header, so that no single task has
    to write a whole export. ``default_columns`` supplies the header for exports that lack one.
    """
    default_header = lit(EXPORT_SEPARATOR.join(default_columns))
    parts_df = lines_df.withColumn("part", expr(f"line_no div {lines_per_part}"))
    data_df = parts_df.filter(col("line_no") != HEADER_LINE)
    headers_df = (
        parts_df.select("file_id", "part")
        .distinct()
        .join(get_header_lines(lines_df), "file_id", "left")
        .select(
            "file_id", "part", coalesce("header", default_header).alias("line_text")
        )
    )
    (
        data_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", asc_nulls_first("line_no"))
        .select("file_id", "part", "line_text")
        .write.partitionBy("file_id", "part")
        .text(output_path)
    )
    spark = lines_df.sparkSession
    if not any(
        name.startswith("file_id=") for name in files.children(spark, output_path)
    ):
        # With no exports, write a header-only file so that readers can still infer the columns.
        spark.range(1, numPartitions=1).select(default_header).write.mode(
            "append"
        ).text(output_path)
