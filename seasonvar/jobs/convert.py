"""Convert semicolon-delimited exports to Parquet with string columns and sanitized column names."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from seasonvar.operators.cleaning import sanitize_columns
from seasonvar.sources import files
from seasonvar.sources.datasets import write_parquet
from seasonvar.sources.export_reader import read_csv


def convert_csv(spark: SparkSession, source: str, target: str) -> None:
    """Convert the file or directory ``source`` to uncompressed Parquet, overwriting ``target``.

    Values are written unchanged as strings, without a shuffle. If two column names collide, the
    conversion fails before the target is modified.
    """
    files.require_disjoint_paths(spark, target, source)
    write_parquet(sanitize_columns(read_csv(spark, source)), target)


def _fingerprint_source(spark: SparkSession, source: str) -> str:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(digest)).first()[0]


def convert_if_needed(spark: SparkSession, source: str, target: str) -> bool:
    """Convert ``source`` unless ``target`` is up to date, and return whether the conversion ran.

    A marker file is written last, named with a fingerprint of the source files' paths, sizes and
    modification times. This prevents partial or stale output from being treated as valid.
    """
    marker_path = f"{target}/_CONVERTED_{_fingerprint_source(spark, source)}"
    if files.exists(spark, marker_path):
        return False
    convert_csv(spark, source, target)
    files.touch(spark, marker_path)
    return True
