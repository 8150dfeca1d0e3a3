"""Read text files in a single scan without a shuffle, flagging the first line of each file.

Spark exposes the file and split of each line, but not its position within the split. Tasks read
lines in order, however, so a file's first line is the first one read from the split at offset 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64
from pyspark.sql.streaming import DataStreamReader

from seasonvar.functions.parsing import is_blank

_LINE_EXPR = r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
_IN_FIRST_SPLIT = "_metadata.file_block_start = 0"
# The lower 33 bits of this ID hold the row number within the task.
_IS_FIRST_ROW_OF_TASK = f"monotonically_increasing_id() % {2**33} = 0"


def _load_non_blank_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return text_df.filter((col("value") >= "!") | ~is_blank("value"))


def _scan_one_split_per_task(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files with at most one split per task, keeping the usual split size.

    A scan is partitioned using the config of the session that created it. This one uses a clone of
    the caller's session with ``openCostInBytes`` equal to ``maxPartitionBytes``, which stops Spark
    from packing several splits into one task.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    text_df = _load_non_blank_lines(cloned_session.read, path)
    sql_conf = cloned_session._jsparkSession.sessionState().conf()
    total_bytes = int(text_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    split_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core, 1),
    )
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    cloned_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    return text_df


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of an arbitrary file at ``path``, without reading further."""
    row = _load_non_blank_lines(spark.read, path).selectExpr(_LINE_EXPR).head()
    return row and row.line


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at or under ``path`` as ``line``, ``file`` and ``starts_file`` columns.

    Only LF and CRLF end a line. Blank lines are dropped, so ``starts_file`` flags the first
    non-blank line. Each file requires at least one task.
    """
    lines_df = _scan_one_split_per_task(spark, path).selectExpr(
        _LINE_EXPR,
        "input_file_name()",
        f"{_IS_FIRST_ROW_OF_TASK} AND {_IN_FIRST_SPLIT}",
    )
    # Rebind the result to the caller's session: a union takes the session of its left side, and
    # the optimizer removes the empty relation.
    empty_df = spark.sql("SELECT '' AS line, '' AS file, false AS starts_file LIMIT 0")
    return empty_df.union(lines_df)


def stream_lines(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream the lines of arriving files, with the same output as :func:`read_lines`.

    Streaming queries do not support row numbering, so a UDF detects split boundaries within each
    task. Only an 8-byte hash per line is sent to Python; the text stays in the JVM.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_key = None
        for batch in batches:
            keys = batch.to_numpy()
            is_boundary = keys != np.roll(keys, 1)
            if len(keys):
                is_boundary[0], previous_key = keys[0] != previous_key, keys[-1]
            yield pa.array(is_boundary)

    split_hash = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    is_split_start = differs_from_previous.asNondeterministic()(split_hash)
    return _load_non_blank_lines(reader, path).select(
        expr(_LINE_EXPR),
        col("_metadata.file_path").alias("file"),
        (is_split_start & expr(_IN_FIRST_SPLIT)).alias("starts_file"),
    )
