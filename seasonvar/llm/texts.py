"""Helpers for running vectorized code over whole texts in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    replace,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seasonvar.functions.names import quoted

MIB = 1024 * 1024
SLICE_BYTES = 4 * MIB


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return col(quoted(name))


def clean_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def replace_with_spaces(text: Column, chars: str = "\t\n\x0b\x0c\r") -> Column:
    """Replace each of ``chars`` with a space so that the text can be split without a regex."""
    for char in chars:
        text = replace(text, lit(char), lit(" "))
    return text


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project to ``id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        column(id_col).cast("long").alias("id"), clean_text(text_col).alias("text")
    )


def wrap_in_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so the added ``columns`` cannot shadow them."""
    return docs.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def iter_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, length_fn: Callable | None = None
) -> Iterator[slice]:
    """Yield evenly sized slices of up to about ``slice_bytes``; longer texts are not split.

    Pass ``length_fn`` to measure non-text values, such as lists.

    Unused Arrow memory is released to the OS after the last slice. Otherwise the worker would
    retain its peak allocation, which the executor's next job may need.
    """
    ends = np.cumsum(
        (length_fn or pc.binary_length)(texts).to_numpy() + 1, dtype=np.int64
    )
    if len(ends):
        target_offsets = np.linspace(0, ends[-1], -(-ends[-1] // slice_bytes) + 1)
        boundaries = np.unique(
            np.searchsorted(ends, target_offsets, side="right")
        ).tolist()
        yield from (slice(start, stop) for start, stop in pairwise(boundaries))
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def per_text(
    func: Callable[..., Sequence], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of a text column and any extra columns.

    ``return_type`` is a DDL string. For a struct type, ``func`` returns one sequence per field.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(values: Sequence) -> pa.Array:
        if not pa.types.is_struct(arrow_type):
            return pa.array(values, arrow_type)
        arrays = [
            pa.array(field_values, field.type)
            for field_values, field in zip(values, arrow_type)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            to_arrow_array(func(*[values[rows] for values in columns]))
            for rows in iter_slices(columns[0], slice_bytes)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    return arrow_udf(apply, spark_type)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 512,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, preserving their order.

    Numeric and boolean lists are passed as NumPy arrays, and other values as native Python objects.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def convert_column(array: pa.Array) -> Sequence:
        is_primitive_list = pa.types.is_list(array.type) and pa.types.is_primitive(
            array.type.value_type
        )
        return (
            array.to_numpy(zero_copy_only=False)
            if is_primitive_list
            else array.to_pylist()
        )

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), batch_rows):
                chunk = batch.slice(start, batch_rows)
                yield from zip(*map(convert_column, chunk.columns))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            if len(buffer) == batch_rows:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer = []
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(apply, spark_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
