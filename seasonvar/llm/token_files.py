"""Store a tokenized corpus in Parquet, laid out for column pruning and predicate pushdown.

The output folder contains ``tokens``, with one file per shard and document ids ascending within and
across files, and ``shards``, a small table written last that records each shard's offset in the
global token stream. Each document is one row, with its tokens in a list column that metadata reads
skip. Ids and offsets are sorted, so they are delta-encoded, and min/max statistics in the row groups
and page index let filters on them read only the relevant pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    struct,
    xxhash64,
)

from seasonvar.llm.encoders import TextEncoder
from seasonvar.llm.texts import MIB, select_id_and_text, sizes_to_offsets, iter_slices
from seasonvar.operators.joins import lookup_join
from seasonvar.sources import files

ENCODINGS = ("dictionary", "delta")

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, token_ids array<int>"
_SHARDS_SCHEMA = """shard int, first_id long, last_id long, documents long, tokens long, longest long,
    shard_start long"""
_SLICE_BYTES = 8 * MIB


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings for token files.

    Token ids use either ``dictionary`` encoding, which takes about as many bits as the vocabulary
    size requires, or ``delta`` encoding, which needs no lookup table. A row group is the unit of
    read parallelism. A page is the smallest unit read and is limited by ``page_bytes`` and
    ``page_rows``. If ``shards`` is unset, Spark sizes shards like shuffle partitions.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * MIB
    page_bytes: int = MIB // 4
    page_rows: int = 128
    compression: str = "snappy"
    shards: int | None = None

    def __post_init__(self) -> None:
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; use {' or '.join(ENCODINGS)}."
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        # Parquet v2 delta-encodes integer columns when dictionary encoding is disabled.
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to estimate when to check page sizes.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def _encode_rows(df: DataFrame, encoder: TextEncoder, end_id: int | None) -> DataFrame:
    """Tokenize each row and record its token ``offset`` within the partition."""
    # Workers reuse their copy of a broadcast variable across tasks. The first task stores its
    # encoder there so that later tasks benefit from the encoder's word cache.
    worker_cache = df.sparkSession.sparkContext.broadcast({})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_offset = 0
        cached_encoder = worker_cache.value.setdefault("encoder", encoder)
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                encoded = cached_encoder.encode(batch["text"][rows])
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                values = encoded.values.to_numpy()
                if end_id is not None:
                    values = np.insert(values, offsets[1:], end_id)
                    offsets += np.arange(len(offsets))
                token_ids = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), values
                )
                columns = [
                    batch["id"][rows],
                    base_offset + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "offset", "n_tokens", "token_ids"]
                )
                base_offset += offsets[-1]

    return df.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def write_token_files(
    docs: DataFrame,
    encoder: TextEncoder,
    folder: str,
    end_id: int | None = None,
    layout: TokenLayout = TokenLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenFileReader:
    """Tokenize every row, append ``end_id`` if given, and write the token ids to a new ``folder``.

    Null and empty texts produce no tokens other than ``end_id``. Document ids must be integers, and
    nulls sort last. Rows with duplicate ids are all kept and ordered by text hash, so the token
    stream is independent of input partitioning and a retried task writes the same file. Texts are
    shuffled once and encoded once. They are never split, so each must fit in a task's memory.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise ValueError(f"{folder} exists already.")
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "tie", xxhash64("text")
    )
    sort_keys = [asc_nulls_last("id"), asc("tie")]
    partition_args = [layout.shards] if layout.shards else []
    sorted_texts = (
        texts.repartitionByRange(*partition_args, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    tokens = _encode_rows(sorted_texts, encoder, end_id).withColumn(
        "shard", spark_partition_id()
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    shard_stats = (
        _stored(spark, folder)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
            F.max("n_tokens").alias("longest"),
        )
    )
    # The unpartitioned window runs in a single task, but there is only one row per file.
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    shards = shard_stats.withColumn("shard_start", cumulative_tokens - col("tokens"))
    shards.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(f"{folder}/shards")
    return TokenFileReader(spark, folder)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(
        f"{folder}/tokens"
    )


class TokenFileReader:
    """Reader for the output of a completed :func:`write_token_files` call."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not files.is_write_complete(spark, f"{folder}/shards"):
            raise ValueError(f"There are no finished token files at {folder}.")
        self.shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
        self._rows = _stored(spark, folder)

    def _placed(self, df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, self.shards.select("shard", "shard_start"), ["shard"], size="small"
        )
        return joined.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "token_ids"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to skip files, row groups and pages.
        """
        return self._placed(self._rows)

    def metadata(self) -> DataFrame:
        """Return document metadata without reading the ``token_ids`` column."""
        return self.documents().drop("token_ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one slice per overlapping document.

        Only the first and last overlapping shards are looked up eagerly.
        """
        overlapping_shards = self.shards.filter(
            f"greatest(shard_start, {start}) < least(shard_start + tokens, {stop})"
        )
        shard_info = struct("shard", "shard_start", "longest")
        first, last = overlapping_shards.agg(
            F.min(shard_info), F.max(shard_info)
        ).first()
        if first is None:
            return self.documents().limit(0)
        candidates = self._rows.filter(f"""shard BETWEEN {first.shard} AND {last.shard}
            AND (shard > {first.shard} OR offset > {start - first.shard_start - first.longest})
            AND (shard < {last.shard} OR offset < {stop - last.shard_start})""")
        with_bounds = self._placed(candidates).selectExpr(
            "*",
            f"greatest({start} - start, 0) AS skipped",
            f"least({stop} - start, n_tokens) - skipped AS taken",
        )
        return with_bounds.filter("taken > 0").selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS n_tokens",
            "slice(token_ids, int(skipped) + 1, int(taken)) AS token_ids",
        )


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids, each serialized as four little-endian bytes."""

    @arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        bounds = pairwise(
            sizes_to_offsets(pc.list_value_length(id_lists).to_numpy()).tolist()
        )
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in bounds], pa.int64()
        )

    return checksums(token_ids)
