"""Pack small NumPy records into a few large rows for shuffling, and use this to count hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED_SCHEMA = "bucket long, records binary"

_SLOT_COUNT_DTYPE = np.dtype([("slot", np.int64), ("uses", np.int64)])
_NUM_BUCKETS = 256

HashCountsFn = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray | int]]]


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per bucket.

    Bytes are transposed (all first bytes, then all second bytes, etc.) for better shuffle
    compression.
    """
    sorted_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    starts = np.flatnonzero(np.diff(sorted_keys >> 32, prepend=-1))
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    blobs = [
        np.ascontiguousarray(record_bytes.take(indices, axis=0).T).tobytes()
        for indices in np.split(sorted_keys & 0xFFFFFFFF, starts)[1:]
    ]
    return pa.record_batch(
        {"bucket": sorted_keys[starts] >> 32, "records": pa.array(blobs, pa.binary())}
    )


def unpack_records(rows: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into a single array of records."""
    blobs = [b"", *rows["records"].to_pylist()]
    byte_planes = np.hstack(
        [np.frombuffer(b, np.uint8).reshape(dtype.itemsize, -1) for b in blobs]
    )
    return np.ascontiguousarray(byte_planes.T).ravel().view(dtype)


def _count_slots_per_partition(
    df: DataFrame, hash_counts_fn: HashCountsFn, slot_bits: int
) -> DataFrame:
    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**slot_bits, np.int64)
        for batch in batches:
            for hashes, hash_counts in hash_counts_fn(batch):
                np.add.at(counts, hashes & len(counts) - 1, hash_counts)
        used_slots = np.flatnonzero(counts)
        records = np.empty(len(used_slots), _SLOT_COUNT_DTYPE)
        records["slot"], records["uses"] = used_slots, counts[used_slots]
        yield pack_records(records, used_slots * _NUM_BUCKETS >> slot_bits)

    return df.mapInArrow(count_slots, PACKED_SCHEMA)


def count_hash_slots(
    df: DataFrame, hash_counts_fn: HashCountsFn, slot_bits: int
) -> np.ndarray:
    """Count hash occurrences in ``df`` by slot, where a slot is a hash's low ``slot_bits`` bits.

    ``hash_counts_fn`` yields a batch's hashes and their counts. Each task holds one counter per
    slot, and at most one count per slot is collected to the driver.
    """

    def unpack_partial_counts(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(len(batch)):
            records = unpack_records(batch.slice(i, 1), _SLOT_COUNT_DTYPE)
            yield records["slot"], records["uses"]

    partial_counts = _count_slots_per_partition(
        df, hash_counts_fn, slot_bits
    ).repartition("bucket")
    totals = unpack_records(
        _count_slots_per_partition(
            partial_counts, unpack_partial_counts, slot_bits
        ).toArrow(),
        _SLOT_COUNT_DTYPE,
    )
    counts = np.zeros(2**slot_bits, np.int64)
    counts[totals["slot"]] = totals["uses"]
    return counts
