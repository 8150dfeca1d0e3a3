"""SimHash fingerprints of word windows, and similarity search within a Hamming radius.

Fingerprints are split into blocks (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
Hashing", CVPR 2012). Any pair within the radius must be nearly equal in at least one block, so the
search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count

from seasonvar.llm.texts import sizes_to_offsets, concat_ranges
from seasonvar.llm.words import TokenizedTexts
from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

# Approximate limits on the indexed fingerprints and probes passed to one call of the join UDF.
INDEXED_AT_ONCE = 2**16
PROBES_AT_ONCE = 2**20

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_MAX_WORD_WEIGHT = 12
# Sized so that the prefix sums of one batch fit in the per-core CPU cache.
_WORD_BATCH_SIZE = 2048
_PAIRS_AT_ONCE = 2**15
_SIZE_RATIO = 1.25
_STRIDES_PER_WINDOW = 5
# Lookup table that unpacks the bits of each byte into eight 16-bit counters.
_BYTE_COUNTERS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(-1, 8).astype(np.uint16)
)
_BUCKET_KEYS = ["shape", "block", "leading"]


def window_shape(length: int) -> tuple[int, int]:
    """Return a size and stride such that any span of ``length`` words contains a full window."""
    min_length = 1
    while (next_length := max(min_length + 1, int(min_length * _SIZE_RATIO))) <= length:
        min_length = next_length
    stride = max(1, min_length // _STRIDES_PER_WINDOW)
    return min_length - stride + 1, stride


def window_starts(
    words: TokenizedTexts, size: int, stride: int, text_indices: np.ndarray
) -> np.ndarray:
    """Return the start offsets of every ``stride``-th window and the last window of each text."""
    last_starts = words.counts[text_indices] - size
    counts = np.where(last_starts < 0, 0, -(-last_starts // stride) + 1)
    relative_starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride,
        np.repeat(last_starts, counts),
    )
    return np.repeat(words.offsets[text_indices], counts) + relative_starts


def compute_simhashes(
    words: TokenizedTexts, windows: Sequence[tuple[int, np.ndarray]]
) -> list[np.ndarray]:
    """Compute window fingerprints for each ``(size, starts)`` pair; ``starts`` must be ascending.

    Words are weighted by length, since longer words are rarer. A window's per-bit votes are the
    difference of two prefix sums, which pack four 16-bit counters into each 64-bit integer.
    """
    weights = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _MAX_WORD_WEIGHT)
    votes = _BYTE_COUNTERS.take(words.hashes().view(np.uint8), axis=0).reshape(-1, 64)
    votes *= weights.astype(np.uint16)[:, None]
    votes = votes.view(np.uint64)
    weight_sums = sizes_to_offsets(weights.take(words.codes))
    max_size = max((size for size, _ in windows), default=0)
    batch_size = max(_WORD_BATCH_SIZE, max_size)
    batch_starts = np.arange(0, len(words.codes) + batch_size, batch_size)
    fingerprints = [np.empty(len(starts), np.uint64) for _, starts in windows]
    batch_bounds = [
        np.searchsorted(starts, batch_starts).tolist() for _, starts in windows
    ]
    thresholds = [
        ((weight_sums[size:].take(starts) - weight_sums.take(starts)) >> 1).astype(
            np.uint16
        )[:, None]
        for size, starts in windows
    ]
    prefix_sums = np.zeros((batch_size + max_size + 1, votes.shape[1]), np.uint64)
    for batch_idx, batch_start in enumerate(batch_starts[:-1].tolist()):
        codes = words.codes[batch_start : batch_start + batch_size + max_size]
        np.cumsum(
            votes.take(codes, axis=0), axis=0, out=prefix_sums[1 : len(codes) + 1]
        )
        for (size, starts), bounds, threshold, out in zip(
            windows, batch_bounds, thresholds, fingerprints
        ):
            batch = slice(bounds[batch_idx], bounds[batch_idx + 1])
            relative_starts = starts[batch] - batch_start
            window_votes = prefix_sums[size:].take(relative_starts, axis=0)
            window_votes -= prefix_sums.take(relative_starts, axis=0)
            out[batch] = np.packbits(
                window_votes.view(np.uint16) > threshold[batch]
            ).view(np.uint64)
    return fingerprints


def _bit_flip_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return all ``num_bits``-bit XOR masks by which the closest block of a match can differ."""
    values = np.arange(2**num_bits).astype(np.uint16)
    return values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]


class HammingIndex:
    """An index for Hamming radius search, exhaustive unless built on a subset of the blocks."""

    def __init__(
        self,
        fingerprints: np.ndarray,
        radius: int,
        blocks: Sequence[int] = range(_NUM_BLOCKS),
    ) -> None:
        self._prints = fingerprints
        self._radius = radius
        self._tables = {}
        flip_masks = _bit_flip_masks(_BLOCK_BITS, radius)
        for block in blocks:
            neighbors = (
                fingerprints.view(np.uint16)[block::_NUM_BLOCKS, None] ^ flip_masks
            ).ravel()
            sizes = np.bincount(neighbors, minlength=2**_BLOCK_BITS)
            entries = (np.argsort(neighbors, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables[block] = sizes_to_offsets(sizes).astype(np.int32), entries

    def within_radius(self, probes: np.ndarray) -> set[tuple[int, int]]:
        """Return the ``(probe index, fingerprint index)`` pairs that are within the radius."""
        pairs = set()
        for block, (offsets, entries) in self._tables.items():
            values = probes.view(np.uint16)[block::_NUM_BLOCKS].astype(np.intp)
            counts = np.diff(offsets)
            hits = np.flatnonzero((counts > 0).take(values))
            values = values.take(hits)
            sizes = counts.take(values)
            ends = np.cumsum(sizes)
            batch_starts = np.searchsorted(
                ends, np.arange(0, sizes.sum(), _PAIRS_AT_ONCE)
            )
            for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
                probe_idx = np.repeat(hits[batch], sizes[batch])
                entry_idx = entries.take(
                    concat_ranges(offsets.take(values[batch]), sizes[batch])
                )
                distances = np.bitwise_count(
                    probes.take(probe_idx) ^ self._prints.take(entry_idx)
                )
                matches = np.flatnonzero(distances <= self._radius)
                pairs.update(
                    zip(probe_idx[matches].tolist(), entry_idx[matches].tolist())
                )
        return pairs


def _assign_buckets(
    windows: DataFrame, num_bits: int, flip_masks: Sequence[int]
) -> DataFrame:
    prefix_expr = f"int(shiftright(print, {_BLOCK_BITS} * (block + 1) - {num_bits}) & {2**num_bits - 1})"
    blocks = windows.selectExpr(
        "*", f"explode(sequence(0, {_NUM_BLOCKS - 1})) AS block"
    )
    exploded_df = blocks.selectExpr(
        "*", f"explode(array({', '.join(map(str, flip_masks))})) AS flip"
    )
    return exploded_df.selectExpr("* EXCEPT (flip)", f"{prefix_expr} ^ flip AS leading")


def hamming_join(probes: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Join two window tables of any size on fingerprints within the given Hamming radius.

    Both inputs have ``owner``, ``start``, ``shape`` and ``print`` columns, and only equal shapes
    are compared. Each output row has the probe's ``owner`` and ``start`` plus ``indexed_owner`` and
    ``indexed_start``; a pair appears once per matching block. Both inputs are read several times,
    so they should be pinned.

    Both sides are shuffled by shape, block and the block's leading bits, using more bits for a
    larger index. Each indexed window is replicated to every bucket that could contain a match. To
    handle skew, buckets are counted first, and those that are oversized on either side are salted
    into a grid, which works even if all their fingerprints are identical.
    """
    max_count = indexed.groupBy("shape").count().agg(F.max("count")).first()[0] or 0
    fractions = {
        bits: len(_bit_flip_masks(bits, radius)) / 2**bits
        for bits in range(1, _BLOCK_BITS)
    }
    num_bits = next(
        (
            n
            for n, fraction in fractions.items()
            if max_count * fraction <= INDEXED_AT_ONCE
        ),
        _BLOCK_BITS,
    )
    probes = _assign_buckets(probes, num_bits, [0])
    indexed = _assign_buckets(indexed, num_bits, _bit_flip_masks(num_bits, radius))
    grid_rows = probes.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / PROBES_AT_ONCE).alias("rows")
    )
    grid_cols = indexed.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / INDEXED_AT_ONCE).alias("columns")
    )
    grid_sizes = pinned(grid_rows.join(grid_cols, _BUCKET_KEYS))

    def group_by_grid_cell(windows: DataFrame, salt_axis: str, replicate_axis: str):
        salted_df = lookup_join(windows, grid_sizes, _BUCKET_KEYS).selectExpr(
            "* EXCEPT (rows, columns)",
            f"pmod(xxhash64(owner, start), {salt_axis}s) AS {salt_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )
        return salted_df.groupBy(*_BUCKET_KEYS, "row", "column")

    def find_matches(probe_table: pa.Table, indexed_table: pa.Table) -> pa.Table:
        queries, fingerprints = (
            side["print"].to_numpy().view(np.uint64)
            for side in (probe_table, indexed_table)
        )
        index = HammingIndex(
            fingerprints, radius, indexed_table["block"][:1].to_pylist()
        )
        probe_idx, entry_idx = (
            np.array(list(index.within_radius(queries)), np.int64).reshape(-1, 2).T
        )
        sides = probe_table.take(probe_idx), indexed_table.take(entry_idx)
        columns = [side[name] for side in sides for name in ("owner", "start")]
        return pa.table(columns, ["owner", "start", "indexed_owner", "indexed_start"])

    cogrouped = group_by_grid_cell(probes, "row", "column").cogroup(
        group_by_grid_cell(indexed, "column", "row")
    )
    return cogrouped.applyInArrow(
        find_matches, "owner long, start int, indexed_owner long, indexed_start int"
    )
