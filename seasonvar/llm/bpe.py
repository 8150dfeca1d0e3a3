"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

The distinct pre-tokens in a batch of texts are stored in one doubly linked list of bytes. A bucket
queue groups the positions of mergeable pairs by rank, and a hierarchical bitmap finds the lowest
non-empty bucket. Stale entries, whose pair has since changed, are skipped when popped. Merging never
scans for a pair, so a million-byte pre-token costs no more per byte than an ordinary word.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import StructType

from seasonvar.llm.texts import (
    MIB,
    column,
    sizes_to_offsets,
    per_text,
    iter_slices,
    clean_text,
    utf8_bytes,
)
from seasonvar.llm.words import pre_tokenize

_NO_RANK = 2**31 - 1
_WORD_BITS = 64
_SLICE_BYTES = 6 * MIB
_DECODE_BATCH_SIZE = 256


class RankQueue:
    """Bucket priority queue of positions, keyed by rank and indexed by a hierarchical bitmap.

    A bit is set in each level when the corresponding word in the level below is non-zero.
    """

    def __init__(self, size: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with ``_NO_RANK``."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:stop])
            elif rank != _NO_RANK:
                self._buckets[rank] = [positions[start:stop]]
                for level in self._levels:
                    rank, bit = divmod(rank, _WORD_BITS)
                    level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, which are unordered."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairCodec:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self.size = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens_by_id.get, range(self.size)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] * (self.size + 1) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        sentinel = ((self.size + 1) ** 2, _NO_RANK)
        self._pairs, self._pair_ranks = np.array([*pairs, sentinel]).T.copy()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a local vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * (self.size + 1) + right
        indices = np.searchsorted(self._pairs, keys)
        return np.where(
            self._pairs[indices] == keys, self._pair_ranks[indices], _NO_RANK
        )

    def _due(
        self,
        rank: int,
        pair_pos: np.ndarray,
        ids: np.ndarray,
        links: np.ndarray,
        word_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the sorted positions of one rank into those to merge now and those to requeue.

        Pairs merge left to right, so only every other pair in an overlapping run is merged. If a
        merge creates a lower-ranked pair, that pair takes priority and the rest of its pre-token is
        deferred.
        """
        prev_pos, next_pos = links
        indices = np.arange(len(pair_pos))
        overlaps = np.append(False, next_pos[pair_pos[:-1]] == pair_pos[1:])
        to_merge = pair_pos[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]
        merged_ids = np.full(len(to_merge), rank)
        right_pos = next_pos[next_pos[to_merge]]
        left_ids = np.where(
            np.append(False, right_pos[:-1] == to_merge[1:]),
            rank,
            ids[prev_pos[to_merge]],
        )
        new_ranks = np.minimum(
            self._ranks_of(left_ids, merged_ids),
            self._ranks_of(merged_ids, ids[right_pos]),
        )
        barriers = np.append(-1, to_merge[new_ranks < rank])

        def is_deferred(positions: np.ndarray) -> np.ndarray:
            return (
                word_indices[barriers[np.searchsorted(barriers, positions) - 1]]
                == word_indices[positions]
            )

        return to_merge[~is_deferred(to_merge)], pair_pos[is_deferred(pair_pos)]

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ids and the token count per word."""
        data, offsets = utf8_bytes(words)
        # Index -1 is a sentinel that terminates every word's linked list; its id never merges.
        ids = np.append(self._byte_ids[data], np.int32(self.size))
        word_indices = np.append(
            np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets)), -1
        )
        positions = np.arange(len(ids), dtype=np.int32)
        prev_pos, next_pos = links = np.stack([positions - 1, positions + 1])
        prev_pos[offsets] = next_pos[offsets[1:] - 1] = next_pos[-1] = -1
        ranks = self._ranks_of(ids, ids[next_pos]).astype(np.int32)
        active = np.ones(len(ids), bool)
        queue = RankQueue(self.size)
        queue.push(ranks, positions)
        while queue:
            rank, pair_pos = queue.pop()
            pair_pos = np.sort(pair_pos[ranks[pair_pos] == rank])
            if not len(pair_pos):
                continue
            if (word_indices[pair_pos[1:]] == word_indices[pair_pos[:-1]]).any():
                pair_pos, deferred = self._due(
                    rank, np.unique(pair_pos), ids, links, word_indices
                )
                if len(deferred):
                    queue.push(ranks[deferred], deferred)
            removed = next_pos[pair_pos]
            ids[pair_pos], active[removed], ranks[removed], next_pos[pair_pos] = (
                rank,
                False,
                _NO_RANK,
                next_pos[removed],
            )
            prev_pos[next_pos[pair_pos]] = pair_pos
            changed = np.concatenate([prev_pos[pair_pos], pair_pos])
            ranks[changed] = self._ranks_of(ids[changed], ids[next_pos[changed]])
            queue.push(ranks[changed], changed)
        active = active[:-1]
        return ids[:-1][active], np.bincount(
            word_indices[:-1][active], minlength=len(words)
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pre-tokens already in the vocabulary skip merging."""
        words = pre_tokenize(texts)
        lookup_ids = pc.index_in(
            words.vocabulary.cast(pa.binary()), value_set=self._tokens
        )
        needs_merge = lookup_ids.is_null().to_numpy(zero_copy_only=False)
        merged_ids, merged_sizes = self._merge(words.vocabulary.filter(needs_merge))
        sizes = np.ones(len(needs_merge), np.int32)
        sizes[needs_merge] = merged_sizes
        ids = np.repeat(lookup_ids.fill_null(0).to_numpy(), sizes)
        ids[np.repeat(needs_merge, sizes)] = merged_ids
        ids_by_word = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), ids
        )
        ordered_ids = ids_by_word.take(words.codes)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(words.offsets), ordered_ids.values
        )

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or has an unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.size))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), pa.scalar(b"")
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    def encode(self, text: Column) -> Column:
        """Encode a text column as token ids, matching ``tiktoken`` without special tokens."""
        return per_text(self.encode_texts, "array<int>", _SLICE_BYTES)(
            coalesce(text, lit(""))
        )

    def decode(self, ids: Column) -> Column:
        """Decode a column of token id lists to bytes. See :meth:`decode_lists`."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self.decode_lists(id_lists)

        return arrow_udf(decode_batch, "binary")(ids)

    def checksums(self, ids: Column) -> Column:
        """Return ``n_tokens`` and the SHA-256 of the ids (little-endian uint32) and decoded bytes."""

        def compute_checksums(id_lists: pa.Array) -> pa.Array:
            rows = []
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                chunk = id_lists.slice(start, _DECODE_BATCH_SIZE)
                for token_ids, decoded in zip(
                    chunk, self.decode_lists(chunk).to_pylist()
                ):
                    packed = token_ids.values.to_numpy().astype("<u4")
                    digests = [
                        hashlib.sha256(data).hexdigest() for data in (packed, decoded)
                    ]
                    rows.append((len(packed), *digests))
            fields = {
                "n_tokens": pa.int64(),
                "ids_sha256": pa.string(),
                "decoded_sha256": pa.string(),
            }
            return pa.array(rows, pa.struct(fields))

        return arrow_udf(
            compute_checksums, "n_tokens long, ids_sha256 string, decoded_sha256 string"
        )(ids)


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null text is treated as empty and produces no tokens. Rows are encoded independently, without a
    shuffle, so null and duplicate ids pass through. Texts are never split, so each must fit in a
    task's memory.
    """
    input_df = docs.select(column(id_col), clean_text(text_col))
    token_fields = StructType.fromDDL(
        "token_ids array<int>, n_tokens long, lossless boolean"
    )
    schema = StructType([input_df.schema[0], *token_fields])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[1], _SLICE_BYTES):
                doc_ids, texts = batch[row_slice].columns
                token_ids = codec.encode_texts(texts)
                lossless = pc.equal(
                    codec.decode_lists(token_ids), texts.cast(pa.binary())
                )
                token_counts = pc.list_value_length(token_ids).cast(pa.int64())
                yield pa.record_batch(
                    [doc_ids, token_ids, token_counts, lossless], schema.names
                )

    return input_df.mapInArrow(encode_batches, schema)
