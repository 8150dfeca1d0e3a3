"""Batch tokenization with dictionary encoding, so each distinct word is processed only once."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from seasonvar.llm.texts import sizes_to_offsets, concat_ranges, utf8_bytes

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

_PRE_TOKEN_RE = regex.compile(SPLIT_PATTERN)
_ALPHANUMERIC_RE = regex.compile(r"[\p{L}\p{M}\p{N}]+")


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the ``vocabulary`` entries at ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = _to_object_array(self.vocabulary.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def split(self, split_fn: Callable[[str], list[str]]) -> TokenizedTexts:
        """Replace each word with the tokens from ``split_fn``, none of which may be empty."""
        tokens, offsets = [], [0]
        for word in _to_object_array(self.vocabulary):
            tokens += split_fn(word)
            offsets.append(len(tokens))
        return self.replaced(
            _dictionary_encode(pa.array(tokens, pa.string()), np.array(offsets))
        )

    def replaced(self, replacements: TokenizedTexts) -> TokenizedTexts:
        """Replace vocabulary entry ``i`` with the words of text ``i`` in ``replacements``."""
        sizes = replacements.counts[self.codes]
        codes = replacements.codes[
            concat_ranges(replacements.offsets[self.codes], sizes)
        ]
        return TokenizedTexts(
            replacements.vocabulary, codes, sizes_to_offsets(sizes)[self.offsets]
        )

    def frequencies(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the distinct words of each text and their term frequencies."""
        stride = len(self.vocabulary) + 1
        keys, counts = np.unique(self.owners * stride + self.codes, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) * stride)
        return TokenizedTexts(self.vocabulary, keys % stride, offsets), counts

    def per_text(self, values: pa.Array | np.ndarray) -> pa.ListArray:
        """Group per-word values into one list per text."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def _to_object_array(words: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python objects; several times faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False)


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
    )


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return _dictionary_encode(
        words.filter(is_non_empty), sizes_to_offsets(is_non_empty)[offsets]
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for shift in np.uint64(32), np.uint64(29):
        values *= _HASH_MULTIPLIER
        values ^= values >> shift
    return values


def hash_words(texts: pa.Array, num_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word hashes and each text's offset into them.

    Words are hashed directly from the byte buffer in 8-byte blocks. For high-cardinality input,
    this is several times faster than deduplicating the words first.
    """
    data, offsets = utf8_bytes(pc.binary_join_element_wise(texts, "", " "))
    data = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    hashes = _mix_hash(uint64_view[starts] & _BYTE_MASKS.take(sizes, mode="clip"))
    hashes += sizes.view(np.uint64)
    long_word_indices = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_counts)
    byte_offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) * 8
    tail_blocks = uint64_view[starts[word_indices] + byte_offsets]
    tail_blocks &= _BYTE_MASKS.take(sizes[word_indices] - byte_offsets, mode="clip")
    np.add.at(
        hashes,
        word_indices,
        _mix_hash(_mix_hash(tail_blocks) + byte_offsets.view(np.uint64)),
    )
    hashes = _mix_hash(hashes) >> np.uint64(64 - num_bits)
    return hashes.view(np.int64), np.searchsorted(starts, offsets)


def _normalize_word(word: str) -> list[str]:
    casefolded = word.casefold().strip(string.punctuation)
    return (
        [casefolded] if casefolded.isalpha() else _ALPHANUMERIC_RE.findall(casefolded)
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into case-folded alphanumeric words, discarding punctuation."""
    words = split_on_whitespace(texts)
    trimmed = pc.ascii_trim(words.vocabulary, string.punctuation)
    # Case folding is vectorized for words of Latin-1 letters; the rest are handled one at a time.
    is_latin = pc.match_substring_regex(trimmed, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(
        zero_copy_only=False
    )
    latin_tokens = pc.replace_substring(
        pc.utf8_lower(trimmed.filter(is_latin)), "ß", "ss"
    )
    fallback_tokens = [
        _normalize_word(word) for word in _to_object_array(trimmed.filter(~is_latin))
    ]
    tokens = pa.concat_arrays(
        [latin_tokens, pa.array(chain.from_iterable(fallback_tokens), pa.string())]
    )
    sizes = np.append(
        np.ones(len(latin_tokens), int), np.fromiter(map(len, fallback_tokens), int)
    )
    code_mapping = (
        np.where(
            is_latin, np.cumsum(is_latin), len(latin_tokens) + np.cumsum(~is_latin)
        )
        - 1
    )
    return words._replace(codes=code_mapping.take(words.codes)).replaced(
        _dictionary_encode(tokens, sizes_to_offsets(sizes))
    )


def _pre_tokenize_chunk(chunk: str) -> list[str]:
    return (
        [chunk]
        if chunk[0] == " " and chunk[1:].isalpha()
        else _PRE_TOKEN_RE.findall(chunk)
    )


def pre_tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into ``SPLIT_PATTERN`` matches, which concatenate back to the original text.

    A space followed by non-whitespace always starts a match. Texts are first split into chunks at
    those positions, so the slow regex runs only once per distinct chunk.
    """
    data, offsets = utf8_bytes(texts)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[space_indices + 1]
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[
        space_indices[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    # Don't split at a trailing space: the byte after it belongs to the next text.
    is_chunk_start[offsets[1:] - 1] = False
    is_chunk_start[offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return _dictionary_encode(chunks, np.searchsorted(chunk_offsets, offsets)).split(
        _pre_tokenize_chunk
    )
