"""Encode texts to token ids with the ``tokenizers`` library, caching the ids of each word."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seasonvar.llm.texts import iter_slices, utf8_bytes
from seasonvar.llm.words import split_on_whitespace

WORD_CACHE_SIZE = 2**21

_BYTES_PER_CALL = 1024
_TYPICAL_WORD_BYTES = 32
_PUNCTUATION = ".,;:!?"
_EMPTY_IDS = pa.array([], pa.list_(pa.int32()))

# Preprocessing configuration of lowercase BPE tokenizers that use an end-of-word suffix.
_WORD_END = "</w>"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _is_word_level_tokenizer(config: dict) -> bool:
    """Return whether the tokenizer drops whitespace, lowercases and marks the end of every word."""
    model = config["model"]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and model.get("end_of_word_suffix") == _WORD_END
        and not model.get("dropout")
        and all(byte + _WORD_END in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two pieces: its ASCII-lowercased letters and its trailing punctuation.

    Words that do not have this form are left unchanged, with an empty second piece.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stems)
    data, offsets = utf8_bytes(pc.if_else(is_alpha, pc.ascii_lower(words), words))
    stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
    # Split only after ASCII letters: the tokenizer's Unicode tables may be older than Arrow's.
    bounds = np.repeat(offsets, 2)[1:]
    bounds[1::2] = np.where(
        _to_numpy_mask(is_alpha) & (data[stem_ends - 1] < 128), stem_ends, offsets[1:]
    )
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )
    return pieces.cast(pa.string())


def _merge_by_position(*parts: tuple[np.ndarray, pa.ListArray]) -> pa.ListArray:
    """Merge ``(positions, lists)`` pairs into a single list array ordered by position."""
    positions, lists = zip(*parts)
    return pa.concat_arrays(lists).take(np.argsort(np.concatenate(positions)))


class TextEncoder:
    """Encodes texts to token ids without special tokens, truncation or padding.

    A lowercase tokenizer with an end-of-word suffix encodes a word independently of its context.
    In that case each distinct word is encoded once, and up to ``cache_size`` words are cached for
    later calls (without eviction), which is many times faster. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str, cache_size: int = WORD_CACHE_SIZE) -> None:
        self.definition = definition
        self.word_by_word = _is_word_level_tokenizer(json.loads(definition))
        self._room = cache_size
        self._words = pa.array([], pa.string())
        self._ids = _EMPTY_IDS

    @classmethod
    def from_file(cls, path: str, cache_size: int = WORD_CACHE_SIZE) -> TextEncoder:
        """Load a ``.json`` tokenizer on the driver; its definition is serialized to the executors."""
        return cls(Path(path).read_text(encoding="utf-8"), cache_size)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        return (
            np.bincount(
                list(vocab.values()), [token.endswith(_WORD_END) for token in vocab]
            )
            > 0
        )

    def _ask(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False)
        batches = (
            self._ask(strings[rows]) for rows in iter_slices(texts, _BYTES_PER_CALL)
        )
        return pa.concat_arrays(
            [_EMPTY_IDS, *[pa.array(ids, _EMPTY_IDS.type) for ids in batches]]
        )

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words as one text, at half the cost, and split at end-of-word tokens."""
        strings = words.to_numpy(zero_copy_only=False)
        batches = (
            self._ask([" ".join(strings[rows])])[0]
            for rows in iter_slices(words, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(batches), np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(np.append(0, word_ends).astype(np.int32), ids)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the small side (this batch) and probe it with the larger cache.
        positions = pc.index_in(self._words, value_set=words)
        hits = positions.drop_null().to_numpy()
        misses = np.ones(len(words), bool)
        misses[hits] = False
        is_alpha = _to_numpy_mask(pc.utf8_is_alpha(words))
        alpha_idx = np.flatnonzero(misses & is_alpha)
        other_idx = np.flatnonzero(misses & ~is_alpha)
        misses = np.concatenate([alpha_idx, other_idx])
        new_ids = [
            self._together(words.take(alpha_idx)),
            self._one_by_one(words.take(other_idx)),
        ]
        ids = _merge_by_position(
            (hits, self._ids.filter(positions.is_valid())),
            (misses, pa.concat_arrays(new_ids)),
        )
        new_words = words.take(misses)
        required_capacity = max(len(misses), new_words.nbytes // _TYPICAL_WORD_BYTES)
        if required_capacity <= self._room:
            self._room -= required_capacity
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of 32-bit token ids for each text. Texts must not be null."""
        if not self.word_by_word:
            return self._one_by_one(texts)
        words = split_on_whitespace(texts)
        pieces = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        ids = self._of_words(pieces.dictionary).take(pieces.indices)
        ids = pa.ListArray.from_arrays(ids.offsets[::2], ids.values).take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
