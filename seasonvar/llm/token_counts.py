"""Count tokens per document without materializing each document's tokens.

The tokenizer runs once per distinct pre-token in the corpus. The resulting counts are joined to
each document's pre-token frequencies and summed. The most frequent pre-tokens, up to a fixed byte
budget, are broadcast and joined map-side. This keeps all hot keys, and most rows, out of the
shuffle join that handles the rest.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    expr,
    inline,
    length,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from seasonvar.llm.texts import (
    MIB,
    select_id_and_text,
    sizes_to_offsets,
    per_text,
    iter_slices,
)
from seasonvar.llm.words import TokenizedTexts, pre_tokenize
from seasonvar.workspace import pinned

BROADCAST_BYTES = 32 * MIB
_ROW_BYTES = 32
_SLICE_BYTES = 8 * MIB
_ENCODE_BATCH_SIZE = 2048


def _read_tokenizer(path: str) -> tuple[str, list[str]]:
    """Return the tokenizer JSON with truncation and padding disabled, and its added tokens."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            f"{path} does not split texts as plain byte-level tokenizers do."
        )
    tokenizer_json = json.dumps(config | {"truncation": None, "padding": None})
    return tokenizer_json, sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )


def _pre_tokenize(texts: pa.Array, added_tokens: list[str]) -> TokenizedTexts:
    """Pre-tokenize texts, first extracting added tokens intact as the tokenizer does."""
    if not any(
        pc.any(pc.match_substring(texts, token)).as_py() for token in added_tokens
    ):
        return pre_tokenize(texts)
    added_pattern = regex.compile(f"({'|'.join(map(regex.escape, added_tokens))})")
    splits = [added_pattern.split(text) for text in texts.to_pylist()]
    segments = pre_tokenize(
        pa.array([part for parts in splits for part in parts[::2]], pa.string())
    )
    segment_offsets = sizes_to_offsets(np.array([len(parts[::2]) for parts in splits]))
    added_codes = [
        len(segments.vocabulary) + added_tokens.index(token)
        for parts in splits
        for token in parts[1::2]
    ]
    insert_positions = segments.offsets[
        np.delete(np.arange(segment_offsets[-1]), segment_offsets[1:] - 1) + 1
    ]
    return TokenizedTexts(
        pa.concat_arrays([segments.vocabulary, pa.array(added_tokens)]),
        np.insert(segments.codes, insert_positions, added_codes),
        segments.offsets[segment_offsets]
        + segment_offsets
        - np.arange(len(segment_offsets)),
    )


def _count_pieces(
    texts: DataFrame, tokenizer_json: str, added_tokens: list[str]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its frequency (``uses``) and token count (``pieces``)."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                pre_tokens = _pre_tokenize(batch["text"][rows], added_tokens)
                counts = np.bincount(
                    pre_tokens.codes, minlength=len(pre_tokens.vocabulary)
                )
                yield pa.record_batch(
                    {"pre_token": pre_tokens.vocabulary, "uses": counts}
                )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
                chunk = batch.slice(start, _ENCODE_BATCH_SIZE)
                piece_counts = [
                    len(tokenizer.encode(pre_token, add_special_tokens=False))
                    for pre_token in chunk["pre_token"].to_pylist()
                ]
                yield chunk.append_column("pieces", pa.array(piece_counts, pa.int32()))

    frequencies = texts.mapInArrow(count_frequencies, "pre_token string, uses long")
    frequencies = frequencies.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return pinned(
        frequencies.mapInArrow(
            add_piece_counts, "pre_token string, uses long, pieces int"
        )
    )


def _find_broadcast_threshold(piece_counts: DataFrame, budget_bytes: int) -> float:
    """Return the lowest power-of-two frequency cutoff whose pre-tokens fit in ``budget_bytes``."""
    log2_freq = length(F.bin("uses")) - 1
    sizes = (
        piece_counts.groupBy(log2_freq)
        .agg(F.sum(octet_length("pre_token") + _ROW_BYTES))
        .collect()
    )
    for log2_freq, size in sorted(sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return 2 ** (log2_freq + 1)
    return 0


def _count_pre_tokens(
    pre_tokens: TokenizedTexts, common_lookup: pa.Table
) -> tuple[np.ndarray, pa.ListArray]:
    """Return, per text, the token total for common pre-tokens and the frequencies of rare ones."""
    pre_tokens, counts = pre_tokens.frequencies()
    lookup_indices = pc.index_in(
        pre_tokens.vocabulary, value_set=common_lookup["pre_token"]
    )
    piece_counts = (
        common_lookup["pieces"]
        .take(lookup_indices)
        .fill_null(-1)
        .to_numpy()[pre_tokens.codes]
    )
    is_rare = piece_counts < 0
    common_totals = np.diff(
        sizes_to_offsets(np.where(is_rare, 0, piece_counts * counts))[
            pre_tokens.offsets
        ]
    )
    rare = TokenizedTexts(
        pre_tokens.vocabulary,
        pre_tokens.codes[is_rare],
        sizes_to_offsets(is_rare)[pre_tokens.offsets],
    )
    entries = [rare.vocabulary.take(rare.codes), pa.array(counts[is_rare], pa.int64())]
    return common_totals, rare.per_text(
        pa.StructArray.from_arrays(entries, ["pre_token", "n"])
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's id, UTF-8 size (``n_bytes``) and token count (``n_tokens``).

    ``tokenizer_path`` is the local ``.json`` file of a byte-level tokenizer. Counts match the
    ``tokenizers`` library without special-token insertion, truncation or padding; a special token
    appearing in the text counts as one token. Null and empty texts have zero tokens. Rows with the
    same id and text are deduplicated, while rows that share only an id (including null) are counted
    separately. Ids must be integers. Texts are never split, so each must fit in a task's memory.
    """
    tokenizer_json, added_tokens = _read_tokenizer(tokenizer_path)
    texts = select_id_and_text(docs, id_col, text_col)
    piece_counts = _count_pieces(texts.select("text"), tokenizer_json, added_tokens)
    is_common = col("uses") >= _find_broadcast_threshold(piece_counts, broadcast_bytes)
    common_lookup = piece_counts.filter(is_common).drop("uses").toArrow()
    count_udf = per_text(
        lambda chunk: _count_pre_tokens(
            _pre_tokenize(chunk, added_tokens), common_lookup
        ),
        "common long, rare array<struct<pre_token: string, n: long>>",
        _SLICE_BYTES,
    )
    key_cols = ["id", "version", "n_bytes"]
    partial_counts = texts.select(
        "id",
        xxhash64("text").alias("version"),
        octet_length("text").cast("long").alias("n_bytes"),
        count_udf("text").alias("counts"),
    )
    # Each row's common total goes in one entry with a null pre-token, salted by document to avoid skew.
    common_entry = struct(
        lit(None).cast("string").alias("pre_token"), col("counts.common").alias("n")
    )
    entries = partial_counts.select(
        *key_cols, inline(array_prepend("counts.rare", common_entry))
    )
    salt = when(col("pre_token").isNull(), xxhash64(*key_cols)).otherwise(0)
    rare_lookup = piece_counts.filter(~is_common).select(
        "pre_token", "pieces", lit(0).alias("spread")
    )
    joined = entries.withColumn("spread", salt).join(
        rare_lookup.hint("merge"), ["pre_token", "spread"], "left"
    )
    token_count = expr("sum(n * coalesce(pieces, 1)) div count_if(pre_token IS NULL)")
    totals = joined.groupBy(*key_cols).agg(token_count.alias("n_tokens"))
    return totals.select(col("id").alias(id_col), "n_bytes", "n_tokens")
