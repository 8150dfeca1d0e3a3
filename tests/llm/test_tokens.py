"""Test token counting and encoding against the reference libraries (tokenizers and tiktoken)."""

from __future__ import annotations

import base64
import hashlib
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from seasonvar.llm.bpe import BytePairCodec, RankQueue, encode_documents
from seasonvar.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_RANKS,
    load_multilingual_codec,
)
from seasonvar.llm.texts import iter_slices
from seasonvar.llm.token_counts import count_tokens
from seasonvar.llm.words import SPLIT_PATTERN, pre_tokenize
from tests.llm.corpora import (
    awkward_texts,
    collect_by_id,
    documents,
    sort_rows,
    get_tokenizer_path,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(get_tokenizer_path(ENCODING_RANKS)).read_bytes().splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return load_multilingual_codec()


def test_slices_cover_each_text_exactly_once():
    texts = pa.array(["x" * size for size in (0, 5, 300, 0, 40, 40, 40, 1, 0)])
    slices = list(iter_slices(texts, 100))
    assert [text for batch in slices for text in texts[batch]] == list(texts) and len(
        slices
    ) > 1
    assert list(iter_slices(texts[:0])) == []


def test_pre_tokenize_matches_split_regex():
    words = pre_tokenize(pa.array(["skipped", *awkward_texts()])[1:])
    actual = words.per_text(words.vocabulary.take(words.codes)).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in awkward_texts()]


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 10**8])
def test_token_counts_match_reference_for_any_broadcast_size(spark, broadcast_bytes):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    texts = awkward_texts()
    encoded = Tokenizer.from_file(path).encode_batch(
        list(texts), add_special_tokens=False
    )
    expected = [
        (i, len(text.encode()), len(ids))
        for i, (text, ids) in enumerate(zip(texts, encoded))
    ]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), path, broadcast_bytes=broadcast_bytes
    )
    assert sort_rows(counts_df) == sort_rows(expected)


def test_count_tokens_handles_nulls_duplicates_and_empty_input(spark):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    rows = [(1, None), (2, "a b"), (2, "a b"), (2, "a b c"), (None, "a"), (None, "a b")]
    rows += [(3, ""), (3, "")]
    assert sort_rows(count_tokens(documents(spark, rows), path)) == sort_rows(
        [(1, 0, 0), (2, 3, 2), (2, 5, 3), (None, 1, 1), (None, 3, 2), (3, 0, 0)]
    )
    assert count_tokens(documents(spark, []), path).collect() == []


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_rank_queue_pops_lowest_rank_across_all_levels():
    queue = RankQueue(300_000)
    ranks = np.array([299_999, 4096, 63, 64, 63, 262_144, 0])
    queue.push(ranks, np.arange(len(ranks)))
    assert queue.pop()[0] == 0
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (63, [2, 4])
    queue.push(np.array([5]), np.array([9]))
    assert [queue.pop()[0] for _ in range(5)] == [
        5,
        64,
        4096,
        262_144,
        299_999,
    ] and not queue


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_ranks(seed):
    """With random ranks, a merge often creates a pair that takes priority over the queued pairs."""
    rng = random.Random(seed)
    candidates = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + i for i, token in enumerate(rng.sample(candidates, 35))
    }
    texts = ["".join(rng.choices("aaabb ", k=rng.randrange(60))) for _ in range(100)]
    texts += ["a" * 41, "ab" * 33, "aab" * 20]
    expected = list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert BytePairCodec(ranks).encode_texts(pa.array(texts)).to_pylist() == expected


def test_encoded_documents_match_tiktoken_and_round_trip(spark, codec, library):
    texts = awkward_texts()
    docs_df = documents(spark, enumerate(texts))
    encoded = collect_by_id(encode_documents(docs_df, codec))
    checksums = collect_by_id(
        docs_df.select("doc_id", codec.checksums(codec.encode(col("text"))))
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode_ordinary(text)
        assert tuple(encoded[doc_id]) == (doc_id, ids, len(ids), True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, text.encode())]
        assert tuple(checksums[doc_id][1]) == (len(ids), *digests)


def test_encode_documents_handles_nulls_duplicates_and_empty_input(spark, codec):
    rows = [(1, None), (None, "a"), (2, "a"), (2, "a")]
    assert sort_rows(encode_documents(documents(spark, rows), codec)) == sort_rows(
        [
            (1, [], 0, True),
            (None, [64], 1, True),
            (2, [64], 1, True),
            (2, [64], 1, True),
        ]
    )
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_unknown_ids_decode_to_null(spark):
    rows = [([104, 105],), ([],), (None,), ([256],), ([-1],), ([104, None],)]
    df = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    decoded = df.select(BytePairCodec(SINGLE_BYTE_RANKS).decode(col("ids"))).collect()
    assert [row[0] for row in decoded] == [b"hi", b"", None, None, None, None]


def test_codec_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})
