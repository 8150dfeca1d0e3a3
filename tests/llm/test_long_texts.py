"""Tests that operators do not truncate texts larger than their processing chunk size."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from seasonvar.llm.bpe import encode_documents
from seasonvar.llm.exact_duplicates import exact_duplicate_groups
from seasonvar.llm.filter_audit import compute_failure_masks
from seasonvar.llm.near_duplicates import near_duplicate_groups
from seasonvar.llm.queries import COUNTING_TOKENIZER, load_multilingual_codec
from seasonvar.llm.texts import MIB
from seasonvar.llm.token_counts import count_tokens
from tests.llm.corpora import collect_by_id, random_text, get_tokenizer_path

# Fifty long synthetic words, so a text reaches a large byte size with a low word count.
PASSAGE = "".join(f" {random_text(8, seed).replace(' ', '')}" for seed in range(50))
REPEATS = 9 * MIB // len(PASSAGE)
ENDING = " " + random_text(40, 99)


@pytest.fixture
def docs(spark):
    """Return three documents that repeat PASSAGE, with ENDING appended to the last one."""
    text_expr = f"repeat('{PASSAGE}', int({REPEATS} + 0 * id)) || if(id = 2, '{ENDING}', '') AS text"
    return spark.range(3, numPartitions=3).selectExpr("id AS doc_id", text_expr)


def values(df, col_name: str) -> list:
    return [
        row[col_name]
        for _, row in sorted(collect_by_id(df.select(df.columns[0], col_name)).items())
    ]


def test_exact_deduplication_distinguishes_texts_by_suffix(docs):
    assert values(exact_duplicate_groups(docs), "keep_id") == [0, 0, 2]


def test_near_deduplication_distinguishes_texts_by_suffix(docs):
    groups_df = near_duplicate_groups(docs)
    assert values(groups_df, "n_shingles") == [50, 50, 90]
    assert values(groups_df, "component_id") == [0, 0, 2]


def test_token_count_covers_full_text(docs):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    encoded = Tokenizer.from_file(path).encode_batch(
        [PASSAGE, ENDING], add_special_tokens=False
    )
    n_body_tokens = len(encoded[0]) * REPEATS
    n_ending_tokens = len(encoded[1])
    assert values(count_tokens(docs, path), "n_tokens") == [
        n_body_tokens,
        n_body_tokens,
        n_body_tokens + n_ending_tokens,
    ]


def test_encoding_round_trips_full_text(docs):
    assert (
        values(encode_documents(docs, load_multilingual_codec()), "lossless")
        == [True] * 3
    )


def test_filters_evaluate_full_text(docs):
    masks_df = compute_failure_masks(
        docs, {"v": "n_distinct_words > 50"}, part_col="doc_id"
    )
    assert values(masks_df, "mask") == [0, 0, 1]
