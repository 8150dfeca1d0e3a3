from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from seasonvar.llm.encoders import TextEncoder
from seasonvar.llm.queries import table, token_file_checksums
from seasonvar.llm.token_files import TokenFileReader, TokenLayout, write_token_files
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    awkward_texts,
    documents,
    sort_rows,
    get_tokenizer_path,
    random_words,
)

WORD_BPE, END = "word_bpe_49k.json", 2


def encode_with_reference_tokenizer(texts, name: str = WORD_BPE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def build_expected_rows(rows) -> list[tuple]:
    doc_ids, texts = zip(*sorted(rows))
    tokens = [[*ids, END] for ids in encode_with_reference_tokenizer(texts)]
    return list(
        zip(doc_ids, accumulate(map(len, tokens), initial=0), map(len, tokens), tokens)
    )


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.from_file(get_tokenizer_path(WORD_BPE))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    vocabulary = random_words(300, 1)
    doc_ids = rng.sample(range(-500, 50_000), 1500)
    return [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(80))))
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def stored(request, spark, encoder, rows, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("tokens") / request.param
    layout = TokenLayout(request.param, row_group_bytes=40_000, page_rows=16, shards=3)
    write_token_files(documents(spark, rows), encoder, str(output_dir), END, layout)
    return output_dir


def count_scanned_rows(df) -> int:
    """Return the number of rows decoded by the Parquet scan, before any filter is applied."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "name, remembered",
    [(WORD_BPE, 0), (WORD_BPE, 900), (WORD_BPE, 10**6), ("byte_bpe_50k.json", 0)],
)
def test_token_ids_match_reference_for_any_cache_size(name, remembered):
    rng = random.Random(2)
    fragments = [*"aAeEsSİΣσßÉ.,!?'<1 ̸́가\U0001e4d0\U00011bc0", " ", "'S", "..."]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = [
        *awkward_texts(),
        *["".join(rng.choices(fragments, k=60)) for _ in range(600)],
    ]
    text_encoder = TextEncoder.from_file(get_tokenizer_path(name), remembered)
    batches = [
        texts[:1],
        texts[1:2],
        *[texts[i : i + 50] for i in range(2, len(texts), 50)],
    ]
    actual = [
        ids
        for batch in batches
        for ids in text_encoder.encode(pa.array(batch)).to_pylist()
    ]
    assert text_encoder.word_by_word == (name == WORD_BPE)
    assert actual == encode_with_reference_tokenizer(texts, name)


def test_files_contain_all_documents_sorted_by_id(spark, stored, rows):
    expected = build_expected_rows(rows)
    assert (
        sorted(map(tuple, TokenFileReader(spark, str(stored)).documents().collect()))
        == expected
    )
    shards = [pq.read_table(path) for path in sorted(stored.glob("tokens/*.parquet"))]
    assert len(shards) == 3
    assert pa.concat_tables(shards)["token_ids"].to_pylist() == [
        row[3] for row in expected
    ]


def test_files_use_configured_parquet_layout(stored):
    for footer in map(pq.read_metadata, stored.glob("tokens/*.parquet")):
        row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
        assert len(row_groups) > 1 and all(
            group.total_byte_size < 60_000 for group in row_groups
        )
        doc_id, offset, _, tokens = map(row_groups[0].column, range(4))
        assert all(
            "DELTA_BINARY_PACKED" in column.encodings for column in (doc_id, offset)
        )
        expected = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
            stored.name
        ]
        assert expected in tokens.encodings
        assert (
            doc_id.has_column_index
            and offset.has_column_index
            and tokens.has_offset_index
        )


def test_selective_reads_prune_pages_and_columns(spark, configure, stored, rows):
    configure("spark.sql.adaptive.enabled", "false")
    reader = TokenFileReader(spark, str(stored))
    expected = build_expected_rows(rows)[700]
    filtered_df = reader.documents().filter(f"doc_id = {expected[0]}")
    assert count_scanned_rows(filtered_df) <= 16 and sort_rows(filtered_df) == [
        expected
    ]
    assert count_scanned_rows(reader.token_range(expected[1], expected[1] + 100)) <= 48
    assert "token_ids" not in get_physical_plan(reader.metadata())


def test_token_range_matches_slice_of_token_stream(spark, stored, rows):
    reader = TokenFileReader(spark, str(stored))
    stream = [token for row in build_expected_rows(rows) for token in row[3]]
    for start, stop in (
        (0, 1),
        (777, len(stream) - 999),
        (len(stream) - 5, 2**40),
        (9, 9),
    ):
        chunks = sorted(
            reader.token_range(start, stop).select("start", "token_ids").collect()
        )
        assert [token for _, ids in chunks for token in ids] == stream[start:stop]


def test_write_handles_null_empty_duplicate_and_long_documents(
    spark, encoder, tmp_path
):
    long_text = "a b " * 2_200_000
    rows = [
        (None, "b"),
        (4, None),
        (3, ""),
        (7, "a"),
        (7, "a"),
        (5, long_text),
        (8, "a"),
        (8, "b"),
    ]
    (a,), (b,) = encode_with_reference_tokenizer("ab")
    results = [
        write_token_files(documents(spark, rows, n), encoder, f"{tmp_path}/{n}", END)
        .documents()
        .selectExpr(
            "start",
            "doc_id",
            "n_tokens",
            "slice(token_ids, -least(int(n_tokens), 3), 3)",
        )
        .collect()
        for n in (1, 4)
    ]
    assert sorted(results[0]) == sorted(results[1])
    sorted_rows = [tuple(row)[1:] for row in sorted(results[0])]
    assert sorted_rows[:5] == [
        (3, 1, [END]),
        (4, 1, [END]),
        (5, 4_400_001, [a, b, END]),
        *[(7, 2, [a, END])] * 2,
    ]
    assert sorted(sorted_rows[5:7]) == [(8, 2, [a, END]), (8, 2, [b, END])]
    assert sorted_rows[7:] == [(None, 2, [b, END])]


def test_accepts_empty_input_and_rejects_overwrite_or_incomplete_output(
    spark, encoder, tmp_path
):
    output_dir = f"{tmp_path}/tokens"
    reader = write_token_files(documents(spark, []), encoder, output_dir)
    assert reader.documents().collect() == reader.token_range(0, 9).collect() == []
    with pytest.raises(ValueError, match="exists already"):
        write_token_files(documents(spark, []), encoder, output_dir)
    with pytest.raises(ValueError, match="no finished"):
        TokenFileReader(spark, str(tmp_path))


def test_sample_corpus_checksums_match_reference(spark, small_folder):
    input_rows = (
        table(spark, small_folder, "documents").select("doc_id", "text").collect()
    )
    assert sort_rows(token_file_checksums(spark, small_folder)) == sort_rows(
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *row, ids in build_expected_rows(input_rows)
    )
