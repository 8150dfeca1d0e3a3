"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from seasonvar.llm import fingerprints
from seasonvar.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from seasonvar.llm.fingerprints import (
    HammingIndex,
    hamming_join,
    compute_simhashes,
    window_shape,
)
from seasonvar.llm.words import split_normalized_words
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    awkward_texts,
    documents,
    replace_words,
    sort_rows,
    random_text,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def brute_force_best_similarity(text: str, item: str) -> float:
    """Return the highest weighted Jaccard similarity between the item and any window of the text."""
    text_words = text.split()
    item_words = item.split()

    def compute_shingle_weights(words: list[str]) -> Counter:
        shingles = Counter(
            zip(*[words[shift:] for shift in range(min(5, len(item_words)))])
        )
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in shingles.items()
            }
        )

    item_weights = compute_shingle_weights(item_words)
    starts = range(1 - len(item_words), len(text_words))
    windows = [
        compute_shingle_weights(text_words[max(start, 0) : start + len(item_words)])
        for start in starts
    ]
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 5, 11])
def test_hamming_index_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    simhashes = rng.integers(2**64, size=60, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 15, replace=False))
        for n in range(3000)
    ]
    probes = rng.choice(simhashes, 3000) ^ np.array(flip_masks, np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(probes[:, None] ^ simhashes) <= radius)
    assert HammingIndex(simhashes, radius).within_radius(probes) == set(
        map(tuple, near_pairs.tolist())
    )


def test_hamming_join_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "INDEXED_AT_ONCE", 60)
    monkeypatch.setattr(fingerprints, "PROBES_AT_ONCE", 100)
    rng = np.random.default_rng(1)
    simhashes = rng.integers(2**64, size=200, dtype=np.uint64)
    simhashes[:140] = simhashes[0]
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 15, replace=False))
        for n in range(600)
    ]
    probes = rng.choice(simhashes[100:], 600) ^ np.array(flip_masks, np.uint64)
    probes[:250] = simhashes[-1]
    window_dfs = [
        spark.createDataFrame(
            [
                (i, 0, i % 2, simhash)
                for i, simhash in enumerate(side.view(np.int64).tolist())
            ],
            "owner long, start int, shape int, print long",
        )
        for side in (probes, simhashes)
    ]
    actual = hamming_join(*window_dfs, 11).select("owner", "indexed_owner").collect()
    near_pairs = np.argwhere(
        np.bitwise_count(probes[:, None] ^ simhashes) <= 11
    ).tolist()
    assert set(map(tuple, actual)) == {(a, b) for a, b in near_pairs if a % 2 == b % 2}


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_fingerprint_only_search_finds_leaks_in_single_corpus_scan(
    spark, broadcast_bytes
):
    items = [(size, random_text(size, size)) for size in (1, 4, 20, 75, 200)]
    rows = [
        (key, f"{random_text(key % 7, 31)} {item} {random_text(9, 32)}")
        for key, item in items
    ]
    rows += [
        (None, replace_words(items[-1][1], 90)),
        rows[0],
        (2, None),
        (3, random_text(300, 3)),
    ]
    rows_scanned = spark.sparkContext.accumulator(0)
    docs = documents(spark, rows).select("doc_id", "text")
    docs = docs.mapInArrow(
        lambda batches: (rows_scanned.add(len(batch)) or batch for batch in batches),
        docs.schema,
    )
    config = LeakSearchConfig(shingle_screen=False, broadcast_bytes=broadcast_bytes)
    leaks = find_leaks(
        docs, make_benchmark_df(spark, [*items, items[2], (5, None), (6, "?")]), config
    )
    expected = [(None, 200, 0), (1, 1, 1), *[(key, key, key % 7) for key, _ in items]]
    assert sort_rows(leaks.drop("similarity")) == sort_rows(expected)
    assert rows_scanned.value == len(rows)


def test_normalized_words_are_casefolded_alphanumeric_runs():
    texts = [*awkward_texts(), " ".join(f"({chr(code)}A." for code in range(33, 0x250))]
    words = split_normalized_words(pa.array(texts))
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.casefold()) for text in texts]
    assert words.per_text(words.vocabulary.take(words.codes)).to_pylist() == expected
    assert split_normalized_words(pa.array([""])).counts.tolist() == [0]


def test_simhash_weights_word_hashes_by_word_length():
    words = split_normalized_words(pa.array([random_text(40_000, 1)]))
    starts = np.array([0, 7, 16_380, 16_384, 39_970])
    (simhashes,) = compute_simhashes(words, [(30, starts)])
    signs = (
        np.unpackbits(words.hashes().view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    )
    lengths = np.array([len(word) for word in words.vocabulary.to_pylist()])
    for start, actual in zip(starts, simhashes):
        codes = words.codes[start : start + 30]
        assert (
            np.packbits(lengths[codes] @ signs[codes] > 0).view(np.uint64)[0] == actual
        )


def test_window_covers_most_of_item_and_fits_at_any_offset():
    for length in range(1, 2000):
        size, stride = window_shape(length)
        assert 0.6 * length < size and size + stride - 1 <= length


@pytest.mark.parametrize("broadcast_bytes", [1500, 10**6])
def test_find_leaks_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)
    items = {
        item_id: random_text(size, item_id)
        for item_id, size in enumerate([3, 5, 14, 37, 60, 60, 130])
    }
    mutations = [
        lambda item: item,
        lambda item: replace_words(item, 0),
        lambda item: replace_words(item, len(item.split()) // 2),
        lambda item: item.rsplit(maxsplit=2)[0],
        lambda item: " ".join(item.split()[: len(item.split()) // 2]),
        lambda item: " ".join(reversed(item.split())),
    ]
    texts = [
        f"{random_text(rng.choice([0, 11, 40]), rng.random())} {mutate(item)} "
        f"{random_text(rng.choice([0, 9]), 99)}"
        for item in items.values()
        for mutate in mutations
    ]
    similarities = {
        (doc_id, item_id): brute_force_best_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in items.items()
    }
    config = LeakSearchConfig(broadcast_bytes=broadcast_bytes)
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, items.items()),
        config,
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}
    assert actual == pytest.approx(
        {pair: value for pair, value in similarities.items() if value >= 0.8}
    )
    assert sum(value < 1 for value in actual.values()) >= 8


@pytest.mark.parametrize("before, after", [(31, 0), (31, 20), (0, 0)])
def test_finds_truncated_items_at_every_offset(spark, before, after):
    items = {size: random_text(size, size) for size in (18, 33, 51)}
    # This item's trailing words have such low weight that a copy shorter than one window still matches.
    items[41] = f"{random_text(33, 41)} a b c d e f g h"
    cases = [
        (
            key,
            f"{random_text(before + shift, -1)} {item.rsplit(maxsplit=num_dropped)[0]} {random_text(after, -2)}",
        )
        for key, item in items.items()
        for shift in range(window_shape(key)[1])
        for num_dropped in range(1, key // 4)
    ]
    similarities = {
        (n, key): brute_force_best_similarity(text, items[key])
        for n, (key, text) in enumerate(cases)
    }
    expected = {pair: value for pair, value in similarities.items() if value >= 0.8}
    docs = documents(spark, enumerate(text for _, text in cases))
    benchmark_df = make_benchmark_df(spark, items.items())
    leaks = find_leaks(docs, benchmark_df).collect()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks
    } == pytest.approx(expected)
    clean_ids = {row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()}
    assert clean_ids == {n for n, _ in similarities.keys() - expected.keys()} != set()


def test_finds_leak_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = f"Straße, {random_text(20, 1)}?"
    text = f"{random_text(50_000, 2)}\n“{item.upper().replace(' ', '!!  ')}”"
    leaks = find_leaks(
        documents(spark, [(1, text)]), make_benchmark_df(spark, [(7, item)])
    )
    assert sort_rows(leaks) == [(1, 7, 50_000, 1.0)]


def test_report_lists_all_matched_items_per_document(spark):
    items = {
        7: random_text(30, 7),
        2: random_text(60, 2),
        5: random_text(20, 5),
        None: random_text(25, 1),
    }
    rows = [
        (1, f"{items[7]} {replace_words(items[2], 0)} {items[7]}"),
        (2, items[5]),
        (2, items[None]),
    ]
    docs = documents(spark, [*rows, (3, random_text(40, 3))])
    report = contamination_report(docs, make_benchmark_df(spark, items.items()))
    assert sort_rows(report.select("doc_id", "item_id", "item_ids", "item_count")) == [
        (1, 7, [2, 7], 2),
        *[(2, None, [None, 5], 2)] * 2,
        (3, None, [], 0),
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    item = random_text(20, 1)
    benchmark_df = make_benchmark_df(
        spark, [(9, item), (9, item), (8, item), (1, None), (2, ""), (3, "?!")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, random_text(30, 2)),
        (5, item),
        (5, item),
        (None, item),
    ]
    docs = documents(spark, rows)
    assert sort_rows(contamination_report(docs, benchmark_df)) == sort_rows(
        [(doc_id, False, None, None, [], 0) for doc_id in range(1, 5)]
        + [(doc_id, True, 8, 1.0, [8, 9], 2) for doc_id in (5, 5, None)]
    )
    assert sort_rows(drop_contaminated(docs, benchmark_df)) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:4]
    ]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(rows)
    assert contamination_report(documents(spark, []), benchmark_df).collect() == []
