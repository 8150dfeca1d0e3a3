from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from seasonvar.llm.posting_blocks import BlockedInvertedIndex, SparseVectors
from seasonvar.llm.queries import best_documents
from seasonvar.llm.search import (
    BEST_DOCUMENTS_SQL,
    RankingConfig,
    index_documents,
    rank_documents,
    search_index,
)
from seasonvar.llm.texts import sizes_to_offsets
from tests.llm.corpora import awkward_texts, documents, sort_rows, random_words


def terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(
    rows, items, k: int = 20, k1: int = 12, b: int = 25
) -> list[tuple]:
    docs = [
        (doc_id, counts, counts.total())
        for doc_id, text in rows
        if (counts := terms(text))
    ]
    n_docs = len(docs)
    n_terms = sum(doc_len for *_, doc_len in docs)
    doc_freq = Counter(term for _, counts, _ in docs for term in counts)
    queries = defaultdict(Counter)
    for item_id, text in set(items):
        queries[item_id] += terms(text)

    def score_term(term: bytes, tf: int, doc_len: int) -> int:
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        return tf and idf * (
            10**9 * tf // (1000 * tf + k1 * (100 - b + b * doc_len * n_docs // n_terms))
        )

    results = []
    for item_id, query in queries.items():
        scores = [
            (doc_id, sum(score_term(t, counts[t], doc_len) for t in query.elements()))
            for doc_id, counts, doc_len in docs
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:k], start=1)
            if hit[1] > 0
        ]
    return sort_rows(results)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS term"
    )


def generate_topic_text(rng: random.Random, n_words: int) -> str:
    vocabulary = random_words(30, 0) + random_words(150, rng.randint(1, 6))
    return " ".join(
        rng.choices(vocabulary, [1 / (rank + 5) for rank in range(180)], k=n_words)
    )


@pytest.mark.parametrize(
    "ranking, shard_bytes",
    [
        (RankingConfig(), 10**7),
        (RankingConfig(3, 20, 75, block_size=3, batch_terms=64), 30_000),
    ],
)
def test_stored_index_ranking_matches_brute_force_bm25(
    spark, tmp_path, ranking, shard_bytes
):
    rng = random.Random(1)
    texts = [generate_topic_text(rng, rng.randint(1, 150)) for _ in range(500)]
    texts += [*texts[:1] * 250, *awkward_texts()[:60], None]
    rows = list(zip(rng.sample(range(-99, 9999), len(texts)), texts))
    rows += [rows[3], (None, texts[3]), (None, texts[0])]
    items = list(
        enumerate(generate_topic_text(rng, rng.randint(1, 40)) for _ in range(25))
    )
    items += [
        (30, texts[0].upper()),
        (31, texts[3]),
        (32, None),
        (33, "?!"),
        (34, "nowhere0"),
    ]
    items += [
        items[0],
        (1, "É 中 endoftext"),
        (None, awkward_texts()[20]),
        (None, texts[7]),
    ]
    for batch in rows[::2], rows[1::2]:
        shards_df = index_documents(documents(spark, batch), shard_bytes=shard_bytes)
        shards_df.write.parquet(f"{tmp_path}/index", mode="append")
    results_df = search_index(
        spark.read.parquet(f"{tmp_path}/index"),
        create_benchmark_df(spark, items),
        ranking,
    )
    bm25_params = ranking.k, ranking.k1_tenths, ranking.b_percent
    assert sort_rows(results_df) == brute_force_bm25(rows, items, *bm25_params)


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, columns = np.nonzero(matrix)
    return SparseVectors(
        sizes_to_offsets(np.bincount(rows)), columns, matrix[rows, columns]
    )


@pytest.fixture(scope="module")
def topical() -> np.ndarray:
    """Return a document-term matrix of ten topics with twenty terms each. Every document contains term 0."""
    rng = np.random.default_rng(1)
    topics = np.arange(1000) % 100 // 10
    has_term = (np.arange(200) // 20 == topics[:, None]) & (
        rng.random((1000, 200)) < 0.7
    )
    has_term[:, 0] = True
    return has_term * rng.integers(400_000, 10**6, has_term.shape)


def test_blocks_cluster_similar_documents_and_summaries_store_max_weights(topical):
    blocks = BlockedInvertedIndex(to_sparse_vectors(topical), 200, block_size=8).blocks(
        0
    )
    docs_per_block = [
        blocks.documents[blocks.block == block_id]
        for block_id in range(blocks.summaries.count)
    ]
    max_weights = to_sparse_vectors(
        np.array([topical[doc_ids].max(axis=0) for doc_ids in docs_per_block])
    )
    assert sorted(np.concatenate(docs_per_block)) == list(range(1000))
    assert all(map(np.array_equal, blocks.summaries, max_weights))
    assert (
        np.mean([len(set(doc_ids % 100 // 10)) == 1 for doc_ids in docs_per_block])
        > 0.9
    )


def test_block_summaries_prune_most_documents_without_losing_top_k(topical):
    # Query a single posting list, so that any pruning must come from its block summaries.
    query = np.eye(1, 200, dtype=np.int64)
    expected_scores = topical[:, 0]
    top_scores = np.full((1, 5), np.sort(expected_scores)[-20])
    ((_, scored_docs, scores),) = BlockedInvertedIndex(
        to_sparse_vectors(topical), 200, 8
    ).search(to_sparse_vectors(query), top_scores)
    assert (
        np.array_equal(scores, expected_scores[scored_docs]) and len(scored_docs) < 400
    )
    assert np.array_equal(top_scores[0], np.sort(expected_scores)[-5:])


def test_indexes_last_term_of_text_larger_than_shard(spark):
    rows = [(1, "filler " * 1_300_000 + "Needle"), (2, "needle"), (3, "hay"), (4, None)]
    items = [(7, "NEEDLE, needle!")]
    results = sort_rows(
        rank_documents(documents(spark, rows), create_benchmark_df(spark, items))
    )
    assert results == brute_force_bm25(rows, items)
    assert [row[1:3] for row in results] == [(1, 2), (2, 1)]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "?")], [(1, "a")]), ([(1, "a")], [])]
)
def test_returns_no_results_when_documents_or_queries_have_no_terms(spark, rows, items):
    assert (
        rank_documents(
            documents(spark, rows), create_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_sample_corpus_ranking_matches_reference_sql(spark, sample_folder):
    connection = duckdb.connect()
    for table_name in "documents", "benchmark":
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{sample_folder}/{table_name}.parquet'"
        )
    results_df = best_documents(spark, sample_folder)
    assert [dtype for _, dtype in results_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sort_rows(results_df) == sort_rows(
        connection.sql(BEST_DOCUMENTS_SQL).fetchall()
    )
