"""Batch top-k document retrieval using BM25 with integer arithmetic.

1. A single scan packs the corpus into bounded-size *shards*, each one row holding its documents'
   term frequencies. Sharding by document keeps posting lists from growing with the corpus, even
   for common terms. Shards are independent of the queries and of each other, so the index can be
   persisted and appended to.
2. Query term weights are computed from the shard statistics, and queries are hashed into batches.
3. For each (shard, batch) pair, a task clusters and summarizes the posting lists
   (``posting_blocks``) and scores the blocks that could enter a query's top k. Summaries cover only
   the batch's terms; over the full vocabulary they would grow quadratically with document length.
4. The per-shard top-k results are merged into a global ranking.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    row_number,
)

from seasonvar.functions.names import ascii_lower
from seasonvar.llm.posting_blocks import BlockedInvertedIndex, SparseVectors
from seasonvar.llm.texts import MIB, select_id_and_text, iter_slices, utf8_bytes
from seasonvar.llm.words import TokenizedTexts, split_on_whitespace
from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 8 * MIB

# Byte translation table that lowercases ASCII letters and maps term separators to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_SHARD_FIELDS = {
    "ids": pa.int64(),
    "lengths": pa.int64(),
    "sizes": pa.int32(),
    "codes": pa.int32(),
    "counts": pa.int32(),
    "terms": pa.string(),
    "df": pa.int32(),
}
_SHARD_SCHEMA = """ids array<long>, lengths array<long>, sizes array<int>, codes array<int>,
    counts array<int>, terms array<string>, df array<int>"""
_SHARD_DOCUMENTS = 8192
# When sizing batches, each query counts as at least this many terms.
_MIN_QUERY_TERMS = 16

# DuckDB equivalent of the default ranking: the top 20 documents per benchmark item.
BEST_DOCUMENTS_SQL = f"""
WITH terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{TERM_PATTERN}')) AS term
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT DISTINCT 'query', item_id, text FROM benchmark)
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE side = 'document' GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(DISTINCT doc_id) FROM counts) AS documents, sum(tf) OVER () AS total
    FROM counts
), scores AS (
    SELECT id AS item_id, doc_id, sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * documents // total))))::BIGINT
        AS score
    FROM terms JOIN postings USING (term) WHERE side = 'query' GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER
    AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


@dataclass(frozen=True)
class RankingConfig:
    """Ranking settings: ``k`` results per query, and BM25's ``k1`` in tenths and ``b`` in percent.

    ``block_size`` is the average number of documents per block summary, and ``batch_terms`` is the
    approximate number of terms per query batch. Neither affects the results.
    """

    k: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_size: int = 8
    batch_terms: int = 2**14

    def __post_init__(self) -> None:
        if self.k < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k must be positive, k1 not negative, and b from 0 to 100 percent."
            )


class _CorpusStats(NamedTuple):
    documents: int
    terms: int


def _extract_terms(texts: pa.Array) -> TokenizedTexts:
    data, offsets = utf8_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        data.tobytes().translate(_NORMALIZATION_TABLE)
    )
    return split_on_whitespace(pa.LargeStringArray.from_buffers(len(texts), *buffers))


def _build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    docs = docs.sort_by("id")
    terms = _extract_terms(docs["text"])
    distinct, counts = terms.frequencies()
    has_terms = terms.counts > 0
    columns = [
        docs["id"].filter(has_terms),
        terms.counts[has_terms],
        distinct.counts[has_terms],
    ]
    columns += [distinct.codes, counts, terms.vocabulary, np.bincount(distinct.codes)]
    list_arrays = [
        pa.ListArray.from_arrays([0, len(values)], pa.array(values, arrow_type))
        for values, arrow_type in zip(columns, _SHARD_FIELDS.values())
    ]
    return pa.record_batch(list_arrays, list(_SHARD_FIELDS))


def index_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index a corpus without a shuffle, producing one shard per roughly ``shard_bytes`` of text.

    Each shard lists the documents that have at least one term, sorted by ``ids``, with their
    ``lengths``. ``sizes`` is the number of distinct terms per document, ``codes`` are those terms'
    indices into ``terms``, and ``counts`` are their term frequencies.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], shard_bytes):
                for start in range(rows.start, rows.stop, _SHARD_DOCUMENTS):
                    yield _build_shard(
                        batch[start : min(start + _SHARD_DOCUMENTS, rows.stop)]
                    )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        build_shards, _SHARD_SCHEMA
    )


def _compute_query_weights(
    index: DataFrame, items: DataFrame, stats: _CorpusStats
) -> DataFrame:
    """Return each ``item_id`` with the weighted ``terms`` that can contribute to a score."""
    terms = regexp_extract_all(ascii_lower(col("text")), lit(TERM_PATTERN), 0)
    query_terms = items.distinct().select(
        col("id").alias("item_id"), explode(terms).alias("term")
    )
    query_terms = pinned(query_terms.groupBy("item_id", "term").count())
    doc_freqs = index.selectExpr("inline(arrays_zip(terms, df)) AS (term, df)")
    doc_freqs = lookup_join(
        doc_freqs, query_terms.select("term").distinct(), ["term"], "left_semi"
    )
    idf = expr(
        f"floor(1000 * ln({2 * stats.documents + 2}D / (2 * sum(df) + 1))) AS rarity"
    )
    term_idfs = pinned(doc_freqs.groupBy("term").agg(idf).filter("rarity > 0"))
    weighted_terms = expr(
        "collect_list(struct(term, rarity * count AS weight)) AS terms"
    )
    return pinned(
        lookup_join(query_terms, term_idfs, ["term"])
        .groupBy("item_id")
        .agg(weighted_terms)
    )


def _compute_impact_vectors(
    shard: dict[str, pa.Array],
    terms: pa.Array,
    stats: _CorpusStats,
    config: RankingConfig,
):
    """Return the ids and impact vectors of the shard's documents that contain any of ``terms``."""
    term_indices = pc.index_in(shard["terms"], value_set=terms).fill_null(-1).to_numpy()
    term_indices = term_indices.astype(np.int64).take(shard["codes"].to_numpy())
    matches = np.flatnonzero(term_indices >= 0)
    doc_indices = np.repeat(
        np.arange(len(shard["ids"])), shard["sizes"].to_numpy()
    ).take(matches)
    b = config.b_percent
    lengths = shard["lengths"].to_pylist()
    length_norms = np.array(
        [100 - b + b * n * stats.documents // stats.terms for n in lengths], np.int64
    )
    tf = shard["counts"].to_numpy().take(matches).astype(np.int64)
    impacts = (
        10**9 * tf // (1000 * tf + config.k1_tenths * length_norms.take(doc_indices))
    )
    starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
    vectors = SparseVectors(
        np.append(starts, len(matches)), term_indices.take(matches), impacts
    )
    return shard["ids"].take(doc_indices[starts]), vectors


def _search_shard(
    row: dict[str, pa.Array],
    top_scores: np.ndarray,
    stats: _CorpusStats,
    config: RankingConfig,
) -> Iterator[pa.RecordBatch]:
    item_ids, query_terms = row["queries"].flatten()
    terms, weights = query_terms.flatten().flatten()
    terms = terms.dictionary_encode()
    offsets = query_terms.offsets.to_numpy()
    queries = SparseVectors(
        offsets - offsets[0], terms.indices.to_numpy(), weights.to_numpy()
    )
    doc_ids, doc_vectors = _compute_impact_vectors(row, terms.dictionary, stats, config)
    inverted_index = BlockedInvertedIndex(
        doc_vectors, len(terms.dictionary), config.block_size
    )
    hits = []
    for query_idx, candidates, scores in inverted_index.search(queries, top_scores):
        # Documents are sorted by id, so a stable sort breaks ties the same way as the final ranking.
        top_k = np.argsort(-scores, kind="stable")[: config.k]
        top_k = top_k[scores[top_k] >= max(top_scores[query_idx, 0], 1)]
        hits.append((np.full(len(top_k), query_idx), candidates[top_k], scores[top_k]))
    if hits:
        query_idx, doc_idx, score = map(np.concatenate, zip(*hits))
        columns = {
            "item_id": item_ids.take(query_idx),
            "doc_id": doc_ids.take(doc_idx),
            "score": score,
        }
        yield pa.record_batch(columns).filter(score >= top_scores[query_idx, 0])


def search_index(
    index: DataFrame,
    items: DataFrame,
    config: RankingConfig = RankingConfig(),
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Rank documents as in :func:`rank_documents` using a prebuilt index, which is read 3 times."""
    totals = index.selectExpr("explode(lengths) AS n").selectExpr(
        "count(n)", "coalesce(sum(n), 0)"
    )
    stats = _CorpusStats(*totals.first())
    queries = _compute_query_weights(
        index, select_id_and_text(items, item_id_col, item_text_col), stats
    )
    total_terms = (
        queries.selectExpr(f"sum(greatest(size(terms), {_MIN_QUERY_TERMS}))").first()[0]
        or 1
    )
    num_batches = math.ceil(total_terms / config.batch_terms)
    query_batches = queries.groupBy(
        expr(f"int(pmod(xxhash64(item_id), {num_batches})) AS batch")
    )
    query_batches = pinned(
        query_batches.agg(
            expr("sort_array(collect_list(struct(item_id, terms))) AS queries")
        )
    )
    shard_batch_pairs = index.drop("df").selectExpr(
        "*", f"explode(sequence(0, {num_batches - 1})) AS batch"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry each query's top scores across the task's shards so later shards prune more blocks.
        top_scores_by_batch = {}
        for batch in batches:
            for i, batch_id in enumerate(batch["batch"].to_pylist()):
                row = {
                    name: batch[name][i].values
                    for name in batch.schema.names
                    if name != "batch"
                }
                top_scores = top_scores_by_batch.setdefault(
                    batch_id, np.zeros((len(row["queries"]), config.k), np.int64)
                )
                yield from _search_shard(row, top_scores, stats, config)

    hits = lookup_join(
        shard_batch_pairs, query_batches, ["batch"], size="small"
    ).mapInArrow(search_partition, "item_id long, doc_id long, score long")
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = hits.select(
        "item_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(col("rank") <= config.k)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    config: RankingConfig = RankingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top-k documents with a positive BM25 score for each item.

    The output columns are ``item_id``, ``rank``, ``id_col`` and ``score``.

    Terms are the matches of ``TERM_PATTERN`` with ASCII letters lowercased. Let ``N`` be the number
    of documents with at least one term and ``L`` their total term count. A term with document
    frequency ``df`` has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``. For each occurrence of the
    term in the item, a document of length ``n`` with term frequency ``tf`` scores that weight times
    ``10**9 tf div (1000 tf + k1 (100 - b + b n N div L))``. The result is exact.

    Ties are broken by ascending id, nulls last; ids must be integers. Every row of ``docs`` counts
    as a document, including duplicates. Rows of ``items`` with the same id (including null) form
    one item made up of their distinct texts. Null and empty texts have no terms, so they never
    match. Texts are never split, so each must fit in a task's memory.
    """
    index = pinned(index_documents(docs, id_col, text_col))
    return search_index(index, items, config).withColumnRenamed("doc_id", id_col)
