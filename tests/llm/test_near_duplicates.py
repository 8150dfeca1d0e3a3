from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from seasonvar.llm.components import connected_components
from seasonvar.llm.groups import with_group_aggregates
from seasonvar.llm.linking import find_links_within_groups
from seasonvar.llm.near_duplicates import (
    NEAR_DUPLICATE_GROUPS_SQL,
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    sort_rows,
    random_text,
    run_reference_sql,
)

STRICT_MINHASH = MinHash(threshold=0.85)


def reference_connected_components(edges) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


def brute_force_near_duplicates(rows) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = set(
            zip(*[words[shift:] for shift in range(min(5, len(words)))])
        )
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(edges)
    return sort_rows(
        (k, len(shingles), roots.get(k, k), k not in roots)
        for k, shingles in shingle_sets.items()
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    base_text = random_text(150, 1)
    long_text = random_text(20_000, 2)
    # Variants on both sides of the threshold, too many for one block, and a chain of cumulative edits.
    variants = [
        replace_words(
            base_text, *rng.sample(range(150), rng.randint(1, 4)), mark=f"v{n}"
        )
        for n in range(90)
    ]
    chain = [
        replace_words(random_text(100, 3), *range(5, 5 + 10 * steps, 10))
        for steps in range(9)
    ]
    shared_prefix_texts = [
        f"{random_text(60, 4)} {random_text(12, 10 + n)}" for n in range(30)
    ]
    boundary_words = random_text(24, 5).split()
    at_threshold = [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        " ".join(boundary_words[4:]),
    ]
    short_texts = [
        "One two",
        "one\tTWO\n",
        "two one",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "x " * 50,
        "x " * 5,
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *at_threshold,
        *short_texts,
        long_text,
        replace_words(long_text, -3),
        base_text,
        base_text,
    ]
    texts += [None, None, "", " \n"]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    groups_df = near_duplicate_groups(
        documents(spark, rows), STRICT_MINHASH, block_rows=64
    )
    expected = run_reference_sql(NEAR_DUPLICATE_GROUPS_SQL, rows)
    assert sort_rows(groups_df) == expected == brute_force_near_duplicates(rows)
    assert 30 < max(Counter(row[2] for row in expected).values()) < 90


def test_preserves_null_ids_duplicate_ids_and_extra_columns(spark):
    text = random_text(80, 1)
    other_text = random_text(80, 2)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, replace_words(text, 0)),
        (7, other_text),
        (7, None),
        (8, ""),
    ]
    deduplicated_rows = sort_rows(drop_near_duplicates(documents(spark, rows)))
    assert deduplicated_rows == sort_rows(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows if row[0] != 9
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_lsh_bands_and_signature_filter_respect_false_negative_rate():
    assert (MinHash().band_rows, STRICT_MINHASH.band_rows) == (6, 7)
    assert 180 < STRICT_MINHASH.least_agreement < 200
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=0)


def test_signatures_estimate_jaccard_similarity():
    pairs = [
        (
            random_text(204, seed),
            replace_words(random_text(204, seed), *range(10, 200, 20)),
        )
        for seed in range(40)
    ]
    _, _, signatures = MinHash().sketch(
        pa.array([text for pair in pairs for text in pair])
    )
    min_hashes = np.frombuffer(b"".join(signatures), np.uint8).reshape(40, 2, -1)
    assert (min_hashes[:, 0] == min_hashes[:, 1]).mean() == pytest.approx(
        150 / 250, abs=0.02
    )


def make_distance_comparer(max_distance: int):
    def comparer(payloads):
        values = np.array([int(payload) for payload in payloads])
        return (
            lambda index, other_indices: np.abs(values[other_indices] - values[index])
            <= max_distance
        )

    return comparer


def get_duplicate_links(spark, values: list[int], max_distance: int):
    rows = [(1, index, 1, str(value).encode()) for index, value in enumerate(values)]
    members_df = spark.createDataFrame(
        rows, "group long, id long, n_bytes long, payload binary"
    )
    payloads_df = members_df.select("id", "payload")
    links_df = find_links_within_groups(
        members_df.drop("payload"),
        payloads_df,
        make_distance_comparer(max_distance),
        10,
    )
    return [tuple(link) for link in links_df.collect() if link.id != link.root]


def test_finds_links_across_blocks(spark):
    values = random.Random(2).sample(range(400), 120)
    expected_links = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if abs(values[a] - values[b]) <= 3
    ]
    assert reference_connected_components(
        get_duplicate_links(spark, values, 3)
    ) == reference_connected_components(expected_links)


def test_links_large_duplicate_group_without_emitting_all_pairs(spark):
    links = get_duplicate_links(spark, [7] * 300, 0)
    assert reference_connected_components(links) == dict.fromkeys(range(1, 300), 0)
    assert len(links) < 3 * 300


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain_nodes = random.Random(3).sample(range(100), 40)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(999, leaf) for leaf in range(200, 260)],
        (500, 500),
        (1, 1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "id long, root long")
    )
    assert dict(components_df.collect()) == reference_connected_components(edges)


def test_group_aggregates_spread_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    aggregated_df = with_group_aggregates(
        skewed_df, "key", "id", least=(F.min, "id"), size=(F.sum, lit(1))
    )
    hot_key_rows = (
        aggregated_df.withColumn("task", spark_partition_id())
        .filter("size > 1")
        .collect()
    )
    assert {(row.key, row.least, row.size) for row in hot_key_rows} == {(-1, 0, 1000)}
    assert max(Counter(row.task for row in hot_key_rows).values()) < 500
