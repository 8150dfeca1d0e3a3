from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from seasonvar.llm.exact_duplicates import (
    EXACT_DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_heavy_hitters,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    random_text,
    run_reference_sql,
)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    long_text = random_text(30_000, 1)
    texts = [f"hot{rng.choice(['', ' ', '  ', chr(11)])}text" for _ in range(200)]
    texts += [f"text {rng.randrange(150)}" for _ in range(380)]
    texts += [
        None,
        "",
        " \t\r\n\x0c",
        "a\xa0b",
        "ab",
        "AB",
        "😀 b",
        "😀b\n",
        long_text,
        f"{long_text}\n",
        f"{long_text}x",
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("counters", [1, 4, 4096])
def test_groups_match_reference_sql_for_any_number_of_counters(spark, counters):
    rows = make_skewed_rows()
    expected = run_reference_sql(EXACT_DUPLICATE_GROUPS_SQL, rows)
    docs = documents(spark, rows)
    assert sort_rows(exact_duplicate_groups(docs, counters=counters)) == expected
    deduped_df = drop_exact_duplicates(docs, counters=counters).select("doc_id")
    assert sort_rows(deduped_df) == sort_rows((row[0],) for row in expected if row[3])


@pytest.mark.parametrize("broadcasts", ["10MB", "-1"])
def test_deduplication_matches_python_reference_with_duplicate_ids(
    spark, configure, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    rows = [(doc_id % 400, text) for doc_id, text in make_skewed_rows()]
    rows += [(400, "long " * 900_000), (401, "long" * 900_000)]
    expected = {}
    for doc_id, text in sorted(rows, key=lambda row: (-len(row[1] or ""), row[0])):
        expected.setdefault(b"".join((text or "").encode().split()), (doc_id, text))
    deduped_df = drop_exact_duplicates(documents(spark, rows), counters=4).select(
        "doc_id", "text"
    )
    assert sort_rows(deduped_df) == sort_rows(expected.values())


def test_deduplication_does_not_shuffle_or_rehash_texts(spark, tmp_path):
    documents(spark, make_skewed_rows()).write.parquet(f"{tmp_path}/docs")
    plan = get_physical_plan(
        drop_exact_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    )
    assert "hashpartitioning" not in plan and "sha2" not in plan


def test_finds_exact_heavy_hitters_regardless_of_position(spark):
    values = (
        [0] * 300 + list(range(10, 410)) + [1] * 101 + [2] * 99 + list(range(500, 600))
    )
    rows = [(str(value).encode(), index) for index, value in enumerate(values)]
    digests_df = spark.createDataFrame(rows, "digest binary, rank int")
    assert sort_rows(find_heavy_hitters(digests_df, counters=9)) == [
        (b"0", 300, 0),
        (b"1", 101, 700),
    ]


def test_null_ids_rank_last_in_ties_and_identical_rows_are_deduplicated(spark):
    rows = [
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (None, "b "),
        (1, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = documents(spark, rows)
    digest = hashlib.sha256(b"a").hexdigest()
    row_counts = Counter(sort_rows(exact_duplicate_groups(docs)))
    assert (
        row_counts[7, 7, 3, True, digest] == 2
        and row_counts[None, 7, 3, False, digest] == 1
    )
    assert sort_rows(drop_exact_duplicates(docs)) == sort_rows(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [(7, "a"), (None, "b "), (None, "c")]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
