from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import udf

from seasonvar.llm import lines
from seasonvar.llm.lines import REPEATED_LINES_SQL, remove_repeated_lines
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    documents,
    replace_words,
    sort_rows,
    random_text,
    run_reference_sql,
    random_words,
)


def make_corpus() -> list[tuple[int, str]]:
    rng = random.Random(1)
    vocabulary = random_words(14, 1)
    # A tiny vocabulary yields line pairs at every similarity level, with only high-frequency tokens.
    corpus_lines = [
        " ".join(rng.sample(vocabulary, rng.randint(1, 12))) for _ in range(250)
    ]
    for size in (5, 9, 10, 30, 54, 58, 62, 300):
        base_words = random_words(size, size)
        for variant in range(14):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 5))
            corpus_lines.append(
                " ".join(
                    sampled_words
                    + random_words(rng.randint(0, 1 + size // 8), size * 100 + variant)
                )
            )
    corpus_lines += [
        replace_words(random_text(20, 5), rng.randrange(20), mark=f"v{n}")
        for n in range(150)
    ]
    corpus_lines += ["", "  ", "\t", "Same\tLINE\r", " line same same "]
    corpus_lines += ["ΟΔΟΣ ÉTÉ", "οδοσ été", "a\u00a0b", "a b", "x\x1fy", "x\x0by"]
    corpus_lines += [random_text(9000, 2), replace_words(random_text(9000, 2), 1)]
    rng.shuffle(corpus_lines)
    doc_ids = rng.sample(range(-20, 500), 120)
    return [
        (doc_id, "\n".join(corpus_lines[start::120]))
        for start, doc_id in enumerate(doc_ids)
    ] + [(999, None)]


def brute_force_deduplicate_lines(rows) -> list[tuple]:
    seen_token_sets, cleaned_rows = [], []
    for doc_id, text in sorted(rows):
        input_lines = (text or "").split("\n")
        kept_lines = []
        for line in input_lines:
            tokens = set("".join(map(str.lower, line)).encode().split())
            if not tokens or all(
                5 * len(tokens & other) < 4 * len(tokens | other)
                for other in seen_token_sets
            ):
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        cleaned_rows.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(input_lines),
                len(input_lines) - len(kept_lines),
            )
        )
    return sort_rows(cleaned_rows)


@pytest.mark.parametrize(
    "bits, block_rows, busy_uses, broadcasts",
    [(16, 1024, 4096, "10MB"), (4, 8, 4096, "-1"), (16, 8, 16, "10MB")],
)
def test_line_deduplication_matches_brute_force(
    spark, configure, monkeypatch, bits, block_rows, busy_uses, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    monkeypatch.setattr(lines, "_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(lines, "_BUSY_USES", busy_uses)
    monkeypatch.setattr(lines, "_PAIRS_AT_ONCE", block_rows)
    rows = make_corpus()
    cleaned_df = remove_repeated_lines(documents(spark, rows), slot_bits=bits)
    assert (
        sort_rows(cleaned_df)
        == run_reference_sql(REPEATED_LINES_SQL, rows)
        == brute_force_deduplicate_lines(rows)
    )


def test_candidate_pairs_scale_near_linearly_for_templated_lines(spark, monkeypatch):
    original_candidate_pairs = lines._candidate_pairs
    pair_counts = Counter()
    rng = random.Random(1)

    def spy_candidate_pairs(*args):
        pairs_df = original_candidate_pairs(*args)
        pair_counts[n_lines] += pairs_df.count()
        return pairs_df

    monkeypatch.setattr(lines, "_candidate_pairs", spy_candidate_pairs)
    for n_lines in 4000, 1000:
        fields_per_line = [
            [f"{name}{rng.randrange(10)}" for name in "abcde"] for _ in range(n_lines)
        ]
        rows = list(
            enumerate(
                " ".join([random_text(20, 1), *fields]) for fields in fields_per_line
            )
        )
        cleaned_df = remove_repeated_lines(documents(spark, rows), slot_bits=12)
    assert pair_counts[4000] <= 6 * pair_counts[1000]
    assert sort_rows(cleaned_df) == brute_force_deduplicate_lines(rows)


def test_line_deduplication_matches_hand_computed_example(spark):
    rows = [
        (2, "a b c d e\n\nx y\nA B C D"),
        (1, "a b c d\nx y z"),
        (3, "a b c d e f\n\ny x"),
        (3, "a b c d e f\n\ny x"),
        (None, "a b c d\na b c d"),
        (4, None),
        (5, "x y z"),
    ]
    assert sort_rows(
        remove_repeated_lines(documents(spark, rows), slot_bits=6)
    ) == sort_rows(
        [
            (1, "a b c d\nx y z", 2, 0),
            (2, "\nx y", 4, 2),
            (3, "", 3, 2),
            (3, "", 3, 2),
            (None, "a b c d\na b c d", 2, 0),
            (4, "", 1, 0),
            (5, "", 1, 1),
        ]
    )


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    original_pinned, plans = lines.pinned, []
    monkeypatch.setattr(
        lines,
        "pinned",
        lambda df: plans.append(get_physical_plan(df)) or original_pinned(df),
    )
    rows = [
        (1, "istanbul οδοσ c d e"),
        (2, "İSTANBUL\tΟΔΟΣ C D\r"),
        (3, "istanbul οδος c d"),
    ]
    cleaned_df = remove_repeated_lines(documents(spark, rows), slot_bits=6)
    assert sort_rows(cleaned_df) == run_reference_sql(REPEATED_LINES_SQL, rows)
    assert [row.doc_id for row in cleaned_df.collect() if row.n_removed] == [2]
    plans.append(get_physical_plan(cleaned_df))
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_input_is_scanned_once_to_count_and_sort_tokens(spark):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: read_count.add(1) or text)
    docs = documents(spark, [(doc_id, random_text(30, doc_id)) for doc_id in range(10)])
    cleaned_df = remove_repeated_lines(
        docs.withColumn("text", counting_udf("text")), slot_bits=12
    )
    assert read_count.value == 10
    assert [row.n_removed for row in cleaned_df.collect()] == [0] * 10


def test_entries_are_shuffled_once_and_cache_is_released(spark, monkeypatch):
    original_pinned, plans = lines.pinned, []

    def spy_pinned(df):
        pinned_df = original_pinned(df)
        if pinned_df.columns == ["key", "entry"]:
            plans.append(get_physical_plan(df))
        return pinned_df

    monkeypatch.setattr(lines, "pinned", spy_pinned)
    spark.catalog.clearCache()
    remove_repeated_lines(
        documents(spark, [(1, "a b c d e"), (2, "a b c d")]), slot_bits=6
    )
    assert len(plans) == 1 and "ReusedExchange" in plans[0]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_token_hash_collisions_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(lines, "_HASH_BITS", 7)
    rows = make_corpus()
    cleaned_df = remove_repeated_lines(documents(spark, rows), slot_bits=6)
    assert sort_rows(cleaned_df) == brute_force_deduplicate_lines(rows)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, []), slot_bits=6).collect() == []


def test_preserves_documents_with_only_blank_lines(spark):
    cleaned_df = remove_repeated_lines(
        documents(spark, [(1, " \n \n"), (2, "")]), slot_bits=6
    )
    assert sort_rows(cleaned_df) == sort_rows([(1, " \n \n", 3, 0), (2, "", 1, 0)])
