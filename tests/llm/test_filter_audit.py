from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from seasonvar.llm.filter_audit import REPEATED, audit_filters
from seasonvar.llm.queries import filter_interactions, table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    random_words,
)


def get_failed_filters(doc_id, text: str, rows) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = (
        other or ""
        for other_id, other, _ in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    )
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": text in earlier_texts,
    }
    return {filter_id for filter_id, failed in conditions.items() if failed}


def brute_force_filter_audit(rows, labels) -> list[tuple]:
    good_ids = {doc_id for doc_id, quality, _ in labels if quality == 1} - {None}
    toxic_ids = {doc_id for doc_id, _, toxic in labels if toxic == 1} - {None}
    evaluated = [
        (part or "", doc_id, get_failed_filters(doc_id, text or "", rows))
        for doc_id, text, part in rows
    ]
    steps, shapley = [], Counter()
    for part in {part for part, *_ in evaluated}:
        docs = [
            (doc_id, failures)
            for doc_part, doc_id, failures in evaluated
            if doc_part == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if filter_id not in failures
                ]
                redundant = sum(filter_id in failures for _, failures in docs) - len(
                    removed
                )
                unique = sum(failures == {filter_id} for _, failures in docs)
                lost_counts = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *lost_counts,
                    )
                )
                shapley[part, filter_id] += len(removed)
    return sort_rows((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_audit_matches_brute_force_on_edge_cases(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.cteRecursionRowLimit", "100")
    rng = random.Random(1)

    def make_text() -> str:
        num_words = rng.choice([3, 199, 200, 240])
        words = random_words(num_words // rng.choice([1, 2, 2, 3]), rng.random()) * 4
        separator, suffix = rng.choice([" ", "\t", "\n\x0b", "\x0c\r"]), rng.choice(
            ["", "", "|", "#"]
        )
        return (
            rng.choice([str, str, str.title])(separator.join(words[:num_words]))
            + suffix
        )

    texts = [
        None,
        "",
        " ",
        "a\xa0b",
        "A" + "😀" * 49,
        "A" + "😀" * 48,
        "É",
        *[make_text() for _ in range(90)],
    ]
    texts += [*rng.choices(texts, k=60), *texts[-1:] * 70, "word " * 1_000_000]
    rows = [
        (doc_id, text, rng.choice(["a", "a", "b", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[8],
        rows[8],
        (None, texts[9], "b"),
        (None, texts[9], "b"),
        (-1, texts[9], "c"),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for doc_id in range(20, 300)
    ]
    labels += [(None, 1, 1), (8, 0, 1), (8, 1, 0), (8, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select(
        "*",
        *[
            lit(0).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "mask", "part", "n_words"]
        ],
    )
    audit_df = audit_filters(
        docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    assert sort_rows(audit_df) == brute_force_filter_audit(rows, labels)


def test_audit_matches_brute_force_on_sample_corpus(spark, small_folder):
    rows = (
        table(spark, small_folder, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    labels = table(spark, small_folder, "labels").collect()
    audit_df = filter_interactions(spark, small_folder)
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert sort_rows(audit_df) == brute_force_filter_audit(rows, labels)


def test_custom_filters_match_hand_computed_example(spark):
    docs = documents(spark, enumerate(["x", "x", "long", "long", "long", "other"]))
    audit_df = audit_filters(
        docs, filters={"s": "length(text) < 2", "r": REPEATED}, part_col="a.b c"
    )
    assert sort_rows(audit_df.drop("part", "good_lost", "toxic_lost")) == [
        ("rs", 1, 3, 3, 0, 2, 5),
        ("rs", 2, 2, 1, 1, 1, 3),
        ("sr", 1, 4, 2, 0, 1, 3),
        ("sr", 2, 2, 2, 1, 2, 5),
    ]


def test_empty_input_returns_no_rows_and_invalid_filter_name_raises(spark):
    assert audit_filters(documents(spark, []), part_col="rank").collect() == []
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(documents(spark, []), filters={"short": "true"})
