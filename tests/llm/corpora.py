"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "digest",
    "rank",
    "score",
    "kept",
    "place",
    "_lookup_key_0",
    "a.b c",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that operators must ignore and preserve."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_reference_sql(sql: str, rows) -> list[tuple]:
    """Run the SQL in DuckDB with ``rows`` as the ``documents`` table and return the sorted result."""
    connection = duckdb.connect()
    connection.sql("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    connection.executemany("INSERT INTO documents VALUES (?, ?)", list(rows))
    return sort_rows(connection.sql(sql).fetchall())


@cache
def awkward_texts() -> tuple[str, ...]:
    """Return tokenizer edge cases: long runs, unusual whitespace, contractions and special tokens."""
    rng = random.Random(7)
    fragments = [
        *"ae.1é'\n\t\x1c\x85\xa0 　😀中́",
        " ",
        "  ",
        "th",
        "in",
        "'s",
        "'re",
        "ß",
    ]
    fragments += ["<|endoftext|>", "<|", "\r\n", "\x00"]
    runs = [
        "a" * 30_001,
        " " * 5_001 + "x",
        "ab" * 3_000,
        "=-" * 999 + "." * 777,
        "9" * 4_000,
    ]
    mixed = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    return (
        "",
        " ",
        "<|endoftext|>",
        "<|endoftext|>" * 2,
        *runs,
        *mixed,
        random_text(40_000, 1),
    )
