"""Skew-tolerant exact deduplication, for corpora where one text may be a large share of the rows.

Per-partition Misra-Gries summaries are merged (Agarwal et al., "Mergeable Summaries", PODS 2012)
into one that contains every digest occurring in more than ``1 / (counters + 1)`` of the rows. An
exact count verifies these heavy hitters and selects the row to keep for each. The result is
broadcast, so duplicates of frequent texts are resolved without a shuffle; the remaining rows are
shuffled by digest, in groups of bounded size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    unhex,
)

from seasonvar.llm.texts import column, map_rows, clean_text, wrap_in_struct
from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

# Whitespace characters that are ignored when comparing texts.
IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"
HEAVY_HITTER_COUNTERS = 4096

# DuckDB query that assigns each document to its exact-duplicate group, ignoring whitespace.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def _keys(id_col: str, text_col: str) -> dict[str, Column]:
    """Build the ``digest`` (deduplication key) and ``rank`` columns; the lowest rank is kept."""
    text = normalized = clean_text(text_col)
    for character in IGNORED_CHARACTERS:
        normalized = replace(normalized, lit(character), lit(""))
    doc_id = column(id_col)
    rank = struct(
        (-length(text)).alias("shortness"),
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
    )
    return {"digest": unhex(sha2(normalized, 256)), "rank": rank}


def _misra_gries(rows: Iterator[tuple], counters: int) -> Iterator[tuple]:
    counts = Counter()
    while digests := [digest for (digest,) in islice(rows, 4 * counters)]:
        counts.update(digests)
        if len(counts) > counters:
            threshold = heapq.nlargest(counters + 1, counts.values())[-1]
            counts = Counter(
                {key: n - threshold for key, n in counts.items() if n > threshold}
            )
    yield from counts.items()


def find_heavy_hitters(
    keyed_df: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return each ``digest`` that occurs in more than ``1 / (counters + 1)`` of the rows.

    The result has at most ``counters`` rows, each with its ``group_size`` and lowest rank
    (``winner``). ``keyed_df`` is read three times, so it should be pinned.
    """
    summaries = map_rows(
        keyed_df.select("digest"),
        lambda rows: _misra_gries(rows, counters),
        "digest binary, n long",
    )
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    candidates = merged.orderBy(desc("n"), "digest").limit(counters)
    exact_counts = (
        keyed_df.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.min("rank").alias("winner"))
    )
    return pinned(
        exact_counts.filter(col("group_size") > keyed_df.count() // (counters + 1))
    )


def _add_group_stats(
    docs: DataFrame, keys: dict[str, Column], counters: int
) -> DataFrame:
    """Return each row's ``digest``, ``rank``, ``group_size`` and lowest group rank (``winner``)."""
    keyed_df = pinned(wrap_in_struct(docs, **keys).drop("row"))
    joined_df = keyed_df.join(
        broadcast(find_heavy_hitters(keyed_df, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.filter("winner IS NULL").withColumns(
        {
            "group_size": count("*").over(digest_window),
            "winner": F.min("rank").over(digest_window),
        }
    )
    return infrequent_df.unionByName(joined_df.filter("winner IS NOT NULL"))


def exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared ignoring ASCII whitespace; null, empty and blank texts form one group. Each
    group keeps the text with the most code points, breaking ties by lowest id, nulls last.
    Duplicate rows all count towards ``group_size`` and get the same result. Texts are never
    shuffled or truncated, and each must fit in a task's memory.
    """
    return _add_group_stats(docs, _keys(id_col, text_col), counters).select(
        col("rank.id").alias(id_col),
        col("winner.id").alias("keep_id"),
        "group_size",
        (col("rank") == col("winner")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Keep one row per group of :func:`exact_duplicate_groups`, even if that row is duplicated.

    The rows to keep are selected using digests, and the rest are dropped with an anti join on id.
    Only rows with a non-unique id are rehashed. Texts are never truncated, and each must fit in a
    task's memory.
    """
    keys = _keys(id_col, text_col)
    ranked_df = _add_group_stats(docs, keys, counters).selectExpr(
        "*", "rank.id", "rank = winner AS wins"
    )
    id_stats = ranked_df.groupBy("id").agg(
        count("*").alias("rows"), F.max("wins").alias("wins")
    )
    flagged_ids = pinned(id_stats.filter("rows > 1 OR NOT wins"))
    rows = wrap_in_struct(docs, id=column(id_col), **keys)
    unique_df = lookup_join(
        rows, flagged_ids.select("id"), ["id"], "left_anti", null_safe=True
    )
    ambiguous_ids = flagged_ids.filter("wins").select("id")
    if ambiguous_ids.isEmpty():
        return unique_df.select("row.*")

    rows, top_ranked_df = (
        lookup_join(df, ambiguous_ids, ["id"], "left_semi", null_safe=True)
        for df in (rows, ranked_df.filter("wins"))
    )
    matched_df = lookup_join(
        rows, pinned(top_ranked_df.select(*keys).distinct()), list(keys), "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
    deduplicated_df = matched_df.withColumn("place", row_number).filter("place = 1")
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))
